"""Running totals and exact quantiles against brute force, with many buckets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.ordering import exact_quantiles, running_totals


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    # A hot value holding a third of the rows, plus spread values in two groups.
    vals = np.concatenate([np.full(300, 5.0), rng.integers(0, 200, 600).astype(float)])
    groups = np.where(np.arange(len(vals)) % 3 == 0, "a", "b")
    rows = [(str(g), float(v)) for g, v in zip(groups, vals)]
    return spark.createDataFrame(rows, "g string, v double").repartition(5)


def test_running_totals_match_cumsum(values):
    counts = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
    got = running_totals(counts, ["v"], ["cnt"], ["g"], num_buckets=7).collect()
    pdf = counts.toPandas().sort_values(["g", "v"])
    pdf["cum"] = pdf.groupby("g")["cnt"].cumsum()
    want = {(r.g, r.v): (r.cum, pdf[pdf.g == r.g].cnt.sum()) for r in pdf.itertuples()}
    assert len(got) == len(want)
    for r in got:
        assert (r.cum_cnt, r.grp_cnt) == want[(r.g, r.v)]


def test_exact_quantiles_match_numpy(values):
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(values, ["v"], probs, ["g"]).collect()
    pdf = values.toPandas()
    for r in got:
        arr = pdf[pdf.g == r.g].v.to_numpy()
        want = np.quantile(arr, probs)
        assert r.n == len(arr)
        assert np.allclose([r[f"q_{i}"] for i in range(len(probs))], want)


def test_quantiles_do_not_depend_on_partitioning(values):
    a = exact_quantiles(values, ["v"], [0.5]).collect()
    b = exact_quantiles(values.repartition(1), ["v"], [0.5]).collect()
    assert a == b
