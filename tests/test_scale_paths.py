"""Ranked results over several ranges against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators import encoding, metrics, ordering
from cohortlens.plans import notes


def _scored(spark, n=600, seed=11):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    s = np.round(rng.random(n) + 0.5 * y, 2)
    g = np.where(np.arange(n) % 3 == 0, "a", "b")
    rows = [(str(a), int(b), float(c)) for a, b, c in zip(g, y, s)]
    return spark.createDataFrame(rows, "g string, y int, s double").repartition(4), y, s, g


def test_auc_over_ranges(spark):
    df, y, s, g = _scored(spark)
    got = {r.g: r.auc for r in metrics.roc_auc(df, "y", "s", ["g"]).collect()}
    for grp in ("a", "b"):
        m = g == grp
        pos, neg = s[m][y[m] == 1], s[m][y[m] == 0]
        want = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
        assert got[grp] == pytest.approx(want)


def test_roc_curve_over_ranges(spark):
    df, y, s, _ = _scored(spark)
    pts = sorted(metrics.roc_curve(df, "y", "s").collect(), key=lambda r: r.point)
    fpr = np.array([p.fpr for p in pts])
    tpr = np.array([p.tpr for p in pts])
    area = np.sum(np.diff(fpr) * (tpr[1:] + tpr[:-1]) / 2)
    pos, neg = s[y == 1], s[y == 0]
    want = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert area == pytest.approx(want, abs=1e-12)
    assert [p.point for p in pts] == list(range(1, len(pts) + 1))


def test_quantiles_over_ranges(spark):
    df, _, s, g = _scored(spark)
    got = ordering.exact_quantiles(df, ["s"], [0.1, 0.5, 0.99], ["g"]).collect()
    for r in got:
        want = np.quantile(s[g == r.g], [0.1, 0.5, 0.99])
        assert np.allclose([r.q_0, r.q_1, r.q_2], want)


def test_split_over_ranges(spark):
    rows = [(f"id{i:04d}", int(i % 5 == 0)) for i in range(500)]
    df = spark.createDataFrame(rows, "Id string, DECEASED int").repartition(3)
    out = encoding.stratified_split(df).toPandas()
    test = out[out.fold == "test"]
    assert (test.DECEASED == 1).sum() == round(0.2 * 100)
    assert (test.DECEASED == 0).sum() == round(0.2 * 400)


def test_positions_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(notes, "POSITION_CHUNK", 3)
    keys = [f"k{i % 37:03d}" for i in range(200)]  # repeated keys take consecutive places
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(4)
    got = notes._positions(df, "key").toPandas().sort_values("position")
    want = sorted(keys)
    assert got.position.tolist() == list(range(1, len(keys) + 1))
    assert got.key.tolist() == want
