"""Approximate quantiles stay within the promised rank error (0.001 n)."""

from __future__ import annotations

import numpy as np

from cohortlens.plans import cohort
from tests.conftest import data_dir


def _within(values: np.ndarray, q: float, v: float) -> bool:
    n = len(values)
    below = np.sum(values < v)
    at_or_below = np.sum(values <= v)
    return below <= q * n + 0.001 * n and at_or_below >= q * n - 0.001 * n and v in values


def test_encounter_cost_quantiles(spark):
    folder = data_dir("sf0.01")
    got = cohort.approx_encounter_cost_quantiles(spark, folder).collect()
    costs = np.array([r[0] for r in cohort.source(spark, folder, "encounters", ["TOTAL_CLAIM_COST"])
                      .collect() if r[0] is not None])
    assert len(got) == 7
    for r in got:
        assert r.n == len(costs) and _within(costs, r.q, r.value)


def test_lab_quartiles(spark):
    from cohortlens.operators.reports import numeric_observations
    folder = data_dir("sf0.01")
    got = cohort.approx_lab_quartiles(spark, folder).collect()
    pdf = numeric_observations(cohort.source(spark, folder, "observations",
                                             ["DESCRIPTION", "VALUE"])).toPandas()
    for r in got:
        vals = pdf[pdf.DESCRIPTION == r.DESCRIPTION].value.to_numpy()
        assert r.n == len(vals) and r.min == vals.min() and r.max == vals.max()
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _within(vals, q, v)


def test_cohort_medians(spark):
    folder = data_dir("sf0.01")
    exact = {r.feature: r for r in cohort.cohort_feature_medians(spark, folder).collect()}
    approx = {r.feature: r for r in cohort.approx_cohort_medians(spark, folder).collect()}
    rows = cohort.unfilled(spark, folder).toPandas()
    for feature, r in approx.items():
        assert r.missing == exact[feature].missing
        vals = rows[feature].dropna().to_numpy(dtype=float)
        assert _within(vals, 0.5, r.median)
