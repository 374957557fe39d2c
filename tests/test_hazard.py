"""The hazard fit against a plain Newton solve over explicit risk sets."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cohortlens.ml.hazard import fit_hazard
from cohortlens.plans.outcomes import LANDMARK_INPUTS, build_landmark_cohort, mortality_hazard_model
from cohortlens.plans.store import Store
from tests.conftest import data_dir


def newton_step(x, groups, days, w):
    """The step to the optimum, with one risk set per death; ``days`` is infinite for the living."""
    slope, curve = -w, np.eye(len(w))
    for i in np.flatnonzero(np.isfinite(days)):
        risk = x[(groups == groups[i]) & (days >= days[i])]
        share = np.exp(risk @ w)
        share /= share.sum()
        mean = share @ risk
        slope = slope + x[i] - mean
        curve = curve + (risk * share[:, None]).T @ risk - np.outer(mean, mean)
    return np.linalg.solve(curve, slope)


def solve(x, groups, days):
    w = np.zeros(x.shape[1])
    for _ in range(40):
        w = w + newton_step(x, groups, days, w)
    return w


def test_fit_matches_explicit_risk_sets(spark):
    rng = np.random.default_rng(3)
    x, groups = rng.standard_normal((300, 3)), rng.integers(0, 4, 300)
    days = np.where(rng.random(300) < 0.4, np.ceil(20 * rng.random(300) * np.exp(-x[:, 0])), np.inf)
    rows = spark.createDataFrame([(int(g), int(d) if np.isfinite(d) else None, *map(float, r)) for g, d, r in zip(groups, days, x)],
                                 "g int, day int, a double, b double, c double")
    assert fit_hazard(rows, ("a", "b", "c"), "g", "day") == pytest.approx(solve(x, groups, days), rel=1e-7, abs=1e-9)
    assert fit_hazard(rows.where("day is null"), ("a", "b", "c"), "g", "day") == pytest.approx(np.zeros(3))


def test_model_of_the_landmark_cohort(spark):
    folder = data_dir("sf0.001")
    got = {r.feature: r for r in mortality_hazard_model(spark, folder).collect()}
    stored = {r.feature: r for r in Store(spark, folder).read("mortality_hazard").collect()}
    cohort = build_landmark_cohort(spark, folder).toPandas()
    deaths = spark.read.parquet(f"{folder}/patients.parquet").select("Id", "DEATHDATE").distinct().toPandas().set_index("Id").DEATHDATE
    for c in ("RACE", "ETHNICITY"):
        labels = spark.read.parquet(f"{folder}/patients.parquet").select(c).distinct().toPandas()[c].fillna("unknown")
        cohort[c] = cohort[c].fillna("unknown").map({v: i for i, v in enumerate(sorted(labels))})
    x = cohort[list(LANDMARK_INPUTS)].astype(float)
    x = x.fillna(x.median())
    z = ((x - x.mean()) / x.std(ddof=0).replace(0, 1)).to_numpy()
    days = np.array([(deaths[i] - dt.date(1990, 1, 1)).days if died else np.inf for i, died in zip(cohort.Id, cohort.DIED)], float)
    weights = np.array([got[c].coefficient for c in LANDMARK_INPUTS])
    assert np.any(weights) and np.abs(newton_step(z, cohort.landmark.astype(str).to_numpy(), days, weights)).max() < 1e-7
    assert [stored[c]["mean"] for c in LANDMARK_INPUTS] == pytest.approx(x.mean().tolist())
    assert all(r.hazard_ratio == pytest.approx(np.exp(r.coefficient)) for r in got.values())
