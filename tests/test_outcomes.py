"""Hand-computed survival, parity, drift and calibration cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import metrics, outcomes
from cohortlens.plans import modeling
from cohortlens.plans.outcomes import request_feature_drift
from tests.conftest import data_dir


def test_survival_of_three_patients(spark):
    start = dt.date(2020, 1, 1)
    patients = [(str(i), start + dt.timedelta(days) if days else None) for i, days in enumerate([5, None, 10, 3])]
    conditions = [(str(i), "Flu", "2020-01-01") for i in (0, 0, 2)] + [("1", "Flu", "2024-12-24"), ("3", "Flu", "2020-02-30"), ("9", "Flu", "2020-01-01")]
    got = outcomes.survival_curves(spark.createDataFrame(patients, "Id string, DEATHDATE date"),
                                   spark.createDataFrame(conditions, "PATIENT string, DESCRIPTION string, START string"))
    assert [tuple(r) for r in got.orderBy("days").collect()] == [("Flu", 5, 3, 1, pytest.approx(2 / 3)), ("Flu", 10, 1, 1, 0.0)]


def test_group_parity_example(spark):
    rows = [("a", i % 2, 0.9 if i < 4 else 0.1) for i in range(10)] + [("b", 1, 0.5 if i < 1 else 0.4) for i in range(5)] + [(None, 0, 0.9)]
    got = {r.group: r for r in metrics.group_parity(
        spark.createDataFrame(rows, "race string, died int, p double"), "died", "p", ["race"]).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].n, got["a"].living, got["a"].selection_rate, got["a"].false_positive_rate) == (10, 5, 0.4, 0.4)
    assert (got["b"].n, got["b"].living, got["b"].false_positive_rate) == (5, 0, None)
    assert got["b"].disparate_impact == pytest.approx(0.5) and got["b"].parity_gap == pytest.approx(0.2)
    assert got["a"].fpr_gap == got["b"].fpr_gap == 0.0


def test_drift_example(spark):
    old, new = (spark.createDataFrame([(float(v), None) for v in side], "x double, y double") for side in ((1, 2, 3, 4), (3, 4)))
    got = {r.feature: tuple(r)[1:] for r in outcomes.distribution_drift(old, new, ["x", "y"]).collect()}
    assert got == {"x": (2.5, 3.5, 0.5)}
    drift = request_feature_drift(spark, data_dir("sf0.01"))
    assert drift.count() == 10 and drift.where("drift between 0 and 1").count() == 10


@pytest.fixture(scope="module")
def calibrated(spark):
    return modeling.calibrate_mortality_scores(spark, data_dir("sf0.01")).toPandas()


def test_calibration_keeps_order_and_mean(calibrated):
    for _, rows in calibrated.groupby("model"):
        assert rows.probability.mean() == pytest.approx(rows.DECEASED.mean(), abs=1e-9)
        ordered = rows.sort_values("raw_probability")
        assert ordered.probability.is_monotonic_increasing
        assert ordered.groupby("raw_probability").probability.nunique().max() == 1
    assert set(calibrated.model) == {"Boosted Trees", "NLP"}


def test_every_patient_reaches_the_stacker(spark, calibrated):
    folder = data_dir("sf0.01")
    store = modeling.ensure_stacker(spark, folder)
    rows = store.read("stacker_input")
    assert rows.count() == store.read("model_input").select("Id").distinct().count()
    assert rows.where((F.col("fold") == "test") & (F.trim("text") != "")).count() > 0
    auc = {r.Model: r.AUC for r in modeling.train_fusion_stacker(spark, folder).collect()}
    assert min(auc["Fusion"], auc["Blend 0.7/0.3"]) >= auc["NLP"] - 0.02


def test_attribution_by_group_averages_to_the_whole(spark):
    folder = data_dir("sf0.01")
    groups = modeling.attribution_by_group(spark, folder).toPandas()
    assert (groups.groupby("group").feature.nunique() == 12).all() and (groups.mean_shap >= 0).all()
    assert all(sorted(r["rank"]) == list(range(1, 13)) for _, r in groups.groupby("group"))
