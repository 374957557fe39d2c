"""AUC, ROC, classification report and the stratified split."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators import encoding, flags, metrics


def brute_auc(y, s):
    pos = [b for a, b in zip(y, s) if a == 1]
    neg = [b for a, b in zip(y, s) if a == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_hand_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    r = metrics.roc_auc(df, "y", "s").first()
    assert (r.n, r.positives) == (4, 2) and r.auc == pytest.approx(0.875)


def test_auc_matches_pairs_with_ties_and_groups(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 400)
    s = np.round(rng.random(400) + 0.3 * y, 1)
    g = np.where(np.arange(400) % 2 == 0, "a", "b")
    df = spark.createDataFrame([(str(a), int(b), float(c)) for a, b, c in zip(g, y, s)],
                               "g string, y int, s double")
    got = {r.g: r.auc for r in metrics.roc_auc(df, "y", "s", ["g"]).collect()}
    for grp in ("a", "b"):
        m = g == grp
        assert got[grp] == pytest.approx(brute_auc(y[m], s[m]))


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc is None


def test_roc_curve_area_equals_auc(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.random(300) + 0.4 * y, 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double")
    pts = sorted(metrics.roc_curve(df, "y", "s").collect(), key=lambda r: r.point)
    assert (pts[0].threshold, pts[0].fpr, pts[0].tpr) == (None, 0.0, 0.0)
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert [p.point for p in pts] == list(range(1, len(pts) + 1))
    fpr = np.array([p.fpr for p in pts])
    tpr = np.array([p.tpr for p in pts])
    assert np.all(np.diff(fpr) >= 0) and np.all(np.diff(tpr) >= 0)
    area = np.sum(np.diff(fpr) * (tpr[1:] + tpr[:-1]) / 2)
    assert area == pytest.approx(brute_auc(y, s), abs=1e-12)


def test_roc_drops_collinear_points(spark):
    # Scores 3, 2, 1 all positive then 0 negative: 2 lies on a line between its
    # neighbours, and the highest score always stays.
    df = spark.createDataFrame([(1, 3.0), (1, 2.0), (1, 1.0), (0, 0.0)], "y int, s double")
    pts = sorted(metrics.roc_curve(df, "y", "s").collect(), key=lambda r: r.point)
    assert [(p.fpr, p.tpr) for p in pts] == [(0.0, 0.0), (0.0, pytest.approx(1 / 3)), (0.0, 1.0), (1.0, 1.0)]


def test_classification_report(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "y int, p int")
    rep = {r.label: r for r in metrics.classification_report(df, "y", "p").collect()}
    assert rep["1"].precision == pytest.approx(0.6) and rep["1"].recall == pytest.approx(0.75)
    assert rep["1"].specificity == pytest.approx(4 / 6) and rep["0"].support == 6
    assert rep["accuracy"].precision == pytest.approx(0.7) and rep["accuracy"].support == 10
    assert rep["macro avg"].recall == pytest.approx((0.75 + 4 / 6) / 2)


def test_disparity_bands(spark):
    df = spark.createDataFrame([("a", 0.8), ("b", 0.7), ("c", None), ("d", 0.8)],
                               "group string, auc double")
    out = metrics.auc_disparity(df).collect()
    assert {(r.best_group, r.worst_group, r.band) for r in out} == {("a", "b", "moderate")}
    assert out[0].gap == pytest.approx(0.1)


def test_split_counts_and_stability(spark):
    ids = [(f"id{i:04d}", int(i % 7 == 0)) for i in range(1000)]
    ids += ids[:30]  # repeated rows share their fold
    df = spark.createDataFrame(ids, "Id string, DECEASED int")
    a = encoding.stratified_split(df).collect()
    b = encoding.stratified_split(df.repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    folds = {}
    for r in a:
        assert folds.setdefault(r.Id, r.fold) == r.fold
    pos = sum(1 for k, v in folds.items() if v == "test" and int(k[2:]) % 7 == 0)
    neg = sum(1 for k, v in folds.items() if v == "test" and int(k[2:]) % 7 != 0)
    assert (pos, neg) == (round(0.2 * 143), round(0.2 * 857))


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "DECEASED int")
    w = {r.DECEASED: r for r in encoding.class_weights(df).collect()}
    assert w[1].balanced_weight == pytest.approx(2.5) and w[0].positive_weight == pytest.approx(4.0)


def test_risk_flags(spark):
    cols = "Id string, AGE int, ICU_VISITS long, CONDITION_COUNT long, INCOME double, " \
           "SYSTOLIC_BLOOD_PRESSURE double, MEDICATION_COUNT long, DECEASED int"
    df = spark.createDataFrame([("a", 75, 0, 5, 30000.0, 160.0, 8, 0),
                                ("b", 80, 2, 6, 100.0, 170.0, 9, 1)], cols)
    out = sorted(map(tuple, flags.risk_flags(df).collect()))
    assert out[0] == ("a", 1, "No major risk flags")
    assert [r[2] for r in out[1:]] == ["Age > 75", "ICU Visits", "High Condition Count",
                                        "Low Income", "Hypertension", "High Medication Load"]


def test_calibration_bins(spark):
    rows = [(int(i % 4 == 0), i / 100.0) for i in range(100)]
    df = spark.createDataFrame(rows, "y int, p double")
    out = {r.bin: r for r in metrics.calibration_bins(df, "y", "p", 10).collect()}
    assert sorted(out) == list(range(1, 11))
    assert sum(r.rows for r in out.values()) == 100
    assert all(r.min_score <= r.mean_predicted <= r.max_score for r in out.values())
    assert out[1].max_score < out[2].min_score
