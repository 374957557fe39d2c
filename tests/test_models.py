"""Invariants of the trained models and exactness of the tree attributions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import functions as F

from cohortlens.ml import boosting, tabular, treeshap
from cohortlens.ml.common import StoredPipeline, boosting_partitions, death_probability, few_partitions, spread
from cohortlens.operators import encoding
from cohortlens.operators.features import MODEL_INPUTS
from cohortlens.plans import modeling, scoring
from cohortlens.plans.store import Store
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def trained(spark):
    folder = data_dir("sf0.01")
    metrics = {r.split: r for r in modeling.train_mortality_boosted(spark, folder).collect()}
    return folder, metrics


def test_boosted_beats_chance(spark, trained):
    folder, metrics = trained
    assert metrics["test"].auc > 0.6
    scores = Store(spark, folder).read("boosted_scores")
    lo, hi = scores.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_importances_sum_to_one(spark, trained):
    folder, _ = trained
    imp = modeling.boosted_feature_importance(spark, folder).collect()
    assert len(imp) == len(MODEL_INPUTS)
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r.rank for r in imp) == list(range(1, len(MODEL_INPUTS) + 1))


def test_reloaded_model_scores_identically(spark, trained):
    folder, _ = trained
    store = Store(spark, folder)
    model = PipelineModel.load(store.model_path(modeling.BOOSTED))
    stored = {r.Id: r.probability for r in store.read("boosted_scores").collect()}
    again = model.transform(store.read("model_input")).select("Id", "probability").collect()
    assert len({r.Id for r in again}) == len(stored) > 100
    assert all(r.probability[1] == pytest.approx(stored[r.Id], abs=1e-12) for r in again)


def test_first_rounds_are_those_of_the_longer_fit(spark, trained):
    rows = Store(spark, trained[0]).read("model_input").where("fold = 'train'")
    long, short = (tabular.fit_rounds(rows, n).stages[-1] for n in (6, 3))
    cut = tabular.first_rounds(long, 3)
    assert cut.getNumTrees == 3 and cut.treeWeights == short.treeWeights
    nodes = [[t.toDebugString.split("\n", 1)[1] for t in m.trees] for m in (cut, short)]
    assert nodes[0] == nodes[1]
    assert cut.featureImportances == short.featureImportances


def test_partitions_of_the_fit_follow_the_data(spark, trained):
    rows = Store(spark, trained[0]).read("model_input").select("Id", "AGE")

    def dealt(df):
        return [sorted(p) for p in spread(df).rdd.glom().collect()]

    # The same rows from one file or many give the same partitions.
    assert dealt(rows.coalesce(1)) == dealt(rows.repartition(13))


def test_early_stopping_rule():
    losses = [5, 4, 3, 3.5] + [3.2] * 30
    assert tabular.best_round(losses, patience=20) == (3, True)
    assert tabular.best_round([3, 2, 1], patience=20) == (3, False)


def _brute_shapley(tree, x):
    """Shapley values of the cover-weighted conditional expectation, by enumeration."""
    m = len(x)

    def cond_exp(node, subset):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        lc, rc = tree.left[node], tree.right[node]
        if f in subset:
            return cond_exp(lc if x[f] <= tree.threshold[node] else rc, subset)
        c = tree.cover[node]
        return (tree.cover[lc] * cond_exp(lc, subset) + tree.cover[rc] * cond_exp(rc, subset)) / c

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (cond_exp(0, set(s) | {i}) - cond_exp(0, set(s)))
    return phi


def test_tree_attributions_match_brute_force():
    # A small tree that splits twice on feature 0, once on 1 and 2.
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feature = np.array([0, 1, 0, -1, -1, -1, -1])
    threshold = np.array([0.5, 1.0, 2.0, 0, 0, 0, 0])
    value = np.array([0, 0, 0, 1.0, -2.0, 3.0, 0.5])
    cover = np.array([10.0, 6.0, 4.0, 2.0, 4.0, 3.0, 1.0])
    tree = treeshap.Tree(left, right, feature, threshold, value, cover, 1.0)
    xs = np.array([[0.0, 0.0, 9.0], [0.0, 2.0, 1.0], [1.0, 0.0, 0.0], [3.0, 5.0, 5.0]])
    got = treeshap.tree_attributions(tree, xs)
    for row, phi in zip(xs, got):
        assert np.allclose(phi, _brute_shapley(tree, row))
    base = treeshap.expected_value(tree)
    preds = treeshap.predict_margin([tree], xs) / 2.0
    assert np.allclose(got.sum(axis=1) + base, preds)


def test_attributions_add_up_to_log_odds(spark, trained):
    folder, _ = trained
    shap = modeling.explain_mortality_attributions(spark, folder)
    store = Store(spark, folder)
    one = store.read("boosted_scores").dropDuplicates(["Id"])
    per = shap.dropDuplicates(["Id", "feature"]).groupBy("Id").agg(
        (F.sum("shap") + F.first("base")).alias("logit"))
    diff = per.join(one, "Id").select(
        F.max(F.abs(F.col("logit") - F.log(F.col("probability") / (1 - F.col("probability"))))))
    assert diff.first()[0] < 1e-6
    summary = modeling.mean_abs_attribution(spark, folder).collect()
    assert all(r.mean_shap >= 0 for r in summary) and len(summary) == len(MODEL_INPUTS)


def test_logistic_coefficients_match_newton(spark):
    folder = data_dir("sf0.01")
    got = {r.feature: r.coefficient for r in modeling.logistic_coefficients(spark, folder).collect()}
    coded = modeling.coded_features(spark, folder)
    z = encoding.standardize(coded, encoding.scaling_stats(coded)).toPandas()
    x = np.c_[z[list(MODEL_INPUTS)].to_numpy(float), np.ones(len(z))]
    y = z.DECEASED.to_numpy(float)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    beta = np.zeros(x.shape[1])
    pen = np.eye(x.shape[1])
    pen[-1, -1] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (p - y)) + pen @ beta
        hess = x.T @ (x * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    for name, b in zip(list(MODEL_INPUTS) + ["intercept"], beta):
        assert got[name] == pytest.approx(b, rel=1e-4, abs=1e-6)


def test_stream_scoring_equals_batch(spark, trained):
    folder, _ = trained
    batch = sorted(map(tuple, scoring.score_requests_batch(spark, folder).collect()))
    streamed = sorted(map(tuple, scoring.score_request_stream(spark, folder).collect()))
    assert batch == streamed
    assert all(0 <= r[3] <= 1 for r in batch)
    for r in batch:
        assert r[4] == ("HIGH" if r[3] > 0.5 else "MEDIUM" if r[3] > 0.2 else "LOW") or \
            abs(r[3] - 0.5) < 1e-4 or abs(r[3] - 0.2) < 1e-4


def test_fusion_laws(spark, trained):
    folder, _ = trained
    board = {r.Model: r.AUC for r in modeling.train_fusion_stacker(spark, folder).collect()}
    assert set(board) == {"Boosted Trees", "NLP", "Blend 0.7/0.3", "Fusion"}
    blend = modeling.blend_risk_scores(spark, folder).collect()
    for r in blend:
        assert abs(r.p_blend - (0.7 * r.p_boosted + 0.3 * r.p_text)) < 1e-12


def test_scoring_stream_restart_matches_batch(spark, trained):
    import os
    import tempfile

    import pyarrow.parquet as pq

    from cohortlens.operators.requests import parse_requests
    from cohortlens.streaming import requests as stream

    folder, _ = trained
    _, scorer = scoring._scorer(spark, folder)
    table = pq.read_table(os.path.join(folder, "score_requests.parquet"))
    half = table.num_rows // 2
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    out, quarantine = os.path.join(scratch, "scores"), os.path.join(scratch, "quarantine")
    ckpt = os.path.join(scratch, "ckpt")
    handler = stream.scoring_handler(scorer, out, quarantine)
    # The second half arrives first; the first half, with its redelivered copies, later.
    pq.write_table(table.slice(half), os.path.join(land, "a.parquet"))
    stream.run_stream(spark, land, ckpt, handler)
    pq.write_table(table.slice(0, half), os.path.join(land, "b.parquet"))
    pq.write_table(table.slice(half, 20), os.path.join(land, "c.parquet"))
    stream.run_stream(spark, land, ckpt, handler)
    batch = scoring.score_requests_batch(spark, folder)
    got = stream.read_output(spark, out, batch.schema).collect()
    assert len(got) == len({r.request_id for r in got})
    assert sorted(map(tuple, got)) == sorted(map(tuple, batch.collect()))
    bad = stream.read_output(spark, quarantine, parse_requests(
        spark.createDataFrame([], "request_id long, body string")).schema).collect()
    assert all(not r.valid and r.error for r in bad)


def test_stacker_coefficients(spark, trained):
    folder, _ = trained
    rows = {r.input: r.coefficient for r in modeling.stacker_coefficients(spark, folder).collect()}
    assert set(rows) == {"p_boosted", "p_text", "intercept"}
    assert all(np.isfinite(v) for v in rows.values())


def test_fits_of_many_passes_use_few_partitions():
    assert [few_partitions(n) for n in (1, 480, 48_000, 384_000)] == [1, 2, 4, 13]


def test_many_rows_are_boosted_once(spark, trained, monkeypatch):
    rows = Store(spark, trained[0]).read("model_input").where("fold = 'train'")
    fitted, fit = [], tabular.boost
    monkeypatch.setattr(tabular, "boost", lambda df, inputs, fits: fitted.extend(f.rounds for f in fits) or fit(df, inputs, fits))
    once, several = (tabular.train_boosted(df, max_rounds=4) for df in (rows, rows.repartition(7)))
    assert fitted == [4, 4]
    assert once[1] == several[1]


def test_boosting_partitions_grow_slower_than_the_rows():
    assert [boosting_partitions(n) for n in (1, 480, 48_000, 384_000, 2_300_000)] == [1, 2, 4, 5, 12]


def test_rounds_start_from_stored_rows(spark, monkeypatch):
    # Patients made up for this test.
    rows = spark.range(200).select(F.col("id").cast("string").alias("Id"), (F.col("id") % 2).cast("int").alias("DECEASED"),
                                   *[F.rand(i).alias(c) for i, c in enumerate(MODEL_INPUTS)])
    seen, fit = [], tabular.boost
    monkeypatch.setattr(tabular, "boost", lambda df, *more: seen.append(df) or fit(df, *more))
    tabular.fit_rounds(rows, 1)
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan and "Exchange" not in plan and "InMemory" not in plan


def test_forest_is_fitted_to_few_partitions(spark, monkeypatch):
    # Patients made up for this test.
    rows = spark.range(6_400).select(F.col("id").cast("string").alias("Id"), (F.col("id") % 2).cast("int").alias("DECEASED"),
                                     *[F.rand(i).alias(c) for i, c in enumerate(MODEL_INPUTS)])
    seen, fit = [], RandomForestClassifier._fit
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    tabular.train_forest(rows, trees=1, depth=2)
    assert seen == [4]


def test_passes_serve_all_growing_trees_and_fits(spark, monkeypatch):
    # Patients made up for this test.
    rows = spark.range(400).select(F.col("id").cast("string").alias("Id"), (F.col("id") % 3 == 0).cast("int").alias("DECEASED"),
                                   *[(F.rand(i) + F.col("id") % 3 / 9).alias(c) for i, c in enumerate(MODEL_INPUTS)]).checkpoint()
    passes, work = [], boosting.RDD.collect
    monkeypatch.setattr(boosting.RDD, "collect", lambda self: passes.append(self) or work(self))
    (slow, fast), = tabular.train_boosted_together([rows], [(6, 0.1), (3, 0.1)], max_rounds=12, patience=12)
    # One pass finds the bins; trees start in 12 passes, the last ends and is judged in 6 more, and one stores scores.
    assert len(passes) == 1 + 12 + 6 + 1
    assert all(tabular.auc_of(model, rows) > 0.7 for model, _ in (slow, fast))


def test_splits_are_those_of_all_rows():
    # One feature parts the labels at 3, so the first split of a tree over two partitions is there.
    fit = boosting.Fit(0, 1, 1, 0.1, 1, 1.0, 1)
    tree = boosting.new_tree(fit, 0, 0, 2)
    sums = 0
    for part in (np.array([[0, 3, 5, 9], [1, 1, 0, 0]], np.uint8), np.array([[2, 4, 3, 7], [0, 1, 0, 1]], np.uint8)):
        label = (part[0] > 3).astype(float)
        sums = sums + boosting.level_sums(tree, part, 8 * (0.5 - label), np.full(4, 2.0))
    boosting.split_level(tree, sums, fit.rate)
    assert (tree.feature[0], tree.cut[0]) == (0, 3)
    assert tree.value[1:] == pytest.approx([-0.1 * 16 / 9, 0.1 * 16 / 9])


def test_trees_become_objects_on_request_only(spark, monkeypatch, tmp_path):
    # Patients made up for this test.
    rows = spark.range(200).select(F.col("id").cast("string").alias("Id"), (F.col("id") % 2).cast("int").alias("DECEASED"),
                                   *[F.rand(i).alias(c) for i, c in enumerate(MODEL_INPUTS)]).checkpoint()
    for name, model in (("boosted", tabular.fit_rounds(rows, 2)), ("forest", tabular.train_forest(rows, trees=2, depth=2))):
        ensemble, path = model.stages[-1], str(tmp_path / name)
        assert "trees" not in vars(ensemble)
        assert len(ensemble.trees) == 2
        model.write().save(path)
        expected = death_probability(model, rows).select("Id", "probability").collect()
        with monkeypatch.context() as patch:
            patch.setattr(JavaModel, "__init__", lambda *_: pytest.fail("a stage became a Python object"))
            stored = StoredPipeline(path)
        assert death_probability(stored, rows).select("Id", "probability").collect() == expected
