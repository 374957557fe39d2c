"""AUC intervals, subtotals, orphan rows and tuning against plain computations."""

from __future__ import annotations

import random
import statistics
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortlens.ml import tabular
from cohortlens.operators import encoding, metrics, quality
from cohortlens.operators.features import MODEL_INPUTS
from cohortlens.plans import cohort
from cohortlens.plans.store import Store
from tests.conftest import data_dir


def interval_by_hand(pairs):
    dead, living = ([s for y, s in pairs if y == k] for k in (1, 0))
    if not dead or not living:
        return None, None

    def share(x, others, sign):
        return sum((sign * (x - o) > 0) + (x == o) / 2 for o in others) / len(others)

    a, b = [share(x, living, 1) for x in dead], [share(x, dead, -1) for x in living]
    if min(len(a), len(b)) < 2:
        return statistics.mean(a), None
    return statistics.mean(a), (statistics.variance(a) / len(a) + statistics.variance(b) / len(b)) ** 0.5


def test_auc_intervals_equal_all_pairs(spark):
    random.seed(8)
    rows = [("example", y, s) for y, s in ((0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8))]
    rows += [(random.choice(["a", "b"]), random.randint(0, 1), random.randint(0, 30) / 30) for _ in range(300)]
    rows += [("one class", 0, 0.2), ("one death", 1, 0.5), ("one death", 0, 0.2), ("one death", 0, 0.5)]
    got = {r.group: r for r in metrics.auc_intervals(spark.createDataFrame(rows, "group string, y int, s double"), "y", "s", ["group"]).collect()}
    assert (round(got["example"].error, 4), round(got["example"].low, 4), got["example"].high) == (0.1768, 0.5285, 1.0)
    for group, r in got.items():
        own = [(y, s) for g, y, s in rows if g == group]
        auc, error = interval_by_hand(own)
        assert (r.n, r.positives) == (len(own), sum(y for y, _ in own))
        assert r.auc == (auc if auc is None else pytest.approx(auc)) and r.error == (error if error is None else pytest.approx(error))
        assert (r.low is None) == (r.high is None) == (error is None)


def test_cube_adds_up_on_every_level(spark):
    folder = data_dir("odd")
    features = cohort.build_patient_features(spark, folder)
    rows, deaths = features.count(), features.agg(F.sum("DECEASED")).first()[0]
    cube = cohort.mortality_cube(spark, folder).toPandas()
    names = ["race", "ethnicity", "gender", "age_from"]
    assert not cube.duplicated(names).any()
    for chosen in product([True, False], repeat=4):
        level = cube[[all(m) for m in zip(*(cube[c].notna() == keep for c, keep in zip(names, chosen)))]]
        assert (level.n.sum(), level.deaths.sum()) == (rows, deaths)
    unknown = features.where("RACE is null").count()
    alone = cube[(cube.race == "unknown") & cube.ethnicity.isna() & cube.gender.isna() & cube.age_from.isna()]
    assert alone.n.sum() == unknown


def test_orphans_are_counted_and_kept(spark):
    events = spark.createDataFrame([("p1", 1), ("p9", 2), ("p9", 2), (None, 3), ("P1", 4)], "PATIENT string, v int")
    patients = spark.createDataFrame([("p1",), ("p1",), (None,)], "Id string")
    ids = quality.patient_ids({"events": events, "none": events.limit(0)}, patients)
    got = {tuple(r) for r in quality.orphan_report(ids, ["events", "none"]).collect()}
    assert got == {("events", 5, 1, 3, 2), ("none", 0, 0, 0, 0)}
    assert sorted(map(tuple, quality.orphan_rows(events, "events", ids).collect())) == [("P1", 4), ("p9", 2), ("p9", 2)]


def test_orphan_rows_are_stored_unchanged(spark):
    folder = data_dir("sf0.01")
    report = {r.table_name: r for r in cohort.orphan_event_audit(spark, folder).collect()}
    stored = Store(spark, folder).read("orphans/encounters")
    original = spark.read.parquet(f"{folder}/encounters.parquet")
    assert len(report) == 9 and report["encounters"].orphan_rows == stored.count() > 0
    assert stored.schema == original.schema and stored.exceptAll(original).count() == 0


@pytest.fixture(scope="module")
def training_rows(spark):
    random.seed(9)
    rows = [(str(i), i % 3 == 0, *[random.gauss(i % 3 == 0 and c == "AGE", 0.7) for c in MODEL_INPUTS]) for i in range(240)]
    schema = "Id string, dead boolean, " + ", ".join(f"{c} double" for c in MODEL_INPUTS)
    return spark.createDataFrame(rows, schema).withColumn("DECEASED", F.col("dead").cast("int")).drop("dead")


def test_folds_are_stratified(spark, training_rows):
    folds = encoding.stratified_folds(training_rows.unionByName(training_rows.limit(30)), 3)
    sizes = folds.join(training_rows, "Id").groupBy("part").agg(F.count("*").alias("n"), F.sum("DECEASED").alias("dead")).collect()
    assert folds.count() == 240 and {r.part for r in sizes} == {0, 1, 2}
    assert max(r.n for r in sizes) - min(r.n for r in sizes) <= 2 and max(r.dead for r in sizes) - min(r.dead for r in sizes) <= 1


def test_a_fold_is_scored_without_its_own_labels(spark, training_rows):
    folds = training_rows.join(encoding.stratified_folds(training_rows, 2), "Id").checkpoint()
    settings = {"max_rounds": 6, "patience": 2}
    found = tabular.cross_validate(folds, [(2, 0.3), (3, 0.1)], **settings)
    assert all(auc > 0.6 for auc in found)
    assert tabular.cross_validate(folds, [(2, 0.3), (3, 0.1)], **settings) == found
    # With its labels turned round, a fold's AUC is turned round too: its model never saw them.
    model, _ = tabular.train_boosted(folds.where("part = 0"), depth=2, rate=0.3, **settings)
    own = folds.where("part = 1")
    turned = own.withColumn("DECEASED", 1 - F.col("DECEASED"))
    assert tabular.auc_of(model, own) == pytest.approx(1 - tabular.auc_of(model, turned))


def test_fewer_rounds_are_the_beginning_of_more(spark, training_rows):
    short, long = (tabular.fit_rounds(training_rows, n).stages[-1] for n in (3, 8))
    assert tabular.first_rounds(long, 3).toDebugString.split("\n")[1:] == short.toDebugString.split("\n")[1:]
