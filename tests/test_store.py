"""Stored outputs follow exactly their sources, and earlier results stay readable."""

from __future__ import annotations

import os
import shutil

import pytest

from cohortlens.plans import cohort, scoring
from cohortlens.plans.modeling import BOOSTED
from cohortlens.plans.store import Store
from cohortlens.session import checkpoint_dir
from cohortlens.sources.tables import SOURCE_TABLES
from tests.conftest import data_dir


@pytest.fixture
def folder(tmp_path):
    for name in (*SOURCE_TABLES, "score_requests"):
        # The shared data may be read-only, and a copied mode would stay so.
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def replace_table(spark, folder, name, df):
    """Put other rows in place of a table, as a new export would."""
    df.coalesce(1).write.parquet(f"{folder}/new")
    part = next(f for f in os.listdir(f"{folder}/new") if f.endswith(".parquet"))
    shutil.copyfile(f"{folder}/new/{part}", f"{folder}/{name}.parquet")


def test_changed_sources_are_noticed_within_one_application(spark, folder):
    before = cohort.cohort_kpis(spark, folder).first()
    patients = spark.read.parquet(f"{folder}/patients.parquet")
    replace_table(spark, folder, "patients", patients.limit(10))
    after = cohort.cohort_kpis(spark, folder).first()
    assert before != after and 10 in tuple(after)


def test_models_ignore_requests_and_notes(spark, folder):
    store = Store(spark, folder)
    model, notes = store.path(BOOSTED), store.path("text_scores")
    for name in ("score_requests", "procedures"):
        replace_table(spark, folder, name, spark.read.parquet(f"{folder}/{name}.parquet").limit(5))
        shutil.move(f"{folder}/new", f"{folder}/was-{name}")
    assert (Store(spark, folder).path(BOOSTED), Store(spark, folder).path("text_scores")) == (model, notes)
    replace_table(spark, folder, "clinical_notes", spark.read.parquet(f"{folder}/clinical_notes.parquet").limit(5))
    assert Store(spark, folder).path(BOOSTED) == model and Store(spark, folder).path("text_scores") != notes


def test_an_earlier_result_stays_readable(spark, folder):
    first = cohort.validate_feature_table(spark, folder)
    again = cohort.validate_feature_table(spark, folder)
    assert sorted(first.collect()) == sorted(again.collect())


def test_unfinished_versions_do_not_count(spark, folder):
    store = Store(spark, folder)
    stored = store.write("table", spark.range(3))
    os.makedirs(store.new_version("table").removeprefix("file:"))
    assert store.newest("table") and store.read("table").count() == stored.count() == 3
    assert not store.has_table("other")


def test_stream_progress_survives_new_request_files(spark, folder):
    requests = spark.read.parquet(f"{folder}/score_requests.parquet").dropDuplicates(["request_id"]).orderBy("request_id")
    os.makedirs(f"{folder}/live")
    for name in SOURCE_TABLES:
        shutil.copy(f"{folder}/{name}.parquet", f"{folder}/live")
    half = requests.count() // 2
    requests.limit(half).write.parquet(f"{folder}/live/score_requests.parquet")
    assert scoring.validate_request_stream(spark, f"{folder}/live").count() == half
    place = scoring._stream_folder(Store(spark, f"{folder}/live"), "validation")
    requests.write.mode("append").parquet(f"{folder}/live/score_requests.parquet")
    assert scoring._stream_folder(Store(spark, f"{folder}/live"), "validation") == place
    result = scoring.validate_request_stream(spark, f"{folder}/live")
    assert result.count() == result.select("request_id").distinct().count() == requests.count()


def test_missing_checkpoint_folder_is_a_clear_error():
    class Unset:
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(Unset)
