"""The stages one after the other, and every job on the shared tables."""

import sys
from pathlib import Path

import pytest

sys.path.append(str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from cohortlens.llm import corpus_reports, token_reports
from tests.conftest import data_dir


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    before = docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, before, folder).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        if name != "sequence packing":
            assert after.columns == docs.columns and after.count() <= before.count()
        if name == "quality rules":
            good = labels.where("quality = 1").join(docs.where("size(split(text, ' ')) > 60"), "doc_id", "left_semi")
            assert good.join(after, "doc_id", "left_semi").count() > 0.97 * good.count()
        if name == "near-duplicate join":
            assert after.select("text").distinct().count() == after.count()
        before = after
    assert before.where("sequence_id is null").count() == 0


def test_run_handles_an_empty_table(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, table", [
    (corpus_reports.document_quality, "documents"), (corpus_reports.document_toxicity, "documents"),
    (token_reports.document_token_shards, "documents"), (corpus_reports.page_archives, "pages"),
    (corpus_reports.document_languages, "documents"), (corpus_reports.document_near_duplicates, "documents"),
    (corpus_reports.document_repeated_passages, "documents"), (token_reports.document_token_digests, "documents")])
def test_jobs_return_a_row_per_input_row(spark, job, table, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/{table}.parquet").count()
    assert job(spark, data_dir(folder)).count() == rows
