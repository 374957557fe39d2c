"""The corpus pipeline: from raw documents to packed training sequences.

Every stage works on all that the stage before it kept.  Its output is written
as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import language, near_duplicates, packing, quality, repeated_passages, token_reports
from cohortlens.llm.shipping import ship_library
from cohortlens.session import checkpoint_dir


def prepare(spark: SparkSession) -> None:
    """Make a session ready for the stages, which may also be run one by one."""
    checkpoint_dir(spark)
    ship_library(spark)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents within the usual spread of their language and source."""
    prepare(spark)
    return quality.keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    prepare(spark)
    return language.keep_known_languages(docs)


def near_duplicate_join(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    prepare(spark)
    return near_duplicates.keep_one_of_each(docs)


def passage_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds."""
    prepare(spark)
    return repeated_passages.drop_repeated_passages(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack their tokens into training sequences."""
    prepare(spark)
    return packing.pack_texts(docs, token_reports.vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near-duplicate join", near_duplicate_join),
    ("passage removal", passage_removal),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
