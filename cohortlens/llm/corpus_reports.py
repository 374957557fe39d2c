"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (divergence, language, near_duplicates, neighbours, quality, repeated_passages, toxicity,
                            url_filter, warc)
from cohortlens.llm.shipping import ship_library
from cohortlens.session import checkpoint_dir

# Parts of the web that a crawl leaves out or takes back in: host, path, verdict.
PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow"))


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, in a session that is ready for the corpus operators."""
    checkpoint_dir(spark)
    ship_library(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the keep or reject verdict of every document."""
    return quality.quality_verdicts(corpus_table(spark, data_dir, "documents")).drop("lang", "source")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicate_classes(corpus_table(spark, data_dir, "documents"))


def _removal_digests(share: repeated_passages.Share, repeated: np.ndarray) -> list[pa.Array]:
    offsets = share.offsets
    begins = repeated.copy()
    begins[1:] &= ~repeated[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = repeated[edges]
    removed, spans = ([int(np.count_nonzero(x[a:b])) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                      for x in (repeated, begins))
    digests = [hashlib.sha256(x).hexdigest() for x in repeated_passages.kept_bytes(share, repeated)]
    return [pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())]


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    return repeated_passages.mark_repeats(
        corpus_table(spark, data_dir, "documents"), _removal_digests,
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the third that tests the prediction marked."""
    return language.identify_languages(corpus_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from the labels table."""
    docs = corpus_table(spark, data_dir, "documents")
    return toxicity.toxicity(docs, toxicity.learn_field(docs, corpus_table(spark, data_dir, "labels")))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in WARC bundles in the shared checkpoint folder and list their records."""
    pages = corpus_table(spark, data_dir, "pages")
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    return warc.read_bundles(warc.write_bundles(pages, folder).checkpoint(), folder)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, to watch how the space is filled."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each apart."""
    return divergence.source_divergence(corpus_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block every page, and by which rule."""
    pages = corpus_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    folder = f"{checkpoint_dir(spark)}/url-filter-{uuid.uuid4().hex}"
    return url_filter.UrlFilter(pages, rules, folder).judge(pages, "page_id")
