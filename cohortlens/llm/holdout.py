"""A fixed third of the documents that no model learns from, and bounded samples of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing; documents without an id are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def labelled_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, the same ones on every run.

    Rows without a label are left out.  Each task passes on only its own first
    rows of every label, so a frequent label costs no more than a rare one.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.where(F.col(label).isNotNull()).withColumn("_rank", F.row_number().over(order)) \
        .where(F.col("_rank") <= most).drop("_rank")
