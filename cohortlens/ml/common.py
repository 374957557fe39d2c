"""Shared pieces of the mortality models: inputs, weights, scores, metrics."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import metrics

FEATURES_VEC = "features"
LABEL = "DECEASED"
T = TypeVar("T")


def many_partitions(rows: int) -> int:
    """Partitions for work that takes long per row: they grow with the square root of the rows."""
    return max(1, round(rows ** 0.5 / 10))


def few_partitions(rows: int) -> int:
    """Partitions for fits that pass over the rows hundreds of times.

    A pass takes about a microsecond per row, so below some ten thousand rows
    starting another task costs more than it saves.
    """
    return min(many_partitions(rows), max(4, math.ceil(rows / 30_000)))


def boosting_partitions(rows: int) -> int:
    """Partitions for boosted trees, whose passes are so short that another wave of tasks costs more than longer tasks."""
    return min(few_partitions(rows), max(4, round(rows ** 0.5 / 130)))


def spread(df: DataFrame, key: str = "Id", partitions: Callable[[int], int] = many_partitions) -> DataFrame:
    """Deal rows out by ``key`` into a number of partitions that follows their count.

    MLlib samples rows within partitions, so a model only depends on the data
    when the partitions do: the same rows give the same partitions, in the same
    order, on any cluster.
    """
    stored = df.checkpoint()
    return stored.repartition(partitions(stored.count()), key).sortWithinPartitions(key, F.xxhash64(*df.columns))


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keep rows in memory until the ``with`` block ends."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_together(spark: SparkSession, jobs: list[Callable[[], T]], at_once: int = 12) -> list[T]:
    """Run jobs side by side and return their results in order.

    One model fit is a long row of small Spark jobs that leave most cores idle;
    several fits at once fill them.
    """
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda job: job()), jobs, chunksize=1)


class _TreesOnRequest:
    """Makes Python objects of a model's trees only when they are asked for.

    MLlib's own classes make one per tree as soon as their parameters are listed,
    which every new model does.  With hundreds of trees that takes many seconds.
    """

    @property
    def trees(self) -> list:
        return super().trees


class BoostedTrees(_TreesOnRequest, GBTClassificationModel):
    """MLlib's boosted classifier."""


class Forest(_TreesOnRequest, RandomForestClassificationModel):
    """MLlib's random forest."""


class StoredPipeline(JavaTransformer):
    """A saved pipeline of fitted stages, for scoring only: no stage becomes a Python object."""

    def __init__(self, path: str):
        super().__init__(SparkContext._active_spark_context._jvm.org.apache.spark.ml.PipelineModel.load(path))


def death_probability(model: Transformer, df: DataFrame, out: str = "probability") -> DataFrame:
    """Apply ``model`` and keep the positive-class probability as a double."""
    scored = model.transform(df)
    keep = [c for c in df.columns if c != out]
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias(out))


def split_metrics(scored: DataFrame, split_col: str = "fold",
                  score: str = "probability") -> DataFrame:
    """``split, rows, positives, auc`` per split value."""
    auc = metrics.roc_auc(scored, LABEL, score, [split_col])
    return auc.select(F.col(split_col).alias("split"), F.col("n").alias("rows"), "positives",
                      "auc")


def sql_literal(value) -> str:
    """A Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(float(value))


def scaling_stage(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    """A pipeline stage z-scoring columns with fixed (mean, deviation) pairs.

    The statistics are literals in the stage's SQL, so the stage is saved and
    reloaded with the model and applies the training statistics at scoring.
    """
    cols = ", ".join(f"(CAST(`{c}` AS DOUBLE) - {sql_literal(mu)}) / {sql_literal(sd)} AS `z_{c}`"
                     for c, (mu, sd) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")
