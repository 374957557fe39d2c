"""Global order without a single-task window.

A window with no partition key (or only a label) sends every row to one task.
These helpers instead range-partition the keys (``repartitionByRange``: Spark
samples the keys and binary-searches the bounds), tag every row with its range
bucket, total each bucket, add the totals of earlier buckets as offsets, and
finish with a window partitioned by bucket.  Equal keys always share a bucket.
The tagged rows are checkpointed to the shared checkpoint folder, so bucket
numbers stay fixed when a lost task is recomputed, and lineage is cut.

Inputs should be pre-aggregated to one row per distinct key (with a weight
column) so that a hot value holding a third of all rows is a single row here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def range_buckets(df: DataFrame, key_cols: list[str], num_buckets: int | None = None) -> DataFrame:
    """``df`` in ranges of ``key_cols``, with each row's range number in ``_bucket``.

    There are ``num_buckets`` ranges, or as many as the session has shuffle
    partitions.  The rows are computed once before Spark samples their bounds.
    """
    buckets = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.checkpoint().repartitionByRange(buckets, *[F.col(c).asc_nulls_first() for c in key_cols])
    return ranged.withColumn(BUCKET, F.spark_partition_id()).checkpoint()


def bucket_totals(tagged: DataFrame, order_cols: list[str], weights: list[str],
                  group_cols: list[str] | None = None) -> DataFrame:
    """Running totals over rows that :func:`range_buckets` has tagged."""
    group_cols = list(group_cols or [])
    totals = tagged.groupBy(BUCKET, *group_cols).agg(
        *[F.sum(w).alias(f"_t_{w}") for w in weights])
    # The totals table has at most (buckets + groups) rows: each group spans
    # a contiguous run of buckets.
    earlier = (Window.partitionBy(*group_cols).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        BUCKET, *group_cols,
        *[F.coalesce(F.sum(f"_t_{w}").over(earlier), F.lit(0)).alias(f"_o_{w}")
          for w in weights],
        *[F.sum(f"_t_{w}").over(whole).alias(f"grp_{w}") for w in weights])

    inside = (Window.partitionBy(BUCKET, *group_cols).orderBy(*order_cols)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.select(
        *tagged.columns, *[F.sum(w).over(inside).alias(f"_l_{w}") for w in weights])
    # The offsets table is small (buckets + groups rows); AQE broadcasts it
    # once its runtime size is known.
    joined = local.join(offsets, [BUCKET, *group_cols])
    return joined.select(
        *tagged.columns,
        *[(F.col(f"_l_{w}") + F.col(f"_o_{w}")).alias(f"cum_{w}") for w in weights],
        *[F.col(f"grp_{w}") for w in weights])


def running_totals(df: DataFrame, order_cols: list[str], weights: list[str],
                   group_cols: list[str] | None = None, num_buckets: int | None = None) -> DataFrame:
    """Add ``cum_<w>`` = sum of ``w`` over rows ordered at or before this row.

    Order is ascending by ``order_cols`` and restarts for every combination of
    ``group_cols``.  Rows with equal (group, order) keys get the same totals,
    so pass one row per distinct key.  Keys must be non-null.  Also adds
    ``grp_<w>``, the total of ``w`` over the whole group.
    """
    keys = [*(group_cols or []), *order_cols]
    return bucket_totals(range_buckets(df, keys, num_buckets), order_cols, weights, group_cols).drop(BUCKET)


def value_counts_long(df: DataFrame, value_cols: list[str],
                      group_cols: list[str] | None = None) -> DataFrame:
    """Long form ``(feature, group..., value, cnt)`` of the non-null values.

    Pre-aggregated by value, so partial aggregation collapses hot values
    before the shuffle.
    """
    group_cols = list(group_cols or [])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in value_cols]))
    long = df.select(*group_cols, pairs.alias("_p")).select(
        "_p.feature", *group_cols, "_p.value").where(F.col("value").isNotNull())
    return long.groupBy("feature", *group_cols, "value").agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(df: DataFrame, value_cols: list[str], probs: list[float],
                    group_cols: list[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Position ``q * (n - 1)`` (0-based) over the non-null values of each
    column, per group; repeated values count again.  Returns
    ``(feature, group..., n, q_0, q_1, ...)`` with one ``q_i`` per prob.
    Groups/columns with no value are absent.
    """
    return count_quantiles(value_counts_long(df, value_cols, group_cols), probs, ["feature", *(group_cols or [])])


def count_quantiles(counts: DataFrame, probs: list[float], keys: list[str]) -> DataFrame:
    """:func:`exact_quantiles` of values given as ``keys..., value, cnt``."""
    ranked = running_totals(counts, ["value"], ["cnt"], keys)
    # A distinct value holds the 0-based positions [cum - cnt, cum).  Only rows
    # that hold a wanted position, or the one after it, go on.
    held = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("grp_cnt") - 1)
        low, high = ((edge >= F.col("cum_cnt") - F.col("cnt")) & (edge < F.col("cum_cnt"))
                     for edge in (F.floor(at), F.ceil(at)))
        held.append(F.when(low | high, F.struct(
            F.lit(i).alias("i"), (at - F.floor(at)).alias("part"),
            F.when(low, F.col("value")).alias("low"), F.when(high, F.col("value")).alias("high"))))
    picked = ranked.select(*keys, F.col("grp_cnt").alias("n"), F.explode(F.array_compact(F.array(*held))).alias("_h"))
    columns = []
    for i in range(len(probs)):
        low, high, part = (F.max(F.when(F.col("_h.i") == i, F.col(f"_h.{c}"))) for c in ("low", "high", "part"))
        columns.append((low + (high - low) * part).alias(f"q_{i}"))
    return picked.groupBy(*keys, "n").agg(*columns)
