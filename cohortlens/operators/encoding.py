"""Model-input encodings: category codes, indicators, z-scores, splits, weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.features import MODEL_INPUTS
from cohortlens.operators.ordering import running_totals

CATEGORY_COLUMNS = ("RACE", "ETHNICITY")
UNKNOWN = "unknown"

# Indicator columns of the scoring model, in its fixed order.
ONE_HOT_COLUMNS = (
    ("RACE", ("asian", "black", "hawaiian", "native", "other", "white")),
    ("ETHNICITY", ("hispanic", "nonhispanic")),
)


def category_codes(df: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """``column, label, code, rows``: NULL is 'unknown'; codes in label order.

    The dictionary has one row per distinct label, so its window is small.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("label"))
        for c in columns]))
    counts = (df.select(pairs.alias("p")).select("p.*")
              .groupBy("column", "label").agg(F.count(F.lit(1)).alias("rows")))
    code = F.row_number().over(Window.partitionBy("column").orderBy("label")) - 1
    return counts.select("column", "label", code.cast("int").alias("code"), "rows")


def apply_codes(df: DataFrame, codes: DataFrame,
                columns: tuple[str, ...] = CATEGORY_COLUMNS, unseen: int = -1) -> DataFrame:
    """Replace each category column by its integer code (``unseen`` for new labels).

    The dictionary is small (one row per label) and is broadcast.
    """
    out = df
    for c in columns:
        d = codes.where(F.col("column") == c).select(
            F.col("label").alias(f"_lab_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(F.broadcast(d), F.coalesce(F.col(c), F.lit(UNKNOWN)) == F.col(f"_lab_{c}"),
                       "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(unseen)).cast("int")).drop(
            f"_lab_{c}", f"_code_{c}")
    return out.select(*df.columns)


def one_hot(df: DataFrame, spec=ONE_HOT_COLUMNS, keep: tuple[str, ...] = ("Id",)) -> DataFrame:
    """Fixed 0/1 indicator columns ``<COL>_<value>``; NULL or unlisted values give zeros."""
    cols = [F.col(k) for k in keep]
    for column, values in spec:
        for v in values:
            cols.append(F.coalesce((F.col(column) == v).cast("int"), F.lit(0))
                        .alias(f"{column}_{v}"))
    return df.select(*cols)


def scaling_stats(df: DataFrame, columns: tuple[str, ...] = MODEL_INPUTS) -> DataFrame:
    """One row: mean and population deviation (0 replaced by 1) per column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"mu_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}")]
    stats = df.agg(*aggs)
    return stats.select(*[F.col(f"mu_{c}") for c in columns],
                        *[F.when(F.col(f"sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"sd_{c}"))
                          .alias(f"sd_{c}") for c in columns])


def standardize(df: DataFrame, stats: DataFrame,
                columns: tuple[str, ...] = MODEL_INPUTS) -> DataFrame:
    """Z-score ``columns`` with the one-row ``stats`` (broadcast)."""
    joined = df.crossJoin(F.broadcast(stats))
    return joined.select(*[((F.col(c).cast("double") - F.col(f"mu_{c}")) / F.col(f"sd_{c}")).alias(c)
                           if c in columns else F.col(c) for c in df.columns])


def to_long(df: DataFrame, key: str, columns: tuple[str, ...], name: str = "feature",
            value: str = "z") -> DataFrame:
    """``key, feature, value`` rows, one per input row and column."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                    for c in columns])
    return df.select(key, F.explode(arr).alias("_r")).select(key, f"_r.{name}", f"_r.{value}")


def stratified_split(labels: DataFrame, key: str = "Id", label: str = "DECEASED",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``key, label, fold``: seeded stratified train/test assignment.

    Per label value, exactly ``round(test_fraction * distinct keys)`` keys
    (halves up) go to 'test': those first in the order of a seeded hash of the
    key (then the key), so the split does not depend on partitioning.  Rows
    sharing a key share a fold.
    """
    distinct = labels.select(key, label).dropDuplicates([key])
    hashed = distinct.select(key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"),
                             F.lit(1).alias("one"))
    ranked = running_totals(hashed, ["_h", key], ["one"], [label])
    k = F.round(F.col("grp_one") * F.lit(test_fraction))
    folds = ranked.select(key, F.when(F.col("cum_one") <= k, "test").otherwise("train")
                          .alias("fold"))
    return labels.select(key, label).join(folds, key).select(key, label, "fold")


def stratified_folds(labels: DataFrame, folds: int, key: str = "Id", label: str = "DECEASED", seed: int = 42) -> DataFrame:
    """``key, part``: one of ``folds`` equal parts for every distinct key, each with the same share of every label."""
    hashed = labels.select(key, label).dropDuplicates([key]).select(
        key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"), F.lit(1).alias("one"))
    return running_totals(hashed, ["_h", key], ["one"], [label]).select(key, (F.col("cum_one") % folds).cast("int").alias("part"))


def class_weights(labels: DataFrame, label: str = "DECEASED") -> DataFrame:
    """``label, rows, balanced_weight, positive_weight`` per class present."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = labels.agg(F.count(F.lit(1)).alias("_n"),
                        F.count_if(F.col(label) == 0).alias("_neg"),
                        F.count_if(F.col(label) == 1).alias("_pos"))
    joined = counts.crossJoin(F.broadcast(totals))
    return joined.select(
        label, "rows", (F.col("_n") / (2.0 * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col("_pos") > 0, F.col("_neg") / F.col("_pos")).alias("positive_weight"))


def with_balanced_weight(df: DataFrame, label: str = "DECEASED",
                         weight: str = "weight") -> DataFrame:
    """Adds ``n / (2 * n_class)`` as a row weight (class counts are broadcast)."""
    w = class_weights(df, label).select(label, F.col("balanced_weight").alias(weight))
    return df.join(F.broadcast(w), label)
