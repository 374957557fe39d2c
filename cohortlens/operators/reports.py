"""Cohort, cost and utilisation reports behind the dashboard's charts.

Each report is one aggregate (plus, where it needs them, a one-row statistics
table that is broadcast to every task).  Grouped counts rely on partial
aggregation, so skewed keys are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import gender_label, numeric_value
from cohortlens.operators.ordering import count_quantiles, exact_quantiles

# Accuracy of percentile_approx: rank error at most n / accuracy; 20x tighter
# than the 0.001 n the approximate reports promise.
APPROX_ACCURACY = 20000


def cohort_kpis(features: DataFrame) -> DataFrame:
    """Total, deceased, alive, mortality and survival rates, mean age/counts."""
    agg = features.agg(
        F.count(F.lit(1)).alias("total"), F.sum("DECEASED").cast("long").alias("deceased"),
        F.avg("AGE").alias("mean_age"), F.avg("CONDITION_COUNT").alias("mean_conditions"),
        F.avg("MEDICATION_COUNT").alias("mean_medications"))
    deceased = F.coalesce(F.col("deceased"), F.lit(0))
    return agg.select(
        "total", deceased.alias("deceased"), (F.col("total") - deceased).alias("alive"),
        F.try_divide(deceased, F.col("total")).alias("mortality_rate"),
        F.try_divide(F.col("total") - deceased, F.col("total")).alias("survival_rate"),
        "mean_age", "mean_conditions", "mean_medications")


def demographic_labels(features: DataFrame) -> DataFrame:
    """RACE/ETHNICITY NULL shown as 'unknown', GENDER shown as Male/Female."""
    return features.select(
        "*", F.coalesce("RACE", F.lit("unknown")).alias("race_label"),
        F.coalesce("ETHNICITY", F.lit("unknown")).alias("ethnicity_label"),
        gender_label("GENDER").alias("gender_label"))


def _attribute_rows(features: DataFrame, attributes: list[str]) -> DataFrame:
    labelled = demographic_labels(features)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"{a}_label").alias("value"))
        for a in attributes]))
    return labelled.select(pairs.alias("p"), "DECEASED").select("p.*", "DECEASED")


def demographic_breakdown(features: DataFrame) -> DataFrame:
    """``attribute, value, count, share`` for race, ethnicity and gender."""
    counts = _attribute_rows(features, ["race", "ethnicity", "gender"]).groupBy(
        "attribute", "value").agg(F.count(F.lit(1)).alias("count"))
    total = features.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "attribute", "value", "count", (F.col("count") / F.col("_total")).alias("share"))


def mortality_by_group(features: DataFrame) -> DataFrame:
    """``attribute, value, n, deaths, mortality_rate`` by gender, race, ethnicity."""
    return _attribute_rows(features, ["gender", "race", "ethnicity"]).groupBy(
        "attribute", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("DECEASED").cast("long").alias("deaths"),
        F.avg("DECEASED").alias("mortality_rate"))


def mortality_cube(features: DataFrame, band: int = 5) -> DataFrame:
    """Deaths and mortality for every combination of race, ethnicity, gender and age band.

    A null attribute stands for all its values: missing ones were named 'unknown'
    before, so a subtotal can't be taken for them.
    """
    rows = demographic_labels(features).select(
        F.col("race_label").alias("race"), F.col("ethnicity_label").alias("ethnicity"), F.col("gender_label").alias("gender"),
        (F.floor(F.col("AGE") / band) * band).cast("int").alias("age_from"), "DECEASED")
    return rows.cube("race", "ethnicity", "gender", "age_from").agg(
        F.count("*").alias("n"), F.sum("DECEASED").cast("long").alias("deaths"), F.avg("DECEASED").alias("mortality_rate"))


def value_distribution(df: DataFrame, column: str, count_name: str = "patients") -> DataFrame:
    """Rows per distinct value of ``column`` and their share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        column, count_name, (F.col(count_name) / F.col("_total")).alias("share"))


def fixed_width_histogram(df: DataFrame, column: str, width: int, by: str) -> DataFrame:
    """Bins ``[width*floor(x/width), +width)`` per ``by`` value."""
    start = (F.floor(F.col(column) / width) * width).cast("int")
    return (df.where(F.col(column).isNotNull())
            .groupBy(by, start.alias("bin_from")).agg(F.count(F.lit(1)).alias("count"))
            .select(by, "bin_from", (F.col("bin_from") + width).alias("bin_to"), "count"))


def equal_width_histogram(df: DataFrame, column: str, bins: int,
                          by: list[str] | None = None) -> DataFrame:
    """Left-closed equal-width bins over the non-null values of ``column``.

    ``bin = least(bins, floor((x - min) / w) + 1)`` with ``w = (max - min) / bins``,
    so the maximum falls in the last bin; every value is in bin 1 when
    max = min.  Bins are shared by all ``by`` groups.  Returns
    ``by..., bin, lo, hi, count`` for non-empty bins.
    """
    by = list(by or [])
    vals = df.where(F.col(column).isNotNull())
    stats = vals.agg(F.min(column).cast("double").alias("_mn"),
                     F.max(column).cast("double").alias("_mx"))
    x = F.col(column).cast("double")
    w = (F.col("_mx") - F.col("_mn")) / bins
    b = F.when(F.col("_mx") == F.col("_mn"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((x - F.col("_mn")) / w).cast("int") + 1))
    binned = vals.crossJoin(F.broadcast(stats)).select(
        *by, b.cast("int").alias("bin"), "_mn", w.alias("_w"))
    grouped = binned.groupBy(*by, "bin", "_mn", "_w").agg(F.count(F.lit(1)).alias("count"))
    lo = F.col("_mn") + (F.col("bin") - 1) * F.col("_w")
    return grouped.select(*by, "bin", lo.alias("lo"), (lo + F.col("_w")).alias("hi"), "count")


def right_closed_bins(features: DataFrame, column: str, outcome: str, bins: int) -> DataFrame:
    """Right-closed equal-width bins with the outcome rate per bin.

    ``bin = greatest(1, ceil((x - min) / w))``; the first bin's lower edge is
    lowered by 0.1% of the range.  Returns ``bin, lo, hi, mid, count, mortality_rate``.
    """
    vals = features.where(F.col(column).isNotNull())
    stats = vals.agg(F.min(column).cast("double").alias("_mn"),
                     F.max(column).cast("double").alias("_mx"))
    x = F.col(column).cast("double")
    rng = F.col("_mx") - F.col("_mn")
    w = rng / bins
    b = F.when(rng == 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil((x - F.col("_mn")) / w).cast("int")))
    grouped = (vals.crossJoin(F.broadcast(stats))
               .select(b.cast("int").alias("bin"), "_mn", "_mx", outcome)
               .groupBy("bin", "_mn", "_mx").agg(F.count(F.lit(1)).alias("count"),
                                                 F.avg(outcome).alias("mortality_rate")))
    w2 = (F.col("_mx") - F.col("_mn")) / bins
    lo = F.when(F.col("bin") == 1, F.col("_mn") - 0.001 * (F.col("_mx") - F.col("_mn"))
                ).otherwise(F.col("_mn") + (F.col("bin") - 1) * w2)
    hi = F.col("_mn") + F.col("bin") * w2
    return grouped.select("bin", lo.alias("lo"), hi.alias("hi"), ((lo + hi) / 2).alias("mid"),
                          "count", "mortality_rate")


def box_stats(df: DataFrame, column: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, mean, sample std and outlier count per group."""
    vals = df.where(F.col(column).isNotNull())
    quart = exact_quantiles(vals, [column], [0.25, 0.5, 0.75], [by]).select(
        by, F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(by, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"),
                          (F.col("q3") + 1.5 * iqr).alias("_uf"))
    x = F.col(column).cast("double")
    agg = vals.join(F.broadcast(fences), by).groupBy(by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("upper_whisker"),
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.count_if((x < F.col("_lf")) | (x > F.col("_uf"))).alias("outliers"))
    return agg.select(by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "mean", "std", "outliers")


def cost_summary(df: DataFrame, column: str, median: bool = False) -> DataFrame:
    """``rows, priced, mean_cost, [median_cost,] total_cost`` of a cost column."""
    x = F.col(column)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count(x).alias("priced"),
                 F.avg(x).alias("mean_cost"),
                 F.coalesce(F.sum(x), F.lit(0.0)).alias("total_cost"))
    if not median:
        return agg
    med = exact_quantiles(df, [column], [0.5]).select(F.col("q_0").alias("median_cost"))
    # One row on each side: a left join keeps the summary when nothing is priced.
    joined = agg.join(F.broadcast(med), F.lit(True), "left")
    return joined.select("rows", "priced", "mean_cost", "median_cost", "total_cost")


def cost_by_group(df: DataFrame, column: str, group: str) -> DataFrame:
    """``group, rows, priced, mean_cost, median_cost, total_cost`` per group value.

    Exact medians per group come from :func:`exact_quantiles`; NULL groups
    are left out.
    """
    rows = df.where(F.col(group).isNotNull())
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.count(column).alias("priced"),
        F.avg(column).alias("mean_cost"),
        F.coalesce(F.sum(column), F.lit(0.0)).alias("total_cost"))
    med = exact_quantiles(rows, [column], [0.5], [group]).select(
        group, F.col("q_0").alias("median_cost"))
    return agg.join(med, group, "left").select(group, "rows", "priced", "mean_cost",
                                               "median_cost", "total_cost")


def capped_histogram(df: DataFrame, column: str, q: float, bins: int) -> DataFrame:
    """Values above their ``q`` quantile replaced by it, then equal-width bins."""
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("x"))
    cap = exact_quantiles(vals, ["x"], [q]).select(F.col("q_0").alias("_cap"))
    capped = vals.crossJoin(F.broadcast(cap)).select(F.least("x", "_cap").alias("x"))
    return equal_width_histogram(capped, "x", bins)


# A real calendar date written yyyy-MM-dd, optionally followed by a time.
ISO_DATE_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$")


def text_date(c: str) -> F.Column:
    """Date from text in ISO form; empty, 'unknown', US-style or impossible dates are NULL."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(ISO_DATE_TIME), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def yearly_counts(df: DataFrame, date_col: F.Column) -> DataFrame:
    """``year, count`` of rows whose date is known; missing years are absent."""
    y = F.year(date_col)
    return (df.select(y.alias("year")).where(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("count")))


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """``rank, column, count``: the k most frequent non-null values.

    Ties by value ascending (code point order, Spark's binary string order).
    The limit is a top-k (``TakeOrderedAndProject``); ranking ``k`` rows
    needs no shuffle of the full data.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.col("count").desc(), F.col(column).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(column).asc()))
    return top.select(rank.cast("int").alias("rank"), column, "count")


def top_by(df: DataFrame, metric: str, k: int, tie: str) -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (ties by ``tie`` ascending), ranked 1..k."""
    ordered = [F.col(metric).desc(), F.col(tie).asc()]
    top = df.orderBy(*ordered).limit(k)
    return top.select(*df.columns, F.row_number().over(Window.orderBy(*ordered))
                      .cast("int").alias("rank"))


def numeric_observations(observations: DataFrame) -> DataFrame:
    """``DESCRIPTION, value`` of observation rows whose VALUE is a plain number."""
    return (observations.select("DESCRIPTION", numeric_value("VALUE").alias("value"))
            .where(F.col("value").isNotNull() & F.col("DESCRIPTION").isNotNull()))


def top_numeric_types(counts: DataFrame, k: int = 5, min_rows: int = 10) -> DataFrame:
    """``DESCRIPTION, rank, n`` of the k types with most numeric rows, kept if n > min_rows.

    ``counts`` has ``cnt`` rows per ``DESCRIPTION`` and whatever else it is split by.
    """
    totals = counts.groupBy("DESCRIPTION").agg(F.sum("cnt").alias("n"))
    ordered = [F.col("n").desc(), F.col("DESCRIPTION").asc()]
    top = totals.orderBy(*ordered).limit(k)
    ranked = top.select("DESCRIPTION", F.row_number().over(Window.orderBy(*ordered))
                        .cast("int").alias("rank"), "n")
    return ranked.where(F.col("n") > min_rows)


def top_lab_distributions(observations: DataFrame, k: int = 5, min_rows: int = 10) -> DataFrame:
    """Distribution statistics of the most frequent numeric observation types.

    The observations are read once, into a count per type and value that gives
    every statistic.
    """
    counts = numeric_observations(observations).groupBy("DESCRIPTION", "value").agg(
        F.count(F.lit(1)).alias("cnt")).checkpoint()
    kept = top_numeric_types(counts, k, min_rows)
    rows = counts.join(F.broadcast(kept.select("DESCRIPTION")), "DESCRIPTION")
    quart = count_quantiles(rows, [0.25, 0.5, 0.75], ["DESCRIPTION"])
    simple = rows.groupBy("DESCRIPTION").agg(
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return (kept.join(simple, "DESCRIPTION").join(quart.drop("n"), "DESCRIPTION")
            .select("DESCRIPTION", "rank", "n", "mean", "min", F.col("q_0").alias("q1"),
                    F.col("q_1").alias("median"), F.col("q_2").alias("q3"), "max"))


# A group's draw is ranked in this many parts before the parts are ranked together.
DRAW_PARTS = 64


def sample_per_group(df: DataFrame, group: str, n: int, seed: int,
                     hash_cols: list[str]) -> DataFrame:
    """At most ``n`` rows per group, without replacement, reproducibly.

    Each row's draw order is a seeded hash of its content, so the sample does
    not depend on partitioning.  A group is first ranked in parts, so that no
    task sorts more than ``n`` rows of each part, however many rows a group has.
    """
    drawn = df.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in hash_cols]))
    drawn = drawn.withColumn("_part", F.pmod(F.shiftright("_key", 20), F.lit(DRAW_PARTS)))
    for split in ([group, "_part"], [group]):
        order = Window.partitionBy(*split).orderBy("_key")
        drawn = drawn.withColumn("_draw", F.row_number().over(order)).where(F.col("_draw") <= n)
    return drawn.drop("_draw", "_part", "_key")


def observation_value_sample(observations: DataFrame, n: int = 2000, seed: int = 42,
                             k: int = 5, min_rows: int = 10) -> DataFrame:
    """Seeded sample of at most ``n`` numeric values per frequent observation type."""
    cols = observations.columns
    numeric = observations.select(*cols, numeric_value("VALUE").alias("_num")).where(
        F.col("_num").isNotNull() & F.col("DESCRIPTION").isNotNull())
    kept = top_numeric_types(numeric.select("DESCRIPTION", F.lit(1).alias("cnt")), k, min_rows)
    rows = numeric.join(F.broadcast(kept.select("DESCRIPTION")), "DESCRIPTION")
    drawn = sample_per_group(rows, "DESCRIPTION", n, seed, cols)
    return drawn.select("DESCRIPTION", F.col("_num").alias("value"))


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``q, value, n``: percentile_approx values (stored values) with exact n."""
    vals = df.where(F.col(column).isNotNull())
    agg = vals.agg(F.percentile_approx(column, [float(p) for p in probs], accuracy).alias("_v"),
                   F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(F.posexplode("_v").alias("pos", "value"), "n").select(
        F.element_at(qs, F.col("pos") + 1).alias("q"), "value", "n")


def approx_group_quartiles(numeric: DataFrame, group: str, column: str,
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group: exact n, min, max and percentile_approx quartiles."""
    agg = numeric.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.min(column).alias("min"),
        F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(column).alias("max"))
    return agg.select(group, "n", "min", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")
