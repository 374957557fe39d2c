"""Per-patient timelines: merged stays, and the readings around a moment.

One long-stay patient may hold a large share of all events, so no window spans a
patient's whole history.  Events are ordered within a calendar month; what earlier
or later months contribute is one summary row per month, and a second, short
window carries these summaries across the months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import numeric_value
from cohortlens.operators.features import ACUTE_CLASSES, KEY_LABS

MONTH = "_month"


def _with_month(df: DataFrame, moment: str) -> DataFrame:
    return df.withColumn(MONTH, F.date_trunc("month", moment))


def _months(keys: list[str], later: bool = False):
    """All earlier, or all later, months of a key."""
    order = F.col(MONTH).desc() if later else F.col(MONTH)
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _join_months(df: DataFrame, months: DataFrame, keys: list[str]) -> DataFrame:
    same = [df[c].eqNullSafe(months[c]) for c in (*keys, MONTH)]
    return df.join(months, same, "left").drop(*[months[c] for c in (*keys, MONTH)])


def merged_intervals(df: DataFrame, keys: list[str], start: str, stop: str) -> DataFrame:
    """Merge intervals of the same keys that share a moment, also through others.

    Both ends belong to an interval; a missing ``stop``, or one before ``start``,
    counts as ``start``.  Returns ``keys..., start, stop, next_start``, the last
    one null where no interval follows.  Rows without a start are left out.
    """
    rows = df.where(F.col(start).isNotNull()).groupBy(*keys, F.col(start).alias("start")).agg(
        F.greatest(F.max(stop), F.col(start)).alias("stop"))
    rows = _with_month(rows, "start")
    reach = rows.groupBy(*keys, MONTH).agg(F.max("stop").alias("_stop")) \
        .select(*keys, MONTH, F.max("_stop").over(_months(keys)).alias("_reached"))
    inside = Window.partitionBy(*keys, MONTH).orderBy("start")
    before = F.max("stop").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    # Missing values don't take part in greatest(), so a first interval has nothing before it.
    first = F.coalesce(F.col("start") > F.greatest(before, F.col("_reached")), F.lit(True))
    opened = _join_months(rows, reach, keys).withColumn("_opened", F.when(first, F.col("start")))
    months = opened.groupBy(*keys, MONTH).agg(F.max("_opened").alias("_latest"), F.min("_opened").alias("_earliest")) \
        .select(*keys, MONTH, F.max("_latest").over(_months(keys)).alias("_before"),
                F.min("_earliest").over(_months(keys, later=True)).alias("_after"))
    own = F.last("_opened", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = _join_months(opened, months, keys).select(
        *keys, "stop", F.coalesce(own, F.col("_before")).alias("start"), F.when(F.col("_opened").isNotNull(), F.col("_after")).alias("_after"))
    merged = _with_month(placed.groupBy(*keys, "start").agg(F.max("stop").alias("stop"), F.max("_after").alias("_after")), "start")
    return merged.select(*keys, "start", "stop", F.coalesce(F.lead("start").over(inside), F.col("_after")).alias("next_start"))


def readmissions(encounters: DataFrame, classes: tuple[str, ...] = ACUTE_CLASSES) -> DataFrame:
    """Acute stays per patient and class, with the calendar days until the next one."""
    acute = encounters.where(F.col("ENCOUNTERCLASS").isin(*classes))
    stays = merged_intervals(acute, ["PATIENT", "ENCOUNTERCLASS"], "START", "STOP")
    return stays.select("PATIENT", "ENCOUNTERCLASS", F.col("start").alias("admitted"), F.col("stop").alias("discharged"),
                        F.col("next_start").alias("next_admitted"), F.datediff("next_start", "stop").alias("days"))


def readings_around(moments: DataFrame, readings: DataFrame, keys: list[str]) -> DataFrame:
    """The last reading at or before each moment, and the first one after it.

    ``moments`` has the keys and ``at``, ``readings`` the keys, ``at`` and ``value``.
    Of several readings at one moment the highest counts.  Adds ``before`` and
    ``after`` to ``moments``, structs of ``at`` and ``value``, null where there is no
    such reading.  Readings and moments are merged into one timeline, so pairs of
    them are never formed.
    """
    reading = F.struct("at", "value")
    readings = _with_month(readings.groupBy(*keys, "at").agg(F.max("value").alias("value")), "at")
    timeline = _with_month(moments, "at").withColumn("_asked", F.lit(1)).unionByName(
        readings.select(*keys, "at", MONTH, reading.alias("_reading"), F.lit(0).alias("_asked")), allowMissingColumns=True)
    months = timeline.groupBy(*keys, MONTH).agg(F.min("_reading").alias("_first"), F.max("_reading").alias("_last")) \
        .select(*keys, MONTH, F.max("_last").over(_months(keys)).alias("_earlier"),
                F.min("_first").over(_months(keys, later=True)).alias("_later"))

    def nearest(*order: Column) -> Column:
        # At the same time, readings come before the moment that asks for them.
        window = Window.partitionBy(*keys, MONTH).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("_reading", ignorenulls=True).over(window)

    found = timeline.withColumn("before", nearest(F.col("at"), F.col("_asked"))) \
        .withColumn("after", nearest(F.col("at").desc(), F.col("_asked").desc())).where("_asked = 1")
    return _join_months(found, months, keys).select(
        *moments.columns, F.coalesce("before", "_earlier").alias("before"), F.coalesce("after", "_later").alias("after"))


def vitals_around_starts(medications: DataFrame, observations: DataFrame, labs: tuple[str, ...] = KEY_LABS) -> DataFrame:
    """Each lab's last value before and first value after every start of a medication."""
    starts = medications.select("PATIENT", F.col("DESCRIPTION").alias("drug"), F.col("START").alias("at")).distinct() \
        .withColumn("lab", F.explode(F.array(*map(F.lit, labs))))
    readings = observations.where(F.col("DESCRIPTION").isin(*labs)).select(
        "PATIENT", F.col("DESCRIPTION").alias("lab"), F.col("DATE").alias("at"), numeric_value("VALUE").alias("value"))
    found = readings_around(starts, readings.where("value is not null and at is not null"), ["PATIENT", "lab"])
    return found.select("PATIENT", F.col("drug").alias("DESCRIPTION"), F.col("at").alias("START"), "lab",
                        F.col("before.value").alias("before"), F.col("before.at").alias("before_date"),
                        F.col("after.value").alias("after"), F.col("after.at").alias("after_date"))
