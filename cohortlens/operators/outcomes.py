"""What happened to patients over time: survival, status at the end, yearly landmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import DEFAULT_AS_OF, gender_code, numeric_value
from cohortlens.operators.features import ACUTE_CLASSES, FEATURE_VITALS, lab_column
from cohortlens.operators.ordering import running_totals
from cohortlens.operators.reports import text_date


def observed_until(as_of: str = DEFAULT_AS_OF) -> Column:
    """The day a patient's record ends: death, or the day of the export."""
    return F.coalesce("DEATHDATE", F.lit(as_of).cast("date"))


def survival_curves(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate after the first diagnosis of every condition.

    Returns ``DESCRIPTION, days, at_risk, deaths, survival`` for the days on which
    a patient died.  Patients are first counted per condition and day, so the
    windows hold one row for each day, however common a condition is.
    """
    first = conditions.select("PATIENT", "DESCRIPTION", text_date("START").alias("start")) \
        .groupBy("PATIENT", "DESCRIPTION").agg(F.min("start").alias("start"))
    people = patients.select("Id", observed_until().alias("end"), F.col("DEATHDATE").isNotNull().alias("died")).distinct()
    days = F.datediff("end", "start")
    counts = first.join(people, first["PATIENT"] == people["Id"]).where(days >= 0) \
        .groupBy("DESCRIPTION", days.alias("days")).agg(F.count("*").alias("n"), F.count_if("died").alias("deaths"))
    later = Window.partitionBy("DESCRIPTION").orderBy(F.col("days").desc())
    earlier = Window.partitionBy("DESCRIPTION").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(later)).where("deaths > 0")
    # Once everybody at risk has died, the curve stays at zero.
    left = 1 - F.col("deaths") / F.col("at_risk")
    product = F.exp(F.sum(F.when(left > 0, F.log(left)).otherwise(0.0)).over(earlier))
    return at_risk.select("DESCRIPTION", "days", "at_risk", "deaths",
                          F.when(F.min(left).over(earlier) > 0, product).otherwise(0.0).alias("survival"))


def current_status(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                   medications: DataFrame, observations: DataFrame) -> DataFrame:
    """Recency, active conditions and medications, and latest vital signs per patient.

    Events are first reduced to one row per patient and code or vital sign, which
    also removes repeated rows.
    """
    none = F.lit(None)

    def events(df: DataFrame, kind: Column, day: Column, stop: Column = none, moment: Column = none,
               value: Column = none) -> DataFrame:
        return df.select("PATIENT", kind.cast("string").alias("kind"), day.alias("day"), stop.cast("date").alias("stop"),
                         moment.cast("timestamp").alias("moment"), value.cast("double").alias("value"))

    def code(name: str) -> Column:
        return F.concat(F.lit(name), F.col("CODE").cast("string"))

    vitals = observations.where(F.col("DESCRIPTION").isin(*FEATURE_VITALS)).withColumn("v", numeric_value("VALUE"))
    rows = events(encounters, F.lit("encounter"), F.to_date("START")) \
        .unionByName(events(conditions, code("condition "), text_date("START"), text_date("STOP"))) \
        .unionByName(events(medications, code("medication "), F.to_date("START"), F.to_date("STOP"))) \
        .unionByName(events(vitals.where("v is not null"), F.col("DESCRIPTION"), F.to_date("DATE"), none,
                            F.col("DATE"), F.col("v")))
    people = patients.select("Id", observed_until().alias("end")).distinct()
    known = rows.join(people, rows["PATIENT"] == people["Id"]).where("day <= end") \
        .groupBy("Id", "kind").agg(
            F.max("day").alias("day"), F.bool_or(F.col("stop").isNull() | (F.col("stop") > F.col("end"))).alias("active"),
            F.max(F.struct("moment", "value")).alias("latest"))

    def active(name: str) -> Column:
        return F.coalesce(F.count_if(F.col("active") & F.startswith(F.col("kind"), F.lit(name))), F.lit(0))

    found = known.groupBy("Id").agg(
        F.max(F.when(F.col("kind") == "encounter", F.col("day"))).alias("_seen"),
        active("condition ").alias("ACTIVE_CONDITIONS"), active("medication ").alias("ACTIVE_MEDICATIONS"),
        *[F.max(F.when(F.col("kind") == v, F.col("latest.value"))).alias(lab_column(v)) for v in FEATURE_VITALS])
    return people.join(found, "Id", "left").select(
        "Id", F.datediff("end", "_seen").alias("DAYS_SINCE_ENCOUNTER"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ACTIVE_CONDITIONS", "ACTIVE_MEDICATIONS")],
        *[lab_column(v) for v in FEATURE_VITALS])


def landmark_cohort(patients: DataFrame, encounters: DataFrame, conditions: DataFrame, medications: DataFrame,
                    observations: DataFrame, first: int = 2001, last: int = 2024) -> DataFrame:
    """What was known of each living patient on 1 January of every year, and who died that year.

    Events are summed per patient and year before they are added up over the
    years, so a patient's window holds at most two rows a year.
    """
    vital_sums = [f"{lab_column(v)}_{part}" for v in FEATURE_VITALS for part in ("sum", "n")]
    sums = ["ICU_VISITS", "CONDITION_COUNT", "MEDICATION_COUNT", *vital_sums]

    def events(df: DataFrame, day: Column, **values: Column) -> DataFrame:
        # An event counts from the first landmark after its day; undated ones never do.
        year = F.when(day.isNotNull(), F.greatest(F.year(day) + 1, F.lit(first))).alias("year")
        return df.select(F.col("PATIENT").alias("Id"), year, *[
            values.get(c, F.lit(0)).cast("double" if c.endswith("_sum") else "long").alias(c) for c in sums])

    value = numeric_value("VALUE")
    vitals = {}
    for v in FEATURE_VITALS:
        own = (F.col("DESCRIPTION") == v) & value.isNotNull()
        vitals |= {f"{lab_column(v)}_sum": F.when(own, value).otherwise(0.0), f"{lab_column(v)}_n": own.cast("long")}
    rows = events(encounters.where(F.col("ENCOUNTERCLASS").isin(*ACUTE_CLASSES)), F.to_date("START"), ICU_VISITS=F.lit(1)) \
        .unionByName(events(conditions, text_date("START"), CONDITION_COUNT=F.lit(1))) \
        .unionByName(events(medications, F.to_date("START"), MEDICATION_COUNT=F.lit(1))) \
        .unionByName(events(observations.where(F.col("DESCRIPTION").isin(*FEATURE_VITALS)), F.to_date("DATE"), **vitals))
    yearly = rows.where(F.col("year") <= last).groupBy("Id", "year").agg(*[F.sum(c).alias(c) for c in sums])

    people = patients.select("Id", "BIRTHDATE", "DEATHDATE", gender_code("GENDER").alias("GENDER"), "RACE", "ETHNICITY") \
        .dropDuplicates(["Id"])
    landmark = F.make_date("year", F.lit(1), F.lit(1))
    alive = people.withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn("landmark", landmark) \
        .where("BIRTHDATE <= landmark and (DEATHDATE is null or DEATHDATE >= landmark)")
    until = Window.partitionBy("Id").orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = alive.unionByName(yearly, allowMissingColumns=True).select(
        *alive.columns, *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in sums]).where("landmark is not null")
    return known.select(
        "Id", "landmark", F.floor(F.datediff("landmark", "BIRTHDATE") / 365).cast("int").alias("AGE"), "GENDER", "RACE",
        "ETHNICITY", "ICU_VISITS", "CONDITION_COUNT", "MEDICATION_COUNT",
        *[F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum") / F.col(f"{c}_n")).alias(c) for c in map(lab_column, FEATURE_VITALS)],
        F.coalesce(F.year("DEATHDATE") == F.col("year"), F.lit(False)).cast("int").alias("DIED"))


def distribution_drift(reference: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """Means of two tables and the largest gap between their distributions, per feature.

    The gap is the Kolmogorov-Smirnov distance, from one running total over the
    distinct values of both tables.
    """
    def long(df: DataFrame, old: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
        return df.select(pairs.alias("p")).select("p.*", F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    counts = long(reference, 1).unionByName(long(current, 0)).where("value is not null") \
        .groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    totals = running_totals(counts, ["value"], ["old", "new"], ["feature"])

    def mean(side: str) -> Column:
        return F.sum(F.col("value") * F.col(side)) / F.nullif(F.sum(side), F.lit(0))

    gap = F.abs(F.col("cum_old") / F.nullif("grp_old", F.lit(0)) - F.col("cum_new") / F.nullif("grp_new", F.lit(0)))
    return totals.groupBy("feature").agg(mean("old").alias("reference_mean"), mean("new").alias("current_mean"),
                                         F.max(gap).alias("drift"))
