"""Per-patient feature table for mortality modelling.

Plan shape: the event tables are projected to narrow ``(PATIENT, ...)`` rows,
unioned and aggregated once by ``PATIENT`` (partial aggregation runs before
the only shuffle, so a long-stay patient holding a tenth of all observations
becomes one row per map task), then left-joined to the patients.  Medians for
the fill are one row, broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (DEFAULT_AS_OF, clip_range, gender_code,
                                          numeric_value, outcome_label, patient_age)
from cohortlens.operators.ordering import exact_quantiles

# Encounter classes counted as acute (ICU) visits, matched exactly.
ACUTE_CLASSES = ("inpatient", "emergency")

# Vital signs and labs that can become per-patient means, by exact description.
KEY_LABS = ("Body Mass Index", "Creatinine", "Diastolic Blood Pressure", "Glucose",
            "Heart rate", "Systolic Blood Pressure")

# The vitals the feature table keeps (the model's inputs).
FEATURE_VITALS = ("Diastolic Blood Pressure", "Heart rate", "Systolic Blood Pressure")

COUNT_COLUMNS = ("ICU_VISITS", "CONDITION_COUNT", "MEDICATION_COUNT")

FEATURE_COLUMNS = ("Id", "AGE", "GENDER", "RACE", "ETHNICITY", "HEALTHCARE_EXPENSES",
                   "INCOME", "DECEASED", "ICU_VISITS", "CONDITION_COUNT",
                   "MEDICATION_COUNT", "DIASTOLIC_BLOOD_PRESSURE", "HEART_RATE",
                   "SYSTOLIC_BLOOD_PRESSURE")

# Model inputs: every feature column except the key and the label.
MODEL_INPUTS = ("AGE", "GENDER", "RACE", "ETHNICITY", "HEALTHCARE_EXPENSES", "INCOME",
                "ICU_VISITS", "CONDITION_COUNT", "MEDICATION_COUNT",
                "DIASTOLIC_BLOOD_PRESSURE", "HEART_RATE", "SYSTOLIC_BLOOD_PRESSURE")

# Diastolic pressure is clamped to this physiological range after the fill.
DIASTOLIC_RANGE = (40.0, 150.0)


def lab_column(description: str) -> str:
    """Column name for a lab: upper case, spaces as underscores."""
    return description.upper().replace(" ", "_")


def age_outcome(patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``Id, AGE, DECEASED`` for every patient row."""
    return patients.select(
        "Id", patient_age("BIRTHDATE", "DEATHDATE", as_of).alias("AGE"),
        outcome_label("DEATHDATE").alias("DECEASED"))


def acute_visit_counts(encounters: DataFrame,
                       classes: tuple[str, ...] = ACUTE_CLASSES) -> DataFrame:
    """``PATIENT, ICU_VISITS``: encounter rows of an acute class, per patient."""
    return (encounters.where(F.col("ENCOUNTERCLASS").isin(*classes)
                             & F.col("PATIENT").isNotNull())
            .groupBy("PATIENT").agg(F.count(F.lit(1)).alias("ICU_VISITS")))


def event_counts(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """``PATIENT, CONDITION_COUNT, MEDICATION_COUNT``: rows as stored, per patient."""
    rows = (conditions.select("PATIENT", F.lit(1).alias("c"), F.lit(0).alias("m"))
            .unionByName(medications.select("PATIENT", F.lit(0).alias("c"), F.lit(1).alias("m"))))
    return (rows.where(F.col("PATIENT").isNotNull()).groupBy("PATIENT")
            .agg(F.sum("c").cast("long").alias("CONDITION_COUNT"),
                 F.sum("m").cast("long").alias("MEDICATION_COUNT")))


def lab_means(observations: DataFrame, labs: tuple[str, ...] = KEY_LABS) -> DataFrame:
    """Mean numeric value per patient of each lab, one column per lab.

    A conditional average per lab in one aggregate: one shuffle, where a
    ``pivot`` would group by (patient, lab) first.
    """
    obs = observations.where(F.col("DESCRIPTION").isin(*labs)).select(
        "PATIENT", "DESCRIPTION", numeric_value("VALUE").alias("v"))
    return obs.groupBy("PATIENT").agg(*[
        F.avg(F.when(F.col("DESCRIPTION") == lab, F.col("v"))).alias(lab_column(lab))
        for lab in sorted(labs)])


def patient_event_summary(encounters: DataFrame, conditions: DataFrame,
                          medications: DataFrame, observations: DataFrame,
                          labs: tuple[str, ...] = FEATURE_VITALS,
                          acute: tuple[str, ...] = ACUTE_CLASSES) -> DataFrame:
    """All per-patient aggregates of the feature table in one shuffle.

    Each event table contributes narrow rows; one ``groupBy(PATIENT)`` then
    yields the three counts and the lab means.
    """
    lab_cols = [lab_column(lab) for lab in labs]

    def narrow(df: DataFrame, icu, cond, med, desc, value) -> DataFrame:
        return df.select(F.col("PATIENT"), icu.cast("long").alias("icu"),
                         cond.cast("long").alias("cond"), med.cast("long").alias("med"),
                         desc.cast("string").alias("desc"), value.cast("double").alias("v"))

    zero, none = F.lit(0), F.lit(None)
    enc = narrow(encounters.where(F.col("ENCOUNTERCLASS").isin(*acute)),
                 F.lit(1), zero, zero, none, none)
    cond = narrow(conditions, zero, F.lit(1), zero, none, none)
    med = narrow(medications, zero, zero, F.lit(1), none, none)
    obs = narrow(observations.where(F.col("DESCRIPTION").isin(*labs)), zero, zero, zero,
                 F.col("DESCRIPTION"), numeric_value("VALUE"))
    events = enc.unionByName(cond).unionByName(med).unionByName(obs)
    return (events.where(F.col("PATIENT").isNotNull()).groupBy("PATIENT").agg(
        F.sum("icu").alias("ICU_VISITS"), F.sum("cond").alias("CONDITION_COUNT"),
        F.sum("med").alias("MEDICATION_COUNT"),
        *[F.avg(F.when(F.col("desc") == lab, F.col("v"))).alias(name)
          for lab, name in zip(labs, lab_cols)]))


def unfilled_features(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                      medications: DataFrame, observations: DataFrame,
                      as_of: str = DEFAULT_AS_OF,
                      labs: tuple[str, ...] = FEATURE_VITALS) -> DataFrame:
    """Feature rows before the median fill: counts zero-filled, vitals raw.

    One row per patients row (repeated rows stay repeated); GENDER is still
    the stored label.
    """
    return with_event_summary(patients, patient_event_summary(
        encounters, conditions, medications, observations, labs), as_of, labs)


def with_event_summary(patients: DataFrame, summary: DataFrame, as_of: str = DEFAULT_AS_OF,
                       labs: tuple[str, ...] = FEATURE_VITALS) -> DataFrame:
    """Unfilled feature rows from the patients and their :func:`patient_event_summary`."""
    base = patients.select(
        "Id", patient_age("BIRTHDATE", "DEATHDATE", as_of).alias("AGE"), "GENDER", "RACE",
        "ETHNICITY", "HEALTHCARE_EXPENSES", "INCOME",
        outcome_label("DEATHDATE").alias("DECEASED"))
    joined = base.join(summary, base["Id"] == summary["PATIENT"], "left").drop("PATIENT")
    lab_cols = [lab_column(lab) for lab in labs]
    return joined.select(
        "Id", "AGE", "GENDER", "RACE", "ETHNICITY", "HEALTHCARE_EXPENSES", "INCOME",
        "DECEASED", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in COUNT_COLUMNS], *lab_cols)


def fill_columns(labs: tuple[str, ...] = FEATURE_VITALS) -> list[str]:
    """Numeric columns that take the cohort median when missing."""
    return ["AGE", "HEALTHCARE_EXPENSES", "INCOME", *[lab_column(lab) for lab in labs]]


def feature_medians(unfilled: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``feature, median, missing`` for each fill column (exact medians)."""
    columns = columns or fill_columns()
    med = exact_quantiles(unfilled, columns, [0.5]).select(
        "feature", F.col("q_0").alias("median"))
    missing = unfilled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    missing_long = missing.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("missing"))
        for c in columns])).alias("m")).select("m.*")
    return missing_long.join(med, "feature", "left").select("feature", "median", "missing")


def fill_with_medians(unfilled: DataFrame, medians: DataFrame,
                      columns: list[str]) -> DataFrame:
    """Replace NULLs in ``columns`` with the one-row medians (broadcast)."""
    wide = medians.groupBy().pivot("feature", columns).agg(F.first("median"))
    wide = wide.select(*[F.col(c).alias(f"_med_{c}") for c in columns])
    joined = unfilled.crossJoin(F.broadcast(wide))
    out = []
    for c in unfilled.columns:
        if c in columns:
            filled = F.coalesce(F.col(c), F.col(f"_med_{c}"))
            if dict(unfilled.dtypes)[c] == "int":
                filled = F.floor(filled).cast("int")
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def patient_features(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                     medications: DataFrame, observations: DataFrame,
                     as_of: str = DEFAULT_AS_OF,
                     labs: tuple[str, ...] = FEATURE_VITALS,
                     stage=None) -> DataFrame:
    """The feature table: one row per patients row, 14 columns.

    Order of steps: counts without rows become 0; each NULL in AGE,
    HEALTHCARE_EXPENSES, INCOME and the vitals takes the column's exact median
    over all rows (AGE rounded down); diastolic pressure is clamped to
    [40, 150]; GENDER is coded M -> 0, F -> 1, else 0.

    The unfilled rows feed both the medians and the fill.  ``stage``, when
    given, materialises them once (for example by writing a table) so the
    event tables are scanned and aggregated once rather than twice.
    """
    unfilled = unfilled_features(patients, encounters, conditions, medications,
                                 observations, as_of, labs)
    return filled_features(stage(unfilled) if stage else unfilled, labs)


def filled_features(unfilled: DataFrame, labs: tuple[str, ...] = FEATURE_VITALS) -> DataFrame:
    """The feature table from its unfilled rows, which are read twice."""
    columns = fill_columns(labs)
    medians = feature_medians(unfilled, columns)
    filled = fill_with_medians(unfilled, medians, columns)
    dia = lab_column("Diastolic Blood Pressure")
    out = []
    for c in filled.columns:
        if c == "GENDER":
            out.append(gender_code("GENDER").alias("GENDER"))
        elif c == dia:
            out.append(clip_range(dia, *DIASTOLIC_RANGE).alias(dia))
        else:
            out.append(F.col(c))
    return filled.select(*out)
