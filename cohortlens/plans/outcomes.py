"""Jobs that follow patients over time and compare requests with the cohort."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.ml import hazard
from cohortlens.operators import encoding, itemsets, outcomes, timelines
from cohortlens.operators.features import FEATURE_VITALS, feature_medians, fill_with_medians, lab_column
from cohortlens.plans.cohort import features_table, source
from cohortlens.plans.modeling import AUC_FEATURES, category_codes
from cohortlens.plans.scoring import parse_score_requests
from cohortlens.plans.store import FEATURE_TABLES, Store


def survival_after_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curve after the first diagnosis of every condition."""
    return outcomes.survival_curves(source(spark, data_dir, "patients", ["Id", "DEATHDATE"]),
                                    source(spark, data_dir, "conditions", ["PATIENT", "DESCRIPTION", "START"]))


def current_patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last visit, active conditions and medications, and latest vital signs."""
    return outcomes.current_status(*(source(spark, data_dir, t) for t in FEATURE_TABLES))


def build_landmark_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per living patient and year with only what was known by then; stored for training."""
    return Store(spark, data_dir).table("landmark_cohort", lambda: outcomes.landmark_cohort(
        *(source(spark, data_dir, t) for t in FEATURE_TABLES)))


# What the landmark table tells of a patient.
LANDMARK_INPUTS = ("AGE", "GENDER", "RACE", "ETHNICITY", "ICU_VISITS", "CONDITION_COUNT", "MEDICATION_COUNT",
                   *map(lab_column, FEATURE_VITALS))


def mortality_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each thing known at a landmark raises or lowers the hazard of death.

    Living patients count as censored.  The stored table also has the fill value,
    mean and deviation of every input, which scoring new rows needs.
    """
    def fit() -> DataFrame:
        vitals = [lab_column(v) for v in FEATURE_VITALS]
        coded = encoding.apply_codes(build_landmark_cohort(spark, data_dir), category_codes(spark, data_dir))
        medians = feature_medians(coded, vitals).checkpoint()
        filled = fill_with_medians(coded, medians, vitals).fillna(0.0, vitals)
        stats = encoding.scaling_stats(filled, LANDMARK_INPUTS).checkpoint()
        deaths = source(spark, data_dir, "patients", ["Id", "DEATHDATE"]).dropDuplicates(["Id"])
        rows = encoding.standardize(filled, stats, LANDMARK_INPUTS).join(deaths, "Id").select(
            "landmark", F.when(F.col("DIED") == 1, F.col("DEATHDATE")).alias("death"), *LANDMARK_INPUTS).checkpoint()
        weights = hazard.fit_hazard(rows, LANDMARK_INPUTS, "landmark", "death")
        fills, scale = {r["feature"]: r["median"] or 0.0 for r in medians.collect()}, stats.first()
        return spark.createDataFrame(
            [(c, float(w), math.exp(w), fills.get(c), scale[f"mu_{c}"], scale[f"sd_{c}"]) for c, w in zip(LANDMARK_INPUTS, weights)],
            "feature string, coefficient double, hazard_ratio double, fill double, mean double, deviation double")

    return Store(spark, data_dir).table("mortality_hazard", fit).select("feature", "coefficient", "hazard_ratio")


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far incoming scoring requests have moved from the cohort the models know."""
    # Parsing is a large expression; it is evaluated once, not once per feature.
    requests = parse_score_requests(spark, data_dir).select("valid", *AUC_FEATURES).checkpoint().where("valid")
    drift = outcomes.distribution_drift(features_table(spark, data_dir).dropDuplicates(["Id"]), requests,
                                        list(AUC_FEATURES))
    return drift.withColumnsRenamed({"reference_mean": "cohort_mean", "current_mean": "request_mean"})


def readmission_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acute stays, merged from overlapping encounters, and the days until the next one."""
    return timelines.readmissions(source(spark, data_dir, "encounters", ["PATIENT", "ENCOUNTERCLASS", "START", "STOP"]))


def vitals_around_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital signs and labs just before and after every start of a medication."""
    return timelines.vitals_around_starts(source(spark, data_dir, "medications", ["PATIENT", "DESCRIPTION", "START"]),
                                          source(spark, data_dir, "observations", ["PATIENT", "DESCRIPTION", "DATE", "VALUE"]))


def comorbidity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions that at least one patient in a hundred has together, and how far beyond chance."""
    return itemsets.condition_sets(source(spark, data_dir, "conditions", ["PATIENT", "DESCRIPTION"]))
