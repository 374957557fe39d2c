"""Jobs over a folder of source tables: features, reports, quality checks.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that the
pipeline stores (the feature table, cleaned notes, validation findings, the
export) write through :class:`~cohortlens.plans.store.Store`; reports read the
stored feature table, so it is computed once per source snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import DEFAULT_AS_OF
from cohortlens.operators import features as feat
from cohortlens.operators import quality, reports, text
from cohortlens.operators.ordering import exact_quantiles
from cohortlens.plans.store import Store, StreamStore
from cohortlens.sources import tables
from cohortlens.sources.tables import (read_raw, read_table, resolve_column,
                                       write_table)
from cohortlens.streaming.deliveries import EVENT_TABLES, follow_events

FEATURES = "patient_features"
CLEAN_NOTES = "clinical_notes_clean"


def source(spark: SparkSession, data_dir: str, name: str,
           columns: list[str] | None = None) -> DataFrame:
    """Typed source table ``name`` of ``data_dir`` (optionally only ``columns``)."""
    return read_table(spark, data_dir, name, columns)


def compute_features(spark: SparkSession, data_dir: str,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The feature table over the five source tables.

    The per-patient rows before the median fill are written to the store
    once; medians and the fill read that narrow table.
    """
    store = Store(spark, data_dir)
    return feat.patient_features(
        source(spark, data_dir, "patients"), source(spark, data_dir, "encounters"),
        source(spark, data_dir, "conditions"), source(spark, data_dir, "medications"),
        source(spark, data_dir, "observations"), as_of,
        stage=lambda df: store.write(f"{FEATURES}_unfilled", df))


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table, built and written first when missing."""
    return Store(spark, data_dir).table(FEATURES, lambda: compute_features(spark, data_dir))


def build_patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-patient mortality feature table and store it."""
    return features_table(spark, data_dir)


def refresh_patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the feature table up to date with newly delivered event files, reading only these.

    The table is stored anew after each delivery, with the patients and medians of
    that moment; without new events it still follows the patients.
    """
    store = StreamStore(spark, data_dir, EVENT_TABLES, FEATURES)
    refreshed = []

    def refresh(summary: DataFrame) -> None:
        rows = store.write("unfilled", feat.with_event_summary(source(spark, data_dir, "patients"), summary))
        refreshed.append(store.write(FEATURES, feat.filled_features(rows)))

    follow_events(spark, data_dir, f"{store.base}/checkpoint",
                  lambda summary, _: refresh(store.write("event_summary", summary)))
    if not refreshed:
        refresh(store.read("event_summary"))
    return refreshed[-1]


def unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows before the median fill (written with the feature table)."""
    features_table(spark, data_dir)
    return Store(spark, data_dir).table(f"{FEATURES}_unfilled", lambda: feat.unfilled_features(
        source(spark, data_dir, "patients"), source(spark, data_dir, "encounters"),
        source(spark, data_dir, "conditions"), source(spark, data_dir, "medications"),
        source(spark, data_dir, "observations")))


def cohort_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cohort medians (and missing counts) used by the feature fill."""
    return feat.feature_medians(unfilled(spark, data_dir))


def approx_cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians (bounded-memory sketch) with exact missing counts."""
    rows = unfilled(spark, data_dir)
    cols = feat.fill_columns()
    agg = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5,
                                         reports.APPROX_ACCURACY).alias(f"m_{c}")
                     for c in cols],
                   *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("median"),
                 F.col(f"n_{c}").cast("long").alias("missing")) for c in cols])).alias("r")
    ).select("r.*")


def acute_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency and inpatient encounter rows per patient (the ICU-visit feature), exact class match."""
    return feat.acute_visit_counts(source(spark, data_dir, "encounters"))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition and medication rows per patient, counted as stored."""
    return feat.event_counts(source(spark, data_dir, "conditions"),
                             source(spark, data_dir, "medications"))


def lab_means_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean numeric value per patient of six key vital signs and labs, one column each."""
    return feat.lab_means(source(spark, data_dir, "observations"))


def patient_age_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in whole 365-day years and the death label for every patient row."""
    return feat.age_outcome(source(spark, data_dir, "patients"))


def patient_feature_export(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """First ``n`` feature rows by Id, written as one header CSV file."""
    from pyspark.sql import Window
    store = Store(spark, data_dir)
    top = features_table(spark, data_dir).orderBy("Id").limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy("Id")).cast("int").alias("rank"),
                        *feat.FEATURE_COLUMNS)
    path = store.new_version("patient_feature_export.csv")
    write_table(ranked, path, fmt="csv", single_file=True)
    return store.spark.read.option("header", True).schema(ranked.schema).csv(path)


# ---------------------------------------------------------------- reports

def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cohort numbers: patients, deaths, rates and mean age, conditions, medications."""
    return reports.cohort_kpis(features_table(spark, data_dir))


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient counts and shares by race, ethnicity and gender label."""
    return reports.demographic_breakdown(features_table(spark, data_dir))


def mortality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality rate and group size by gender, race and ethnicity label."""
    return reports.mortality_by_group(features_table(spark, data_dir))


def mortality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality by race, ethnicity, gender and age band together, with all subtotals."""
    return reports.mortality_cube(features_table(spark, data_dir))


def icu_visit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per number of acute visits, with their share."""
    return reports.value_distribution(features_table(spark, data_dir), "ICU_VISITS")


def mortality_by_condition_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality rate in 12 right-closed equal-width bins of condition count."""
    return reports.right_closed_bins(features_table(spark, data_dir), "CONDITION_COUNT",
                                     "DECEASED", 12)


def age_histogram_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in 5-year bins, per outcome."""
    h = reports.fixed_width_histogram(features_table(spark, data_dir), "AGE", 5, "DECEASED")
    return h.select("DECEASED", F.col("bin_from").alias("age_from"),
                    F.col("bin_to").alias("age_to"), "count")


def income_histogram_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income (after the fill) in 40 equal-width bins shared by both outcomes."""
    return reports.equal_width_histogram(features_table(spark, data_dir), "INCOME", 40,
                                         by=["DECEASED"])


def count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition and medication counts in 20 equal-width bins each."""
    f = features_table(spark, data_dir)
    parts = [reports.equal_width_histogram(f, m, 20).select(F.lit(m).alias("measure"), "*")
             for m in ("CONDITION_COUNT", "MEDICATION_COUNT")]
    return parts[0].unionByName(parts[1])


def age_box_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age per outcome."""
    return reports.box_stats(features_table(spark, data_dir), "AGE", "DECEASED")


# Candidate cost columns, first present wins (exports differ in naming).
MEDICATION_COST = ("TOTALCOST", "BASE_COST", "COST")
ENCOUNTER_COST = ("TOTAL_CLAIM_COST", "BASE_ENCOUNTER_COST", "BASE_COST", "COST")
IMMUNIZATION_COST = ("BASE_COST", "COST")


def _cost(spark: SparkSession, data_dir: str, table: str, candidates) -> tuple[DataFrame, str]:
    raw = read_raw(spark, data_dir, table)
    column = resolve_column(raw, candidates)
    return raw.select(F.col(f"`{column}`").cast("double").alias(column)), column


def medication_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, priced rows, mean and total cost of prescriptions."""
    return reports.cost_summary(*_cost(spark, data_dir, "medications", MEDICATION_COST))


def medication_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription cost in 60 equal-width bins."""
    return reports.equal_width_histogram(
        *_cost(spark, data_dir, "medications", MEDICATION_COST), 60)


def encounter_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, priced rows, mean, exact median and total claim cost of encounters."""
    return reports.cost_summary(*_cost(spark, data_dir, "encounters", ENCOUNTER_COST),
                                median=True)


def encounter_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim cost capped at its 0.99 quantile, in 60 equal-width bins."""
    return reports.capped_histogram(*_cost(spark, data_dir, "encounters", ENCOUNTER_COST),
                                    0.99, 60)


def approx_encounter_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-cost quantiles from a bounded-memory sketch, with the exact count."""
    return reports.approx_quantiles(*_cost(spark, data_dir, "encounters", ENCOUNTER_COST),
                                    [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def encounter_cost_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim cost count, mean, median and total per encounter class as stored."""
    raw = read_raw(spark, data_dir, "encounters")
    column = resolve_column(raw, ENCOUNTER_COST)
    rows = raw.select(F.col("ENCOUNTERCLASS").cast("string").alias("ENCOUNTERCLASS"),
                      F.col(f"`{column}`").cast("double").alias("cost"))
    return reports.cost_by_group(rows, "cost", "ENCOUNTERCLASS")


def immunization_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immunizations given, with mean and total cost."""
    s = reports.cost_summary(*_cost(spark, data_dir, "immunizations", IMMUNIZATION_COST))
    return s.select(F.col("rows").alias("administered"), "mean_cost", "total_cost")


def conditions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses per start year; text dates that are not real ISO dates are dropped."""
    return reports.yearly_counts(source(spark, data_dir, "conditions", ["START"]),
                                 reports.text_date("START"))


def encounters_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per start year."""
    return reports.yearly_counts(source(spark, data_dir, "encounters", ["START"]),
                                 F.col("START"))


def top_lab_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution statistics of the five most frequent numeric observation types."""
    return reports.top_lab_distributions(
        source(spark, data_dir, "observations", ["DESCRIPTION", "VALUE"]))


def approx_lab_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles, exact count, min and max of every numeric observation type."""
    numeric = reports.numeric_observations(
        source(spark, data_dir, "observations", ["DESCRIPTION", "VALUE"]))
    return reports.approx_group_quartiles(numeric, "DESCRIPTION", "value")


def observation_value_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of at most 2,000 numeric values per frequent observation type."""
    return reports.observation_value_sample(source(spark, data_dir, "observations"))


def _top(spark, data_dir, table, column, k):
    return reports.top_values(source(spark, data_dir, table, [column]), column, k)


def top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most prescribed medications by row count."""
    return _top(spark, data_dir, "medications", "DESCRIPTION", 20)


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent diagnoses by row count."""
    return _top(spark, data_dir, "conditions", "DESCRIPTION", 20)


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent procedures by row count."""
    return _top(spark, data_dir, "procedures", "DESCRIPTION", 20)


def top_observation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent observation types by row count."""
    return _top(spark, data_dir, "observations", "DESCRIPTION", 20)


def encounter_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 largest encounter classes as stored."""
    return _top(spark, data_dir, "encounters", "ENCOUNTERCLASS", 15)


def top_imaging_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most frequent imaging modalities by row count."""
    return _top(spark, data_dir, "imaging_studies", "MODALITY_DESCRIPTION", 15)


def top_immunizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most given immunizations by row count."""
    return _top(spark, data_dir, "immunizations", "DESCRIPTION", 15)


def top_allergies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most recorded allergies by row count."""
    return _top(spark, data_dir, "allergies", "DESCRIPTION", 15)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of every source table as stored."""
    return tables.table_inventory(spark, data_dir)


# ---------------------------------------------------------------- notes

def compute_clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned notes as a lazy plan over the notes table."""
    return text.clean_notes(source(spark, data_dir, "clinical_notes"))


def clean_notes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned notes, built and written first when missing."""
    return Store(spark, data_dir).table(CLEAN_NOTES, lambda: compute_clean_notes(spark, data_dir))


def clean_clinical_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the note transcriptions, drop short ones and store the result."""
    return clean_notes_table(spark, data_dir)


def note_keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-word counts of the clinical keywords over the cleaned notes."""
    return text.keyword_frequency(clean_notes_table(spark, data_dir))


def note_word_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of words per cleaned note."""
    words = text.note_word_counts(clean_notes_table(spark, data_dir))
    q = exact_quantiles(words, ["words"], [0.25, 0.5, 0.75]).select(
        F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"))
    agg = words.agg(F.count(F.lit(1)).alias("count"), F.avg("words").alias("mean"),
                    F.stddev_samp("words").alias("std"), F.min("words").alias("min"),
                    F.max("words").alias("max"))
    return agg.join(F.broadcast(q), F.lit(True), "left").select(
        "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def note_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned note lengths in 30 equal-width bins."""
    return reports.equal_width_histogram(clean_notes_table(spark, data_dir), "text_length", 30)


# ---------------------------------------------------------------- quality

def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the stored feature table; raises on a fatal finding; stores findings."""
    store = Store(spark, data_dir)
    findings = quality.feature_table_checks(features_table(spark, data_dir))
    stored = store.write("validation_patient_features", findings)
    quality.raise_on_fatal(stored)
    return stored


def validate_clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the stored cleaned notes; raises when the table is empty."""
    store = Store(spark, data_dir)
    findings = quality.notes_checks(clean_notes_table(spark, data_dir))
    stored = store.write("validation_clinical_notes", findings)
    quality.raise_on_fatal(stored)
    return stored


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined findings over both stored tables, re-read from the store."""
    store = Store(spark, data_dir)
    features_table(spark, data_dir)
    clean_notes_table(spark, data_dir)
    report = quality.validation_report(
        quality.feature_table_checks(store.read(FEATURES)),
        quality.notes_checks(store.read(CLEAN_NOTES)))
    return store.write("validation_report", report)


def orphan_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows without a patient, per table; the rows themselves are set aside for repair."""
    store = Store(spark, data_dir)
    events = {t: read_raw(spark, data_dir, t) for t in tables.SOURCE_TABLES if t != "patients"}
    known = source(spark, data_dir, "patients", ["Id"])
    ids = quality.patient_ids(events, known).checkpoint()
    for name, rows in events.items():
        store.write(f"orphans/{name}", quality.orphan_rows(rows, name, ids))
    return quality.orphan_report(ids, list(events))
