"""Data-quality checks for the feature table and the cleaned notes.

All checks on a table share one aggregation (one scan); the single result
row is unpivoted into ``check, column, severity, violations, passed``.
Only ``fatal`` findings stop a run (:func:`raise_on_fatal`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_TABLE_COLUMNS = 14

# Inclusive bounds of the range checks and their severities.
RANGE_CHECKS = (
    ("AGE", 0, 120, "error"),
    ("DIASTOLIC_BLOOD_PRESSURE", 40, 150, "warning"),
    ("SYSTOLIC_BLOOD_PRESSURE", 60, 250, "warning"),
    ("HEART_RATE", 30, 200, "warning"),
)
DOMAIN_CHECKS = (("DECEASED", (0, 1)), ("GENDER", (0, 1)))
NOT_NULL_COLUMNS = ("Id", "AGE", "GENDER", "DECEASED", "ICU_VISITS", "CONDITION_COUNT",
                    "MEDICATION_COUNT")
MIN_NOTE_LENGTH = 100


class FatalValidationError(RuntimeError):
    """A fatal data-quality check failed."""


def _findings(df: DataFrame, checks: list[tuple[str, str, str, Column]]) -> DataFrame:
    """One aggregate computing every check, unpivoted to one row per check."""
    agg = df.agg(*[expr.cast("long").alias(f"_c{i}") for i, (_, _, _, expr) in enumerate(checks)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"),
                 F.lit(sev).alias("severity"), F.col(f"_c{i}").alias("violations"))
        for i, (check, column, sev, _) in enumerate(checks)]))
    out = agg.select(rows.alias("r")).select("r.*")
    return out.select("check", "column", "severity",
                      F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
                      (F.coalesce("violations", F.lit(0)) == 0).alias("passed"))


def feature_table_checks(features: DataFrame) -> DataFrame:
    """Shape, uniqueness, range, domain and not-null checks of the feature table."""
    cols = set(features.columns)
    n = F.count(F.lit(1))
    shape_bad = (F.lit(1) if len(features.columns) != FEATURE_TABLE_COLUMNS
                 else F.when(n == 0, 1).otherwise(0))
    # Rows beyond the first per Id; NULL ids count as equal to each other.
    dupes = n - F.count_distinct(F.struct(F.col("Id")))
    checks: list[tuple[str, str, str, Column]] = [
        ("shape", "-", "fatal", shape_bad),
        ("unique", "Id", "error", dupes),
    ]
    for col, lo, hi, sev in RANGE_CHECKS:
        if col in cols:
            x = F.col(col)
            checks.append(("range", col, sev, F.count_if(x.isNotNull() & ~x.between(lo, hi))))
    for col, allowed in DOMAIN_CHECKS:
        x = F.col(col)
        checks.append(("domain", col, "error", F.count_if(x.isNull() | ~x.isin(*allowed))))
    for col in NOT_NULL_COLUMNS:
        checks.append(("not_null", col, "error", F.count_if(F.col(col).isNull())))
    return _findings(features, checks)


def notes_checks(notes: DataFrame, min_length: int = MIN_NOTE_LENGTH) -> DataFrame:
    """Non-empty table, no NULL transcription, no text at or below ``min_length``."""
    n = F.count(F.lit(1))
    length = F.col("text_length")
    return _findings(notes, [
        ("non_empty", "-", "fatal", F.when(n == 0, 1).otherwise(0)),
        ("not_null", "transcription", "error", F.count_if(F.col("transcription").isNull())),
        ("min_length", "text_length", "warning",
         F.count_if(length.isNull() | (length <= min_length))),
    ])


def validation_report(feature_findings: DataFrame, note_findings: DataFrame) -> DataFrame:
    """Both tables' findings with a ``table`` column."""
    return (feature_findings.select(F.lit("patient_features").alias("table"), "*")
            .unionByName(note_findings.select(F.lit("clinical_notes").alias("table"), "*")))


def raise_on_fatal(findings: DataFrame) -> DataFrame:
    """Raise :class:`FatalValidationError` when a fatal check failed.

    The findings are tiny (one row per check), so they are collected.
    """
    rows = findings.collect()
    failed = [r for r in rows if r["severity"] == "fatal" and not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check']}/{r['column']}" for r in failed)
        raise FatalValidationError(f"fatal data-quality check failed: {names}")
    return findings


def _patient_column(df: DataFrame) -> str:
    return "PATIENT" if "PATIENT" in df.columns else "patient_id"


def patient_ids(events: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    """``table_name, id, rows, known`` for every patient id that an event table holds.

    Rows are counted per id before they meet the patients, so one id may hold any
    share of a table.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.col(_patient_column(df)).alias("id")) for name, df in events.items()]
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name", "id").agg(F.count("*").alias("rows"))
    known = patients.select(F.col("Id").alias("id"), F.lit(True).alias("known")).where("id is not null").distinct()
    return counts.join(known, "id", "left").select("table_name", "id", "rows", F.coalesce("known", F.lit(False)).alias("known"))


def orphan_rows(df: DataFrame, name: str, ids: DataFrame) -> DataFrame:
    """The rows of a table, unchanged, whose patient id is unknown."""
    lost = ids.where((F.col("table_name") == name) & F.col("id").isNotNull() & ~F.col("known"))
    return df.join(lost, df[_patient_column(df)] == lost["id"], "left_semi")


def orphan_report(ids: DataFrame, names: list[str]) -> DataFrame:
    """``table_name, rows, rows_without_id, orphan_rows, orphan_patients``, also for empty tables."""
    lost = F.col("id").isNotNull() & ~F.col("known")
    found = ids.groupBy("table_name").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("id").isNull(), F.col("rows"))).alias("rows_without_id"),
        F.sum(F.when(lost, F.col("rows"))).alias("orphan_rows"), F.count_if(lost).alias("orphan_patients"))
    listed = ids.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
    return listed.join(found, "table_name", "left").select(
        "table_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "rows_without_id", "orphan_rows", "orphan_patients")])
