"""Validation and typing of JSON scoring requests.

Bodies are parsed once into Spark's ``VARIANT`` type (``try_parse_json``), so
a field's JSON type (integer, decimal, string, null, absent) is visible to
built-in expressions and the whole validation runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import DECIMAL_PATTERN

# Required integer fields -> feature column.
INT_FIELDS = (("age", "AGE"), ("gender", "GENDER"), ("race", "RACE"), ("ethnicity", "ETHNICITY"),
              ("icu_visits", "ICU_VISITS"), ("condition_count", "CONDITION_COUNT"),
              ("medication_count", "MEDICATION_COUNT"))
# Required number fields -> feature column.
NUMBER_FIELDS = (("healthcare_expenses", "HEALTHCARE_EXPENSES"), ("income", "INCOME"),
                 ("diastolic_bp", "DIASTOLIC_BLOOD_PRESSURE"), ("heart_rate", "HEART_RATE"),
                 ("systolic_bp", "SYSTOLIC_BLOOD_PRESSURE"))
# Optional number fields -> (feature column, default when absent).
OPTIONAL_FIELDS = (("body_mass_index", "BODY_MASS_INDEX", 27.0), ("creatinine", "CREATININE", 1.0),
                   ("glucose", "GLUCOSE", 100.0))
NOTE_FIELD, NOTE_DEFAULT = "clinical_note", ""

OUTPUT_COLUMNS = ("request_id", "valid", "error", *[c for _, c in INT_FIELDS[:4]],
                  "HEALTHCARE_EXPENSES", "INCOME", "ICU_VISITS", "CONDITION_COUNT",
                  "MEDICATION_COUNT", "DIASTOLIC_BLOOD_PRESSURE", "HEART_RATE",
                  "SYSTOLIC_BLOOD_PRESSURE", "BODY_MASS_INDEX", "CREATININE", "GLUCOSE",
                  "clinical_note")

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


ALL_FIELDS = ([f for f, _ in INT_FIELDS] + [f for f, _ in NUMBER_FIELDS]
              + [f for f, _, _ in OPTIONAL_FIELDS] + [NOTE_FIELD])


def _is_numeric(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _extract(v: Column) -> list[Column]:
    """Per field: JSON type name (NULL when absent, VOID for null), text and number views."""
    cols = []
    for f in ALL_FIELDS:
        cols += [F.schema_of_variant(F.try_variant_get(v, f"$.{f}", "variant")).alias(f"k_{f}"),
                 F.try_variant_get(v, f"$.{f}", "string").alias(f"s_{f}"),
                 F.try_variant_get(v, f"$.{f}", "double").alias(f"d_{f}")]
    return cols


def _integer(f: str) -> tuple[Column, Column]:
    """(value, error) of a required integer field from the extracted columns."""
    kind, text, num = F.col(f"k_{f}"), F.col(f"s_{f}"), F.col(f"d_{f}")
    from_number = F.when(_is_numeric(kind) & (num == F.floor(num)), text.try_cast("decimal(38,0)"))
    from_text = F.when((kind == "STRING") & text.rlike(INTEGER_TEXT),
                       F.trim(text).try_cast("decimal(38,0)"))
    wide = F.coalesce(from_number, from_text)
    value = F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))
    error = (F.when(kind.isNull(), F.lit(f"{f}: missing"))
             .when(kind == "VOID", F.lit(f"{f}: null"))
             .when(value.isNull(), F.lit(f"{f}: not an integer")))
    return value, error


def _number(f: str) -> tuple[Column, Column]:
    """(value, error) of a number field from the extracted columns."""
    kind, text, num = F.col(f"k_{f}"), F.col(f"s_{f}"), F.col(f"d_{f}")
    from_text = F.when((kind == "STRING") & text.rlike(DECIMAL_PATTERN),
                       F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double"))
    value = F.coalesce(F.when(_is_numeric(kind), num), from_text)
    error = (F.when(kind.isNull(), F.lit(f"{f}: missing"))
             .when(kind == "VOID", F.lit(f"{f}: null"))
             .when(value.isNull(), F.lit(f"{f}: not a number")))
    return value, error


def parse_requests(requests: DataFrame, body: str = "body", key: str = "request_id") -> DataFrame:
    """One typed row per input row: ``request_id, valid, error, <features>, clinical_note``.

    Required fields must be present and non-null; optional numbers take their
    defaults when absent; unknown fields are ignored.  Invalid rows keep only
    ``request_id``, ``valid = false`` and the first error.  Fields are first
    extracted into plain columns, so each JSON path is read once per row.
    """
    v = F.try_parse_json(F.col(body))
    parsed = requests.select(F.col(key).alias("request_id"), F.col(body).alias("_body"),
                             v.alias("_v"))
    extracted = parsed.select("request_id", "_body", F.col("_v").isNull().alias("_bad_json"),
                              F.schema_of_variant("_v").alias("_top"), *_extract(F.col("_v")))
    values, errors = {}, []
    errors.append(F.when(F.col("_body").isNull() | (F.trim(F.col("_body")) == ""),
                         F.lit("body: empty"))
                  .when(F.col("_bad_json"), F.lit("body: not valid JSON"))
                  .when(~F.col("_top").startswith("OBJECT"), F.lit("body: not a JSON object")))
    for field, col in INT_FIELDS:
        values[col], err = _integer(field)
        errors.append(err)
    for field, col in NUMBER_FIELDS:
        values[col], err = _number(field)
        errors.append(err)
    for field, col, default in OPTIONAL_FIELDS:
        value, err = _number(field)
        absent = F.col(f"k_{field}").isNull()
        values[col] = F.when(absent, F.lit(default)).otherwise(value)
        errors.append(F.when(~absent, err))
    note_kind = F.col(f"k_{NOTE_FIELD}")
    values[NOTE_FIELD] = F.when(note_kind.isNull(), F.lit(NOTE_DEFAULT)).when(
        note_kind == "STRING", F.col(f"s_{NOTE_FIELD}"))
    errors.append(F.when(note_kind.isNotNull() & (note_kind != "STRING"),
                         F.lit(f"{NOTE_FIELD}: not a string")))
    staged = extracted.select("request_id", F.coalesce(*errors).alias("error"),
                              *[values[c].alias(c) for c in values])
    ok = F.col("error").isNull()
    return staged.select(
        "request_id", ok.alias("valid"), "error",
        *[F.when(ok, F.col(c)).alias(c) for c in OUTPUT_COLUMNS[3:]])


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id (redelivered copies are identical)."""
    return requests.dropDuplicates([key])
