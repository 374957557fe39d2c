"""Typed reads of the health-record tables and the sinks for job outputs.

Columns are bound by name and cast to the declared types below, so files that
carry extra columns or store a narrower type still give the same plan.  Only
the columns a caller asks for are selected; Catalyst then prunes the Parquet
``ReadSchema`` to exactly those columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, TS, L, DB, I = (T.StringType(), T.DateType(), T.TimestampType(),
                      T.LongType(), T.DoubleType(), T.IntegerType())

# Declared column types of every source table, in the exporter's order.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "patients": [
        ("Id", S), ("BIRTHDATE", D), ("DEATHDATE", D), ("PREFIX", S), ("FIRST", S),
        ("LAST", S), ("MARITAL", S), ("RACE", S), ("ETHNICITY", S), ("GENDER", S),
        ("CITY", S), ("STATE", S), ("ZIP", S), ("HEALTHCARE_EXPENSES", DB),
        ("HEALTHCARE_COVERAGE", DB), ("INCOME", DB)],
    "encounters": [
        ("Id", S), ("START", TS), ("STOP", TS), ("PATIENT", S), ("ORGANIZATION", S),
        ("PROVIDER", S), ("PAYER", S), ("ENCOUNTERCLASS", S), ("CODE", L),
        ("DESCRIPTION", S), ("BASE_ENCOUNTER_COST", DB), ("TOTAL_CLAIM_COST", DB),
        ("PAYER_COVERAGE", DB), ("REASONCODE", L), ("REASONDESCRIPTION", S)],
    "conditions": [
        ("START", S), ("STOP", S), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L),
        ("DESCRIPTION", S)],
    "medications": [
        ("START", TS), ("STOP", TS), ("PATIENT", S), ("PAYER", S), ("ENCOUNTER", S),
        ("CODE", L), ("DESCRIPTION", S), ("BASE_COST", DB), ("PAYER_COVERAGE", DB),
        ("DISPENSES", L), ("TOTALCOST", DB), ("REASONCODE", L), ("REASONDESCRIPTION", S)],
    "observations": [
        ("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CATEGORY", S), ("CODE", S),
        ("DESCRIPTION", S), ("VALUE", S), ("UNITS", S), ("TYPE", S)],
    "procedures": [
        ("START", TS), ("STOP", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L),
        ("DESCRIPTION", S), ("BASE_COST", DB), ("REASONCODE", L), ("REASONDESCRIPTION", S)],
    "immunizations": [
        ("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L), ("DESCRIPTION", S),
        ("BASE_COST", DB)],
    "allergies": [
        ("START", D), ("STOP", D), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", L),
        ("SYSTEM", S), ("DESCRIPTION", S), ("TYPE", S), ("CATEGORY", S),
        ("REACTION1", L), ("DESCRIPTION1", S), ("SEVERITY1", S)],
    "imaging_studies": [
        ("Id", S), ("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("SERIES_UID", S),
        ("BODYSITE_CODE", L), ("BODYSITE_DESCRIPTION", S), ("MODALITY_CODE", S),
        ("MODALITY_DESCRIPTION", S), ("SOP_CODE", S), ("SOP_DESCRIPTION", S),
        ("PROCEDURE_CODE", L)],
    "clinical_notes": [
        ("note_id", L), ("patient_id", S), ("description", S), ("medical_specialty", S),
        ("sample_name", S), ("transcription", S), ("keywords", S)],
    "score_requests": [
        ("request_id", L), ("received_at", TS), ("channel", S), ("body", S)],
}

SOURCE_TABLES = ("patients", "encounters", "conditions", "medications", "observations",
                 "procedures", "immunizations", "allergies", "imaging_studies",
                 "clinical_notes")

# Text tokens that CSV exports use for a missing value.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def schema_of(name: str) -> T.StructType:
    """Declared schema of a source table."""
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The table as stored, with no casts (used for inventories)."""
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return (spark.read.option("header", True).option("escape", '"')
                .option("multiLine", name == "clinical_notes")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    return spark.read.parquet(path)


def typed(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Bind ``columns`` (default: all declared) by name and cast to declared types.

    A declared column that the file lacks is an error, as in a typed read.
    """
    wanted = columns or [c for c, _ in SCHEMAS[name]]
    types = dict(SCHEMAS[name])
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise ValueError(f"table {name!r} lacks columns {missing}")
    out = []
    for c in wanted:
        target = types.get(c)
        col = F.col(f"`{c}`")
        if target is None or df.schema[c].dataType == target:
            out.append(col)
        elif isinstance(df.schema[c].dataType, T.StringType):
            # Text exports: NA tokens are missing values, others cast leniently.
            cleaned = F.when(F.trim(col).isin(*NA_TOKENS), None).otherwise(col)
            out.append(cleaned.try_cast(target).alias(c) if target != S else cleaned.alias(c))
        else:
            out.append(col.cast(target).alias(c))
    return df.select(*out)


def resolve_column(df: DataFrame, candidates: tuple[str, ...]) -> str:
    """The first of ``candidates`` that ``df`` has (exact name, then any case)."""
    present = list(df.columns)
    for c in candidates:
        if c in present:
            return c
    lower = {c.lower(): c for c in present}
    for c in candidates:
        if c.lower() in lower:
            return lower[c.lower()]
    raise ValueError(f"none of {list(candidates)} in {present}")


def normalise_names(df: DataFrame, upper: bool = False) -> DataFrame:
    """Rename columns to lower case (or upper case) with spaces as underscores."""
    def norm(c: str) -> str:
        c = c.strip().replace(" ", "_")
        return c.upper() if upper else c.lower()
    return df.toDF(*[norm(c) for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with declared column types."""
    return typed(read_raw(spark, data_dir, name, fmt), name, columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                single_file: bool = False) -> None:
    """Write ``df`` as Parquet or header CSV.

    ``single_file`` is for small, bounded outputs such as exports of a fixed
    number of rows; it funnels the rows through one task.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    if fmt == "csv":
        (writer.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    else:
        writer.parquet(path)


def table_inventory(spark: SparkSession, data_dir: str,
                    tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Row and column count of each source table as stored."""
    parts = []
    for name in tables:
        raw = read_raw(spark, data_dir, name)
        parts.append(raw.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), F.col("rows"),
                             F.lit(len(raw.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
