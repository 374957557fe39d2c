"""Plain-language risk drivers listed for each patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_FLAGS = "No major risk flags"

# Risk flags in display order: (flag text, rule on the feature row).
RISK_RULES = (
    ("Age > 75", lambda: F.col("AGE") > 75),
    ("ICU Visits", lambda: F.col("ICU_VISITS") > 0),
    ("High Condition Count", lambda: F.col("CONDITION_COUNT") > 5),
    ("Low Income", lambda: F.col("INCOME") < 30000),
    ("Hypertension", lambda: F.col("SYSTOLIC_BLOOD_PRESSURE") > 160),
    ("High Medication Load", lambda: F.col("MEDICATION_COUNT") > 8),
)


def flag_array():
    """Array of the flags whose rule holds, or the single 'no flags' entry."""
    flags = F.array_compact(F.array(*[F.when(rule(), F.lit(text)) for text, rule in RISK_RULES]))
    return F.when(F.size(flags) == 0, F.array(F.lit(NO_FLAGS))).otherwise(flags)


def risk_flags(features: DataFrame) -> DataFrame:
    """``Id, position, flag`` for each distinct patient Id (copies are identical)."""
    per_patient = features.dropDuplicates(["Id"]).select("Id", flag_array().alias("_f"))
    return per_patient.select("Id", F.posexplode("_f").alias("pos", "flag")).select(
        "Id", (F.col("pos") + 1).cast("int").alias("position"), "flag")


def flagged(features: DataFrame) -> DataFrame:
    """``Id, DECEASED, flagged``: 1 when any real flag applies."""
    per_patient = features.dropDuplicates(["Id"])
    any_flag = F.size(F.array_compact(F.array(*[F.when(rule(), F.lit(1))
                                                 for _, rule in RISK_RULES]))) > 0
    return per_patient.select("Id", "DECEASED", any_flag.cast("int").alias("flagged"))
