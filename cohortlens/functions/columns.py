"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, allowing white
# space around it; group 1 is the number itself.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Runs of white space, Unicode-aware (no-break and other Unicode spaces), plus
# the ASCII separator controls that Python's str.split also treats as space.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# A word character for keyword boundaries and tokens: letter, digit, underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

DEFAULT_AS_OF = "2025-01-01"


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def numeric_value(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else NULL.

    Stricter than a cast: ``NaN``, ``1d``, ``72 bpm``, ``98,6``, ``<5`` and
    ``120/80`` are missing, while `` 81.0 `` and ``1e2`` are numbers.
    """
    text = col_(c)
    number = F.regexp_extract(text, DECIMAL_PATTERN, 1)
    return F.when(text.rlike(DECIMAL_PATTERN), number.try_cast("double"))


def patient_age(birth: str | Column, death: str | Column,
                as_of: str | dt.date = DEFAULT_AS_OF) -> Column:
    """Whole 365-day years from birth to death, or to ``as_of`` when alive.

    Not calendar age: born 1980-01-10 and alive on 2025-01-01 gives 45.
    Negative when the birth date lies after the end date.
    """
    end = F.coalesce(col_(death), F.lit(str(as_of)).cast("date"))
    return F.floor(F.datediff(end, col_(birth)) / F.lit(365)).cast("int")


def outcome_label(death: str | Column) -> Column:
    """1 when a death date is present, else 0."""
    return col_(death).isNotNull().cast("int")


def clip_range(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; a missing value stays missing."""
    x = col_(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def map_values(c: str | Column, mapping: dict, default) -> Column:
    """Look up each value in ``mapping``; anything else (or NULL) gives ``default``."""
    x = col_(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(x == key, F.lit(value)) if expr is None
                else expr.when(x == key, F.lit(value)))
    return expr.otherwise(F.lit(default))


def gender_code(c: str | Column) -> Column:
    """M -> 0, F -> 1, anything else -> 0 (the feature table's coding)."""
    return map_values(c, {"M": 0, "F": 1}, 0).cast("int")


def gender_label(c: str | Column) -> Column:
    """Feature code back to the label the reports show."""
    return map_values(c, {0: "Male", 1: "Female"}, "Unknown")


def clean_text(c: str | Column) -> Column:
    """Lower-case, collapse every white-space run to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), WHITESPACE_RUN, " "))


def word_count(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters; 0 for empty text."""
    return F.regexp_count(col_(c), F.lit(r"(?U)[^\s\x1c-\x1f]+")).cast("long")


def keyword_pattern(keyword: str) -> str:
    """Whole-word, case-insensitive, Unicode-aware pattern for ``keyword``."""
    from re import escape
    return rf"(?iu)(?<!{WORD_CHAR}){escape(keyword)}(?!{WORD_CHAR})"


def keyword_count(c: str | Column, keyword: str) -> Column:
    """Whole-word occurrences of ``keyword`` in the text (0 for NULL text)."""
    return F.coalesce(F.regexp_count(col_(c), F.lit(keyword_pattern(keyword))),
                      F.lit(0)).cast("long")


def service_risk_level(p: str | Column) -> Column:
    """Scoring-service tiers: > 0.5 HIGH, > 0.2 MEDIUM, else LOW."""
    x = col_(p)
    return F.when(x > 0.5, "HIGH").when(x > 0.2, "MEDIUM").otherwise("LOW")


def dashboard_risk_tier(p: str | Column) -> Column:
    """Risk-page tiers: < 0.3 LOW RISK, < 0.6 MODERATE, else HIGH RISK."""
    x = col_(p)
    return F.when(x < 0.3, "LOW RISK").when(x < 0.6, "MODERATE").otherwise("HIGH RISK")


def sigmoid(c: str | Column) -> Column:
    """Logistic function of a column."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_(c)))
