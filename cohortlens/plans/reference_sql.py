"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes the job of the same name over views
named after the source tables.  Files may use the derived relations
``patient_features`` and ``clinical_notes_clean``; :func:`reference_sql`
prepends their definitions.  The test suite runs these in DuckDB and compares
them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

# Relations other files may use, and the file defining each.
DERIVED = {"patient_features": "patient_features", "clinical_notes_clean": "clean_clinical_notes"}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


# Files that embed other files' complete statements, by placeholder.
EMBEDDED = {"VALIDATE_FEATURE_TABLE": "validate_feature_table",
            "VALIDATE_CLEAN_NOTES": "validate_clean_notes",
            "NOTE_TERMS": "note_terms", "NOTE_VOCABULARY": "note_vocabulary"}


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _body(name)
    for placeholder, source in EMBEDDED.items():
        if placeholder in body:
            body = body.replace(placeholder, reference_sql(source))
    ctes = []
    for relation, source in DERIVED.items():
        if source != name and re.search(rf"\b{relation}\b", body):
            ctes.append(f"{relation} AS ({_body(source)})")
    if not ctes:
        return body
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ", ".join(ctes) + ", " + body[5:]
    return "WITH " + ", ".join(ctes) + "\n" + body
