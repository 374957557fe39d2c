"""Shared Spark session and data folders for the tests.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
Every test session stores job outputs in a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortlens.session import STORE_CONF, build_session

SOURCE_VIEWS = ("patients", "encounters", "conditions", "medications", "observations",
                "procedures", "immunizations", "allergies", "imaging_studies",
                "clinical_notes", "score_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf = {"spark.sql.shuffle.partitions": "8", STORE_CONF: os.path.join(scratch, "store")}
    session = build_session("local[*]", "cohortlens-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str):
    """DuckDB connection with a view per source table of ``folder``."""
    import duckdb
    con = duckdb.connect()
    for t in SOURCE_VIEWS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if value != value:
            return "nan"
        return round(value, digits) + 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return normalise(value.item(), digits)
    return value


def same_rows(left: list[tuple], right: list[tuple], digits: int = 6) -> bool:
    """Multiset equality of rows, doubles compared after rounding."""
    def key(rows):
        return sorted((tuple(normalise(v, digits) for v in r) for r in rows),
                      key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                          for x in t))
    return key(left) == key(right)
