"""Jobs with reference SQL give the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cohortlens.plans.catalog import jobs
from cohortlens.plans.reference_sql import available, reference_sql
from tests.conftest import data_dir, duck, same_rows

# Job names whose reference file has a different name.
JOB_FOR_FILE = {"patient_features": "build_patient_features"}



def _compare(spark, folder: str, name: str) -> None:
    job = jobs()[JOB_FOR_FILE.get(name, name)]
    got = [tuple(r) for r in job(spark, folder).collect()]
    con = duck(folder)
    want = con.execute(reference_sql(name)).fetchall()
    assert len(got) == len(want), (name, len(got), len(want))
    assert same_rows(got, want, digits=6), name


@pytest.mark.parametrize("name", available())
def test_matches_reference_sf001(spark, name):
    _compare(spark, data_dir("sf0.01"), name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_odd(spark, name):
    _compare(spark, data_dir("odd"), name)
