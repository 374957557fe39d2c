"""Typed reads, CSV round trips and column resolution."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortlens.sources.tables import (normalise_names, read_table, resolve_column, schema_of,
                                       write_table)


def test_csv_round_trip_keeps_multiline_notes(spark):
    # Made-up note text for the test, with quotes, commas and line breaks.
    rows = [(1, "p1", "d", " Surgery", "s", 'Line one,\n"quoted" line two', None),
            (2, None, "d", "x", "s", "plain", "a, b")]
    notes = spark.createDataFrame(rows, schema_of("clinical_notes"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_table(notes, os.path.join(folder, "clinical_notes.csv"), fmt="csv")
    back = read_table(spark, folder, "clinical_notes", fmt="csv").orderBy("note_id").collect()
    assert [tuple(r) for r in back] == rows


def test_csv_na_tokens_become_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "immunizations.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("DATE,PATIENT,ENCOUNTER,CODE,DESCRIPTION,BASE_COST\n")
        fh.write("2020-01-01 00:00:00,p1,e1,5,Flu,NA\n")
        fh.write("2020-01-02 00:00:00,p2,e2,6,Flu,12.5\n")
    got = read_table(spark, folder, "immunizations", fmt="csv").orderBy("PATIENT").collect()
    assert got[0].BASE_COST is None and got[1].BASE_COST == 12.5 and got[1].CODE == 6


def test_missing_declared_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("x",)], "Id string").write.parquet(os.path.join(folder, "patients.parquet"))
    with pytest.raises(ValueError):
        read_table(spark, folder, "patients")


def test_resolve_and_normalise(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "BASE_COST double, cost double")
    assert resolve_column(df, ("TOTALCOST", "BASE_COST", "COST")) == "BASE_COST"
    assert resolve_column(df, ("TOTALCOST", "COST")) == "cost"
    with pytest.raises(ValueError):
        resolve_column(df, ("NONE",))
    named = spark.createDataFrame([(1, 2)], "`Patient Id` int, `Heart rate` int")
    assert normalise_names(named).columns == ["patient_id", "heart_rate"]
    assert normalise_names(named, upper=True).columns == ["PATIENT_ID", "HEART_RATE"]
