"""Feature table edge cases computed by hand, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.operators import features as feat
from cohortlens.sources.tables import schema_of


def _df(spark, name, rows):
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def tables(spark):
    d = dt.date
    patients = _df(spark, "patients", [
        {"Id": "p1", "BIRTHDATE": d(1950, 1, 1), "DEATHDATE": d(2020, 1, 1), "GENDER": "M",
         "INCOME": 10000.0, "HEALTHCARE_EXPENSES": 1.0, "RACE": "white"},
        {"Id": "p2", "BIRTHDATE": d(1980, 1, 10), "GENDER": "F", "INCOME": None,
         "HEALTHCARE_EXPENSES": 2.0, "RACE": None},
        {"Id": "p3", "BIRTHDATE": d(2000, 6, 15), "GENDER": None, "INCOME": 30000.0,
         "HEALTHCARE_EXPENSES": 3.0},
    ])
    ts = dt.datetime(2010, 1, 1)
    encounters = _df(spark, "encounters", [
        {"PATIENT": "p1", "ENCOUNTERCLASS": "inpatient", "START": ts},
        {"PATIENT": "p1", "ENCOUNTERCLASS": "emergency", "START": ts},
        {"PATIENT": "p1", "ENCOUNTERCLASS": "wellness", "START": ts},
        {"PATIENT": "p2", "ENCOUNTERCLASS": "Emergency", "START": ts},
        {"PATIENT": "p9", "ENCOUNTERCLASS": "inpatient", "START": ts},
    ])
    conditions = _df(spark, "conditions", [
        {"PATIENT": "p1", "DESCRIPTION": "x", "START": "2010-01-01"},
        {"PATIENT": "p1", "DESCRIPTION": "x", "START": "2010-01-01"},
    ])
    medications = _df(spark, "medications", [])
    observations = _df(spark, "observations", [
        {"PATIENT": "p1", "DESCRIPTION": "Diastolic Blood Pressure", "VALUE": "20"},
        {"PATIENT": "p1", "DESCRIPTION": "Diastolic Blood Pressure", "VALUE": "40"},
        {"PATIENT": "p1", "DESCRIPTION": "Diastolic Blood Pressure", "VALUE": "n/a"},
        {"PATIENT": "p2", "DESCRIPTION": "Diastolic Blood Pressure", "VALUE": "90"},
    ])
    return patients, encounters, conditions, medications, observations


def test_feature_rows(tables):
    out = {r["Id"]: r for r in feat.patient_features(*tables).collect()}
    assert set(out) == {"p1", "p2", "p3"}
    p1, p2, p3 = out["p1"], out["p2"], out["p3"]
    assert (p1.AGE, p1.DECEASED, p1.GENDER, p1.ICU_VISITS, p1.CONDITION_COUNT) == (70, 1, 0, 2, 2)
    assert p1.DIASTOLIC_BLOOD_PRESSURE == 40.0
    assert (p2.AGE, p2.GENDER, p2.ICU_VISITS) == (45, 1, 0)
    assert p2.INCOME == 20000.0
    assert p2.DIASTOLIC_BLOOD_PRESSURE == 90.0
    assert (p3.AGE, p3.GENDER, p3.ICU_VISITS, p3.CONDITION_COUNT, p3.MEDICATION_COUNT) == (24, 0, 0, 0, 0)
    assert p3.DIASTOLIC_BLOOD_PRESSURE == 60.0
    assert list(feat.patient_features(*tables).columns) == list(feat.FEATURE_COLUMNS)


def test_repeated_patient_rows_stay(spark, tables):
    patients, *rest = tables
    doubled = patients.unionByName(patients.where("Id = 'p1'"))
    out = feat.patient_features(doubled, *rest).where("Id = 'p1'").collect()
    assert len(out) == 2 and out[0] == out[1]


def test_numeric_value_is_strict(spark):
    from cohortlens.functions.columns import numeric_value
    vals = ["82", " 81.0 ", "1e2", "-3.5", ".5", "NaN", "72 bpm", "98,6", "<5", "120/80", "", None,
            "1d", "inf"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(numeric_value("v")).collect()]
    assert got == [82.0, 81.0, 100.0, -3.5, 0.5] + [None] * 9


def test_age_floor_and_negative(spark):
    from cohortlens.functions.columns import patient_age
    rows = [(dt.date(1980, 1, 10), None), (dt.date(2025, 1, 2), None), (None, None),
            (dt.date(1950, 1, 1), dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "b date, d date")
    assert [r[0] for r in df.select(patient_age("b", "d")).collect()] == [45, -1, None, 70]


def test_lab_means_and_counts(tables):
    _, encounters, conditions, medications, observations = tables
    labs = {r.PATIENT: r for r in feat.lab_means(observations).collect()}
    assert labs["p1"].DIASTOLIC_BLOOD_PRESSURE == 30.0 and labs["p1"].GLUCOSE is None
    icu = {r.PATIENT: r.ICU_VISITS for r in feat.acute_visit_counts(encounters).collect()}
    assert icu == {"p1": 2, "p9": 1}
    ev = {r.PATIENT: (r.CONDITION_COUNT, r.MEDICATION_COUNT)
          for r in feat.event_counts(conditions, medications).collect()}
    assert ev == {"p1": (2, 0)}


def test_medians_interpolate(spark, tables):
    med = {r.feature: (r.median, r.missing)
           for r in feat.feature_medians(feat.unfilled_features(*tables)).collect()}
    assert med["INCOME"] == (20000.0, 1)
    assert med["DIASTOLIC_BLOOD_PRESSURE"] == (60.0, 1)
    assert med["HEART_RATE"] == (None, 3)
