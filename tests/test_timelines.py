"""Merged stays and as-of readings against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from cohortlens.functions.columns import numeric_value
from cohortlens.operators import timelines
from cohortlens.operators.features import KEY_LABS
from cohortlens.plans.outcomes import readmission_intervals, vitals_around_medication
from tests.conftest import data_dir

NOON = dt.datetime(2020, 3, 1, 12)


def day(n, hours=0):
    return NOON + dt.timedelta(days=n - 1, hours=hours)


def test_nested_and_touching_stays(spark):
    rows = [("p", "inpatient", day(a), day(b)) for a, b in ((1, 10), (3, 5), (10, 12), (20, 21))]
    rows += [rows[0], ("p", "emergency", day(2), None), ("p", "emergency", day(4), day(3)), ("p", "wellness", day(1), day(2))]
    got = timelines.readmissions(spark.createDataFrame(rows, "PATIENT string, ENCOUNTERCLASS string, START timestamp, STOP timestamp"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("p", "inpatient", day(1), day(12), day(20), 8), ("p", "inpatient", day(20), day(21), None, None),
        ("p", "emergency", day(2), day(2), day(4), 2), ("p", "emergency", day(4), day(4), None, None)], key=str)


def stays_by_hand(rows):
    groups = defaultdict(list)
    for patient, kind, start, stop in rows:
        if kind in ("inpatient", "emergency"):
            groups[patient, kind].append((start, max(start, stop or start)))
    out = []
    for key, spans in groups.items():
        merged = []
        for start, stop in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stop)
            else:
                merged.append([start, stop])
        for (a, b), following in zip(merged, [*merged[1:], None]):
            out.append((*key, a, b, following and following[0], following and (following[0].date() - b.date()).days))
    return sorted(out, key=str)


def test_long_histories_cross_months(spark):
    random.seed(2)
    rows = []
    for _ in range(3000):
        start = day(random.randint(1, 2000), random.randint(0, 23))
        rows.append((random.choice("abcc"), random.choice(["inpatient", "emergency", "other"]), start,
                     random.choice([None, start + dt.timedelta(hours=random.randint(-5, 60)), start + dt.timedelta(days=random.choice([1, 1, 90]))])))
    table = spark.createDataFrame(rows, "PATIENT string, ENCOUNTERCLASS string, START timestamp, STOP timestamp")
    sparse = [r for i, r in enumerate(rows) if i % 10 == 0]
    assert sorted(map(tuple, timelines.readmissions(table).collect()), key=str) == stays_by_hand(rows)
    assert sorted(map(tuple, timelines.readmissions(table.limit(0)).collect())) == []
    few = timelines.readmissions(spark.createDataFrame(sparse, table.schema)).collect()
    assert sorted(map(tuple, few), key=str) == stays_by_hand(sparse)


def around_by_hand(starts, readings):
    by_key = defaultdict(list)
    for patient, lab, at, value in readings:
        by_key[patient, lab].append((at, value))
    out = []
    for patient, drug, at in set(starts):
        for lab in KEY_LABS:
            known = by_key[patient, lab]
            before = max((r for r in known if r[0] <= at), default=(None, None))
            later = min((r[0] for r in known if r[0] > at), default=None)
            after = max((v for t, v in known if t == later), default=None)
            out.append((patient, drug, at, lab, before[1], before[0], after, later))
    return sorted(out, key=str)


def test_heart_rate_example(spark):
    observed = [("p", "Heart rate", day(1, h), v) for h, v in ((-4, "80"), (-3, "90"), (-3, "95"), (-2, "70"), (-2, "n/a"))]
    got = timelines.vitals_around_starts(
        spark.createDataFrame([("p", "Drug", day(1, -3))] * 2, "PATIENT string, DESCRIPTION string, START timestamp"),
        spark.createDataFrame(observed, "PATIENT string, DESCRIPTION string, DATE timestamp, VALUE string")).collect()
    assert len(got) == len(KEY_LABS)
    assert [(r.before, r.after) for r in got if r.lab == "Heart rate"] == [(95.0, 70.0)]
    assert all(r.before is None and r.after_date is None for r in got if r.lab != "Heart rate")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables_equal_a_plain_search(spark, folder):
    path = data_dir(folder)
    encounters = spark.read.parquet(f"{path}/encounters.parquet").select("PATIENT", "ENCOUNTERCLASS", "START", "STOP")
    got = readmission_intervals(spark, path).collect()
    assert sorted(map(tuple, got), key=str) == stays_by_hand(map(tuple, encounters.collect()))
    readings = spark.read.parquet(f"{path}/observations.parquet").select(
        "PATIENT", "DESCRIPTION", "DATE", numeric_value("VALUE").alias("v")).where("v is not null")
    kept = [tuple(r) for r in readings.collect() if r.DESCRIPTION in KEY_LABS]
    starts = spark.read.parquet(f"{path}/medications.parquet").select("PATIENT", "DESCRIPTION", "START")
    got = vitals_around_medication(spark, path).collect()
    assert sorted(map(tuple, got), key=str) == around_by_hand(map(tuple, starts.collect()), kept)
