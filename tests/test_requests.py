"""Request parsing on made-up bodies, and stream restarts against batch results."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.operators.requests import parse_requests
from cohortlens.streaming import requests as stream

# Made-up request bodies for the test; not real patients.
GOOD = {"age": 52, "gender": 0, "race": 2, "ethnicity": 1, "healthcare_expenses": 15362.77,
        "income": 14647.0, "icu_visits": 1, "condition_count": 12, "medication_count": 15,
        "diastolic_bp": 65.1, "heart_rate": 70.3, "systolic_bp": 102.5}


def _body(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body, ensure_ascii=False)


CASES = [
    (1, _body(), True),
    (2, _body(age="61"), True),                       # integer as text
    (3, _body(age=61.0), True),                       # zero fraction
    (4, _body(age=61.5), False),                      # fraction in an integer field
    (5, _body(age="two"), False),                     # word
    (6, _body(age=None), False),                      # null required field
    (7, _body(age=...), False),                       # missing required field
    (8, _body(extra="x"), True),                      # unknown field ignored
    (9, _body()[:40], False),                         # truncated JSON
    (10, "", False),                                  # blank body
    (11, None, False),                                # null body
    (12, _body(income="61.5"), True),                 # number as text
    (13, _body(glucose=110.0, clinical_note="fièvre"), True),
    (14, "[1, 2]", False),                            # not an object
    (15, _body(body_mass_index="heavy"), False),      # word in an optional number
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, b) for i, b, _ in CASES], "request_id long, body string")
    out = {r.request_id: r for r in parse_requests(df).collect()}
    for i, _, valid in CASES:
        assert out[i].valid is valid, (i, out[i].error)
        assert (out[i].error is None) == valid
        if not valid:
            assert out[i].AGE is None and out[i].clinical_note is None
    assert out[2].AGE == 61 and out[3].AGE == 61 and out[12].INCOME == 61.5
    assert (out[1].BODY_MASS_INDEX, out[1].CREATININE, out[1].GLUCOSE) == (27.0, 1.0, 100.0)
    assert out[1].clinical_note == "" and out[13].clinical_note == "fièvre"
    assert out[13].GLUCOSE == 110.0


def _write_files(folder, rows, parts):
    for i, chunk in enumerate(parts):
        table = pa.table({"request_id": [rows[j][0] for j in chunk],
                          "received_at": [dt.datetime(2024, 1, 1)] * len(chunk),
                          "channel": ["api"] * len(chunk),
                          "body": [rows[j][1] for j in chunk]})
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))


def test_stream_restart_writes_each_id_once(spark):
    rows = [(i, b) for i, b, _ in CASES]
    rows_with_copies = rows + rows[:5]          # redelivered copies, arriving later
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    _write_files(land, rows_with_copies, [list(range(8))])
    valid, quarantine = os.path.join(scratch, "valid"), os.path.join(scratch, "quarantine")
    ckpt = os.path.join(scratch, "ckpt")
    handler = stream.validation_handler(valid, quarantine)
    stream.run_stream(spark, land, ckpt, handler, max_files_per_trigger=1)
    # Restart after more files arrive (copies of earlier ids among them).
    _write_files(land, rows_with_copies, [list(range(8)), list(range(8, len(rows_with_copies)))])
    stream.run_stream(spark, land, ckpt, handler, max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    stream.run_stream(spark, land, ckpt, handler, max_files_per_trigger=1)
    schema = parse_requests(spark.createDataFrame([], "request_id long, body string")).schema
    got = (stream.read_output(spark, valid, schema)
           .unionByName(stream.read_output(spark, quarantine, schema)).collect())
    want = parse_requests(spark.createDataFrame(rows, "request_id long, body string")).collect()
    assert sorted(r.request_id for r in got) == sorted(r.request_id for r in want)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
