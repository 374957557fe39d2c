"""Features refreshed delivery by delivery against a full rebuild."""

from __future__ import annotations

import os

from cohortlens.operators.features import patient_features
from cohortlens.plans.cohort import refresh_patient_features, source
from cohortlens.plans.store import FEATURE_TABLES
from cohortlens.streaming.deliveries import EVENT_TABLES
from tests.conftest import data_dir, same_rows


def files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_every_delivery_equals_a_rebuild_and_is_read_once(spark, tmp_path):
    tables = {t: source(spark, data_dir("sf0.001"), t) for t in FEATURE_TABLES}
    people = tables["patients"].orderBy("Id")
    folder, arrived = str(tmp_path), {t: df.limit(0) for t, df in tables.items()}
    # Some events come before their patients, and the last delivery has none at all.
    for part, patients in enumerate((people.limit(30), people.limit(30), people)):
        arrived["patients"] = patients
        patients.coalesce(1).write.mode("overwrite").parquet(f"{folder}/patients.parquet")
        old = files(folder) - files(f"{folder}/patients.parquet")
        for t in EVENT_TABLES if part < 2 else ():
            rows = tables[t].where(f"pmod(hash(PATIENT, CODE{', ENCOUNTER' if t != 'encounters' else ''}), 2) = {part}")
            arrived[t] = arrived[t].unionByName(rows)
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/{t}.parquet")
        # Earlier files become unreadable: a second look at them would fail.
        for path in old:
            os.truncate(path, 0)
        got = refresh_patient_features(spark, folder)
        want = patient_features(*(arrived[t] for t in FEATURE_TABLES))
        assert got.columns == want.columns and same_rows(got.collect(), want.collect())


def test_whole_tables_give_the_stored_features(spark):
    folder = data_dir("odd")
    got = refresh_patient_features(spark, folder)
    want = patient_features(*(source(spark, folder, t) for t in FEATURE_TABLES))
    assert same_rows(got.collect(), want.collect())
    assert same_rows(refresh_patient_features(spark, folder).collect(), want.collect())
