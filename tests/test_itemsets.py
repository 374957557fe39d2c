"""Frequent condition sets against an enumeration of all sets."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import pytest

from cohortlens.operators.itemsets import condition_sets, frequent_sets
from cohortlens.plans.outcomes import comorbidity_sets
from tests.conftest import data_dir


def by_hand(rows):
    held = defaultdict(set)
    for patient, condition in rows:
        held[patient].add(condition)
    found = Counter(s for own in held.values() for k in range(1, 5) for s in combinations(sorted(own), k))
    share = {s: n / len(held) for s, n in found.items()}
    return {(*s, *[None] * (4 - len(s))): (n, share[s], share[s] / prod(share[x,] for x in s))
            for s, n in found.items() if len(s) > 1 and 100 * n >= len(held)}


def same(got, want):
    assert {tuple(r)[:4] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert tuple(r)[4:] == pytest.approx(want[tuple(r)[:4]])


def test_two_of_four_patients(spark):
    rows = [("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("2", "B"), ("3", "A"), ("4", "a")]
    table = spark.createDataFrame(rows, "PATIENT string, DESCRIPTION string")
    got = condition_sets(table).collect()
    assert [(r.condition_1, r.condition_2, r.condition_3, r.patients, r.support) for r in got] == [("A", "B", None, 2, 0.5)]
    assert got[0].lift == pytest.approx(4 / 3)
    assert frequent_sets(table.limit(0), "PATIENT", "DESCRIPTION", 4).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_conditions_equal_an_enumeration(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/conditions.parquet").select("PATIENT", "DESCRIPTION")
    same(comorbidity_sets(spark, data_dir(folder)).collect(), by_hand(map(tuple, rows.collect())))
