"""Planted second registrations, and a placeholder name that many records share."""

from __future__ import annotations

import datetime as dt
import random

from cohortlens.operators.linkage import candidate_pairs, duplicate_links

SCHEMA = ("Id string, FIRST string, LAST string, BIRTHDATE date, GENDER string, RACE string, ETHNICITY string, MARITAL string, "
          "STATE string, CITY string, ZIP string")


def people(count):
    """Made-up people from few names, so that strangers share some."""
    rng = random.Random(4)
    return [(f"p{i:04d}", f"F{rng.randrange(60)}", f"L{rng.randrange(90)}", dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(20_000)),
             rng.choice("MF"), rng.choice("abc"), rng.choice("xy"), rng.choice("MSD"), f"S{rng.randrange(5)}", f"C{rng.randrange(50)}",
             f"{rng.randrange(300):05d}") for i in range(count)]


def test_second_registrations_are_found(spark):
    rows = people(800)
    again = []
    for i, (key, first, last, born, *rest) in enumerate(rows[:200]):
        faulty = [(last, first, born, *rest), (first, last + "x", born, *rest), (first, last, born + dt.timedelta(1), *rest),
                  (first, last, born, *rest[:-2], None, None)][i % 4]
        again.append((f"{key}-2", *faulty))
    table = spark.createDataFrame(rows + again + rows[:50], SCHEMA)
    got = {(r.Id_a, r.Id_b): r.probability for r in duplicate_links(table).collect()}
    right = {(a, b) for a, b in got if b == f"{a}-2"}
    assert len(right) >= 190 and len(right) >= 0.95 * len(got) and min(got.values()) >= 0.5
    assert duplicate_links(table.limit(0)).count() == 0


def test_large_blocks_are_not_compared_pair_by_pair(spark):
    born = dt.date(1900, 1, 1)
    rows = [(f"u{i:04d}", "UNKNOWN", "UNKNOWN", born, "M", None, "x", "S", "S1", f"C{i % 3}", None) for i in range(600)]
    table = spark.createDataFrame([(r[0], r[1], r[2], "UNKNOWN\nUNKNOWN", *r[3:]) for r in rows],
                                  SCHEMA.replace("LAST string", "LAST string, NAMES string"))
    pairs = candidate_pairs(table, 100).collect()
    assert {(r.Id_a, r.Id_b) for r in pairs} == {(f"u{i % 3:04d}", f"u{i:04d}") for i in range(3, 600)}
