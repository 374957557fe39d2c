"""People registered more than once under different ids, found despite errors.

Only records that share a sharp key are compared, so work follows the number of
likely pairs.  Each field then speaks for or against a match with a weight: how
often it agrees in matching pairs (learned by expectation maximisation, without any
known match) over how often it would agree between any two people (from the
frequencies of its values).
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields that agree or don't, besides the names and the day of birth.
PLAIN_FIELDS = ("GENDER", "RACE", "ETHNICITY", "MARITAL", "STATE", "CITY", "ZIP")
FIELDS = ("NAMES", "BIRTHDATE", *PLAIN_FIELDS)
DIFFERENT, EQUAL, CLOSE = range(3)
# Records of larger blocks, such as those with placeholder names, aren't compared with each other.
BLOCK_RECORDS = 200
ROUNDS = 100


def _both(*columns: str | Column) -> Column:
    """A key of several values; null when one of them is missing."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    known = reduce(lambda a, b: a & b, [c.isNotNull() for c in columns])
    return F.when(known, F.xxhash64(*columns))


def agreement(a: str, b: str) -> list[Column]:
    """How far the records in two struct columns agree in each field; null where a value is missing.

    Names are close when one of the two is shared, in either place, and days of
    birth when they follow each other.
    """
    def level(same: Column, near: Column) -> Column:
        return F.when(same, EQUAL).when(near, CLOSE).when(same.isNotNull(), DIFFERENT)

    names = F.arrays_overlap(F.array(f"{a}.FIRST", f"{a}.LAST"), F.array(f"{b}.FIRST", f"{b}.LAST"))
    apart = F.abs(F.datediff(f"{a}.BIRTHDATE", f"{b}.BIRTHDATE"))
    plain = [F.col(f"{a}.{c}") == F.col(f"{b}.{c}") for c in PLAIN_FIELDS]
    levels = [level(F.col(f"{a}.NAMES") == F.col(f"{b}.NAMES"), names), level(apart == 0, apart == 1),
              *[level(same, F.lit(False)) for same in plain]]
    return [c.alias(f) for c, f in zip(levels, FIELDS)]


def candidate_pairs(records: DataFrame, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """``Id_a``, ``Id_b`` and the agreement of records that share a key.

    Two of names, day of birth and postcode must agree, names in any order; the
    first name is enough beside the day of birth.  In blocks of more than
    ``block_records`` a record is compared with the first one that equals it in all
    fields, which still connects all of them.
    """
    keys = F.array_compact(F.array(_both("NAMES", "ZIP"), _both("NAMES", "BIRTHDATE"), _both("FIRST", "BIRTHDATE")))
    keyed = records.select(F.struct(*records.columns).alias("a"), F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = keyed.join(sizes, "key")
    small, large = blocks.where(F.col("size") <= block_records), blocks.where(F.col("size") > block_records)
    pairs = small.join(small.select("key", F.col("a").alias("b")), "key").where("a.Id < b.Id").select("a", "b")
    alike = large.groupBy(*[F.col(f"a.{c}").alias(c) for c in records.columns if c != "Id"]).agg(F.min("a.Id").alias("Id"))
    same = F.xxhash64(*[F.col(f"a.{c}") for c in records.columns if c != "Id"])
    first = alike.select(F.struct(*records.columns).alias("a")).select(F.col("a").alias("first"), same.alias("same"))
    stars = large.withColumn("same", same).join(first, "same").where("first.Id < a.Id").select(F.col("first").alias("a"), F.col("a").alias("b"))
    return pairs.unionByName(stars).select(F.col("a.Id").alias("Id_a"), F.col("b.Id").alias("Id_b"), *agreement("a", "b")) \
        .dropDuplicates(["Id_a", "Id_b"])


def chance_agreement(records: DataFrame) -> np.ndarray:
    """Per field, how likely two people differ, are equal or are close by chance."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                                 for c in (*FIELDS, "FIRST", "LAST")]))
    counts = records.select(values.alias("v")).where("v.value is not null").groupBy("v.field", "v.value").agg(F.count("*").cast("double").alias("n"))
    # One more agreeing pair keeps unseen agreement possible.
    share = (F.sum(F.col("n") * (F.col("n") - 1)) + 1) / (F.sum("n") * F.sum("n") + 1)
    equal = {r[0]: r[1] for r in counts.groupBy("field").agg(share).collect()}
    close = {"NAMES": equal.get("FIRST", 0.5) + equal.get("LAST", 0.5), "BIRTHDATE": 2 * equal.get("BIRTHDATE", 0.5)}
    table = np.array([[1.0, equal.get(f, 0.5), close.get(f, 0.0)] for f in FIELDS])
    table[:, DIFFERENT] = np.maximum(1 - table[:, 1:].sum(axis=1), 0.01)
    return table


def match_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, people: int) -> tuple[float, np.ndarray]:
    """Log odds of a match before any comparison, and what each field's agreement adds.

    ``patterns`` has the agreement per field, -1 where unknown, of ``counts`` pairs.
    Pairs that were never compared count as different people.
    """
    everyone = max(people * (people - 1) / 2, 1.0)
    match = np.tile([0.1, 0.8, 0.1], (len(chance), 1))
    share = min(0.5, counts.sum() / 2 / everyone)
    for _ in range(ROUNDS):
        weights = np.log(match) - np.log(np.maximum(chance, 1e-12))
        start = np.log(share / (1 - share))
        score = start + sum(np.where(p >= 0, w[p], 0.0) for p, w in zip(patterns.T, weights))
        matches = counts / (1 + np.exp(-np.clip(score, -500, 500)))
        share = min(0.5, (matches.sum() + 0.5) / everyone)
        seen = np.array([[matches[p == level].sum() for level in (DIFFERENT, EQUAL, CLOSE)] for p in patterns.T])
        match = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    return float(start), weights


def duplicate_links(people: DataFrame, at_least: float = 0.5, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """Pairs of records that are probably one person: ``Id_a``, ``Id_b`` and ``probability``.

    ``people`` has the columns of the patients table; repeated rows of an id count
    once.  Only agreement patterns, of which there are few, reach the driver.
    """
    names = F.when(F.col("FIRST").isNotNull() & F.col("LAST").isNotNull(),
                   F.concat_ws("\n", F.least("FIRST", "LAST"), F.greatest("FIRST", "LAST")))
    records = people.dropDuplicates(["Id"]).select("Id", "FIRST", "LAST", names.alias("NAMES"), "BIRTHDATE", *PLAIN_FIELDS).checkpoint()
    pairs = candidate_pairs(records, block_records).checkpoint()
    found = pairs.groupBy(*FIELDS).agg(F.count("*")).fillna(-1).collect()
    if not found:
        return pairs.select("Id_a", "Id_b", F.lit(1.0).alias("probability"))
    table = np.array(found, np.int64)
    start, weights = match_weights(table[:, :-1], table[:, -1].astype(float), chance_agreement(records), records.count())
    terms = [F.coalesce(F.get(F.array(*map(F.lit, w.tolist())), F.col(f)), F.lit(0.0)) for f, w in zip(FIELDS, weights)]
    probability = 1 / (1 + F.exp(-reduce(add, terms, F.lit(start))))
    return pairs.select("Id_a", "Id_b", probability.alias("probability")).where(F.col("probability") >= at_least)
