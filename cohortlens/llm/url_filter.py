"""Exact allow and block decisions for URLs from cascades of Bloom filters.

A rule names a host, with all its subdomains, and the beginning of a path.  Every
URL has few keys that a rule could equal, and all keys of the corpus together are
known when the filter is built.  So the first Bloom filter of a list holds the
listed keys, the second the keys of the corpus that the first lets through by
mistake, the third the listed keys that the second lets through, and so on until
no mistake is left.  For every key of the corpus the cascade is then exact, and
URLs are judged where they lie, without joining them to the lists.

Long lists are cut into parts by hash.  A task reads the parts that its keys fall
into and keeps only a few, so lists may be of any length.
"""

from __future__ import annotations

import functools
import io
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import mix
from cohortlens.llm.token_shards import open_store

LISTS = ("allow", "block")
# Listed keys in one part of a cascade, which then takes a few megabytes.
PART_KEYS = 1_000_000
# Parts that a task keeps in memory.
PARTS_HELD = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Bloom:
    """A Bloom filter over pairs of 64-bit hashes."""

    def __init__(self, first: np.ndarray, second: np.ndarray, mistakes: float, salt: int):
        self.hashes = max(1, round(-math.log2(mistakes)))
        self.bits = max(64, math.ceil(len(first) * self.hashes / math.log(2)))
        self.salt = np.uint64(salt)
        held = np.zeros(self.bits, bool)
        for at in self._places(first, second):
            held[at] = True
        self.packed = np.packbits(held)

    def _places(self, first: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
        a, b = mix(first ^ mix(np.array([self.salt]))), mix(second + self.salt) | np.uint64(1)
        for i in range(self.hashes):
            yield ((a + np.uint64(i) * b) % np.uint64(self.bits)).astype(np.int64)

    def hits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Which keys the filter lets through."""
        out = np.ones(len(first), bool)
        for at in self._places(first, second):
            out &= (self.packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        return out


def build_cascade(listed: np.ndarray, others: np.ndarray, mistakes: float) -> list[Bloom]:
    """Filters that tell the ``listed`` keys from all ``others`` without a mistake.

    Both are rows of two hashes.  ``mistakes`` is the share of other keys that the
    first filter may let through; the later ones let half through.
    """
    levels, held, tested = [], listed, others
    while True:
        levels.append(Bloom(held[:, 0], held[:, 1], 0.5 if levels else mistakes, len(levels)))
        passed = tested[levels[-1].hits(tested[:, 0], tested[:, 1])]
        if not len(passed):
            return levels
        held, tested = passed, held


def is_listed(levels: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first filter that stops it decides."""
    out = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.arange(len(keys))
    for number, level in enumerate(levels):
        passed = level.hits(keys[open_, 0], keys[open_, 1])
        out[open_[~passed]] = number % 2 == 1
        open_ = open_[passed]
    return out


def _save(levels: list[Bloom], folder: str) -> str:
    """Write a cascade under a name that no other attempt uses."""
    out, name = io.BytesIO(), f"{uuid.uuid4().hex}.cascade"
    np.savez(out, *[level.packed for level in levels],
             sizes=np.array([(level.hashes, level.bits, int(level.salt)) for level in levels], np.int64))
    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/{name}") as file:
        file.write(out.getvalue())
    return name


@functools.lru_cache(maxsize=PARTS_HELD)
def _load(folder: str, name: str) -> list[Bloom]:
    store, base = open_store(folder)
    with store.open_input_file(f"{base}/{name}") as file:
        stored = np.load(io.BytesIO(file.read()))
    levels = []
    for number, (hashes, bits, salt) in enumerate(stored["sizes"].tolist()):
        level = Bloom.__new__(Bloom)
        level.hashes, level.bits, level.salt, level.packed = hashes, bits, np.uint64(salt), stored[f"arr_{number}"]
        levels.append(level)
    return levels


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of a URL; empty where there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def _labels(host: Column) -> Column:
    """Number of dot-separated labels of a host."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _hashes(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("first"), F.xxhash64(F.lit("second"), key).alias("second"))


def _pairs(column: pa.StructArray) -> np.ndarray:
    return np.column_stack([column.field(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1)])


class UrlFilter:
    """The rules of an allow and a block list as cascades for one table of URLs.

    ``urls`` has a column ``url``; ``rules`` has ``host``, ``path`` and ``verdict``
    (``allow`` or ``block``).  A rule holds for its host and all subdomains if the
    URL's path starts with the rule's.  Repeated rules count once; a rule in both
    lists blocks; rules with a null or an empty host are ignored.  The cascades go
    to ``folder``, which all executors must share.  The filter is exact for the URLs
    it was built for.
    """

    def __init__(self, urls: DataFrame, rules: DataFrame, folder: str):
        self.folder = folder
        rules = rules.where("host <> '' and path is not null and verdict in ('allow', 'block')") \
            .select("verdict", "host", "path").distinct()
        # Rules have few shapes: the labels of the host and the length of the path.
        self.shapes = sorted(tuple(r) for r in rules.select(_labels(F.col("host")), F.length("path")).distinct().collect())
        self.files: dict[tuple[str, int], str] = {}
        self.parts = 1
        if not self.shapes:
            return
        n_rules = rules.count()
        self.parts = -(-n_rules // PART_KEYS)
        keys = urls.select(F.explode(self.keys(*split_url(F.col("url")))).alias("key"))
        mistakes = min(0.5, max(n_rules / max(keys.count(), 1), 2.0 ** -40))
        key = _hashes(F.concat("host", "path"))
        listed = rules.select("verdict", key.alias("key"), F.lit(True).alias("listed"))
        self._write(listed, mistakes)
        # Whatever the first filters let through is a listed key or a mistake.
        first = self._tester()
        lists = F.array(*[F.when(F.col("hits").bitwiseAND(1 << i) > 0, F.lit(name)) for i, name in enumerate(LISTS)])
        passed = keys.select(_hashes(F.col("key")).alias("key")).withColumn("hits", first(F.array("key"))[0]) \
            .where("hits > 0").distinct() \
            .select(F.explode(F.array_compact(lists)).alias("verdict"), "key", F.lit(False).alias("listed"))
        self._write(listed.unionByName(passed), mistakes)

    def _write(self, keys: DataFrame, mistakes: float) -> None:
        """Build the cascade of every list and part from its keys."""
        folder = self.folder

        def build(group: pa.Table) -> pa.Table:
            hashes = _pairs(group.column("key").combine_chunks())
            listed = group.column("listed").to_numpy()
            order = np.lexsort((~listed, hashes[:, 1], hashes[:, 0]))
            hashes, listed = hashes[order], listed[order]
            # A listed key that the corpus holds too comes twice, the listed one first.
            new = np.append(True, np.any(hashes[1:] != hashes[:-1], axis=1))
            levels = build_cascade(hashes[listed & new], hashes[~listed & new], mistakes)
            return pa.table({"verdict": group.column("verdict")[:1], "part": group.column("part")[:1],
                             "file": [_save(levels, folder)]})

        parts = keys.withColumn("part", F.pmod(F.col("key.first"), F.lit(self.parts)).cast("long")) \
            .groupBy("verdict", "part").applyInArrow(build, "verdict string, part long, file string")
        self.files = {(r["verdict"], r["part"]): r["file"] for r in parts.collect()}

    def _tester(self):
        """A function of an array of hashed keys that tells, bit by bit, which lists hold each."""
        folder, files, parts = self.folder, self.files, self.parts

        @F.arrow_udf("array<int>")
        def test(keys: pa.Array) -> pa.Array:
            hashes = _pairs(keys.flatten())
            part = (hashes[:, 0].view(np.int64) % parts).astype(np.int64)
            found = np.zeros(len(hashes), np.int32)
            for (verdict, number), file in files.items():
                own = np.flatnonzero(part == number)
                if len(own):
                    found[own] |= is_listed(_load(folder, file), hashes[own]).astype(np.int32) << LISTS.index(verdict)
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(keys.value_lengths())), pa.int32()), pa.array(found))

        return test

    def keys(self, host: Column, path: Column) -> Column:
        """The keys of a URL that rules could equal: an ending of its host and a beginning of its path."""
        shapes = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length"))
                           for labels, length in self.shapes])
        fitting = F.filter(shapes, lambda s: (host != "") & (_labels(host) >= s["labels"]) & (F.length(path) >= s["length"]))
        return F.transform(fitting, lambda s: F.concat(
            F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.left(path, s["length"])))

    def judge(self, urls: DataFrame, key: str, otherwise: str = "allow") -> DataFrame:
        """``key, host, path, rule, verdict`` for every row of ``urls``.

        The longest rule that holds decides; of equally long ones, that with the
        longer host.  Without any, ``rule`` is null and ``verdict`` is ``otherwise``.
        A null URL, or one without ``://``, has an empty host that no rule fits.
        Repeated rows are judged each; other columns are ignored.
        """
        host, path = split_url(urls["url"])
        rows = urls.select(urls[key].alias("key"), host.alias("host"), path.alias("path"))
        if not self.shapes:
            return rows.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"),
                               F.lit(otherwise).alias("verdict"))
        rows = rows.withColumn("keys", self.keys(F.col("host"), F.col("path")))
        rows = rows.withColumn("lists", self._tester()(F.transform("keys", _hashes)))
        held = F.filter(F.zip_with("keys", "lists", lambda k, found: F.struct(
            F.length(k).alias("length"), F.length(F.substring_index(k, "/", 1)).alias("host"), k.alias("rule"),
            found.alias("found"))), lambda x: x["found"] > 0)
        best = F.array_max(held)
        verdict = F.when(best["found"] >= 2, "block").when(best["found"] == 1, "allow").otherwise(otherwise)
        return rows.select(F.col("key").alias(key), "host", "path", best["rule"].alias("rule"), verdict.alias("verdict"))
