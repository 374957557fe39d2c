"""Groups the spellings of a word: each form points to a far more frequent one nearby.

Comparing all words with all others grows with the square of the vocabulary.
Here letters are first hashed to a few symbols, which turns near words into equal
or near ones over a small alphabet.  There the full neighbourhood of one edit is
small enough to write down, and joining it with the reduced words that exist gives
every candidate.  Candidates are then compared as they are spelled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import slices

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
# Letters are hashed to this many symbols.  Fewer make neighbourhoods smaller and
# let more unlike words meet.
SYMBOLS = 4
# A spelling gives way to one that is at least this many times as frequent.
DOMINANCE = 2
# Bytes of reduced words whose neighbourhoods are written at once.
SLICE_BYTES = 256 << 10

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.array([0xD6E8FEB86659FD93 * (2 * i + 1) % (1 << 64) for i in range(SYMBOLS)], np.uint64)


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters, with A to Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(F.coalesce(docs["text"], F.lit("")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def frequent_words(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough to judge."""
    return runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= min_count)


def _powers(count: int, step: np.uint64) -> np.ndarray:
    out = np.full(count, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` with ``sizes[i]`` numbers for each ``i``."""
    return np.arange(int(sizes.sum())) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def neighbourhoods(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of reduced words and of all that is one edit away from them.

    Returns the hash of every word, and for all neighbours the number of their
    word and their hash.  A word's hash is the sum of its symbols' values, each
    times a power for its place, so an edit changes it by one term and one factor.
    """
    lengths = np.diff(offsets)
    longest = int(lengths.max(initial=0))
    power = _powers(longest + 2, _STEP)
    place = _spread(np.zeros(len(lengths), np.int64), lengths)
    terms = _VALUES[data] * power[place]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
    own = sums[offsets[1:]] - sums[offsets[:-1]]
    word = np.repeat(np.arange(len(lengths)), lengths)
    before, behind = sums[:-1] - sums[offsets[word]], sums[offsets[word + 1]] - sums[1:]
    found = [(word, before + behind * _BACK)]
    for value in _VALUES:
        found.append((word, before + value * power[place] + behind))
        found.append((word, before + value * power[place] + (terms + behind) * _STEP))
        found.append((np.arange(len(lengths)), own + value * power[lengths]))
    return own, np.concatenate([w for w, _ in found]), np.concatenate([h for _, h in found])


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's letters as symbols with offsets, and as a set of 64 bits."""
    text = words.to_pylist()
    points = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.uint64)
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, text), np.int64, len(text)))])
    letters = np.bitwise_or.reduceat(np.uint64(1) << points % np.uint64(64), offsets[:-1])
    return (points * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(SYMBOLS), offsets, letters


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word"):
        symbols, offsets, letters = _symbols(batch.column("word"))
        place = _spread(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
        own = np.add.reduceat(_VALUES[symbols] * _powers(int(place.max()) + 1, _STEP)[place], offsets[:-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.view(np.int64)), pa.array(letters.view(np.int64))],
                                         names=["word", "n", "reduced", "letters"])


def _surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word", SLICE_BYTES):
        symbols, offsets, _ = _symbols(batch.column("word"))
        own, word, near = neighbourhoods(symbols, offsets)
        order = np.lexsort((near, word))
        word, near = word[order], near[order]
        new = np.append(True, (word[1:] != word[:-1]) | (near[1:] != near[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(own[word[new]].view(np.int64)), pa.array(near[new].view(np.int64))],
                                         names=["reduced", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all words exactly one letter apart, each pair both ways.

    ``words`` has distinct, non-empty ``word`` with their ``n``.  One letter is
    inserted, deleted or replaced.
    """
    words = words.select("word", "n").mapInArrow(_reduce, "word string, n long, reduced long, letters long").checkpoint()
    # Words that share a reduced form share its neighbourhood, which is written once.
    reduced = words.groupBy("reduced").agg(F.min("word").alias("word"))
    around = reduced.select("word").mapInArrow(_surround, "reduced long, near long").where("reduced <= near")
    meeting = around.join(reduced.select(F.col("reduced").alias("near")), "near")
    a = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "reduced", F.col("letters").alias("a_letters"))
    b = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("reduced").alias("near"), "letters")
    # One edit changes the set of letters by two at most, which is quick to see.
    alike = ((F.col("reduced") < F.col("near")) | (F.col("a") < F.col("b"))) \
        & (F.bit_count(F.col("a_letters").bitwiseXOR(F.col("letters"))) <= 2) & (F.levenshtein("a", "b", 1) == 1)
    pairs = a.join(meeting, "reduced").join(b, "near").where(alike)

    def way(word: str, other: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(f"{word}_n").alias("n"), F.col(other).alias("other"),
                        F.col(f"{other}_n").alias("other_n"))

    return pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("pair")).select("pair.*")


def spelling_groups(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Point every word to the frequent word that it probably misspells.

    ``words`` has distinct words with their counts ``n``.  A word's ``form`` is the
    most frequent word one letter away, ties going to the first in code-point
    order, if that is at least ``dominance`` (two or more) times as frequent.
    Returns ``word, form, root, n, n_near, form_n``: ``root`` ends the chain of
    forms, and ``n_near`` counts the words one letter away.  A word without a form
    is its own root.  An empty table gives an empty result.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, so that chains of forms end soon")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    form = F.col("best.n") * -1 >= F.col("n") * dominance
    groups = words.select("word", "n").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.other")).alias("form"),
        F.when(form, -F.col("best.n")).alias("form_n")).checkpoint()
    # Counts grow by ``dominance`` from link to link, which bounds a chain's length,
    # and every round doubles the links that a root skips.
    most = groups.agg(F.max("n")).first()[0] or 1
    roots = groups.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most, dominance), 1))) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return groups.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
