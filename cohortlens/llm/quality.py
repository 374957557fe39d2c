"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Each document is measured once.  Quantile sketches of every measure are built
per language and source; being mergeable, they combine to one sketch per
language and one for the whole corpus.  The limits of a group are blended with
those of the wider one, and count for more the more documents the group has.  A
source can't move far beyond its language, so one that holds only junk doesn't
make junk usual.  A document is rejected when a measure lies outside the limits.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import (IS_SPACE, mix, range_hashes, slices, utf8, window_hashes,
                                      word_ranges)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
           "n_upper long, n_letters long, n_marks long, n_lines long"

# Documents that fail these are rejected whatever their group looks like.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Per measure: the least spread assumed, so that groups of almost identical
# documents don't reject ordinary variation.
MIN_SPREAD = {
    "symbols_per_word": 0.02,
    "marks_per_word": 0.05,
    "upper_share": 0.03,
    "dup_line_share": 0.05,
    "repeat_share": 0.05,
    "word_length": 0.5,
}
SPREADS = 4.0
# A group of this many documents counts as much as the wider group around it.
EVEN_DOCUMENTS = 50
# How far a source's limits may lie beyond its language's, as a share of the
# distance between the language's quartile and its limit.
SOURCE_MOVE = 0.5
SKETCH_SIZE = 400
# Limits of up to this many groups are sent to every task, so texts stay where they are.
BROADCAST_GROUPS = 100_000

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each document."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key equals another, and an earlier one, of its document."""
    keys = mix(keys + mix(docs.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def measure_batch(texts: pa.Array) -> pa.Array:
    """The measures of every text, as a struct array; null counts as empty."""
    data, offsets = utf8(texts)
    count = len(offsets) - 1
    starts, ends, docs = word_ranges(data, offsets)
    head = (data & 0xC0) != 0x80

    newline = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([offsets[:-1], newline + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - (data[end - 1] == 10) if len(begin) else end[:0]
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[filled], end[filled]
    line_docs = np.searchsorted(offsets, begin, side="right") - 1
    _, line_again = _repeated(range_hashes(data, begin, end), line_docs)

    windows, first = window_hashes(range_hashes(data, starts, ends), docs, 3)
    again, _ = _repeated(windows, docs[first])
    covered = np.zeros(len(starts), bool)
    for i in range(3):
        covered[first[again] + i] = True

    capital = (data >= ord("A")) & (data <= ord("Z"))
    small = (data >= ord("a")) & (data <= ord("z"))
    per_doc = [
        np.bincount(docs, minlength=count),
        _sums(head & ~IS_SPACE[data], offsets),
        _sums(_SYMBOLS[data], offsets),
        np.bincount(line_docs[line_again], minlength=count),
        np.bincount(docs[covered], minlength=count),
        _sums(capital, offsets),
        _sums(capital | small, offsets),
        _sums(_MARKS[data], offsets),
        np.bincount(line_docs, minlength=count),
    ]
    names = [f.split()[0] for f in MEASURES.split(", ")]
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in per_doc], names)


def _measures(texts: pa.Array) -> pa.Array:
    whole = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [measure_batch(part.column("text")) for part in slices([whole])]
    return pa.concat_arrays(parts) if parts else measure_batch(texts)


def measure(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``more``, the raw counts and ``base_failed`` of every document."""
    # Called nondeterministic so that filters on the counts don't count again.
    count = F.arrow_udf(_measures, MEASURES).asNondeterministic()
    counted = docs.select("doc_id", "lang", "source", *more, count(docs["text"]).alias("counts"))
    counted = counted.select(*counted.columns[:-1], "counts.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", base_failed)


def _ratios() -> dict[str, Column]:
    """The measures that are compared within a group; null for texts without words."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "upper_share": F.col("n_upper") / F.nullif(F.col("n_letters"), F.lit(0)),
        "dup_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def group_limits(measured: DataFrame, even: int = EVEN_DOCUMENTS, spreads: float = SPREADS) -> DataFrame:
    """The accepted range of every measure per language and source.

    Only documents that pass the base rules shape the limits.  Returns one row
    per (``lang``, ``source``) with a ``limits`` struct of ``<measure>_low`` and
    ``<measure>_high`` (and ``<measure>_reach``, the distance from quartile to
    limit).  Of ``n`` documents, a group's own range has the weight
    ``n / (n + even)``; the rest is the range of its language, and for languages
    that of the corpus.  A source that makes up over a quarter of its language
    shapes the language's range too.
    """
    names = list(MIN_SPREAD)
    sketched = measured.groupBy("lang", "source").agg(
        F.count_if(~F.col("base_failed")).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), ratio), SKETCH_SIZE).alias(name)
          for name, ratio in _ratios().items()])
    sketched = sketched.checkpoint()

    def ranges(groups: DataFrame, keys: list[str], name: str) -> DataFrame:
        fields = [(F.col("n") / (F.col("n") + even)).alias("weight")]
        for m in names:
            low, high = (F.when(F.kll_sketch_get_n_double(m) > 0, F.kll_sketch_get_quantile_double(m, F.lit(q)))
                         for q in (0.25, 0.75))
            reach = spreads * F.greatest(high - low, F.lit(MIN_SPREAD[m]))
            fields += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high"), reach.alias(f"{m}_reach")]
        return groups.select(*keys, F.struct(*fields).alias(name))

    def merged(keys: list[str]) -> DataFrame:
        return sketched.groupBy(*keys).agg(F.sum("n").alias("n"),
                                           *[F.kll_merge_agg_double(m).alias(m) for m in names])

    def blended(own: str, wider: str, move: float | None = None) -> Column:
        """``own`` and ``wider`` by weight; ``own`` at most ``move`` reaches beyond ``wider``."""
        weight, fields = F.col(f"{own}.weight"), []
        for m in names:
            reach = F.col(f"{wider}.{m}_reach")
            for side, nearest, sign in (("low", F.greatest, -1), ("high", F.least, 1)):
                mine, around = F.col(f"{own}.{m}_{side}"), F.col(f"{wider}.{m}_{side}")
                if move is not None:
                    mine = F.when(mine.isNotNull(), nearest(mine, around + sign * move * reach))
                fields.append(F.coalesce(weight * mine + (1 - weight) * around, around).alias(f"{m}_{side}"))
            fields.append(F.coalesce(F.col(f"{own}.{m}_reach"), reach).alias(f"{m}_reach"))
        return F.struct(*fields)

    by_source = ranges(sketched, ["lang", "source"], "own")
    by_lang = ranges(merged(["lang"]), ["lang"], "spoken").crossJoin(ranges(merged([]), [], "corpus")) \
        .select(F.col("lang").alias("of_lang"), blended("spoken", "corpus").alias("language"))
    return by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left") \
        .select("lang", "source", blended("own", "language", SOURCE_MOVE).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``outliers``, the measures outside their group's range, and ``kept``."""
    limits = limits.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits")
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                           & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    outside = [F.when(~ratio.between(F.col(f"limits.{m}_low"), F.col(f"limits.{m}_high")), F.lit(m))
               for m, ratio in _ratios().items()]
    return joined.withColumn("outliers", F.array_compact(F.array(*outside))) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0)) \
        .drop("limit_lang", "limit_source", "limits")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns per row: the raw counts, ``base_failed`` (too few words, or mostly
    repeated three-word windows), ``outliers`` (measures far outside the spread
    of the document's language and source) and ``kept``.  Null languages and
    sources form groups of their own.  Null and empty texts have no words and
    are rejected.  Repeated rows are judged each, other columns are ignored,
    and an empty table gives an empty result.
    """
    measured = measure(docs).checkpoint()
    return judge(measured, group_limits(measured))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns unchanged.

    Every row is judged by its own text, whatever its ``doc_id``.  Texts are
    counted twice, for the limits and for the verdict, and never shuffled.
    """
    limits = group_limits(measure(docs)).checkpoint()
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    return judge(measure(docs, F.struct("*").alias("row")), limits).where("kept").select("row.*")
