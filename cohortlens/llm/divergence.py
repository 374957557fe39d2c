"""How far the vocabulary of each source departs from the rest of its language.

The texts are read twice.  The first pass finds the terms that enough documents
of a language hold.  These are sorted, cut into ranges, and every range becomes a
minimal acyclic transducer.  The second pass streams the texts' terms through
them, which gives counts per ordinal.  Ordinals follow the order of the terms,
so from there on no term has to be moved or compared again.

The vocabulary grows with the corpus.  Therefore no task holds all of it: terms
travel to the transducer of their range, after equal ones have been combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.textbatch import slices, utf8, word_ranges
from cohortlens.llm.transducer import Transducer

# Terms are runs of ASCII letters and of bytes of characters beyond ASCII; the other bytes lie between them.
GAP = np.ones(256, bool)
GAP[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
# Bytes of text whose equal terms are combined before they leave their task.
SLICE_BYTES = 8 << 20
# Documents of a language that must hold a term.
MIN_DOCS = 10
# Terms reported for each source.
TOP_TERMS = 10
# Bytes of vocabulary in a range; its transducer takes some 50 times that while it is built.
RANGE_BYTES = 4 << 20
# Combined terms of the texts that are sent through one transducer, about.
RANGE_ROWS = 1_000_000
# Probabilities are whole parts of this number.
SCALE = 1_000_000_000


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def term_counts(docs: DataFrame, groups: list[str], per_document: bool = False) -> DataFrame:
    """``groups..., term, n``: how often the terms of a group occur, or how many documents hold them.

    A to Z count as lower case.  ``groups`` are text columns without nulls.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            data, offsets = utf8(batch.column("text"))
            data = LOWER[data]
            starts, ends, doc = word_ranges(data, offsets, GAP)
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(data[~GAP[data]])]).dictionary_encode()
            number, size = pieces.indices.to_numpy().astype(np.int64), max(len(pieces.dictionary), 1)
            rows = list(zip(*(batch.column(g).to_pylist() for g in groups)))
            names = list(dict.fromkeys(rows))
            numbered = {name: i for i, name in enumerate(names)}
            own = np.fromiter(map(numbered.__getitem__, rows), np.int64, len(rows))
            if per_document:
                held, _ = _distinct(doc * size + number)
                doc, number = held // size, held % size
            found, n = _distinct(own[doc] * size + number)
            place = pa.array(found // size)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([name[i] for name in names], pa.string()).take(place) for i in range(len(groups))),
                 pieces.dictionary.take(pa.array(found % size)).cast(pa.large_string()).cast(pa.string()), pa.array(n)],
                names=[*groups, "term", "n"])

    schema = "".join(f"{g} string, " for g in groups) + "term string, n long"
    return docs.select(*groups, "text").mapInArrow(count, schema).groupBy(*groups, "term").agg(F.sum("n").alias("n"))


def _key() -> Column:
    """Language and term as bytes that sort by language, then term; no text holds the byte 255."""
    return F.concat(F.col("lang").cast("binary"), F.lit(b"\xff"), F.col("term").cast("binary"))


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term`` of the terms that at least ``min_docs`` documents of a language hold."""
    return term_counts(docs, ["lang"], per_document=True).where(F.col("n") >= min_docs).select("lang", "term")


def _through_transducer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recount one range: its sorted vocabulary comes first, then the terms of the texts."""
    def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8), offsets - offsets[0]

    vocabulary, transducer = [], None
    base = TaskContext.get().partitionId() << 40
    for batch in batches:
        listed = batch.column("n").is_null().to_numpy(zero_copy_only=False)
        split = int(listed.sum())
        if split:
            vocabulary.append(batch.slice(0, split).column("key"))
            # The vocabulary goes on as well, so that ordinals can be read as terms.
            at = base + sum(map(len, vocabulary)) - split
            yield pa.RecordBatch.from_arrays(
                [*(batch.slice(0, split).column(c) for c in ("lang", "source", "term", "n")),
                 pa.array(np.arange(at, at + split))], names=["lang", "source", "term", "n", "ordinal"])
        if split == batch.num_rows:
            continue
        if transducer is None:
            terms = pa.concat_arrays([v.cast(pa.large_binary()) for v in vocabulary]) if vocabulary \
                else pa.array([], pa.large_binary())
            transducer = Transducer(*flat(terms)) if len(terms) else None
            if transducer is None:
                return
        rows = batch.slice(split)
        ordinal = transducer.ordinals(*flat(rows.column("key")))
        hit = pa.array(np.flatnonzero(ordinal >= 0))
        none = pa.nulls(len(hit), pa.string())
        yield pa.RecordBatch.from_arrays(
            [rows.column("lang").take(hit), rows.column("source").take(hit), none, rows.column("n").take(hit),
             pa.array(base + ordinal[ordinal >= 0])], names=["lang", "source", "term", "n", "ordinal"])


def recount(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of every kept term in every source, by ordinal.

    Returns ``lang, source, ordinal, n``, and one row per kept term with its
    ``term`` and null ``source`` and ``n``.
    """
    size = vocabulary.agg(F.sum(F.octet_length("term") + F.octet_length("lang"))).first()[0] or 0
    found = term_counts(docs, ["lang", "source"]).checkpoint()
    none = F.lit(None).cast("string")
    rows = vocabulary.select("lang", none.alias("source"), "term", F.lit(None).cast("long").alias("n")).unionByName(found)
    spread = max(docs.sparkSession.sparkContext.defaultParallelism, size // RANGE_BYTES + 1, found.count() // RANGE_ROWS + 1)
    return rows.withColumn("key", _key()).repartitionByRange(spread, "key") \
        .sortWithinPartitions(F.col("n").isNotNull(), "key") \
        .mapInArrow(_through_transducer, "lang string, source string, term string, n long, ordinal long").checkpoint()


def _share(count: Column, total: Column, size: Column) -> Column:
    """The smoothed share of a term in whole parts of :data:`SCALE`, rounded down, plus one."""
    wide = ((count + 2).cast("decimal(27,0)") * F.lit(SCALE)).cast("decimal(38,0)")
    return F.call_function("div", wide, (total + 2 * size).cast("decimal(38,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    """The term's part of the triangular discrimination of two shares, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source of a language with the others, and name its typical terms.

    ``docs`` has ``text``, ``lang`` and ``source``, where null stands for an empty
    text; other columns are ignored and repeated rows count again.  Returns
    ``lang, source, part, item, value, rank``:

    - part ``pair``: ``item`` is another source of the language, ``value`` the
      distance of both over all kept terms, all of them ranked;
    - part ``term``: ``item`` is a term that the source uses more than its
      language does, ranked by ``value``, at most ``top`` of them.

    All numbers are exact integers.  A source without terms is compared too, and
    a language without kept terms has distances of 0.  An empty table gives none.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vocabulary = kept_terms(docs, min_docs).checkpoint()
    counts = recount(docs, vocabulary)
    terms, used = counts.where("n is null").select("lang", "ordinal", "term"), counts.where("n is not null").drop("term")

    groups = docs.select("lang", "source").distinct() \
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left") \
        .join(vocabulary.groupBy("lang").agg(F.count("*").alias("size")), "lang", "left") \
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "size")]) \
        .withColumn("zero", F.when(F.col("size") > 0, _share(F.lit(0), F.col("total"), F.col("size")))).checkpoint()

    # The language as a whole has its own count and total for every term.
    whole = Window.partitionBy("lang", "ordinal")
    shares = used.withColumn("all_n", F.sum("n").over(whole)) \
        .join(groups, ["lang", "source"]) \
        .join(groups.groupBy("lang").agg(F.sum("total").alias("all_total")), "lang") \
        .select("lang", "source", "ordinal", "zero", _share(F.col("n"), F.col("total"), F.col("size")).alias("p"),
                _share(F.col("all_n"), F.col("all_total"), F.col("size")).alias("q")).checkpoint()

    value = _distance(F.col("p"), F.col("q"))
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "ordinal")
    typical = shares.where("p > q").select("lang", "source", "ordinal", value.alias("value")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top) \
        .join(terms, ["lang", "ordinal"]) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return source_pairs(groups, shares).unionByName(typical)


def source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Distances between the sources of each language, summed over all its kept terms.

    Most terms occur in few sources.  So the sum starts as if no term occurred in
    either source, and is put right for the terms of one source, for those of the
    other and for those that both use.
    """
    a, b = (groups.select("lang", "size", F.col("source").alias(f"source_{x}"), F.col("zero").alias(f"zero_{x}"))
            for x in "ab")
    pairs = a.join(b.drop("size"), "lang").where("source_a <> source_b")
    none = _distance(F.col("zero_a"), F.col("zero_b"))
    # Sources repeat few different shares, so these are counted before they meet every other source.
    one = shares.groupBy("lang", F.col("source").alias("source_a"), F.col("zero").alias("zero_a"), "p") \
        .agg(F.count("*").alias("n")).join(b.drop("size"), "lang").where("source_a <> source_b") \
        .groupBy("lang", "source_a", "source_b") \
        .agg(F.sum(F.col("n") * (_distance(F.col("p"), F.col("zero_b")) - none)).alias("value"))
    left, right = (shares.select("lang", "ordinal", F.col("source").alias(f"source_{x}"), F.col("zero").alias(f"zero_{x}"),
                                 F.col("p").alias(f"p_{x}")) for x in "ab")
    both = left.join(right, ["lang", "ordinal"]).where("source_a <> source_b").groupBy("lang", "source_a", "source_b") \
        .agg(F.sum(_distance(F.col("p_a"), F.col("p_b")) - _distance(F.col("p_a"), F.col("zero_b"))
                   - _distance(F.col("zero_a"), F.col("p_b")) + none).alias("value"))
    parts = pairs.select("lang", "source_a", "source_b", F.coalesce(F.col("size") * none, F.lit(0)).alias("value")) \
        .unionByName(one) \
        .unionByName(one.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value")) \
        .unionByName(both)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return parts.groupBy("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item")) \
        .agg(F.sum("value").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
