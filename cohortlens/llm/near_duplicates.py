"""Join texts that share most of their word sequences.

Texts are sets of five-word shingles and two are linked when their Jaccard
similarity reaches a threshold.  Copies (texts with equal sets) are one node
throughout, however many there are.

Candidates come from banded MinHash values.  Each band, called a tree here,
labels a text with a hash of several MinHash values, and texts with equal labels
meet.  All texts have bands of one length, the longest at which pairs at the
threshold meet in some tree with the wanted probability.  Every pair that meets
is then verified on its complete shingle sets, once, in the first tree where it
meets; groups that hold too much for one task are verified in blocks.
Only link counts and one link per text leave a task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.textbatch import (mix, range_hashes, slices, utf8, window_hashes, word_ranges)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
LONGEST_PREFIX = 8
RECALL = 0.999
# A block of a group: how many texts and shingles a task compares with another block.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 500_000
# What every text with words matches.
WORD = r"[^ \t-\r]"


def prefix_length(threshold: float, trees: int = TREES, recall: float = RECALL,
                  longest: int = LONGEST_PREFIX) -> int:
    """Shorten the prefix until pairs at the threshold are found with the wanted recall."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and ``len + 1`` offsets.

    A text of fewer words than a shingle has one shingle of all its words; a
    text without words has none.
    """
    data, offsets = utf8(texts)
    starts, ends, docs = word_ranges(data, offsets)
    words = range_hashes(data, starts, ends)
    hashes, first = window_hashes(words, docs, SHINGLE_WORDS)
    owner = docs[first]
    counts = np.bincount(docs, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        bounds = np.searchsorted(docs, short)
        whole = [window_hashes(words[a:a + n], np.zeros(n), n)[0] for a, n in zip(bounds, counts[short])]
        hashes, owner = np.concatenate([hashes, *whole]), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A 128-bit key per shingle set; null for empty sets."""
    filled = offsets[1:] > offsets[:-1]
    halves = np.zeros((len(filled), 2), np.uint64)
    if filled.any():
        for i, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
            halves[filled, i] = np.add.reduceat(mix(hashes ^ np.uint64(salt)), offsets[:-1][filled])
    raw = halves.tobytes()
    return pa.array([raw[i * 16:i * 16 + 16] if ok else None for i, ok in enumerate(filled.tolist())], pa.binary())


def _labels(hashes: np.ndarray, offsets: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """Each text's prefix of ``depth`` MinHash values in every tree, as one hash."""
    filled = offsets[1:] > offsets[:-1]
    out = np.zeros((len(filled), trees), np.uint64)
    if filled.any():
        begin = offsets[:-1][filled]
        factors = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)
        for i, factor in enumerate(factors):
            low = np.minimum.reduceat(hashes * factor, begin)
            out[filled, i // depth] = mix(out[filled, i // depth] + low)
    return out.view(np.int64)


def _sign(texts: pa.Array, trees: int, depth: int) -> pa.Array:
    """Node key, set size and tree labels of every text."""
    parts = []
    for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
        hashes, offsets = shingle_sets(part.column("text"))
        labels = pa.array(_labels(hashes, offsets, trees, depth).reshape(-1))
        parts.append(pa.StructArray.from_arrays(
            [_set_keys(hashes, offsets), pa.array(np.diff(offsets)),
             pa.ListArray.from_arrays(pa.array(np.arange(len(offsets)) * trees, pa.int32()), labels)],
            ["node", "size", "labels"]))
    return pa.concat_arrays(parts)


def _links_in_group(table: pa.Table, threshold: float) -> pa.Table:
    """Verify the pairs of one block of one group; links and a root per linked text."""
    table = table.combine_chunks()
    n = table.num_rows
    tree, low, high = (table.column(c)[0].as_py() for c in ("tree", "low", "high"))
    labels = np.asarray(table.column("labels").combine_chunks().flatten()).reshape(n, -1)
    copies, block = (table.column(c).to_numpy() for c in ("copies", "block"))

    parts = [shingle_sets(p.column("text")) for p in slices(table.select(["text"]).to_batches())]
    sizes = np.concatenate([np.diff(o) for _, o in parts])
    _, shingle, uses = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = uses[shingle] > 1
    number = np.cumsum(uses > 1) - 1
    shingle, owner = number[shingle[shared]], owner[shared]
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]

    common = np.zeros((n, n), np.float32)
    width = 4096
    columns = int(shingle[-1]) + 1 if len(shingle) else 0
    for start in range(0, columns, width):
        a, b = np.searchsorted(shingle, [start, start + width])
        has = np.zeros((n, min(width, columns - start)), np.float32)
        has[owner[a:b], shingle[a:b] - start] = 1
        common += has @ has.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    for earlier in range(tree):
        linked &= labels[:, earlier, None] != labels[None, :, earlier]
    if low != high:
        linked &= block[:, None] != block[None, :]

    links = linked @ copies
    root = np.arange(n)
    while True:  # the smallest row number reachable in this block
        lower = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1, initial=n))
        lower = lower[lower]
        if np.array_equal(lower, root):
            break
        root = lower
    rows = pa.array(np.flatnonzero(links))
    nodes = table.column("node")
    return pa.table({"node": nodes.take(rows), "root": nodes.take(pa.array(root)).take(rows),
                     "links": pa.array(links.astype(np.int64)).take(rows)})


def _row_key(docs: DataFrame) -> Column:
    """Tells rows of different ids or texts apart and sorts by id, rows without one last."""
    return F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"].alias("doc_id"), F.md5(docs["text"]).alias("digest"))


def _classes(docs: DataFrame, threshold: float, trees: int, recall: float) -> tuple[DataFrame, DataFrame]:
    """``key`` and ``node`` of every row; ``node``, ``copies``, ``links`` and the class's ``first`` key of every node."""
    depth = prefix_length(threshold, trees, recall)

    def sign(texts: pa.Array) -> pa.Array:
        return _sign(texts, trees, depth)

    def links_in_group(table: pa.Table) -> pa.Table:
        return _links_in_group(table, threshold)

    sign = F.arrow_udf(sign, "node binary, size long, labels array<long>")
    signed = docs.select(_row_key(docs).alias("key"), sign(docs["text"]).alias("s")).select("key", "s.*").checkpoint()

    nodes = signed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "size", "labels")).alias("first")) \
        .select("node", "copies", "first.*").checkpoint()
    leaves = nodes.select("node", "size", F.posexplode("labels").alias("tree", "label"))
    # Trees often bring the same texts together; one such group is enough.
    groups = leaves.groupBy("tree", "label").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")) \
        .where("n > 1").groupBy("n", "total", "x", "y").agg(F.min(F.struct("tree", "label")).alias("g")) \
        .select("g.*", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("total") / BLOCK_SHINGLES)).alias("blocks"))
    members = leaves.drop("size").join(groups, ["tree", "label"]) \
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks"))).checkpoint()

    wanted = members.select("node").distinct().join(nodes.drop("size"), "node")
    # Rows that were delivered more than once share a key; one of them brings the text.
    texts = wanted.join(docs.select(_row_key(docs).alias("key"), "text"), "key") \
        .select("node", "copies", "labels", "text").dropDuplicates(["node"])
    units = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "tree", "label", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    found = units.join(texts, "node").groupBy("tree", "label", "low", "high") \
        .applyInArrow(links_in_group, "node binary, root binary, links long") \
        .checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = roots.join(nodes.select("node", "key"), "node")
    smallest = classes.groupBy("root").agg(F.min("key").alias("smallest"))
    linked = classes.join(smallest, "root").join(links, "node", "left").select("node", "smallest", "links")
    placed = nodes.select("node", "copies", "key").join(linked, "node", "left") \
        .select("node", "copies", "links", F.coalesce("smallest", "key").alias("first"))
    return signed.select("key", "node"), placed


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES,
                           recall: float = RECALL) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by near-duplicate links.

    Returns a row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` that is reached over links; null only where no row of the class has
    one) and ``n_links`` (how many other rows are similar enough, copies
    included).  Null texts and texts without words have no links and a class of
    their own.  Repeated rows count as copies.  Other columns are ignored and an
    empty table gives an empty result.
    """
    rows, placed = _classes(docs, threshold, trees, recall)
    return rows.join(placed, "node", "left").select(
        "key.doc_id", F.when(F.col("first").isNull(), F.col("key.doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of every near-duplicate class of ``docs``, with its columns unchanged.

    The row with the smallest ``doc_id`` stays; rows without an id come last.
    Among equal ids the text decides, then the other columns.  Texts without
    words have a class of their own each, so all of them stay.
    """
    _, placed = _classes(docs, threshold, TREES, RECALL)
    first = placed.select(F.col("first").alias("key")).distinct()
    others = F.to_json(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]))
    kept = docs.select(_row_key(docs).alias("key"), F.struct("*").alias("row"), others.alias("others")) \
        .join(first, "key", "left_semi").groupBy("key").agg(F.min_by("row", "others").alias("row")).select("row.*")
    return kept.unionAll(docs.where(~F.coalesce(docs["text"].rlike(WORD), F.lit(False))))
