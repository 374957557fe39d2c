"""Remove passages that an earlier document already holds.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Finding such strings needs equal ones side by side,
without moving every string of every text:

1. Every string is represented by the smallest hash of the short grams inside
   it.  Neighbouring strings mostly share theirs and form one stretch, and equal
   strings have equal representatives wherever they stand.
2. Each share of the documents names its distinct representatives, and learns
   which of them other shares hold too.
3. Only stretches whose representative occurs in several documents are sent on,
   once per share.  Where they meet, a suffix sort finds equal strings and the
   smallest document that holds each.
4. Each share marks the strings that a smaller document holds.

A passage that a third of all documents contain is thus handled once per share
of the documents, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.suffixes import equal_classes
from cohortlens.llm.textbatch import BYTE_VALUES, mix, powers, range_hashes, slices, utf8

LENGTH = 50
GRAM = 20
NO_ID = np.iinfo(np.int64).max
# Representatives are exchanged as this many bytes of their hash.  A chance
# agreement costs a needless comparison, never a wrong result.
NAME_BYTES = 5
# About how many strings are sorted at once.
COMPARED_STRINGS = 500_000


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from every position on."""
    power = powers(size + 1)
    doubled, width, out, done = BYTE_VALUES[data], 1, None, 0
    while True:
        if size & width:
            part = doubled[done:]
            out = part if out is None else out[:len(part)] * power[width] + part[:len(out)]
            done += width
        if done == size:
            return out[:len(data) - size + 1]
        doubled = doubled[:-width] * power[width] + doubled[width:]
        width *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


class Share:
    """The stretches of one share of the documents."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        self.length, self.buckets = length, buckets
        self.table = table.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.table.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
        self.data, self.offsets = utf8(self.table.column("text").combine_chunks())
        starts, counts, names = [], [], []
        base = 0
        for part in slices(self.table.select(["text"]).to_batches()):
            data, offsets = utf8(part.column("text"))
            if len(data) >= length:
                minima = window_minima(gram_hashes(data, GRAM), length - GRAM + 1)
                inside = np.zeros(len(data) + 1, np.int8)
                whole = np.diff(offsets) >= length
                np.add.at(inside, offsets[:-1][whole], 1)
                np.add.at(inside, offsets[1:][whole] - length + 1, -1)
                inside = np.cumsum(inside[:len(minima)], dtype=np.int8).astype(bool)
                new = inside.copy()
                new[1:] &= (minima[1:] != minima[:-1]) | ~inside[:-1]
                # A document that begins right behind the last string of another.
                at = offsets[:-1][whole]
                new[at] = True
                start = np.flatnonzero(new)
                total = np.concatenate([[0], np.cumsum(inside)])
                starts.append(start + base)
                counts.append(np.diff(total[np.append(start, len(minima))]))
                names.append(minima[start])
            base += len(data)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.starts, self.counts = join(starts, np.int64), join(counts, np.int64)
        self.docs = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.names, self.name_of = np.unique(mix(join(names, np.uint64)), return_inverse=True)
        self.bucket = ((self.names & np.uint64(0xFFFFFF)) % np.uint64(buckets)).astype(np.int64)
        self.by_bucket = np.argsort(self.bucket, kind="stable")

    def name_rows(self, part: int) -> pa.Table:
        """The distinct representatives, a row for each bucket."""
        short = (self.names[self.by_bucket] >> np.uint64(64 - 8 * NAME_BYTES)).astype("<u8")
        raw = np.ascontiguousarray(short.view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES])
        cut = np.searchsorted(self.bucket[self.by_bucket], np.arange(self.buckets + 1))
        rows = [(b, raw[x:y].tobytes()) for b, (x, y) in enumerate(zip(cut, cut[1:])) if y > x]
        return pa.table({"part": pa.array([part] * len(rows), pa.int64()),
                         "bucket": pa.array([r[0] for r in rows], pa.int64()),
                         "names": pa.array([r[1] for r in rows], pa.binary())})

    def select_shared(self, answers: pa.Table) -> None:
        """Keep the distinct stretches whose representative several documents hold."""
        ids = self.ids[self.docs]
        low, high = np.full(len(self.names), NO_ID), np.full(len(self.names), np.iinfo(np.int64).min)
        np.minimum.at(low, self.name_of, ids)
        np.maximum.at(high, self.name_of, ids)
        shared = low < high
        cut = np.searchsorted(self.bucket[self.by_bucket], np.arange(self.buckets + 1))
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("shared").to_pylist()):
            x, y = cut[bucket], cut[bucket + 1]
            shared[self.by_bucket[x:y]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=y - x).astype(bool)
        self.chosen = np.flatnonzero(shared[self.name_of])
        start, count, name = self.starts[self.chosen], self.counts[self.chosen], self.name_of[self.chosen]
        keys = np.empty(len(start), np.uint64)
        for part in np.array_split(np.arange(len(start)), len(start) // 50_000 + 1):
            keys[part] = range_hashes(self.data, start[part], start[part] + count[part] + self.length - 1)
        keys = mix(keys ^ self.names[name])
        _, first, self.piece_of = np.unique(keys, return_index=True, return_inverse=True)
        self.piece_start, self.piece_count = start[first], count[first]
        self.piece_id = np.full(len(first), NO_ID)
        np.minimum.at(self.piece_id, self.piece_of, ids[self.chosen])
        self.piece_name = self.names[name[first]]
        self.piece_bucket = self.bucket[name[first]]
        self.piece_order = np.argsort(self.piece_bucket, kind="stable")
        self.piece_cut = np.searchsorted(self.piece_bucket[self.piece_order], np.arange(self.buckets + 1))

    def piece_rows(self, part: int) -> pa.Table:
        """The distinct stretches with the smallest document of each, a row for each bucket."""
        rows = []
        for b, (x, y) in enumerate(zip(self.piece_cut, self.piece_cut[1:])):
            if y > x:
                i = self.piece_order[x:y]
                text = b"".join(self.data[s:s + n].tobytes() for s, n in zip(
                    self.piece_start[i].tolist(), (self.piece_count[i] + self.length - 1).tolist()))
                rows.append((part, b, self.piece_count[i].astype("<i4").tobytes(), self.piece_id[i].tobytes(),
                             self.piece_name[i].tobytes(), text))
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), *[pa.binary()] * 4))],
            ["part", "bucket", "counts", "ids", "names", "pieces"])

    def covered(self, answers: pa.Table) -> np.ndarray:
        """Which bytes lie in a string that a smaller document holds."""
        offset = np.cumsum(self.piece_count) - self.piece_count
        lowest = np.full(int(self.piece_count.sum()), NO_ID)
        for bucket, runs, ids in zip(*(answers.column(c).to_pylist() for c in ("bucket", "runs", "ids"))):
            i = self.piece_order[self.piece_cut[bucket]:self.piece_cut[bucket + 1]]
            lowest[_spread(offset[i], self.piece_count[i])] = np.repeat(np.frombuffer(ids, "<i8"), np.frombuffer(runs, "<i4"))
        change = np.zeros(len(self.data) + 1, np.int32)
        for part in np.array_split(np.arange(len(self.chosen)), len(self.chosen) // 100_000 + 1):
            stretch, piece = self.chosen[part], self.piece_of[part]
            count = self.counts[stretch]
            found = lowest[_spread(offset[piece], count)] < np.repeat(self.ids[self.docs[stretch]], count)
            at = _spread(self.starts[stretch], count)[found]
            change[at] += 1
            change[at + self.length] -= 1
        np.cumsum(change, out=change)
        return change[:-1] > 0


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    done = np.cumsum(counts)
    return np.arange(done[-1] if len(done) else 0) + np.repeat(starts - (done - counts), counts)


def _common_names(table: pa.Table) -> pa.Table:
    """Which representatives of each share other shares hold too."""
    raw = [np.frombuffer(x, np.uint8).reshape(-1, NAME_BYTES) for x in table.column("names").to_pylist()]
    wide = np.zeros((sum(map(len, raw)), 8), np.uint8)
    wide[:, :NAME_BYTES] = np.concatenate(raw)
    _, name, uses = np.unique(wide.view("<u8").reshape(-1), return_inverse=True, return_counts=True)
    shared = uses[name] > 1
    ends = np.cumsum([len(x) for x in raw])
    return pa.table({"part": table.column("part"), "bucket": table.column("bucket"), "shared": pa.array(
        [np.packbits(x).tobytes() for x in np.split(shared, ends[:-1])], pa.binary())})


def _smallest_ids(table: pa.Table, length: int) -> pa.Table:
    """The smallest document of every string of every stretch, as runs of equal ids.

    Equal strings have equal representatives, so stretches are sorted by theirs
    and compared a part at a time.
    """
    counts = [np.frombuffer(x, "<i4").astype(np.int64) for x in table.column("counts").to_pylist()]
    strings = np.concatenate(counts)
    data = np.frombuffer(b"".join(table.column("pieces").to_pylist()), np.uint8)
    ids, names = (np.frombuffer(b"".join(table.column(c).to_pylist()), "<i8") for c in ("ids", "names"))
    size = strings + length - 1
    begin = np.cumsum(size) - size
    # Equal stretches of several shares are sorted once.
    keys = np.empty(len(size), np.uint64)
    for part in np.array_split(np.arange(len(size)), len(size) // 50_000 + 1):
        keys[part] = range_hashes(data, begin[part], begin[part] + size[part])
    _, first, piece = np.unique(keys, return_index=True, return_inverse=True)
    low = np.full(len(first), NO_ID)
    np.minimum.at(low, piece, ids)
    own = strings[first]
    offset = np.cumsum(own) - own
    lowest = np.empty(int(own.sum()), np.int64)

    order = np.argsort(names[first], kind="stable")
    total = np.cumsum(own[order])
    edges = np.flatnonzero(np.diff(names[first][order])) + 1
    wanted = np.arange(COMPARED_STRINGS, int(total[-1]), COMPARED_STRINGS)
    cuts = np.unique(edges[np.minimum(np.searchsorted(total[edges - 1], wanted), len(edges) - 1)]) if len(edges) else edges
    for part in np.split(order, cuts):
        source = first[part]
        text = data[_spread(begin[source], size[source])]
        classes = equal_classes(text, _spread(np.cumsum(size[source]) - size[source], own[part]), length)
        smallest = np.full(int(classes.max()) + 1, NO_ID)
        np.minimum.at(smallest, classes, np.repeat(low[part], own[part]))
        lowest[_spread(offset[part], own[part])] = smallest[classes]

    runs, values = [], []
    for part in np.split(piece, np.cumsum([len(c) for c in counts])[:-1]):
        found = lowest[_spread(offset[part], own[part])]
        edge = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        runs.append(np.diff(np.append(edge, len(found))).astype("<i4").tobytes())
        values.append(found[edge].tobytes())
    return pa.table({"part": table.column("part"), "bucket": table.column("bucket"),
                     "runs": pa.array(runs, pa.binary()), "ids": pa.array(values, pa.binary())})


def mark_repeats(docs: DataFrame, reader: Callable[[Share, np.ndarray], list[pa.Array]], schema: str,
                 keep: Sequence[str] = ("doc_id",), length: int = LENGTH, shares: int | None = None) -> DataFrame:
    """Find repeated bytes in every row of ``docs`` (``doc_id``, ``text``).

    ``reader(share, repeated)`` gets the texts of many documents (``share.data``
    and ``share.offsets``) and which of their bytes are repeated, and gives the
    columns of ``schema``; the columns named in ``keep`` stand before them.

    Texts are compared as UTF-8 and matches never cross documents.  Null and
    short texts have no repeats.  Rows with equal ids don't count as earlier than
    each other, and rows without an id count as later than all.  An empty table
    gives an empty result.  ``shares`` is the number of parts that the documents
    are dealt into, each of which must fit a task; it follows
    ``spark.sql.shuffle.partitions`` unless given.
    """
    shares = shares or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * shares
    kept = [f"kept_{i}" for i in range(len(keep))]
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text",
                        *[docs[c].alias(k) for c, k in zip(keep, kept)],
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares)).alias("part"))
    added = T._parse_datatype_string(schema).fields
    out = T.StructType([*(texts.schema[k] for k in kept), *(T.StructField(f"new_{i}", f.dataType) for i, f in enumerate(added))])

    def names(table: pa.Table) -> pa.Table:
        return Share(table, length, buckets).name_rows(table.column("part")[0].as_py())

    def pieces(table: pa.Table, answers: pa.Table) -> pa.Table:
        share = Share(table, length, buckets)
        share.select_shared(answers)
        return share.piece_rows(table.column("part")[0].as_py())

    def smallest(table: pa.Table) -> pa.Table:
        return _smallest_ids(table, length)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        # Two kinds of answers arrive together: which names are shared, and the
        # smallest ids.
        share = Share(table, length, buckets)
        share.select_shared(answers.filter(answers.column("shared").is_valid()))
        repeated = share.covered(answers.filter(answers.column("runs").is_valid()))
        return pa.Table.from_arrays([*(share.table.column(k) for k in kept), *reader(share, repeated)], names=out.names)

    # The documents are shuffled once; all three passes read the same exchange.
    grouped = texts.groupBy("part")
    common = grouped.applyInArrow(names, "part long, bucket long, names binary") \
        .groupBy("bucket").applyInArrow(_common_names, "part long, bucket long, shared binary")
    lowest = grouped.cogroup(common.groupBy("part")) \
        .applyInArrow(pieces, "part long, bucket long, counts binary, ids binary, names binary, pieces binary") \
        .groupBy("bucket").applyInArrow(smallest, "part long, bucket long, runs binary, ids binary")
    answers = common.unionByName(lowest, allowMissingColumns=True)
    return grouped.cogroup(answers.groupBy("part")).applyInArrow(finish, out).toDF(*keep, *(f.name for f in added))


def kept_bytes(share: Share, repeated: np.ndarray) -> list[bytes]:
    """What is left of every text."""
    return [share.data[a:b][~repeated[a:b]].tobytes() for a, b in zip(share.offsets.tolist(), share.offsets[1:].tolist())]


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without repeated passages in ``text``; rows and other columns stay.

    A character that is only partly repeated is dropped whole.  ``n_chars``, where
    present, follows the new text.  Null texts stay null.
    """
    def text(share: Share, repeated: np.ndarray) -> list[pa.Array]:
        missing = share.table.column("text").is_null().to_numpy()
        return [pa.array([None if gone else left.decode("utf-8", "ignore")
                          for left, gone in zip(kept_bytes(share, repeated), missing.tolist())], pa.string())]

    others = [c for c in docs.columns if c != "text"]
    left = mark_repeats(docs, text, "text string", others, length)
    if "n_chars" in others:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
