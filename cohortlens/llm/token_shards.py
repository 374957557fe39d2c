"""Token ids as raw binary shards with constant-time access by document key.

A shard file holds, little-endian:

====================  ======================================================
``TOKSHRD2``          8 bytes that name the format
ids                   the token ids of its documents, one after the other, as
                      unsigned 16-bit integers (32-bit for larger vocabularies)
keys                  int64 key of every document, in stored order
starts                int64 first id of every document within the shard, and the end
documents             int64 document number of every slot
fingerprints          uint32 of every slot's key
keyed                 uint8 per document: whether it has a key
bits, counts          the minimal perfect hash that maps a key to its slot, and
                      int64 how many bits are set before every 64 bytes of it
level sizes           int64 number of bits of every level of the hash
footer                int64: number of documents, ids, slots, levels and hash
                      bits, and bytes per id
====================  ======================================================

Shards follow the order of the keys.  Spark range-partitions and sorts the
documents, each task writes its own shard under a name no other attempt uses,
and the manifest lists the files of the attempts that succeeded.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import perfect_hash
from cohortlens.llm.bpe import SLICE_BYTES, load_encoder
from cohortlens.llm.textbatch import slices, utf8

MAGIC = b"TOKSHRD2"
FOOTER = 6 * 8
# Ids read or written at once.
BLOCK = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") \
        else (fs.LocalFileSystem(), path)


def write_shards(docs: DataFrame, vocabulary: str, folder: str, end_id: int | None = 0) -> DataFrame:
    """Encode ``docs`` (``doc_id`` long, ``text``) into shards under ``folder``.

    ``folder`` must be shared by all executors; any store that pyarrow opens
    will do.  ``end_id`` closes every document.  Null and empty texts hold only
    that id.  Documents without a key are stored first and reached only in
    order; of documents with the same key, all are stored and the first is found
    by key.  An empty table writes nothing.  Returns the manifest: ``shard``
    (which numbers the files in key order), ``file``, ``n_docs``, ``n_tokens``.
    Every evaluation writes anew, so checkpoint or store the manifest.
    """
    ordered = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        store, base = open_store(folder)
        keys, keyed, lengths, out = [], [], [], None
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tokens"
        for batch in slices(batches, limit=SLICE_BYTES):
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}")
                out.write(MAGIC)
            ids, offsets = encoder.encode(*utf8(batch.column("text")))
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            out.write(ids.astype(encoder.dtype).tobytes())
            keys.append(batch.column("doc_id").fill_null(0).to_numpy())
            keyed.append(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
            lengths.append(np.diff(offsets))
        if out is None:
            return
        lengths = np.concatenate(lengths)
        _write_index(out, np.concatenate(keys), np.concatenate(keyed), lengths, np.dtype(encoder.dtype).itemsize)
        out.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [name], "n_docs": [len(lengths)],
                                          "n_tokens": [int(lengths.sum())]})

    return ordered.mapInArrow(run, "shard long, file string, n_docs long, n_tokens long")


def _first_of_key(keys: np.ndarray, keyed: np.ndarray) -> np.ndarray:
    """Which of the sorted documents are the ones found by their key."""
    first = keyed.copy()
    first[1:] &= (keys[1:] != keys[:-1]) | ~keyed[:-1]
    return first


def _write_index(out: io.IOBase, keys: np.ndarray, keyed: np.ndarray, lengths: np.ndarray, id_bytes: int) -> None:
    stored = np.flatnonzero(_first_of_key(keys, keyed))
    bits, sizes = perfect_hash.build(keys[stored])
    slot = perfect_hash.slots(keys[stored], bits, sizes)
    document = np.empty(len(stored), np.int64)
    document[slot] = stored
    for part in (keys, np.concatenate([[0], np.cumsum(lengths)]), document):
        out.write(part.astype("<i8").tobytes())
    out.write(perfect_hash.fingerprints(keys[document]).astype("<u4").tobytes())
    out.write(keyed.astype(np.uint8).tobytes())
    out.write(np.packbits(bits).tobytes())
    out.write(perfect_hash.block_counts(bits).astype("<i8").tobytes())
    out.write(sizes.astype("<i8").tobytes())
    out.write(np.array([len(keys), lengths.sum(), len(stored), len(sizes), len(bits), id_bytes], "<i8").tobytes())


class Shard:
    """Reads one shard file: the ids of single keys, or its whole index.

    Opening a shard and looking up one key read a few small pieces, however many
    documents there are.  The arrays of the index are read when first used.
    """

    def __init__(self, folder: str, name: str):
        store, base = open_store(folder)
        self.file = store.open_input_file(f"{base}/{name}")
        size = self.file.size()
        n, self.n_tokens, n_slots, n_levels, self.n_bits, id_bytes = np.frombuffer(
            self.file.read_at(FOOTER, size - FOOTER), "<i8").tolist()
        self.dtype = np.dtype(f"<u{id_bytes}")
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{name} is not a token shard")
        at, self.parts = len(MAGIC) + self.n_tokens * id_bytes, {}
        for part, kind, count in (("keys", "<i8", n), ("starts", "<i8", n + 1), ("documents", "<i8", n_slots),
                                  ("fingerprints", "<u4", n_slots), ("keyed", "u1", n), ("bits", "u1", -(-self.n_bits // 8)),
                                  ("counts", "<i8", -(-self.n_bits // (8 * perfect_hash.BLOCK_BYTES))), ("sizes", "<i8", n_levels)):
            self.parts[part] = at, np.dtype(kind), count
            at += np.dtype(kind).itemsize * count
        self.sizes = self._part("sizes")

    def _part(self, name: str, first: int = 0, count: int | None = None) -> np.ndarray:
        """Values of a part of the index, from ``first`` on."""
        at, kind, total = self.parts[name]
        count = total - first if count is None else min(count, total - first)
        return np.frombuffer(self.file.read_at(count * kind.itemsize, at + first * kind.itemsize), kind)

    @cached_property
    def keys(self) -> np.ndarray:
        return self._part("keys")

    @cached_property
    def starts(self) -> np.ndarray:
        return self._part("starts")

    @cached_property
    def keyed(self) -> np.ndarray:
        return self._part("keyed").astype(bool)

    @cached_property
    def hashing(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash's bits, and the document and fingerprint of every slot."""
        bits = np.unpackbits(self._part("bits"), count=self.n_bits).astype(bool)
        return bits, self._part("documents"), self._part("fingerprints")

    def ids(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key; none for an unknown key."""
        size = perfect_hash.BLOCK_BYTES
        slot = perfect_hash.slot(key, self.sizes, lambda block: self._part("bits", block * size, size).tobytes(),
                                 lambda block: int(self._part("counts", block, 1)[0]))
        if slot < 0 or self._part("fingerprints", slot, 1)[0] != perfect_hash.fingerprints(np.array([key], np.int64))[0]:
            return None
        start, end = self._part("starts", int(self._part("documents", slot, 1)[0]), 2).tolist()
        return self.read(start, end - start)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The document number of every key; -1 for unknown keys."""
        bits, documents, prints = self.hashing
        slot = perfect_hash.slots(keys, bits, self.sizes)
        out = np.full(len(keys), -1, np.int64)
        hit = np.flatnonzero(slot >= 0)
        hit = hit[prints[slot[hit]] == perfect_hash.fingerprints(keys[hit])]
        out[hit] = documents[slot[hit]]
        return out

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start`` on."""
        size = self.dtype.itemsize
        return np.frombuffer(self.file.read_at(length * size, len(MAGIC) + start * size), self.dtype)


def read_shards(manifest: DataFrame, folder: str, reader, schema: str) -> DataFrame:
    """Look up every stored document by its key.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and the columns of ``schema``, which ``reader(ids)`` gives as a tuple for the
    ids of one document.
    """
    # One row per shard, so this window is over few rows.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    placed = placed.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "file")
    names = ["doc_id", "start", "n_tokens", *(f.split()[0] for f in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(*(c.to_pylist() for c in batch.columns)):
                shard = Shard(folder, name)
                by_key = _first_of_key(shard.keys, shard.keyed)
                number = np.arange(len(shard.keys))
                number[by_key] = shard.find(shard.keys[by_key])
                starts, ends = shard.starts[number], shard.starts[number + 1]
                # Neighbouring documents are read together, about a block at a time.
                cut = np.unique(np.append(0, np.searchsorted(starts, np.arange(0, shard.n_tokens, BLOCK))))
                for a, b in zip(cut, [*cut[1:], len(starts)]):
                    ids = shard.read(int(starts[a]), int(ends[b - 1] - starts[a]))
                    rows = [reader(ids[s:e]) for s, e in zip((starts[a:b] - starts[a]).tolist(),
                                                             (ends[a:b] - starts[a]).tolist())]
                    keys = pa.array(shard.keys[a:b], mask=~shard.keyed[a:b])
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(starts[a:b] + base), pa.array(ends[a:b] - starts[a:b]),
                         *map(pa.array, zip(*rows))], names=names)

    return placed.mapInArrow(run, f"doc_id long, start long, n_tokens long, {schema}")
