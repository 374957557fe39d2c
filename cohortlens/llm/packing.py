"""Pack documents into training sequences of several permitted lengths.

Best fit, longest first: a document goes into the open sequence that it leaves
the least room in.  If none has room, the permitted length with the least cost
per token it can still hold is opened.  At the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlens.llm.bpe import SLICE_BYTES, load_encoder
from cohortlens.llm.textbatch import slices, utf8

CAPACITIES = (2048, 4096, 8192)
# Attention makes a token of a sequence dearer the longer the sequence: at this
# length a token costs twice what it costs by itself.
DOUBLE_COST_LENGTH = 65_536
# Tokens in a batch of packed pieces.
BLOCK_TOKENS = 1 << 20


def sequence_cost(capacity: np.ndarray) -> np.ndarray:
    """Relative cost of training on one sequence of each length."""
    return capacity * (1 + capacity / DOUBLE_COST_LENGTH)


def best_fit(lengths: np.ndarray, capacities: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces, given longest first, that fit the largest capacity.

    Returns each piece's bin and its offset there, and each bin's capacity.
    """
    cost = sequence_cost(capacities)
    rising = np.sort(lengths)
    mass = np.concatenate([[0], np.cumsum(rising)])
    room: list[list[int]] = [[] for _ in range(int(capacities[-1]) + 1)]
    with_room = 0  # bit r is set while a bin has exactly r tokens free
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    opened: list[int] = []
    used: list[int] = []
    best: dict[int, int] = {}
    for i, length in enumerate(lengths.tolist()):
        fitting = with_room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            bin_ = room[free].pop()
            if not room[free]:
                with_room ^= 1 << free
        else:
            # Shorter pieces are all still to come, so they can fill the rest.
            if length not in best:
                gap = capacities - length
                below = mass[np.searchsorted(rising, np.minimum(gap, length - 1), side="right")]
                fill = length + np.minimum(np.maximum(gap, 0), below)
                best[length] = int(capacities[np.argmin(np.where(gap >= 0, cost / fill, np.inf))])
            free = best[length]
            bin_ = len(opened)
            opened.append(free)
            used.append(0)
        bins[i], offsets[i] = bin_, used[bin_]
        used[bin_] += length
        free -= length
        if free:
            room[free].append(bin_)
            with_room |= 1 << free
    return bins, offsets, capacities[np.searchsorted(capacities, used)] if used else np.zeros(0, np.int64)


PLACES = "start long, n_tokens long, sequence_id long, position long, capacity long"


def _placed(total: np.ndarray, permitted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut and pack a task's documents: each piece's document, and its :data:`PLACES`, -1 for none."""
    largest = int(permitted[-1])
    parts = np.maximum(-(-total // largest), 1)
    row = np.repeat(np.arange(len(total)), parts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * largest
    size = np.minimum(total[row] - start, largest)
    order = np.argsort(-size, kind="stable")
    order = order[size[order] > 0]
    sequence, position, capacity = (np.full(len(row), -1, np.int64) for _ in range(3))
    bins, offsets, held = best_fit(size[order], permitted)
    sequence[order] = (TaskContext.get().partitionId() << 40) + bins
    position[order], capacity[order] = offsets, held[bins]
    return row, start, size, sequence, position, capacity


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Pack rows of ``doc_id`` and ``n_tokens`` into sequences.

    Returns a row per piece: ``doc_id``, ``start`` and ``n_tokens`` (the piece's
    range of the document's tokens), ``sequence_id``, ``position`` (where in the
    sequence it begins) and ``capacity``.  Documents longer than the largest
    capacity are cut into pieces of that length and a rest; no token is lost.
    Documents without tokens, or with a null length, give one row without a
    sequence.  Repeated rows are packed each; other columns are ignored; an
    empty table gives an empty result.  Documents are dealt out evenly by key
    and each task packs its own share.
    """
    permitted = np.array(sorted(set(capacities)), np.int64)
    rows = lengths.select("doc_id", lengths["n_tokens"].cast("long").alias("n_tokens")).repartition("doc_id", "n_tokens")
    out = T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(PLACES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        # The order doesn't depend on how the rows arrived, so a task that runs
        # again gives the same sequences.
        table = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending")])
        total = np.maximum(table.column("n_tokens").fill_null(0).to_numpy(), 0)
        row, start, size, *places = _placed(total, permitted)
        doc_id = table.column("doc_id").combine_chunks().take(pa.array(row))
        result = pa.RecordBatch.from_arrays(
            [doc_id, pa.array(start), pa.array(size), *(pa.array(x, mask=places[0] < 0) for x in places)], names=out.names)
        yield from (result.slice(i, 100_000) for i in range(0, len(row), 100_000))

    return rows.mapInArrow(run, out)


def pack_texts(docs: DataFrame, vocabulary: str, capacities: tuple[int, ...] = CAPACITIES,
               end_token: str = "<|endoftext|>") -> DataFrame:
    """Encode whole texts and pack their tokens into training sequences.

    The rows are those of :func:`pack_documents`, with the token ``ids`` of each
    piece; the pieces of a sequence in order of ``position`` are its content.
    ``end_token`` of the vocabulary closes every document, and is all that null and
    empty texts hold.  ``doc_id`` may be null or repeated, other columns are
    ignored and an empty table gives an empty result.

    A task packs what it has encoded, so texts aren't shuffled.  It holds the ids of
    its documents, which take about half the space of their texts.
    """
    permitted = np.array(sorted(set(capacities)), np.int64)
    rows = docs.select("doc_id", "text")
    out = T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(f"{PLACES}, ids array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        keys, ids, lengths = [], [], []
        for batch in slices(batches, limit=SLICE_BYTES):
            encoded, offsets = encoder.encode(*utf8(batch.column("text")))
            ids.append(np.insert(encoded, offsets[1:], encoder.added[end_token]))
            lengths.append(np.diff(offsets) + 1)
            keys.append(batch.column("doc_id"))
        if not keys:
            return
        total, ids, doc_id = np.concatenate(lengths), np.concatenate(ids), pa.concat_arrays(keys)
        row, start, size, sequence, position, capacity = _placed(total, permitted)
        begin = (np.cumsum(total) - total)[row] + start
        # Pieces leave in the order in which they lie in the sequences.
        order = np.lexsort((position, sequence))
        blocks = np.searchsorted(np.cumsum(size[order]), np.arange(0, int(size.sum()), BLOCK_TOKENS))
        for part in np.split(order, blocks[1:]):
            ends = np.cumsum(size[part])
            place = np.arange(int(size[part].sum())) + np.repeat(begin[part] - (ends - size[part]), size[part])
            held = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids[place].astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [doc_id.take(pa.array(row[part])), *(pa.array(x[part]) for x in (start, size, sequence, position, capacity)), held],
                names=out.names)

    return rows.mapInArrow(run, out)
