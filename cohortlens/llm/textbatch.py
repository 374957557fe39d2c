"""Whole texts as flat byte arrays, for vectorised work inside Arrow tasks.

Spark hands a task its rows in Arrow record batches.  The helpers here view a
text column as one UTF-8 byte array with document offsets, cut a batch into
pieces of bounded size so that working arrays stay small, and hash many byte
ranges at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; the 8-byte working arrays of the operators
# are a small multiple of this.
WORK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def _byte_values() -> np.ndarray:
    """A fixed random-looking 64-bit value per byte, the same in every process."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = _byte_values()


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash multiplier, modulo 2**64."""
    out = np.full(max(count, 1), _MULTIPLIER, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``len + 1`` offsets; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset:] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = WORK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes in each.

    A single text above the limit comes alone and whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    # Task processes are reused; the next one may need the memory elsewhere.
    pa.default_memory_pool().release_unused()


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the non-empty byte ranges ``data[starts[i]:ends[i]]``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inner = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = BYTE_VALUES[data[inner + np.repeat(starts, lengths)]]
    values *= powers(int(lengths.max()))[inner]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


# ASCII white space: space, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_ranges(data: np.ndarray, offsets: np.ndarray,
                gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every run of bytes that are not in ``gap``, by default white space."""
    inside = ~gap[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    # A word never runs from one document into the next.
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(offsets, starts, side="right") - 1


def window_hashes(words: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words of one document, and their first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(docs[:count] == docs[size - 1:])
    out = np.zeros(len(first), np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_MULTIPLIER) + words[first + i])
    return out, first
