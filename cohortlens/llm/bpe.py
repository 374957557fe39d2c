"""Byte-pair encoding that cuts texts where no token can lie across.

A pair of bytes that occurs inside no vocabulary token can never be merged
over, so a text may be cut there and its fragments encoded independently: the
concatenated ids equal those of the whole text.  Words recur, so each distinct
fragment is encoded once per task and then looked up.

Two kinds of boundary are left uncut because the tokenizer's splitting rule
looks at their other side: behind white space (a run of spaces leaves its last
one to the next word) and before an apostrophe (contractions).
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cohortlens.llm.textbatch import IS_SPACE, slices, utf8

# Bytes of text encoded at once: larger slices repeat more of their fragments.
SLICE_BYTES = 4 << 20
# Fragments remembered per task before the memory is emptied and refilled.
REMEMBERED_FRAGMENTS = 500_000

# White space beyond ASCII, whose last byte also ends ordinary letters.
_WIDE_SPACE = re.compile("[\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of every byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentEncoder:
    """Encodes and decodes batches of texts with one byte-level BPE vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._load(spec)

    def _load(self, spec: dict) -> None:
        self.tokenizer = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        alphabet = byte_alphabet()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()
                  if t not in self.added}
        inside = np.zeros((256, 256), bool)
        for token in tokens.values():
            pair = np.frombuffer(token, np.uint8)
            inside[pair[:-1], pair[1:]] = True
        tokens |= {i: t.encode() for t, i in self.added.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.dtype = np.uint16 if len(self.tokens) <= 1 << 16 else np.uint32
        cut = ~inside
        cut[IS_SPACE] = False
        cut[0x1C:0x20] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False
        self.cut = cut.reshape(-1)
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) \
            if self.added else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, self.dtype)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, fragments: list[bytes]) -> None:
        """Encode fragments not met before and append their ids to the table."""
        encoded = self.tokenizer.encode_batch_fast([f.decode("utf-8", "replace") for f in fragments],
                                                   add_special_tokens=False)
        ids = [one.ids for one in encoded]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self.known.update(zip(fragments, range(len(self.ends), len(self.ends) + len(ids))))
        self.ends = np.concatenate([self.ends, ends + self.ends[-1]])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), self.dtype, int(ends[-1]))])

    def fragment_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where fragments begin: at forced boundaries and at document starts."""
        left = data[:-1].astype(np.uint16)
        left <<= 8
        left |= data[1:]
        cuts = self.cut[left]
        text = None
        if len(data) and data.max() >= 0x80 or np.any((data >= 0x1C) & (data < 0x20)):
            text = data.tobytes().decode("utf-8", "surrogatepass")
            if _WIDE_SPACE.search(text):
                cuts &= data[:-1] < 0x80
        if self.special is not None and data.size:
            text = text if text is not None else data.tobytes().decode("utf-8", "surrogatepass")
            if self.special.search(text):
                raw = data.tobytes()
                for found in re.finditer(self.special.pattern.encode(), raw):
                    a, b = found.span()
                    cuts[a:b - 1] = False
                    # A special token is split off before anything else, so
                    # what stands beside it is encoded as if the text ended.
                    if a:
                        cuts[a - 1] = True
                    if b < len(raw):
                        cuts[b - 1] = True
        edges = offsets[1:-1]
        cuts[edges[(edges > 0) & (edges < len(data))] - 1] = True
        return np.concatenate([[0], np.flatnonzero(cuts) + 1])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents, one after the other, and ``len + 1`` offsets."""
        if not len(data):
            return np.zeros(0, self.dtype), np.zeros(len(offsets), np.int64)
        starts = self.fragment_starts(data, offsets)
        bounds = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                       [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_FRAGMENTS:
            self._forget()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        begin, end = self.ends[number - 1], self.ends[number]
        # The ids of each distinct fragment, then those of every fragment in order.
        done = np.cumsum(end - begin)
        ids = self.ids[np.arange(done[-1]) + np.repeat(end - done, end - begin)]
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], done]), pa.array(ids)).take(pieces.indices)
        last = np.searchsorted(starts, offsets, side="left")
        return np.asarray(lists.values), np.asarray(lists.offsets)[last]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's ids, special tokens included."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> FragmentEncoder:
    """One encoder per task process and vocabulary file."""
    return FragmentEncoder(path)


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 reader=None, schema: str = "n_tokens long, ids array<int>") -> DataFrame:
    """Encode every whole text; one row per document, led by its key.

    ``vocabulary`` is the path of a byte-level BPE file, readable on every
    executor.  ``reader(encoder, ids, offsets)`` turns the ids of a batch into
    the columns of ``schema``; by default they are returned as they are.  Null
    and empty texts have no ids.  Extra columns are ignored, repeated rows are
    encoded each, and an empty table gives an empty result.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    out = T.StructType([T.StructField(key, rows.schema["key"].dataType)]
                       + T._parse_datatype_string(schema).fields)
    reader = reader or _plain_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in slices(batches, limit=SLICE_BYTES):
            ids, offsets = encoder.encode(*utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *reader(encoder, ids, offsets)],
                                             names=out.names)

    return rows.mapInArrow(run, out)


def _plain_ids(encoder: FragmentEncoder, ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    return [pa.array(np.diff(offsets)),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))]
