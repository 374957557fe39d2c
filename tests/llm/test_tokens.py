"""Encoding against the tokenizers library, shard round trips and packing."""

import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import token_shards
from cohortlens.llm.bpe import FragmentEncoder, encode_texts
from cohortlens.llm.packing import best_fit, pack_documents, pack_texts, sequence_cost
from cohortlens.llm.textbatch import utf8
from cohortlens.llm.token_reports import vocabulary_path
from cohortlens.llm.token_shards import Shard, read_shards, write_shards

PARTS = ["a", "b", "'s", "'", "''", " ", "  ", "\n", "\t", " ", "　", "é", "ß", "日本", "1", "23", "!", "?!", "$$$",
         "<|endoftext|>", "<|endof", "the", " the", "don't", "\r\n", "😀", "\x1c", "\x00", "\x85", "'t", "Ⅷ", "́", "|", "ñ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_ids_and_text_equal_the_library(library):
    random.seed(2)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 12))) for _ in range(6000)] + ["x" * 5000, "ab " * 50_000]
    encoder = FragmentEncoder(vocabulary_path())
    for size in (1, 500):
        for start in range(0, 1500 if size == 1 else len(texts), size):
            part = texts[start:start + size]
            ids, offsets = encoder.encode(*utf8(pa.array(part)))
            for text, a, b, want in zip(part, offsets, offsets[1:], library.encode_batch(part, add_special_tokens=False)):
                assert ids[a:b].tolist() == want.ids, text
                assert encoder.decode(ids[a:b]) == library.decode(want.ids, skip_special_tokens=False)


def test_encode_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a b", 5), (2, "a b", 5)], "doc_id long, text string, ids int")
    got = sorted((str(r.doc_id), r.n_tokens, len(r.ids)) for r in encode_texts(docs, vocabulary_path()).collect())
    assert got == [("1", 0, 0), ("1", 0, 0), ("2", 2, 2), ("None", 2, 2)]
    assert encode_texts(docs.limit(0), vocabulary_path()).count() == 0


def test_shards_give_back_every_document(spark, library):
    texts = ["one two", None, "", "three", "x y z " * 2000, "<|endoftext|>"]
    rows = [(7 * i - 9, t) for i, t in enumerate(texts * 20)] + [(None, "no key"), (5, "again"), (5, "again")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = write_shards(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_path(), folder).checkpoint()
    got = sorted(read_shards(manifest, folder, lambda ids: (ids.tolist(),), "ids array<long>").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    want = {k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in rows if k != 5}
    assert all(r.ids == want[r.doc_id] for r in got if r.doc_id != 5)
    shard = Shard(folder, manifest.orderBy("shard").first().file)
    known = shard.keys[shard.keyed]
    assert (shard.keys[shard.find(known)] == known).all()
    assert (shard.find(np.arange(10 ** 6, 10 ** 6 + 1000)) == -1).all()
    assert len(os.listdir(folder)) == manifest.count()


class CountedFile:
    """Counts the bytes read from a file."""

    def __init__(self, file):
        self.file, self.bytes = file, 0

    def read_at(self, size, at):
        self.bytes += size
        return self.file.read_at(size, at)


def test_one_key_reads_little_of_any_shard(tmp_path):
    for count in (10, 1000, 100_000):
        keys = np.arange(count, dtype=np.int64) * 3
        with open(tmp_path / str(count), "wb") as out:
            out.write(token_shards.MAGIC + (np.arange(2 * count) % 60_000).astype("<u2").tobytes())
            token_shards._write_index(out, keys, np.ones(count, bool), np.full(count, 2), 2)
        shard = Shard(str(tmp_path), str(count))
        shard.file = CountedFile(shard.file)
        asked = range(0, count, max(1, count // 200))
        for i in asked:
            assert shard.ids(3 * i).tolist() == [2 * i % 60_000, (2 * i + 1) % 60_000]
            assert shard.ids(3 * i + 1) is None
        # A block of 64 bytes for each level that is tried, and a few numbers.
        assert shard.file.bytes / len(asked) < 2000


def test_empty_table_writes_no_shard(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = write_shards(spark.createDataFrame([], "doc_id long, text string"), vocabulary_path(), folder).checkpoint()
    assert read_shards(manifest, folder, lambda ids: (len(ids),), "n long").count() == 0
    assert not os.listdir(folder)


def test_best_fit_leaves_the_least_room():
    bins, offsets, capacity = best_fit(np.array([60, 50, 40, 30, 12]), np.array([64, 100]))
    assert capacity.tolist() == [100, 100] and bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 60, 50, 80]
    # A sequence shrinks to the shortest length that holds its contents.
    assert best_fit(np.array([70, 3]), np.array([16, 80, 100]))[2].tolist() == [80]


def test_packing_places_every_token_once(spark):
    random.seed(1)
    rows = [(i, random.choice([1, 5, 30, 99, 100, 101, 250, random.randint(1, 400)])) for i in range(2000)]
    rows += [(3, 40), (3, 40), (None, 7), (9000, None), (9001, 0), (9002, 100_000)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens int"), (25, 50, 100)).toPandas()
    placed = got[got.sequence_id.notna()]
    assert placed.n_tokens.sum() == sum(n or 0 for _, n in rows)
    assert set(got[got.sequence_id.isna()].doc_id) == {9000, 9001}
    long = placed[placed.doc_id == 9002].sort_values("start")
    assert long.start.tolist() == list(range(0, 100_000, 100))
    for _, held in placed.sort_values("position").groupby("sequence_id"):
        assert held.position.tolist() == [0, *held.n_tokens.cumsum()[:-1]]
        used, capacity = held.n_tokens.sum(), held.capacity.iloc[0]
        assert capacity == min(c for c in (25, 50, 100) if c >= used)
    assert placed.n_tokens.sum() > 0.95 * placed.groupby("sequence_id").capacity.first().sum()
    assert pack_documents(spark.createDataFrame([], "doc_id long, n_tokens int")).count() == 0


def fit_by_hand(lengths, capacities):
    """Look through all open sequences for every piece."""
    free, held, bins = [], [], []
    for length in lengths:
        fitting = [b for b, room in enumerate(free) if room >= length]
        if fitting:
            # Of equally full sequences, the one filled last takes the piece.
            bin_ = min(fitting, key=lambda b: (free[b], bins[::-1].index(b)))
        else:
            shorter = [n for n in lengths if n < length]

            def cost(capacity):
                gap = capacity - length
                return sequence_cost(capacity) / (length + min(gap, sum(n for n in shorter if n <= gap)))

            bin_ = len(free)
            free.append(min((c for c in capacities if c >= length), key=cost))
            held.append(0)
        free[bin_] -= length
        held[bin_] += length
        bins.append(bin_)
    return held, [min(c for c in capacities if c >= n) for n in held]


def test_best_fit_equals_a_search_through_all_sequences():
    random.seed(7)
    for _ in range(300):
        # Distinct lengths, so that few sequences tie.
        lengths = sorted(random.sample(range(1, 100), random.randint(1, 40)), reverse=True)
        capacities = sorted({100, *random.sample(range(20, 100), 2)})
        bins, offsets, held = best_fit(np.array(lengths), np.array(capacities))
        used, want = fit_by_hand(lengths, capacities)
        assert sorted(np.bincount(bins, lengths).astype(int)) == sorted(used) and sorted(held) == sorted(want)


def test_sequences_hold_every_document(spark, library):
    random.seed(8)
    texts = ["word " * random.randint(0, 90) + "".join(random.choices(PARTS, k=5)) for _ in range(300)] + [None, "", "a b " * 3000]
    rows = [(i, t, 1, [2]) for i, t in enumerate(texts)] + [(None, "no key", 1, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids array<int>")
    got = pack_texts(docs, vocabulary_path(), (64, 128, 256)).toPandas()
    end = library.token_to_id("<|endoftext|>")
    for key, pieces in got.sort_values("start").groupby("doc_id"):
        ids = [i for piece in pieces.ids for i in piece]
        assert ids == library.encode(texts[int(key)] or "", add_special_tokens=False).ids + [end]
        assert pieces.start.tolist() == [0, *pieces.n_tokens.cumsum()[:-1]]
    assert got.doc_id.isna().sum() == 2 and set(got.doc_id.dropna()) == set(range(len(texts)))
    for _, held in got.sort_values("position").groupby("sequence_id"):
        assert held.position.tolist() == [0, *held.n_tokens.cumsum()[:-1]]
        assert held.ids.map(len).tolist() == held.n_tokens.tolist() and held.n_tokens.sum() <= held.capacity.iloc[0]
    assert pack_texts(docs.limit(0), vocabulary_path()).count() == 0
