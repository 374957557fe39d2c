"""Repeated passages against a search of all strings."""

import random

import numpy as np
import pyarrow as pa

from cohortlens.llm.repeated_passages import drop_repeated_passages, kept_bytes, mark_repeats
from cohortlens.llm.suffixes import SuffixComparer, equal_classes, sort_groups

SCHEMA = "doc_id long, text string"


def search_all(rows, length=50):
    texts = [(10 ** 18 if key is None else key, (text or "").encode()) for key, text in rows]
    first = {}
    for key, data in texts:
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            first[part] = min(first.get(part, key), key)
    left = []
    for key, data in texts:
        gone = set()
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < key:
                gone.update(range(i, i + length))
        left.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return left


def test_removed_bytes_match_a_search_of_all_strings(spark):
    random.seed(5)
    passages = ["".join(random.choices("abcdé ", k=random.choice([30, 49, 50, 51, 60, 200]))) for _ in range(30)]
    passages += ["a" * 120, "ab" * 60]
    rows = [(i, "".join(random.choice(passages) if random.random() < 0.5
                        else "".join(random.choices("abcdefghij", k=random.randint(0, 60)))
                        for _ in range(random.randint(0, 6)))) for i in range(300)]
    rows += [(300, None), (301, ""), (None, rows[5][1]), (None, rows[5][1]), (7, rows[7][1]), (7, rows[9][1]), (302, "abcd" * 30_000)]

    def left(share, repeated):
        return [pa.array(kept_bytes(share, repeated), pa.binary())]

    got = mark_repeats(spark.createDataFrame(rows, SCHEMA), left, "left binary", ["doc_id"]).collect()
    want = zip((k for k, _ in rows), search_all([r for r in rows if r[0] != 302]) + [b"abcd" * 30_000])
    assert sorted((str(r.doc_id), bytes(r.left)) for r in got) == sorted((str(k), v) for k, v in want)


def test_texts_lose_what_an_earlier_one_holds(spark):
    passage = "é passage that several documents share, word for word, é"
    rows = [(2, f"two {passage} end", 9, None, "p"), (1, f"one {passage}", 9, 3, "p"), (3, None, None, 4, "p"), (4, passage, 0, 1, "p")]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_chars int, part int, kept_0 string")
    cut = drop_repeated_passages(docs)
    assert cut.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars, r.part) for r in cut.collect()}
    assert got == {1: (f"one {passage}", 4 + len(passage), 3), 2: ("two end", 7, None), 3: (None, None, 4), 4: ("", 0, 1)}
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_suffixes_sort_as_their_bytes_do():
    rng = np.random.default_rng(3)
    for limit, letters in ((2, 2), (5, 4), (50, 2)):
        data = rng.integers(97, 97 + letters, 3000).astype(np.uint8)
        data[1500:2500], data[2900:] = data[:1000], 97
        starts = np.arange(len(data) - limit + 1)
        raw = [data[i:i + limit].tobytes() for i in starts]
        order = sort_groups(SuffixComparer(data, starts, limit), starts.copy(), np.zeros(len(starts), int))
        assert [raw[i] for i in order] == sorted(raw)
        classes = equal_classes(data, starts, limit).tolist()
        assert len(set(zip(classes, raw))) == len(set(classes)) == len(set(raw))


def test_rows_without_an_id_are_spread_over_the_shares(spark):
    rows = [(None, f"text number {i} " * 5) for i in range(400)]
    def sizes(share, repeated):
        return [pa.array([len(share.offsets) - 1] * (len(share.offsets) - 1), pa.int64())]

    got = mark_repeats(spark.createDataFrame(rows, "doc_id long, text string"), sizes, "n long", shares=8)
    seen = [r.n for r in got.collect()]
    assert len(seen) == 400 and max(seen) < 120
