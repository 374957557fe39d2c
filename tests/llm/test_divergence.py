"""The transducer against a sorted list, and source divergence against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.divergence import source_divergence
from cohortlens.llm.transducer import Transducer
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n int, term string"


def flat(terms):
    return np.frombuffer(b"".join(terms), np.uint8), np.cumsum([0, *map(len, terms)])


def test_ordinals_are_places_in_the_sorted_list():
    random.seed(1)
    for _ in range(100):
        terms = sorted({bytes(random.choices(b"abc\xc3", k=random.randint(0, 6))) for _ in range(random.randint(0, 200))})
        asked = [bytes(random.choices(b"abcd\xc3", k=random.randint(0, 7))) for _ in range(200)]
        got = Transducer(*flat(terms)).ordinals(*flat(asked))
        assert got.tolist() == [terms.index(x) if x in terms else -1 for x in asked]


def test_common_endings_share_states():
    terms = sorted(a + b"-" + b for a in (b"x", b"yy", b"zzz") for b in (b"one", b"two", b"three"))
    assert len(Transducer(*flat(terms)).final) < sum(map(len, terms)) / 3


def by_hand(docs, min_docs, top):
    docs = [tuple(x or "" for x in row) for row in docs]
    lower = {i: i + 32 for i in range(65, 91)}
    held, used = Counter(), Counter()
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
        held.update((lang, t) for t in set(terms))
        used.update((lang, g, t) for t in terms for g in (source, None))
    out = []
    for lang in {d[1] for d in docs}:
        kept = sorted((t for (x, t), n in held.items() if x == lang and n >= min_docs), key=str.encode)
        sources = sorted({d[2] for d in docs if d[1] == lang})
        share = {}
        for g in (*sources, None):
            total = sum(used[lang, g, t] for t in kept) + 2 * len(kept)
            share[g] = [1 + 10 ** 9 * (used[lang, g, t] + 2) // total for t in kept]
        for g in sources:
            gaps = {h: sum((p - q) ** 2 // (p + q) for p, q in zip(share[g], share[h])) for h in sources if h != g}
            over = {t: (p - q) ** 2 // (p + q) for t, p, q in zip(kept, share[g], share[None]) if used[lang, g, t] and p > q}
            for part, values, most in (("pair", gaps, len(gaps)), ("term", over, top)):
                ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                out += [(lang, g, part, item, values[item], i + 1) for i, item in enumerate(ranked)]
    return sorted(out)


def test_divergence_of_odd_rows(spark):
    random.seed(3)
    words = ["Haus", "haus", "été", "日本", "a", "b", "the", "x_y", "it's", "😀", "9", "İ"]
    rows = [(i, " ".join(random.choices(words[:random.randint(2, 12)], k=random.randint(0, 30))), random.choice(["en", "de", None]),
             random.choice(["web", "books", "", None, "é"]), 1, "extra") for i in range(300)]
    rows += [(1, None, "en", "silent", 1, None), (None, "only here " * 30, "fr", "web", 1, None), (7, "the " * 5000, "en", "web", 1, "")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    for least in (2, 10):
        got = sorted(tuple(r) for r in source_divergence(docs, least, 4).collect())
        assert got == by_hand([(r[1], r[2], r[3]) for r in rows], least, 4)
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_divergence_of_stored_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    got = sorted(tuple(r) for r in source_divergence(docs).collect())
    assert got == by_hand([tuple(r) for r in docs.select("text", "lang", "source").collect()], 10, 10)
