"""Spelling groups against a search over all pairs."""

import random

import numpy as np
import pytest

from cohortlens.llm import spelling
from cohortlens.llm.spelling import frequent_words, letter_runs, neighbourhoods, spelling_groups


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(words):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return sorted(out)


def test_groups_equal_a_search_over_all_pairs(spark):
    random.seed(5)
    stems = ["".join(random.choices("abcdeéß", k=random.randint(1, 9))) for _ in range(120)]
    words = {}
    for stem in stems:
        for _ in range(6):
            i = random.randrange(len(stem) + 1)
            word = random.choice([stem, stem[:i] + random.choice("abé") + stem[i:], stem[:i] + stem[i + 1:] or "a"])
            words[word] = random.choice([1, 2, 4, 8, 16, 500, 10 ** 12])
    words["x" * 20_000], words["x" * 19_999 + "y"] = 5, 50
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(tuple(r) for r in spelling_groups(table).collect()) == by_hand(words)
    assert spelling_groups(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_groups(table, 1)


def test_neighbourhoods_are_complete():
    random.seed(6)
    words = ["".join(random.choices("0123", k=random.randint(1, 6))) for _ in range(50)]

    def own(texts):
        data = np.array([int(c) for t in texts for c in t], np.int64)
        return neighbourhoods(data, np.cumsum([0, *map(len, texts)]))

    _, number, near = own(words)
    for i, w in enumerate(words):
        around = {w[:k] + c + w[k + d:] for k in range(len(w) + 1) for c in ["", *"0123"][:spelling.SYMBOLS + 1] for d in (0, 1)}
        around = [a for a in around if a and (one_apart(a, w) or a == w)]
        assert set(own(around)[0].tolist()) <= set(near[number == i].tolist())


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Straße straße STRASSE ÉTÉ-été don't x2y", "w"), (None, None, None), (2, "", "w")],
                                 "doc_id long, text string, word string")
    runs = [r.word for r in letter_runs(docs).collect()]
    assert runs == ["straße", "straße", "strasse", "ÉtÉ", "été", "don", "t", "x", "y"]
    assert [tuple(r) for r in frequent_words(letter_runs(docs), 3, 2).collect()] == [("straße", 2)]
