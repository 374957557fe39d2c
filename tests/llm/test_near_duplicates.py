"""Near-duplicate classes and link counts against all pairs compared."""

import random

import pytest

from cohortlens.llm import near_duplicates
from cohortlens.llm.components import connected_components
from cohortlens.llm.near_duplicates import keep_one_of_each, near_duplicate_classes, prefix_length

SCHEMA = "doc_id long, text string"


def all_pairs(rows, threshold=0.8):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    count, root = len(rows), list(range(len(rows)))
    links = [0] * count

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(count):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= threshold * (len(sets[i]) + len(sets[j]) - both) - 1e-9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                root[top(i)] = top(j)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        lowest[top(i)] = min(lowest.get(top(i), key), key)
    return {key: (lowest[top(i)], links[i]) for i, (key, _) in enumerate(rows)}


def copies_with_edits(seed, families=40):
    random.seed(seed)
    rows = []
    for _ in range(families):
        base = [random.choice("abcdefgh") * random.randint(1, 5) + str(random.randint(0, 99))
                for _ in range(random.choice([1, 3, 5, 20, 100, 300]))]
        for _ in range(random.choice([1, 1, 2, 5, 30])):
            words = list(base)
            for _ in range(random.randint(0, 3)):
                words[random.randrange(len(words))] = f"x{random.randint(0, 5)}"
            rows.append((len(rows), " ".join(words)))
    return rows + [(len(rows) + i, t) for i, t in enumerate([None, "", "  ", "a", "a", " a\n", "b " * 20_000])]


@pytest.mark.parametrize("block", [2048, 6])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, block):
    # Small blocks make groups of a few texts take the way of very large ones.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rows = copies_with_edits(block)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == all_pairs(rows)


def test_one_of_each_class_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text, "x"), (3, text + " 50", "y"), (9, text, None), (1, "else", "z"), (None, "no id", "z"), (7, None, "z")]
    docs = spark.createDataFrame(rows, SCHEMA + ", labels string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "7", "None"]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    # Made-up deliveries: rows that came twice, copies without an id, one id for several texts.
    text = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"}
    rows = [(1, text["a"], "x"), (1, text["a"], "x"), (1, text["a"], "w"), (None, text["b"], "x"), (4, text["b"], "x"), (6, text["b"], "x"),
            (None, text["c"], "x"), (None, text["c"], "x"), (None, text["c"] + " more", "x"), (None, text["d"], "x"),
            (None, text["d"] + " more", "x"), (8, text["e"], "x"), (8, text["e"] + " more", "x"), (8, text["f"], "x"),
            (9, None, "x"), (9, None, "x"), (None, " ", "x")]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    kept = [tuple(r) for r in keep_one_of_each(docs).collect()]
    assert sorted((text or " ")[0] for _, text, _ in kept) == [" ", " ", " ", *"abcdef"]
    assert (1, text["a"], "w") in kept and (4, text["b"], "x") in kept
    got = sorted(str(tuple(r)) for r in near_duplicate_classes(docs).collect())
    assert got == sorted(map(str, [(1, 1, 2)] * 3 + [(None, 4, 2), (4, 4, 2), (6, 4, 2)] + [(None, None, 2)] * 3 + [(None, None, 1)] * 2
                                  + [(8, 8, 1)] * 2 + [(8, 8, 0)] + [(9, 9, 0)] * 2 + [(None, None, 0)]))


def test_prefix_shortens_until_the_recall_is_met():
    assert prefix_length(0.8, trees=16, recall=0.999) == 4
    assert prefix_length(0.95, trees=16, recall=0.999) == 8
    assert prefix_length(0.5, trees=2, recall=0.999) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    random.seed(1)
    random.shuffle(chain)
    links = [*chain, *((7, i) for i in range(8, 40)), (3, 3), (40, 7), (7, 40)]
    got = {(r.node, r.root) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(100, 161)} | {(i, 7) for i in range(7, 41)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
