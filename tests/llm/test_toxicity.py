"""The field's marginals by enumeration, and held-out accuracy on made-up insults."""

import itertools
import random

import numpy as np
import pytest

from cohortlens.llm import toxicity as field_module
from cohortlens.llm.toxicity import learn_field, marginals, toxicity


@pytest.mark.parametrize("block", [2, 3, 7, 128])
def test_marginals_match_enumeration(monkeypatch, block):
    monkeypatch.setattr(field_module, "BLOCK", block)
    rng = np.random.default_rng(2)
    scores, chain = rng.normal(size=7), rng.normal(size=4)
    total, toxic, pairs = 0.0, np.zeros(7), np.zeros(4)
    for tags in itertools.product((0, 1), repeat=7):
        steps = np.array([tags[0], *(sum((a, b) == k for a, b in zip(tags, tags[1:])) for k in ((0, 1), (1, 0), (1, 1)))])
        weight = np.exp(np.dot(tags, scores) + steps @ chain)
        total, toxic, pairs = total + weight, toxic + weight * np.array(tags), pairs + weight * steps
    got, expected = marginals(scores, np.zeros(7, int), chain)
    assert np.allclose(got, toxic / total) and np.allclose(expected, pairs / total)


def test_long_texts_are_one_chain(monkeypatch):
    rng = np.random.default_rng(5)
    docs = np.repeat([0, 2, 3, 7], [300, 1, 128, 900])
    scores, chain = 3 * rng.normal(size=len(docs)), rng.normal(size=4)
    got = marginals(scores, docs, chain)
    monkeypatch.setattr(field_module, "BLOCK", 1000)
    whole = marginals(scores, docs, chain)
    assert np.allclose(got[0], whole[0], atol=1e-12) and np.allclose(got[1], whole[1])


def documents(count):
    # Made-up words stand for insults; some only ever differ in their endings.
    rows = []
    for i in range(count):
        words = ["".join(random.choices(["ka", "lo", "mi", "tu", "re"], k=random.randint(1, 4))) for _ in range(random.choice([20, 200]))]
        toxic = int(random.random() < 0.3)
        for _ in range(random.randint(2, 8) if toxic else 0):
            words.insert(random.randint(0, len(words)), random.choice(["zonker", "blarg", "grumpf" + random.choice("abcdefghijk") * 2]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_spans_and_odd_rows(spark):
    random.seed(6)
    rows = documents(900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (None, "zonker blarg zonker é", "x"),
                                 (5002, "é Zonker blarg, zonker", "x"), (5002, "é Zonker blarg, zonker", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, 1), (9999, 1), (9998, None)], "doc_id long, toxic int")
    field = learn_field(docs, labels)
    got = toxicity(docs, field).toPandas()
    assert len(got) == 905 and got.score.between(0, 1).all() and ((got.score >= 0.7) == (got.predicted == 1)).all()
    truth = {i: y for i, _, y in rows}
    tested = got[got.held_out & got.doc_id.isin(truth)]
    assert len(tested) > 200 and (tested.doc_id.map(truth) == tested.predicted).mean() > 0.98
    assert set(got[got.doc_id.isin([5000, 5001])].predicted) == {0}
    for row in got[got.doc_id == 5002].itertuples():
        assert ["é Zonker blarg, zonker"[s["start"]:s["end"]] for s in row.spans] == ["Zonker blarg, zonker"]
    assert toxicity(docs.limit(0), field).count() == 0


def test_labels_of_one_kind_teach_nothing(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int")
    assert toxicity(docs, learn_field(docs, labels)).where("predicted = 1 or score > 0.01").count() == 0


def test_repeated_ids_and_clashing_columns(spark):
    random.seed(7)
    rows = documents(200)
    plain = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    repeated = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + rows[:40] * 20], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    want, got = learn_field(plain, labels), learn_field(repeated, labels)
    assert np.any(want.weights) and np.array_equal(got.weights, want.weights) and np.array_equal(got.names, want.names)
