"""Cross-parsing against a plain parser, and held-out accuracy."""

import random

import numpy as np

from cohortlens.llm.language import CrossParser, identify_languages, keep_known_languages, plain_bytes

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ung", "ber"], "cc": ["é", "eau", "tion", "ou"]}


def sentence(lang, words):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4))) for _ in range(words))


def plain_phrases(text, sample):
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_match_a_plain_parser():
    random.seed(4)
    samples = [("a", "".join(random.choices("abc ", k=300)).encode()), ("b", "".join(random.choices("bcde ", k=200)).encode())]
    texts = ["".join(random.choices("abcdez ", k=random.randint(0, 200))).encode() for _ in range(60)]
    got = CrossParser(tuple(samples)).phrases([np.frombuffer(t, np.uint8) for t in texts])
    assert got.tolist() == [[plain_phrases(t, sample) for t in texts] for _, sample in samples]


def test_plain_bytes():
    assert plain_bytes("Ä1, b--C!").tobytes().decode() == "ä b c "


def test_held_out_accuracy_and_odd_rows(spark):
    random.seed(5)
    rows = [(i, sentence(lang := random.choice(sorted(SYLLABLES)), random.choice([8, 40, 900])), lang, 3.0) for i in range(600)]
    rows += [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "12 !? ½", None, None), (None, sentence("cc", 50), None, None),
             (3, rows[3][1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = identify_languages(docs).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    lang = {r[0]: r[2] for r in rows[:600]}
    tested = got[got.held_out & got.doc_id.isin(lang)]
    assert len(tested) > 100 and (tested.doc_id.map(lang) == tested.lang_pred).mean() > 0.98
    assert set(got[got.doc_id.isin([1000, 1001, 1002])].lang_pred) == {"und"}
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.where("doc_id between 1000 and 1002").count() == 0
    assert identify_languages(docs.limit(0)).count() == 0
    # A text without letters goes, even where another row of its id stays.
    mixed = docs.unionAll(spark.createDataFrame([(None, "12 !?", None, None), (3, "--", None, None)], docs.schema))
    assert keep_known_languages(mixed).where("text in ('12 !?', '--')").count() == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(i, "some text", None) for i in range(5)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in identify_languages(docs).collect()} == {("und", 0.0)}
