"""Quality counts against a plain count, and limits that follow their group."""

import re
from collections import Counter

from cohortlens.llm.quality import keep_good_documents, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    uses = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered))


def prose(number, words=80):
    return " ".join(f"w{number}x{i}" for i in range(words))


def test_counts_match_a_plain_count(spark):
    texts = ["", None, " ", "\n\n", "a\na\n\na", "a b c a b c", "a\r\na\r\n", "x" * 3000 + "\n" + "x" * 3000,
             "é é é é", "a\n \n \nb", "\x0b\x0c a", "a b　c d", "a b a b", "# $ % & | < > *", "日本 日本 日本 日本",
             "word " * 30_000, "b c d\nb c d", "a b c"]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts * 2)]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.n_lines == sum(bool(WORD.search(line)) for line in (text or "").split("\n"))
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


def test_limits_follow_language_and_source(spark):
    # Made-up sources: one whose documents all hold tables, one of plain prose.
    rows = [(i, prose(i) + " |" * 40, "en", "tables") for i in range(220)]
    rows += [(1000 + i, prose(i), None, None) for i in range(220)]
    rows += [(5000, prose(1) + " |" * 40, None, None), (5001, prose(2), "en", "tables")]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].kept for i in range(220))
    assert all(got[1000 + i].kept for i in range(220))
    assert not got[5000].kept and "symbols_per_word" in got[5000].outliers


def test_a_source_of_junk_is_rejected_at_every_size(spark):
    # Made-up sources: prose, three of nothing but symbols and one with a few in every text.
    rows = [(i, prose(i), "en", "prose") for i in range(3000)]
    sizes = {"junk199": 199, "junk200": 200, "junk400": 400}
    rows += [(i, prose(i) + " |" * 60, "en", name) for name, size in sizes.items() for i in range(size)]
    rows += [(i, prose(i) + " |" * 4, "en", "lists") for i in range(20)]
    kept = keep_good_documents(spark.createDataFrame(rows, SCHEMA)).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in kept} == {"prose": 3000, "lists": 20}


def test_repetition_is_an_outlier_before_it_fails_the_base_rules(spark):
    # Made-up texts: ordinary lines, a third of the lines repeated, and a third of the words.
    rows = [(i, "\n".join(prose(f"{i}l{k}", 10) for k in range(9)), "en", "s") for i in range(300)]
    lines = [prose(f"x{k}", 2 if k < 3 else 20) for k in range(6)]
    rows += [(1000, "\n".join(lines + lines[:3]), "en", "s"), (1001, prose("y", 60) + " " + " ".join([prose("z", 15)] * 2), "en", "s")]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].kept for i in range(300)) and not got[1000].base_failed and not got[1001].base_failed
    assert "dup_line_share" in got[1000].outliers and got[1001].outliers == ["repeat_share"]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_verdicts(empty).count() == 0
    # Extra columns may be named like the operator's own.
    rows = [(1, prose(1), "en", "s", 7, True, "x"), (1, prose(1), "en", "s", 7, True, "x"), (None, prose(2), None, None, 1, False, None),
            (2, None, "en", "s", 0, False, "y")]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_words long, kept boolean, limits string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None"]


def test_rows_are_judged_by_their_own_text(spark):
    # Made-up rows without an id or with one id for several texts, one good text each.
    rows = [(key, text, "en", "s") for key in (None, 1) for text in (prose(1), "too short", "again " * 90, None)]
    kept = keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("1", prose(1)), ("None", prose(1))]
