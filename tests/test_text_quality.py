"""Note cleaning, keywords, terms, TF-IDF and the data-quality checks."""

from __future__ import annotations

import pytest

from cohortlens.operators import quality, text
from cohortlens.sources.tables import schema_of


def _notes(spark, texts):
    rows = [(i, f"p{i}", "d", "s", "n", t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema_of("clinical_notes"))


def test_clean_notes_length_rule(spark):
    # Made-up note text for the test: length 100 is dropped, 101 kept.
    notes = _notes(spark, ["A" * 100, "b" * 101, None, "  X \t Y \n"])
    out = text.clean_notes(notes, min_length=100).collect()
    assert [r.text_length for r in out] == [101]
    short = text.clean_notes(notes, min_length=0).collect()
    assert sorted(r.transcription for r in short)[0] == "a" * 100
    assert "x y" in [r.transcription for r in short]


def test_keyword_whole_words(spark):
    notes = _notes(spark, ["Pain, painful pain. épain pain_x"])
    got = {r.keyword: r["count"] for r in text.keyword_frequency(notes).collect()}
    assert got["pain"] == 2 and got["sepsis"] == 0 and len(got) == 15


def test_terms_after_stop_words(spark):
    notes = _notes(spark, ["left and right a"])
    got = {r.term: r["count"] for r in text.note_terms(notes, ["and"]).collect()}
    assert got == {"left": 1, "right": 1, "left right": 1}


def test_tfidf_example(spark):
    notes = _notes(spark, ["pain pain fever", "pain"])
    terms = text.note_terms(notes, [], bigrams=False)
    vocab = text.fit_vocabulary(terms, min_df=1)
    w = {(r.note_id, r.term): r.weight for r in text.tfidf(terms, vocab, 2).collect()}
    assert w[(0, "pain")] == pytest.approx(0.8182, abs=1e-4)
    assert w[(0, "fever")] == pytest.approx(0.5750, abs=1e-4)


def test_word_count(spark):
    df = spark.createDataFrame([("a b  c",), ("",), ("x y",)], "transcription string")
    assert [r.words for r in text.note_word_counts(df).collect()] == [3, 0, 2]


def test_unique_check_counts_null_ids_equal(spark):
    cols = ", ".join(f"c{i} int" for i in range(13))
    rows = [(k,) + (0,) * 13 for k in ["a", "a", "a", None, None]]
    df = spark.createDataFrame(rows, "Id string, " + cols)
    df = df.select("Id", *[df[f"c{i}"].alias(n) for i, n in enumerate(
        ["AGE", "GENDER", "DECEASED", "ICU_VISITS", "CONDITION_COUNT", "MEDICATION_COUNT",
         "RACE", "ETHNICITY", "HEALTHCARE_EXPENSES", "INCOME", "DIASTOLIC_BLOOD_PRESSURE",
         "HEART_RATE", "SYSTOLIC_BLOOD_PRESSURE"])])
    got = {(r.check, r.column): r.violations for r in quality.feature_table_checks(df).collect()}
    assert got[("unique", "Id")] == 3 and got[("shape", "-")] == 0
    assert got[("not_null", "Id")] == 2


def test_null_age_passes_range_null_gender_fails_domain(spark):
    df = spark.createDataFrame([("a", None, None, 0, 0, 0, 0)],
                               "Id string, AGE int, GENDER int, DECEASED int, ICU_VISITS long, "
                               "CONDITION_COUNT long, MEDICATION_COUNT long")
    got = {(r.check, r.column): r for r in quality.feature_table_checks(df).collect()}
    assert got[("range", "AGE")].violations == 0
    assert got[("domain", "GENDER")].violations == 1
    assert got[("shape", "-")].violations == 1 and got[("shape", "-")].severity == "fatal"
    with pytest.raises(quality.FatalValidationError):
        quality.raise_on_fatal(quality.feature_table_checks(df))


def test_empty_notes_fatal(spark):
    findings = quality.notes_checks(text.clean_notes(_notes(spark, ["short"])))
    with pytest.raises(quality.FatalValidationError):
        quality.raise_on_fatal(findings)


def test_tfidf_with_bigrams_is_normalised(spark):
    notes = _notes(spark, ["pain pain fever", "pain"])
    terms = text.note_terms(notes, [])
    vocab = text.fit_vocabulary(terms, min_df=1)
    rows = text.tfidf(terms, vocab, 2).collect()
    norm = sum(r.weight ** 2 for r in rows if r.note_id == 0)
    assert norm == pytest.approx(1.0)
    assert {r.term for r in rows if r.note_id == 0} == {"pain", "fever", "pain pain", "pain fever"}


def test_row_keyword_count_matches_whole_words(spark):
    from cohortlens.functions.columns import keyword_count
    df = spark.createDataFrame([("Pain, painful pain. épain PAIN",), (None,)], "t string")
    assert [r[0] for r in df.select(keyword_count("t", "pain")).collect()] == [3, 0]


def test_risk_tiers_at_boundaries(spark):
    from cohortlens.functions.columns import dashboard_risk_tier, service_risk_level
    df = spark.createDataFrame([(0.2,), (0.5,), (0.51,), (0.29,), (0.3,), (0.6,)], "p double")
    service = [r[0] for r in df.select(service_risk_level("p")).collect()]
    tiers = [r[0] for r in df.select(dashboard_risk_tier("p")).collect()]
    assert service[:3] == ["LOW", "MEDIUM", "HIGH"]
    assert tiers[3:] == ["LOW RISK", "MODERATE", "HIGH RISK"]
