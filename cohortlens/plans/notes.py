"""Jobs over the cleaned clinical notes: labels, terms, vocabulary, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import features as feat
from cohortlens.operators import text
from cohortlens.operators.ordering import running_totals
from cohortlens.plans.cohort import clean_notes_table, source
from cohortlens.plans.store import Store

# Positions per chunk when expanding a run of repeated rows into positions.
POSITION_CHUNK = 100_000


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Id, AGE, DECEASED`` of every patients row."""
    return feat.age_outcome(source(spark, data_dir, "patients"))


def note_patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned note with its patient's death label (inner match on the key)."""
    return text.note_labels(clean_notes_table(spark, data_dir), labels(spark, data_dir))


def _positions(df: DataFrame, key: str) -> DataFrame:
    """``position, key``: 1-based places in key order; repeated rows take consecutive places.

    Copies are first counted per key, ranked with range buckets, then expanded
    in chunks so that a large run of copies is spread over many tasks.
    """
    copies = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    ranked = running_totals(copies.where(F.col(key).isNotNull()), [key], ["copies"])
    first = F.col("cum_copies") - F.col("copies") + 1
    chunks = ranked.select(key, first.alias("first"), F.col("cum_copies").alias("last"),
                           F.explode(F.sequence(first, F.col("cum_copies"),
                                                F.lit(POSITION_CHUNK))).alias("start"))
    spread = chunks.repartition("start")
    end = F.least(F.col("last"), F.col("start") + POSITION_CHUNK - 1)
    return spread.select(key, F.explode(F.sequence(F.col("start"), end)).alias("position"))


def note_keyword_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical keyword counts in notes linked to a patient, split by the death label."""
    linked = note_patient_labels(spark, data_dir)
    return text.keyword_frequency_by(linked, "DECEASED")


def positional_note_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th cleaned note (by note_id) with the i-th patient row (by Id)."""
    notes = clean_notes_table(spark, data_dir).select("note_id")
    pats = labels(spark, data_dir)
    note_pos = _positions(notes, "note_id")
    pat_pos = _positions(pats.select("Id"), "Id")
    outcome = pats.dropDuplicates(["Id"]).select("Id", "DECEASED")
    return (note_pos.join(pat_pos, "position").join(outcome, "Id")
            .select(F.col("position").cast("long").alias("position"), "note_id", "Id", "DECEASED"))


def patient_note_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned note text of each patient as one string ('' when none)."""
    return text.patient_text(source(spark, data_dir, "patients", ["Id"]),
                             clean_notes_table(spark, data_dir))


def note_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts per distinct cleaned note (stored once)."""
    return Store(spark, data_dir).table(
        "note_terms", lambda: text.note_terms(clean_notes_table(spark, data_dir)))


def note_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least two notes; the 5,000 with the largest counts."""
    return text.fit_vocabulary(note_terms(spark, data_dir))


def note_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights of vocabulary terms per distinct note."""
    terms = note_terms(spark, data_dir)
    vocab = text.fit_vocabulary(terms)
    n_docs = text.distinct_notes(clean_notes_table(spark, data_dir)).agg(
        F.count(F.lit(1)).cast("double").alias("N"))
    return text.tfidf(terms, vocab, n_docs)
