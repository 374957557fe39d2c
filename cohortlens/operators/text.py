"""Clinical-note cleaning, keyword counts and TF-IDF term features.

Tokenising, stop-word removal and n-grams are built-in expressions and MLlib
transformers (JVM-side).  Term statistics are ``groupBy`` aggregates over the
exploded ``(note_id, term)`` pairs; only the bounded vocabulary (at most
``size`` terms) is ever broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import WORD_CHAR, clean_text, word_count

# The clinical keywords counted across notes.
CLINICAL_KEYWORDS = (
    "diabetes", "hypertension", "sepsis", "cancer", "pneumonia",
    "cardiac", "stroke", "infection", "failure", "chronic",
    "acute", "pain", "fever", "surgery", "medication",
)

MIN_NOTE_LENGTH = 100
TOKEN_PATTERN = WORD_CHAR + "{2,}"
VOCABULARY_SIZE = 5000
MIN_DOC_FREQ = 2


def default_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def clean_notes(notes: DataFrame, min_length: int = MIN_NOTE_LENGTH) -> DataFrame:
    """Cleaned notes longer than ``min_length`` characters, with ``text_length``.

    Lower-cased (full Unicode), white-space runs collapsed to one space,
    trimmed.  Repeated rows stay repeated; other columns are unchanged.
    """
    cleaned = clean_text("transcription")
    out = notes.where(F.col("transcription").isNotNull()).select(
        *[cleaned.alias(c) if c == "transcription" else F.col(c) for c in notes.columns],
        F.length(cleaned).cast("int").alias("text_length"))
    return out.where(F.col("text_length") > min_length)


def keyword_frequency(notes: DataFrame, keywords: tuple[str, ...] = CLINICAL_KEYWORDS,
                      text_col: str = "transcription") -> DataFrame:
    """``keyword, count``: whole-word, case-insensitive occurrences over all notes.

    A whole-word occurrence of a keyword made of word characters is exactly a
    maximal run of word characters equal to it, so the text is tokenised once
    and only matching tokens survive to the (tiny) aggregate.
    """
    words = F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(WORD_CHAR + "+"), 0))
    hits = (notes.select(words.alias("keyword")).where(F.col("keyword").isin(*keywords))
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("count")))
    spark = notes.sparkSession
    names = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    return (names.join(hits, "keyword", "left")
            .select("keyword", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def keyword_frequency_by(notes: DataFrame, by: str,
                         keywords: tuple[str, ...] = CLINICAL_KEYWORDS,
                         text_col: str = "transcription") -> DataFrame:
    """``keyword, <by>, count`` for every keyword and every value of ``by`` (zeros kept)."""
    words = F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(WORD_CHAR + "+"), 0))
    hits = (notes.select(F.col(by), words.alias("keyword")).where(F.col("keyword").isin(*keywords))
            .groupBy("keyword", by).agg(F.count(F.lit(1)).alias("count")))
    spark = notes.sparkSession
    names = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    groups = notes.select(by).distinct()
    return (names.crossJoin(groups).join(hits, ["keyword", by], "left")
            .select("keyword", by, F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def distinct_notes(notes: DataFrame) -> DataFrame:
    """One row per note_id (rows equal in note_id are copies)."""
    return notes.dropDuplicates(["note_id"])


def tokens_and_terms(notes: DataFrame, stop_words: list[str] | None = None,
                     text_col: str = "transcription", bigrams: bool = True) -> DataFrame:
    """Adds ``terms``: kept unigrams followed by bigrams of consecutive kept tokens."""
    stop = default_stop_words() if stop_words is None else list(stop_words)
    toks = notes.withColumn(
        "_tokens", F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))),
                                        F.lit(TOKEN_PATTERN), 0))
    kept = StopWordsRemover(inputCol="_tokens", outputCol="_kept", stopWords=stop,
                            caseSensitive=True).transform(toks)
    if not bigrams:
        return kept.withColumn("terms", F.col("_kept")).drop("_tokens", "_kept")
    grams = NGram(n=2, inputCol="_kept", outputCol="_bigrams").transform(kept)
    return grams.withColumn("terms", F.concat("_kept", "_bigrams")).drop(
        "_tokens", "_kept", "_bigrams")


def note_terms(notes: DataFrame, stop_words: list[str] | None = None,
               bigrams: bool = True) -> DataFrame:
    """``note_id, term, count`` over distinct notes."""
    with_terms = tokens_and_terms(distinct_notes(notes).select("note_id", "transcription"),
                                  stop_words, bigrams=bigrams)
    return (with_terms.select("note_id", F.explode("terms").alias("term"))
            .groupBy("note_id", "term").agg(F.count(F.lit(1)).alias("count")))


def fit_vocabulary(terms: DataFrame, min_df: int = MIN_DOC_FREQ,
                   size: int = VOCABULARY_SIZE) -> DataFrame:
    """``term, df, total, index`` of the kept vocabulary.

    Terms in at least ``min_df`` notes; the ``size`` with the largest total
    count (ties by term); ``index`` is the 0-based position in term order.
    The result has at most ``size`` rows.
    """
    stats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                      F.sum("count").alias("total"))
    top = (stats.where(F.col("df") >= min_df)
           .orderBy(F.col("total").desc(), F.col("term").asc()).limit(size))
    idx = F.row_number().over(Window.orderBy("term")) - 1
    return top.select("term", "df", "total", idx.cast("int").alias("index"))


def tfidf(terms: DataFrame, vocabulary: DataFrame, num_docs) -> DataFrame:
    """``note_id, term, weight``: L2-normalised ``tf * (ln((1+N)/(1+df)) + 1)``.

    ``num_docs`` is N, a number or a one-row DataFrame with column ``N``.
    Terms outside the vocabulary are ignored; notes with none give no rows.
    """
    vocab = F.broadcast(vocabulary.select("term", "df"))
    joined = terms.join(vocab, "term")
    if isinstance(num_docs, DataFrame):
        joined = joined.crossJoin(F.broadcast(num_docs.select("N")))
        n = F.col("N")
    else:
        n = F.lit(float(num_docs))
    raw = F.col("count") * (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    weighted = joined.select("note_id", "term", raw.alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("note_id")))
    return weighted.select("note_id", "term", (F.col("raw") / norm).alias("weight"))


def note_word_counts(notes: DataFrame) -> DataFrame:
    """Words per note (``words``)."""
    return notes.select(word_count("transcription").alias("words"))


def note_labels(notes: DataFrame, labels: DataFrame) -> DataFrame:
    """Each note paired with its patient's label: ``note_id, Id, transcription, DECEASED``."""
    return notes.join(labels, notes["patient_id"] == labels["Id"]).select(
        "note_id", "Id", "transcription", "DECEASED")


def patient_text(patient_ids: DataFrame, notes: DataFrame) -> DataFrame:
    """``Id, notes, text``: a patient's distinct notes joined in note_id order.

    Empty text and 0 notes for a patient with no kept note.  The text of one
    patient is the output row itself, so it is gathered per patient.
    """
    per_note = distinct_notes(notes.where(F.col("patient_id").isNotNull())).select(
        "patient_id", "note_id", "transcription")
    grouped = per_note.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("notes"),
        F.sort_array(F.collect_list(F.struct("note_id", "transcription"))).alias("_n"))
    texts = grouped.select("patient_id", "notes",
                           F.array_join(F.col("_n.transcription"), " ").alias("text"))
    ids = patient_ids.select("Id").distinct()
    return ids.join(texts, ids["Id"] == texts["patient_id"], "left").select(
        "Id", F.coalesce("notes", F.lit(0)).cast("long").alias("notes"),
        F.coalesce("text", F.lit("")).alias("text"))
