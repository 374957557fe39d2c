"""Identify a text's language by how well labelled text explains it.

A text is parsed into the longest phrases that occur in a sample of each
language.  The fewer phrases it takes, per letter and bit of sample, the closer
the text is to the language.  A suffix automaton of every sample answers whether
a phrase can grow by one more byte in a single table lookup, and numpy follows
thousands of texts through all automata at once.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.holdout import held_out, labelled_sample
from cohortlens.llm.textbatch import slices

# Size of the sample that a language is learned from.
SAMPLE_DOCUMENTS = 60
SAMPLE_BYTES = 24_000
# Long texts are parsed in blocks side by side; a phrase ends with its block.
BLOCK = 1024
UNKNOWN = "und"
# Texts that the best language explains hardly better than the next are in no
# language that is known.
MIN_SCORE = 0.01

_LETTER = regex.compile(r"\p{L}")
_SPACE = 32


def plain_bytes(text: str) -> np.ndarray:
    """Lower-case UTF-8 in which everything but letters is a single space."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, data, _SPACE).astype(np.uint8)[keep]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    edges: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in text:
        state = len(edges)
        edges.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if longest[at] + 1 < longest[target]:
                copy = len(edges)
                edges.append(dict(edges[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return edges


class CrossParser:
    """Counts the phrases that texts take in the sample of every language."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [name for name, _ in samples]
        self.bits = np.log2([max(2, len(text)) for _, text in samples])
        used = sorted(set(b"".join(text for _, text in samples)))
        width = len(used) + 1
        self.symbol = np.zeros(256, np.int32)
        self.symbol[used] = np.arange(1, width)
        # A phrase that can't grow is followed by one that starts with the next
        # byte.  Phrases of one byte have rows of their own, before all others,
        # so a small row number tells that a new phrase has begun.
        rows: list[np.ndarray] = []
        self.fresh = len(samples) * width
        base = self.fresh
        single = np.zeros((self.fresh, width), np.int64)
        for number, (_, text) in enumerate(samples):
            edges = suffix_automaton(text)
            table = np.tile(np.arange(width) + number * width, (len(edges), 1))
            for state, out in enumerate(edges):
                for byte, target in out.items():
                    table[state, self.symbol[byte]] = base + target
            first = slice(number * width, (number + 1) * width)
            single[first] = np.arange(width) + number * width
            for byte, target in edges[0].items():
                single[number * width + self.symbol[byte]] = table[target]
            rows.append(table)
            base += len(edges)
        self.table = (np.concatenate([single, *rows]) * width).astype(np.int32).reshape(-1)
        self.start = (np.arange(len(samples), dtype=np.int32) * width * width)[:, None]
        self.fresh *= width

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases by language and text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        length = np.minimum(sizes[owner] - inner * BLOCK, BLOCK)
        begin = (np.cumsum(sizes) - sizes)[owner] + inner * BLOCK
        order = np.argsort(-length, kind="stable")
        length, begin = length[order], begin[order]
        symbols = self.symbol[np.concatenate([*texts, np.zeros(BLOCK, np.uint8)])]
        count = np.zeros((len(self.languages), len(owner)), np.int32)
        state = np.repeat(self.start, len(owner), axis=1)
        open_ = np.searchsorted(-length, -np.arange(1, BLOCK + 1), side="right")
        for step, lanes in enumerate(open_.tolist()):
            if not lanes:
                break
            state = self.table[state[:, :lanes] + symbols[begin[:lanes] + step]]
            count[:, :lanes] += state < self.fresh
        out = np.zeros((len(self.languages), len(texts)), np.int64)
        for language in range(len(self.languages)):
            out[language] = np.bincount(owner[order], count[language], len(texts))
        return out

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The closest language of every text, and by how much it beats the next."""
        plain = [plain_bytes(t) if t and _LETTER.search(t) else np.zeros(0, np.uint8) for t in texts.to_pylist()]
        cost = self.phrases(plain) * self.bits[:, None]
        best = cost.argmin(axis=0)
        ranked = np.sort(cost, axis=0)
        known = np.array([len(t) > 0 for t in plain], bool)
        score = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(cost) > 1 else np.ones(len(plain))
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())], np.where(known, score, 0.0)


@functools.lru_cache(maxsize=2)
def load_parser(samples: tuple[tuple[str, bytes], ...]) -> CrossParser:
    """One set of automata per task process."""
    return CrossParser(samples)


def learn_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                  size: int = SAMPLE_BYTES) -> tuple[tuple[str, bytes], ...]:
    """Text of every language from labelled documents that aren't held out.

    At most ``documents`` texts and ``size`` bytes of a language are used, and one
    text of each id, so the samples stay small however many rows there are.
    """
    labelled = docs.where(~held_out(docs["doc_id"]) & (F.length("text") > 0)).select("doc_id", "lang")
    chosen = labelled_sample(labelled, "lang", documents).select(F.col("doc_id").alias("id"))
    texts: dict[str, list[bytes]] = {}
    rows = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"], "left_semi").where("lang is not null") \
        .groupBy("lang", "doc_id").agg(F.min("text").alias("text"))
    for lang, _, text in sorted(rows.where("text is not null").toLocalIterator()):
        if sum(map(len, texts.setdefault(lang, []))) < size:
            texts[lang].append(plain_bytes(text).tobytes())
    return tuple((lang, b" ".join(parts)[:size]) for lang, parts in sorted(texts.items()) if any(parts))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...] | None = None, *more: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``more``, ``lang_pred`` and ``score`` of every row of ``docs``.

    ``score`` is 0 when the two closest languages explain the text equally well
    and nears 1 as the closest stands out.  Null texts and texts without a letter
    are ``und`` with score 0, and so is every text when no language was learned.
    Repeated rows are judged each; other columns are ignored.
    """
    samples = learn_samples(docs) if samples is None else samples

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            if samples:
                name, score = load_parser(samples).identify(part.column("text"))
            else:
                name, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            names += name
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                          ["lang_pred", "score"])

    # Called nondeterministic so that filters on the prediction don't predict again.
    predict = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    predicted = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), *more, predict(docs["text"]).alias("p"))
    return predicted.select(*predicted.columns[:-1], "p.*")


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language, each judged by its own text."""
    return identify_languages(docs, None, F.struct("*").alias("row")) \
        .where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("row.*")
