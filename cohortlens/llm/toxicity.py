"""Tag toxic spans with a linear-chain conditional random field.

Only whole documents carry labels, so tokens are labelled first: a token of a
toxic document is toxic when its word, or how the word begins or ends, occurs in
far more different surroundings of toxic documents than of clean ones.  (Counting
surroundings keeps copies of one document from making its own words suspect.)
The field then learns from those tokens what toxic words look like and how spans
continue.  Forward and backward passes give every token's probability of being
toxic.  How many toxic tokens a document is expected to hold, how dense they are
and how certain the surest one is decide its score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.holdout import held_out, labelled_sample
from cohortlens.llm.textbatch import mix, range_hashes, slices, utf8, word_ranges

# Most documents of each label that the field learns from.
SAMPLE_DOCUMENTS = 600
# Words that are worked through at a time; what is known at their edges is passed on.
BLOCK = 128
AFFIXES = (4, 5, 6)
# Least evidence (twice the log-likelihood ratio) for a toxic word or affix, and
# how much more frequent it must be in toxic documents.
MIN_EVIDENCE = 15.0
MIN_RATIO = 20.0
ROUNDS = 80
RATE = 0.3
PENALTY = 1e-3
TOXIC_FROM = 0.7
SPAN_FROM = 0.5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Tokens:
    """Letter runs of many texts, with hashes of their word, beginnings and ending."""

    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    features: np.ndarray


def tokenize(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    lower = np.where(_LETTER[data], data, 32).astype(np.uint8)
    lower[(data >= 65) & (data <= 90)] += 32
    # Capital letters of the Latin-1 block, in their two-byte form.
    accent = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    lower[accent] += 32
    starts, ends, docs = word_ranges(lower, offsets)
    size = ends - starts
    features = np.empty((len(AFFIXES) + 2, len(starts)), np.uint64)
    features[0] = range_hashes(lower, starts, ends)
    for i, length in enumerate(AFFIXES, 1):
        features[i] = range_hashes(lower, starts, starts + np.minimum(size, length)) + np.uint64(i)
    features[-1] = range_hashes(lower, ends - np.minimum(size, AFFIXES[-1]), ends) + np.uint64(len(AFFIXES) + 1)
    return Tokens(starts, ends, docs, mix(features))


@dataclass
class Field:
    """Weights of the field: a token scores the sum of its known features.

    ``document`` weighs what ``summarise`` tells of a document, and ``chain``
    holds the scores of toxic at the start, toxic after clean, clean after toxic and toxic
    after toxic, against clean after clean.
    """

    names: np.ndarray
    weights: np.ndarray
    bias: float
    chain: np.ndarray
    document: np.ndarray

    def find(self, features: np.ndarray) -> np.ndarray:
        """Position of every feature among the known ones; the last one is none."""
        if not len(self.names):
            return np.zeros(features.shape, np.int64)
        at = np.minimum(np.searchsorted(self.names, features), len(self.names) - 1)
        return np.where(self.names[at] == features, at, len(self.names))

    def scores(self, found: np.ndarray) -> np.ndarray:
        return self.bias + np.append(self.weights, 0.0)[found].sum(axis=0)


def _edges(odds: np.ndarray, real: np.ndarray, follows: np.ndarray, turn: np.ndarray, begin: float) -> tuple[np.ndarray, np.ndarray]:
    """Toxic-to-clean ratio that enters each block from before and from behind.

    A block changes either ratio like one two-by-two matrix, the product of its
    tokens' matrices.  So long texts need one step a block here, not one a token.
    """
    before, behind = np.ones(len(follows)), np.ones(len(follows))
    long = np.flatnonzero(follows | np.append(follows[1:], False))
    if not len(long):
        return before, behind
    odds, real = odds[:, long], real[:, long]
    first = np.array([[0.0, begin], [0.0, 1.0]])
    whole = np.where(follows[long], turn[:, :, None], first[:, :, None])
    whole[0] *= odds[0]
    for i in range(1, len(odds)):
        step = (turn @ whole.reshape(2, -1)).reshape(whole.shape)
        step[0] *= odds[i]
        whole = np.where(real[i], step / step.sum(axis=(0, 1)), whole)
    (a, b), (c, d) = whole.tolist()
    for i, block in enumerate(long.tolist()):
        if follows[block]:
            ratio = before[block - 1]
            before[block] = (a[i - 1] * ratio + b[i - 1]) / (c[i - 1] * ratio + d[i - 1])
    for i, block in reversed(list(enumerate(long.tolist()))):
        if follows[block]:
            ratio = behind[block]
            behind[block - 1] = (a[i] * ratio + c[i]) / (b[i] * ratio + d[i])
    return before, behind


def marginals(scores: np.ndarray, docs: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's probability of being toxic, and the expected chain features.

    A text is one chain, however long.  Both passes keep only the ratio of toxic to
    clean, which never overflows.
    """
    if not len(scores):
        return np.zeros(0), np.zeros(4)
    opens = np.append(True, docs[1:] != docs[:-1])
    place = (np.arange(len(docs)) - np.searchsorted(docs, docs, side="left")) % BLOCK
    row = np.cumsum(place == 0) - 1
    odds = np.zeros((BLOCK, int(row[-1]) + 1))
    odds[place, row] = np.exp(np.clip(scores, -30, 30))
    real = np.zeros(odds.shape, bool)
    real[place, row] = True
    begin, enter, leave, stay = np.exp(np.clip(chain, -20, 20))
    follows = ~opens[place == 0]
    before, behind = _edges(odds, real, follows, np.array([[stay, enter], [leave, 1.0]]), begin)
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    forward[0] = odds[0] * np.where(follows, (enter + stay * before) / (1 + leave * before), begin)
    for i in range(1, BLOCK):
        forward[i] = odds[i] * (enter + stay * forward[i - 1]) / (1 + leave * forward[i - 1])
    backward[-1] = behind
    for i in range(BLOCK - 2, -1, -1):
        ahead = odds[i + 1] * backward[i + 1]
        backward[i] = np.where(real[i + 1], (leave + stay * ahead) / (1 + enter * ahead), behind)
    forward, backward, odds = forward[place, row], backward[place, row], odds[place, row]
    toxic = forward * backward / (1 + forward * backward)
    left, right = forward[:-1][~opens[1:]], (odds * backward)[1:][~opens[1:]]
    pairs = np.stack([enter * right, leave * left, stay * left * right])
    pairs /= 1 + pairs.sum(axis=0)
    return toxic, np.concatenate([[toxic[opens].sum()], pairs.sum(axis=1)])


def summarise(chance: np.ndarray, docs: np.ndarray, count: int) -> np.ndarray:
    """A constant, and the number, density and certainty of toxic tokens of each document."""
    expected = np.bincount(docs, np.where(chance >= 0.05, chance, 0), count)
    highest = np.zeros(count)
    np.maximum.at(highest, docs, chance)
    density = expected / np.maximum(np.bincount(docs, minlength=count), 1)
    return np.stack([np.ones(count), np.log1p(expected), np.log1p(200 * density), highest])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights of a lightly penalised logistic regression, by Newton's method."""
    weights = np.zeros(len(inputs))
    for _ in range(30):
        guess = logistic(weights @ inputs)
        slope = inputs @ (labels - guess) - penalty * weights
        curve = (inputs * (guess * (1 - guess))) @ inputs.T + penalty * np.eye(len(inputs))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


NOTHING = Field(np.zeros(0, np.uint64), np.zeros(0), -30.0, np.zeros(4), np.array([-30.0, 0, 0, 0]))


def label_tokens(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Label the tokens of documents that are toxic or not as a whole."""
    in_toxic = toxic[tokens.docs]
    word = tokens.features[0]
    around = mix(np.append(word[1:], np.uint64(0)) + mix(np.append(np.uint64(0), word[:-1])))
    labels = np.zeros(len(word), bool)
    total = np.array([np.sum(~toxic), np.sum(toxic)], float)
    for feature in tokens.features:
        _, kind = np.unique(feature, return_inverse=True)
        _, first = np.unique(mix(feature + around), return_index=True)
        counts = [np.bincount(kind[first[side[first]]], minlength=kind.max(initial=-1) + 1) for side in (~in_toxic, in_toxic)]
        clean, bad = (c.astype(float) for c in counts)
        share = total[1] / total.sum()
        every = np.maximum(clean + bad, 1)
        evidence = 2 * (bad * np.log(np.maximum(bad, 1e-9) / every / share)
                        + clean * np.log(np.maximum(clean, 1e-9) / every / (1 - share)))
        ratio = (bad / total[1]) / ((clean + 0.5) / total[0])
        labels |= ((evidence >= MIN_EVIDENCE) & (ratio >= min(MIN_RATIO, total[0] / 10)))[kind]
    return labels & in_toxic


def train_field(texts: list[str], toxic: np.ndarray) -> Field:
    """Fit the field to texts with a label each."""
    parts, base = [], 0
    for part in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])]):
        one = tokenize(*utf8(part.column("text")))
        parts.append((one.docs + base, one.features))
        base += part.num_rows
    docs = np.concatenate([d for d, _ in parts])
    tokens = Tokens(docs, docs, docs, np.concatenate([f for _, f in parts], axis=1))
    labels = label_tokens(tokens, toxic)
    names = np.unique(tokens.features[:, labels])
    field = Field(names, np.zeros(len(names)), -4.0, np.zeros(4), NOTHING.document)
    if not len(names):
        return NOTHING
    found = field.find(tokens.features)
    linked = docs[1:] == docs[:-1]
    observed = np.array([labels[np.append(True, ~linked)].sum(), (~labels[:-1] & labels[1:] & linked).sum(),
                         (labels[:-1] & ~labels[1:] & linked).sum(), (labels[:-1] & labels[1:] & linked).sum()])
    squares = np.full(len(names) + 5, 1e-6)
    for _ in range(ROUNDS):
        expected, chain = marginals(field.scores(found), docs, field.chain)
        rest = labels - expected
        step = np.concatenate([
            np.bincount(found.reshape(-1), np.tile(rest, len(found)), len(names) + 1)[:-1], [rest.sum()], observed - chain])
        step -= PENALTY * len(docs) ** 0.5 * np.concatenate([field.weights, [0.0], field.chain])
        squares += step ** 2
        step *= RATE / np.sqrt(squares)
        field = Field(names, field.weights + step[:len(names)], field.bias + step[len(names)], field.chain + step[-4:],
                      field.document)
    seen = summarise(marginals(field.scores(found), docs, field.chain)[0], docs, len(texts))
    return replace(field, document=fit_logistic(seen, toxic))


def learn_field(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Field:
    """Train on a sample of ``documents`` of each label that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    """
    known = labels.where(~held_out(labels["doc_id"])).select("doc_id", "toxic")
    chosen = labelled_sample(known, "toxic", documents).withColumnRenamed("doc_id", "id")
    texts = docs.where("text is not null").select(F.col("doc_id").alias("id"), "text")
    # One text per id, so that repeated rows don't grow the sample.
    rows = sorted(tuple(r) for r in texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text"), F.min("toxic"))
                  .toLocalIterator())
    toxic = np.array([r[2] == 1 for r in rows], bool)
    if toxic.all() or not toxic.any():
        return NOTHING
    return train_field([r[1] for r in rows], toxic)


def score_batch(field: Field, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Score and toxic spans (first and last character, exclusive) of every text."""
    data, offsets = utf8(texts)
    tokens = tokenize(data, offsets)
    found = field.find(tokens.features)
    chance, _ = marginals(field.scores(found), tokens.docs, field.chain)
    score = logistic(field.document @ summarise(chance, tokens.docs, len(texts)))
    bad = np.flatnonzero(chance >= SPAN_FROM)
    joined = np.zeros(len(bad), bool)
    joined[1:] = (np.diff(bad) == 1) & (tokens.docs[bad[1:]] == tokens.docs[bad[:-1]])
    first, last = np.flatnonzero(~joined), np.flatnonzero(~np.append(joined, False)[1:])
    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    doc = tokens.docs[bad[first]]
    base = character[offsets[doc]]
    spans = pa.StructArray.from_arrays([pa.array(character[tokens.starts[bad[first]]] - base),
                                        pa.array(character[tokens.ends[bad[last]]] - base)], ["start", "end"])
    bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
    return score, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)


def toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``spans`` of every row.

    ``spans`` lists the character ranges of toxic words.  Null texts and texts
    without letters have no toxic token and get the lowest score.  Repeated rows are scored each, other columns are
    ignored and an empty table gives an empty result.
    """
    def score(texts: pa.Array) -> pa.Array:
        parts = [score_batch(field, part.column("text"))
                 for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])])]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([s for s, _ in parts])),
                                           pa.concat_arrays([x for _, x in parts])], ["score", "spans"])

    scored = F.arrow_udf(score, "score double, spans array<struct<start: long, end: long>>")(docs["text"])
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), scored.alias("s")).select(
        "doc_id", "held_out", "s.score", (F.col("s.score") >= TOXIC_FROM).cast("int").alias("predicted"), "s.spans")
