"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, each with an embedding. The average over the words
of a window feeds a two-class linear softmax, and a text is as toxic as its worst window, so a
few words stand out in a long text. Embeddings and softmax are trained together. Misspelt and
inflected words share n-grams with known ones and so score like them.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import picked

WINDOW_WORDS = 8
BUCKETS = 1 << 17
NGRAMS = (3, 4, 5)
TRAINING_ROWS = 8_000
CACHED_WORDS = 200_000
MIN_TEXTS = 5
DECAY = 1e-5
RATE = 0.05
START_MAX = 5.0
START_SCALE = 10.0

#: ASCII characters that separate words.
_SEPARATORS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


def subwords(word: bytes) -> list[int]:
    """Buckets of the whole word and of its character n-grams, ends marked."""
    marked = b"<%b>" % word
    found = [zlib.crc32(marked)]
    for n in NGRAMS:
        found += [zlib.crc32(marked[i : i + n]) for i in range(len(marked) - n + 1)]
    return [h % BUCKETS for h in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Each n-gram's share of the toxic class's logit, and the logit of an empty text."""

    shares: np.ndarray
    bias: float

    def word_score(self, word: bytes) -> float:
        return float(self.shares[subwords(word)].mean())


def window_means(scores: np.ndarray) -> np.ndarray:
    """Mean of each window of words; texts shorter than a window count as one window's share."""
    if len(scores) <= WINDOW_WORDS:
        return np.array([scores.sum() / WINDOW_WORDS])
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    return (total[WINDOW_WORDS:] - total[:-WINDOW_WORDS]) / WINDOW_WORDS


def train(texts: Sequence[str], toxic: Sequence[int], dims: int = 8, steps: int = 60, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax jointly by Adam on each text's worst window."""
    ids: dict[bytes, int] = {}
    docs = [np.array([ids.setdefault(w, len(ids)) for w in words_of(t)], dtype=np.int64) for t in texts]
    labels = np.asarray(toxic, dtype=np.float64)
    if not len(docs) or labels.min() == labels.max():
        share = labels.mean() if len(docs) else 0.0
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((share + 0.01) / (1.01 - share))))
    sizes = np.zeros(len(ids), dtype=np.int64)
    grams = array("i")
    for k, word in enumerate(ids):
        found = subwords(word)
        sizes[k] = len(found)
        grams.extend(found)
    grams, starts = np.array(grams), np.cumsum(sizes) - sizes
    # An n-gram that few texts hold says more about them than about its class.
    texts_with, toxic_with = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for doc, label in zip(docs, labels, strict=True):
        if len(doc):
            held = np.unique(picked(grams, sizes, np.unique(doc), starts))
            texts_with[held] += 1
            toxic_with[held] += label
    expected = texts_with * labels.mean()
    common = (texts_with >= MIN_TEXTS).astype(float)
    # Start from n-grams that toxic texts hold far more often than chance, so that the first worst windows are sensible.
    surplus = np.clip((toxic_with - expected) / np.sqrt(expected + 1) - 3, 0, START_MAX)

    rng = np.random.default_rng(seed)
    # Parameters: n-gram embeddings, softmax weights of both classes, their biases.
    params = [rng.normal(0, 0.01, (BUCKETS, dims)), rng.normal(0, 0.1, (dims, 2)), np.zeros(2)]
    params[0][:, 0] += surplus * START_SCALE
    params[1][0] = -0.5, 0.5
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        embeddings, weights, bias = params
        direction = weights[:, 1] - weights[:, 0]
        shares = embeddings @ direction * common
        word_scores = np.add.reduceat(shares[grams], starts) / sizes
        word_pull = np.zeros(len(ids))
        logits = np.empty(len(docs))
        worst = []
        for k, doc in enumerate(docs):
            means = window_means(word_scores[doc])
            at = int(means.argmax())
            logits[k] = means[at] + bias[1] - bias[0]
            worst.append(doc[at : at + WINDOW_WORDS])
        error = (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - labels) / len(docs)
        np.add.at(word_pull, np.concatenate(worst), np.repeat(error, [len(w) for w in worst]) / WINDOW_WORDS)
        gram_pull = np.bincount(grams, np.repeat(word_pull / sizes, sizes), BUCKETS) * common
        toward = embeddings.T @ gram_pull
        gradients = [
            np.outer(gram_pull, direction) + DECAY * embeddings,
            np.stack((-toward, toward), axis=1),
            np.array([-error.sum(), error.sum()]),
        ]
        for p, g, m, v in zip(params, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    embeddings, weights, bias = params
    return ToxicityModel(embeddings @ (weights[:, 1] - weights[:, 0]) * common, float(bias[1] - bias[0]))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """At most about ``rows`` labelled texts, half of them toxic where there are so many.

    ``labels`` has ``doc_id`` and ``toxic``; null labels and null texts are not
    learned from.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, count in counts.items():
        wanted |= (F.col("toxic") == value) & (spread < int(1_000_000 * min(1.0, rows / 2 / count)))
    texts = docs.select("doc_id", F.col("text").alias("text")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(known.where(wanted)), "doc_id").select("text", "toxic").toPandas()


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the probability, from 0 to 1, that the whole text is toxic.

    Null and empty texts get the score of no words. An existing column ``out`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model, known, logits = shipped.value, {}, []
        for text in texts:
            words = words_of(text)
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in set(words).difference(known):
                known[w] = model.word_score(w)
            logits.append(window_means(np.array([known[w] for w in words])).max() + model.bias)
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))), dtype="float64")

    return docs.withColumn(out, score(text))
