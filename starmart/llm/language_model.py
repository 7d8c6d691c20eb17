"""A Katz backoff bigram model: counted, normalised and evaluated as tables of n-grams.

Counts are discounted by Good-Turing. Every bigram seen in training has its own probability;
for any other, the next word is predicted from the shorter history, weighted so that each
history's probabilities add up to exactly 1. A token's log probability is thus

    log P(w | h) = value(h w)  if the bigram is in the model,  else  log weight(h) + log P(w)

A text's score adds the second form for all tokens, and for bigrams in the model the
difference to the first. So scoring is a join of the texts' n-grams with the tables' rows. The
most frequent n-grams, a fixed number, go to every task instead: they make up most tokens and
would be hot keys. Words are known by 64-bit hashes; unseen words are one further word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import discard, slices, stored

#: Counts up to this one are discounted.
DISCOUNTED = 5
HOT_NGRAMS = 300_000
START, END = (xxhash.xxh64_intdigest(mark) for mark in (b" start", b" end"))
MARKERS = 4096
#: Texts are scored in this many parts, one after the other, so that only one part's n-grams are on disk.
SCORING_PARTS = 2
#: Stands for "no history" in the rows that count words.
NO_HISTORY = 0


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def token_hashes(texts: pd.Series) -> list[np.ndarray]:
    """Each text's words, lower-cased in ASCII, as hashes, then the end."""
    known: dict[bytes, int] = {}
    found = []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        found.append(np.array([*map(known.__getitem__, words), END], dtype=np.uint64))
    return found


def _histories(tokens: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part for t in tokens for part in (np.array([START], dtype=np.uint64), t[:-1])])


def _pair(history, word):
    """The key of a bigram, from two columns or two arrays."""
    if isinstance(word, Column):
        return F.shiftleft(history, 1).bitwiseOR(F.shiftrightunsigned(history, 63)).bitwiseXOR(word)
    return ((history << np.uint64(1)) | (history >> np.uint64(63))) ^ word


def discounts(count_of_counts: dict[int, int]) -> list[float]:
    """Good-Turing factors of the counts 0 to ``DISCOUNTED``; 1 where there are too few n-grams to tell."""
    n = [count_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = [1.0] * (DISCOUNTED + 1)
    tail = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        if n[r] and n[r + 1] and tail < 1:
            factor = ((r + 1) * n[r + 1] / (n[r] * r) - tail) / (1 - tail)
            factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


@dataclass
class BackoffModel:
    """``ngrams`` has a row for each word and each bigram of the model.

    ``score`` is what the n-gram adds to a text's log probability beyond that of an unseen one,
    ``base`` the same for add-0.1 unigrams, ``known`` is 1 for words.
    """

    ngrams: DataFrame
    tokens: int
    words: int
    unseen_score: float
    start_score: float

    @property
    def unseen_base(self) -> float:
        return math.log10(0.1 / (self.tokens + 0.1 * (self.words + 1)))


def _count(batches):
    for part in (p for batch in batches for p in slices(batch, "text")):
        tokens = token_hashes(part["text"])
        word, history = np.concatenate(tokens), _histories(tokens)
        _, first, n = np.unique(_pair(history, word), return_index=True, return_counts=True)
        yield pd.DataFrame({"h": history[first].view(np.int64), "w": word[first].view(np.int64), "n": n})
        word, n = np.unique(word, return_counts=True)
        yield pd.DataFrame({"h": NO_HISTORY, "w": word.view(np.int64), "n": n})


def train(texts: DataFrame) -> BackoffModel:
    """Count and normalise the model from all rows of column ``text``; null texts are empty."""
    counted = texts.select("text").mapInPandas(_count, "h long, w long, n long").groupBy("h", "w").agg(F.sum("n").alias("n"))
    counted, is_word = stored(counted), F.col("h") == NO_HISTORY
    pairs, counts = counted.where(~is_word), stored(counted.where(is_word).select("w", F.col("n").alias("c")))
    tokens, words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    texts_learned = counts.where(F.col("w") == _signed(END)).select("c").first()

    def factor(table: DataFrame, count: str) -> tuple[Column, list[float], dict[int, int]]:
        few = table.where(F.col(count) <= DISCOUNTED + 1).groupBy(count).count().collect()
        frequency = {r[0]: r[1] for r in few}
        factors = discounts(frequency)
        listed = F.array(*map(F.lit, factors))
        return F.when(F.col(count) <= DISCOUNTED, listed[F.col(count).cast("int")]).otherwise(1.0), factors, frequency

    # One event more than counted keeps some probability for what was never seen.
    keep, factors, frequency = factor(counts, "c")
    unseen = (1 + sum(frequency.get(r, 0) * r * (1 - factors[r]) for r in range(1, DISCOUNTED + 1))) / (tokens + 1)
    unigrams = counts.withColumn("p", keep * F.col("c") / (tokens + 1))

    keep, _, _ = factor(pairs, "n")
    seen = pairs.withColumn("kept", keep * F.col("n")).join(unigrams.select("w", "p"), "w")
    seen = stored(seen.select("h", "w", "kept", "p"))
    discard(counted)
    totals = counts.select(F.col("w").alias("h"), "c").union(
        texts.sparkSession.createDataFrame([(_signed(START), texts_learned[0] if texts_learned else 0)], "h long, c long")
    )
    weights = seen.groupBy("h").agg(F.sum("kept").alias("kept"), F.sum("p").alias("p")).join(totals, "h")
    weight = F.log10((1 - F.col("kept") / (F.col("c") + 1)) / (1 - F.col("p")))
    weights = stored(weights.select("h", (F.col("c") + 1).alias("total"), weight.alias("weight")))

    own = F.log10(F.col("kept") / F.col("total")) - F.col("weight") - F.log10("p")
    bigrams = seen.join(weights, "h").select(
        _pair(F.col("h"), F.col("w")).alias("key"), own.alias("score"), F.lit(0.0).alias("base"), F.lit(0).alias("known"), F.col("kept").alias("n")
    )
    single = unigrams.join(weights.select(F.col("h").alias("w"), "weight"), "w", "left").select(
        F.col("w").alias("key"),
        (F.log10("p") + F.coalesce("weight", F.lit(0.0)) - math.log10(unseen)).alias("score"),
        F.log10((F.col("c") + 0.1) / 0.1).alias("base"),
        F.lit(1).alias("known"),
        F.col("c").cast("double").alias("n"),
    )
    start = weights.where(F.col("h") == _signed(START)).select("weight").first()
    ngrams = stored(single.union(bigrams))
    for table in (counts, seen, weights):
        discard(table)
    return BackoffModel(ngrams, tokens, words, math.log10(unseen), start[0] if start else 0.0)


HERE = "texts:long,tokens:long,known:long,base:double,score:double"


def most_frequent(ngrams: DataFrame, limit: int) -> pd.DataFrame:
    """All n-grams above the least count that at most ``limit`` of them exceed."""
    whole, least = F.floor(F.least("n", F.lit(1e6))), math.inf
    for row in ngrams.groupBy(whole.alias("n")).count().orderBy(F.desc("n")).collect():
        limit -= row["count"]
        if limit < 0:
            break
        least = row["n"]
    return ngrams.where(F.col("n") >= least).toPandas()


def with_scores(docs: DataFrame, model: BackoffModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score the whole text of each row.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (add-0.1 unigrams) and ``score``, both log10 probabilities. Null and empty
    texts are just the end. Repeated rows each get the same figures.
    """
    hot = most_frequent(model.ngrams, HOT_NGRAMS)
    hot = hot.assign(key=hot["key"].to_numpy().view(np.uint64)).sort_values("key")
    columns = [hot[c].to_numpy(dtype=np.float64) for c in ("score", "base", "known")]
    shipped = docs.sparkSession.sparkContext.broadcast((hot["key"].to_numpy(dtype=np.uint64), columns))
    unseen_score, unseen_base, start_score = model.unseen_score, model.unseen_base, model.start_score

    def look_up(batches):
        keys, values = shipped.value
        for batch in (p for b in batches for p in slices(b, "text")):
            tokens = token_hashes(batch["text"])
            sizes = np.array([len(t) for t in tokens])
            word = np.concatenate(tokens)
            wanted = np.concatenate((word, _pair(_histories(tokens), word)))
            row = np.tile(np.repeat(np.arange(len(tokens)), sizes), 2)
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            is_hot = keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)
            score, base, known = (np.bincount(row[is_hot], v[at[is_hot]], len(tokens)) for v in values)
            doc = batch["doc"].to_numpy()
            # One row a text with what is known here, and a row for each n-gram to look up.
            here = {
                "texts": 1,
                "tokens": sizes,
                "known": known.astype(np.int64),
                "base": base + sizes * unseen_base,
                "score": score + sizes * unseen_score + start_score,
            }
            own = pd.DataFrame(here).to_dict("records")
            yield pd.DataFrame({"key": np.abs(doc % MARKERS), "doc": doc, "here": pd.Series(own, dtype=object)})
            cold = ~is_hot
            yield pd.DataFrame({"key": wanted[cold].view(np.int64), "doc": doc[row[cold]], "here": None})

    rows = docs.select(F.col(key), F.xxhash64(F.col(key), F.col(text)).alias("doc"), F.col(text).alias("text"))
    markers = docs.sparkSession.range(MARKERS).select(F.col("id").alias("key"), F.lit(0.0).alias("score"), F.lit(0.0).alias("base"), F.lit(0).alias("known"))
    table = model.ngrams.select("key", "score", "base", "known").union(markers)
    total = {c: F.sum(F.coalesce(f"here.{c}", F.lit(0))) for c in ("texts", "tokens", "known", "base", "score")}

    def sums(part: int) -> DataFrame:
        texts = rows.where(F.pmod("doc", F.lit(SCORING_PARTS)) == part).select("doc", "text")
        wanted = texts.mapInPandas(look_up, f"key long, doc long, here struct<{HERE}>")
        return wanted.join(table.hint("shuffle_hash"), "key").groupBy("doc").agg(
            *(total[c].alias(c) for c in ("texts", "tokens")),
            *((total[c] + F.sum(table[c])).alias(c) for c in ("known", "base", "score")),
        )

    scored = reduce(DataFrame.union, [stored(sums(part)) for part in range(SCORING_PARTS)])
    # Repeated rows add up under one key; dividing by their number gives each its own figures.
    return rows.select(key, "doc").join(scored, "doc").select(
        key,
        (F.col("tokens") / F.col("texts")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("texts")).cast("long").alias("n_known"),
        (F.col("base") / F.col("texts")).alias("base_score"),
        (F.col("score") / F.col("texts")).alias("score"),
    )
