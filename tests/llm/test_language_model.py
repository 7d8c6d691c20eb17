"""The model against a plain recursive one; its probabilities add up to 1."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from starmart.llm import language_model
from starmart.llm.language_model import DISCOUNTED, discounts, train, with_scores


class Plain:
    """Katz backoff with dictionaries."""

    def __init__(self, texts):
        lines = [[*(t or "").lower().split(), "</s>"] for t in texts]
        self.one = Counter(w for line in lines for w in line)
        self.two = Counter(p for line in lines for p in zip(["<s>", *line], line, strict=False))
        self.after = Counter(h for h, _ in self.two.elements())
        self.d1, self.d2 = (discounts(Counter(c.values())) for c in (self.one, self.two))
        self.n = sum(self.one.values())

    def word(self, w):
        if w in self.one:
            c = self.one[w]
            return (self.d1[c] if c <= DISCOUNTED else 1) * c / (self.n + 1)
        return 1 - sum(map(self.word, self.one))

    def next(self, h, w):
        seen = {b: c for (a, b), c in self.two.items() if a == h}
        own = {b: (self.d2[c] if c <= DISCOUNTED else 1) * c / (self.after[h] + 1) for b, c in seen.items()}
        if w in own:
            return own[w]
        return (1 - sum(own.values())) / (1 - sum(map(self.word, own))) * self.word(w)

    def score(self, text):
        line = [*(text or "").lower().split(), "</s>"]
        return sum(math.log10(self.next(h, w)) for h, w in zip(["<s>", *line], line, strict=False))


@pytest.mark.parametrize("hot", [0, 10, 100_000])
def test_scores_equal_plain_model(spark, monkeypatch, hot):
    monkeypatch.setattr(language_model, "HOT_NGRAMS", hot)
    rng = random.Random(4)
    words = ["The", "cat", "sat", "on", "a", "mat", "über", "dog."] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [40, 20, 10, 10, 9, 5, 3, 2] + [0.5] * 60, k=rng.randint(0, 30))) for _ in range(150)]
    texts += [None, "", texts[0]]
    docs = spark.createDataFrame([(i % 150, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    learned = docs.where("doc_id < 100")
    plain = Plain([r.text for r in learned.collect()])
    for h in ("<s>", "the", "mat", "never"):
        assert math.isclose(sum(plain.next(h, w) for w in [*plain.one, "never"]), 1)
    model = train(learned)
    assert (model.tokens, model.words) == (plain.n, len(plain.one))
    got = {(r.doc_id, r.n_tokens): r for r in with_scores(docs, model).collect()}
    for row in docs.collect():
        tokens = [*(row.text or "").lower().split(), "</s>"]
        r = got[row.doc_id, len(tokens)]
        assert r.n_known == sum(t in plain.one for t in tokens)
        size = plain.n + 0.1 * (len(plain.one) + 1)
        assert math.isclose(r.base_score, sum(math.log10((plain.one[t] + 0.1) / size) for t in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, plain.score(row.text), rel_tol=1e-9)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = train(empty)
    assert with_scores(empty, model).count() == 0
    row = with_scores(spark.createDataFrame([(1, "so")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (2, 0, 0.0, 0.0)
