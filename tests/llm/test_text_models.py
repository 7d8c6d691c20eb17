"""Held-out accuracy of the toxicity and language models on text made up for the test."""

from __future__ import annotations

import random

from starmart.llm import language_id, toxicity
from starmart.llm.byte_bpe import read_ranks

PARTS = {
    "aa": ["ka", "lo", "mi", "tu", "re", "sa"],
    "bb": ["schr", "ung", "eit", "ich", "ver", "ost"],
}
INSULTS = ["grumblefink", "snorkelbrain", "wobblehead"]


def prose(rng, language, words=60):
    return " ".join("".join(rng.choices(PARTS[language], k=rng.randint(1, 4))) for _ in range(words))


def test_toxic_texts_are_told_from_clean_ones(spark):
    rng = random.Random(2)

    def row(toxic, forms):
        words = prose(rng, "aa", rng.randint(20, 300)).split()
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(forms))
        return " ".join(words), toxic

    rows = [row(i % 4 == 0, INSULTS) for i in range(600)]
    model = toxicity.train([t for t, _ in rows], [int(y) for _, y in rows])
    misspelt = [w[:5] + "x" + w[5:] for w in INSULTS]
    held = [row(i % 2, misspelt if i % 4 == 1 else INSULTS) for i in range(200)]
    odd = [(None, 0), ("", 0), ("...", 0), held[0], held[0]]
    docs = spark.createDataFrame([(t, y, "x") for t, y in held + odd], "text string, label int, toxicity string")
    scored = toxicity.with_toxicity(docs, model).collect()
    assert len(scored) == len(held) + len(odd) and all(0 <= r.toxicity <= 1 for r in scored)
    assert sum((r.toxicity >= 0.3) == bool(r.label) for r in scored) >= 0.95 * len(scored)


def test_training_rows_and_single_class(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 0), (2, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.training_rows(docs, labels)
    assert rows.values.tolist() == [["a", 0]]
    assert toxicity.with_toxicity(docs, toxicity.train(["a"], [0])).count() == 4
    assert toxicity.with_toxicity(docs.limit(0), toxicity.train([], [])).count() == 0


def test_languages(spark):
    rng = random.Random(3)
    rows = [(prose(rng, "aa" if i % 2 else "bb", rng.randint(3, 80)), "aa" if i % 2 else "bb") for i in range(200)]
    rows += [(None, "aa"), ("12 34", "aa"), (prose(rng, "aa"), None), ("schrung" * 20_000, None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs.limit(120), read_ranks())
    judged = language_id.with_language(docs, model).collect()
    assert [r.lang_pred for r in judged[:200]] == [r.lang for r in judged[:200]]
    assert [r.lang_pred for r in judged[200:]] == ["und", "und", "aa", "bb"]
    assert all(0 <= r.lang_score <= 1 for r in judged)
    none = language_id.train(docs.limit(0), read_ranks())
    assert {r.lang_pred for r in language_id.with_language(docs.limit(3), none).collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    import numpy as np

    chances = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b" a": 0.05, b"ab": 0.3, b" ab": 0.01}
    model = language_id.LanguageModel(["x"], {k: np.array([v]) for k, v in chances.items()})
    expected = 0.1 * 0.2 * 0.1 + 0.05 * 0.1 + 0.1 * 0.3 + 0.01
    assert np.isclose(model.word_log(b"ab")[0], np.log(expected))
    assert np.isclose(model.word_log(b"b" * 700)[0], np.log(0.1) * 701)
    ordered, logs = model.words_log([b"ab", b"ba", b"b" * 700, b"a"])
    assert np.allclose(logs, [model.word_log(w) for w in ordered])


def test_long_pieces_count(spark):
    import numpy as np

    singles = {bytes([b]): np.array([0.01]) for b in range(256)}
    model = language_id.LanguageModel(["x"], singles | {b" international": np.array([0.2])})
    for word in (b"international", b"international" * 2):
        log = np.log(0.2 + 0.01**14) + (len(word) - 13) * np.log(0.01)
        assert np.isclose(model.word_log(word)[0], log) and np.isclose(model.words_log([word])[1][0, 0], log)
    docs = spark.createDataFrame([("international news", "en")], "text string, lang string")
    assert b" international" in language_id.train(docs, read_ranks()).pieces
