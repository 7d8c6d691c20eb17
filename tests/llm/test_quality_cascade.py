"""Measures against a plain count, and verdicts that don't depend on the rules' order."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.quality_cascade import DEFAULT_RULES, TextProfile, order_rules, with_quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@given(st.text(alphabet="ab é#\n\t\x0b\xa0", max_size=120))
def test_measures_equal_plain_count(text):
    p = TextProfile(text)
    assert (p.n_words, p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words) == plain(text)


def test_long_text_with_many_words():
    words = [f"w{i}" for i in range(30_000)]
    text = " ".join(words + words[100:110])
    assert TextProfile(text).n_repeat_words == plain(text)[4] == 20


def test_verdicts(spark):
    rng = random.Random(1)
    clean = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    noisy = " ".join(w + "***" for w in clean.split())
    texts = {1: clean, 2: noisy, 3: "too short", 4: "same old line of words\n" * 20, 5: "", 6: None}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] * 2, "doc_id long, text string, kept string")
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        rows = with_quality(docs, rules, ["n_words"]).collect()
        assert len(rows) == 12 and {r.doc_id for r in rows if r.kept} == {1}
    assert with_quality(docs.limit(0)).count() == 0


def test_rules_that_reject_more_for_their_cost_come_first():
    order = order_rules(["few words"] * 300)
    assert order[0].name == "few_words" and set(order) == set(DEFAULT_RULES)
