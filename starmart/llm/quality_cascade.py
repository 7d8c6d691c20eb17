"""Quality rules on documents, run as a short-circuit cascade.

A document is kept when no rule rejects it. Rules differ widely in cost and in how much they
reject, so each is first timed on a small sample; the cascade then runs them in falling order
of rejections per second and stops at the first that rejects. The order changes the cost
only: the verdict is the same for every order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 400
SAMPLE_MAX_CHARS = 50_000


class TextProfile:
    """What rules ask about one text; each figure is worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def encoded(self) -> bytes:
        return self.text.encode("utf-8", "replace")

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than ASCII white space."""
        return self.encoded.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters inside words."""
        spaces = len(self.encoded) - len(self.encoded.translate(None, SPACES))
        return len(self.text) - spaces

    @cached_property
    def n_symbols(self) -> int:
        """Characters that prose rarely holds."""
        return len(self.encoded) - len(self.encoded.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.encoded.split(b"\n") if line.strip(SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.encoded.split(b"\n") if line.strip(SPACES))

    @cached_property
    def n_repeat_words(self, window: int = 5) -> int:
        """Words inside windows of five words that occur at least twice in the text."""
        n = self.n_words - window + 1
        if n < 2:
            return 0
        ids: dict[bytes, int] = {}
        word = np.array([ids.setdefault(w, len(ids)) for w in self.words], dtype=np.uint64)
        code, kinds = word[:n], len(ids)
        for k in range(1, window):
            if kinds * len(ids) >= 1 << 63:
                values, code = np.unique(code, return_inverse=True)
                code, kinds = code.astype(np.uint64), len(values)
            code, kinds = code * np.uint64(len(ids)) + word[k : k + n], kinds * len(ids)
        order = np.argsort(code, kind="stable")
        same = code[order[1:]] == code[order[:-1]]
        if not same.any():
            return 0
        starts = np.zeros(self.n_words + 1, dtype=np.int64)
        repeated = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
        starts[repeated] += 1
        starts[repeated + window] -= 1
        return int((np.cumsum(starts) > 0).sum())

    @cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[TextProfile], bool]


#: Rejected: scraps, repetitive text, text strewn with symbols, repeated lines, unnatural word lengths, mostly no letters.
DEFAULT_RULES = (
    Rule("few_words", lambda p: p.n_words < 10),
    Rule("repeated_words", lambda p: 100 * p.n_repeat_words > 20 * p.n_words),
    Rule("symbols", lambda p: 10 * p.n_symbols > p.n_words),
    Rule("repeated_lines", lambda p: 2 * p.n_dup_lines > p.n_lines),
    Rule("word_length", lambda p: not 2 * p.n_words <= p.word_chars <= 15 * p.n_words),
    Rule("few_letters", lambda p: 2 * p.n_letters < p.word_chars),
)


def order_rules(texts: Sequence[str | None], rules: Sequence[Rule] = DEFAULT_RULES) -> list[Rule]:
    """Rules by falling rejections per second on ``texts``; without texts, as given."""
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(TextProfile(t)) for t in texts)
        gain[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda r: -gain[r.name])


def sample_texts(docs: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> list[str]:
    """A few texts for timing. Very long ones are left out of this sample only, to bound its size."""
    few = docs.select(F.col(text).alias("t")).where(F.length("t") <= SAMPLE_MAX_CHARS)
    return [r.t for r in few.take(rows)]


def with_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Add ``kept`` (no rule rejects the whole text) and the named measures of :class:`TextProfile`.

    Null and empty texts have no words and are judged as such. Every row gets its own
    verdict, so repeated rows agree. Columns with the added names are replaced. A table
    without rows gives none.
    """
    cascade = order_rules(sample_texts(docs, text), rules)
    names = list(measures)

    @F.pandas_udf(", ".join(["kept boolean", *(f"{m} long" for m in names)]))
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            profile = TextProfile(t)
            rows.append((not any(r.rejects(profile) for r in cascade), *(getattr(profile, m) for m in names)))
        return pd.DataFrame(rows, columns=["kept", *names])

    judged = docs.drop("kept", *names).withColumn("_quality", judge(F.col(text)))
    return judged.select("*", "_quality.*").drop("_quality")
