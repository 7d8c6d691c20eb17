"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word may be
cut into pieces in many ways; the forward algorithm adds the probabilities of all of them. A
text's language is the one under which its words are likeliest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import vocabulary
from starmart.llm.common import slices

UNKNOWN = "und"
TRAINING_ROWS = 1_500
TRAINING_MAX_CHARS = 20_000
SMOOTHING = 0.05
SHORT_WORD_BYTES = 24
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 20_000

_WHITESPACE = b" \t\n\r\v\f"
_CODES = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT_SHIFT = np.uint64(44)


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").split()


def _extended(key, codes):
    """The key of a piece that is one byte longer."""
    return key * _BASE + codes


class PieceTable:
    """Pieces by 64-bit keys, so that many words look theirs up at once."""

    def __init__(self, pieces: dict[bytes, np.ndarray]):
        sizes = np.array([len(p) for p in pieces])
        self.sizes = set(sizes.tolist())
        matrix = np.zeros((len(pieces), max(self.sizes)), dtype=np.uint8)
        for row, piece in zip(matrix, pieces, strict=True):
            row[: len(piece)] = list(piece)
        keys = np.zeros(len(pieces), dtype=np.uint64)
        for at in range(max(self.sizes)):
            keys = np.where(at < sizes, _extended(keys, _CODES[matrix[:, at]]), keys)
        order = np.argsort(keys)
        self.keys, self.chances = keys[order], np.stack(list(pieces.values()))[order]
        self.taken = np.zeros(1 << 20, dtype=bool)
        self.taken[keys >> _SLOT_SHIFT] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are pieces, and those pieces' probabilities."""
        maybe = np.flatnonzero(self.taken[keys >> _SLOT_SHIFT])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        same = self.keys[at] == keys[maybe]
        return maybe[same], self.chances[at[same]]


@dataclass
class LanguageModel:
    """``pieces`` gives each piece's probabilities, in the order of ``languages``."""

    languages: list[str]
    pieces: dict[bytes, np.ndarray]

    @cached_property
    def table(self) -> PieceTable:
        return PieceTable(self.pieces)

    @cached_property
    def piece_logs(self) -> dict[bytes, np.ndarray]:
        return dict(zip(self.pieces, np.log(np.stack(list(self.pieces.values()))), strict=True))

    def word_log(self, word: bytes) -> np.ndarray:
        """Each language's log probability of a word after a space, over all its segmentations."""
        marked, find, sizes = b" " + word, self.piece_logs.get, sorted(self.table.sizes)
        # In logarithms, as long words would underflow.
        reach = [np.zeros(len(self.languages))]
        unreached = np.full(len(self.languages), -np.inf)
        for end in range(1, len(marked) + 1):
            ways = []
            for size in sizes:
                if size > end:
                    break
                piece = find(marked[end - size : end])
                if piece is not None:
                    ways.append(reach[end - size] + piece)
            reach.append(ways[0] if len(ways) == 1 else np.logaddexp.reduce(ways) if ways else unreached)
        return reach[-1]

    def equally_long_log(self, words: list[bytes]) -> np.ndarray:
        """The same for many words of one length, too short to underflow."""
        marked = np.frombuffer(b" " + b" ".join(words), dtype=np.uint8).reshape(len(words), -1)
        codes, size = _CODES[marked], marked.shape[1]
        reach = np.zeros((size + 1, len(words), len(self.languages)))
        reach[0] = 1
        for start in range(size):
            key = np.zeros(len(words), dtype=np.uint64)
            for end in range(start + 1, min(size, start + max(self.table.sizes)) + 1):
                key = _extended(key, codes[:, end - 1])
                if end - start not in self.table.sizes:
                    continue
                found, chances = self.table.find(key)
                reach[end, found] += reach[start, found] * chances
        return np.log(reach[size])

    def words_log(self, words: Iterable[bytes]) -> tuple[list[bytes], np.ndarray]:
        """Distinct words in an order of their own, and a row of log probabilities for each."""
        ordered = sorted(words, key=len)
        parts = [np.empty((0, len(self.languages)))]
        for size, same in groupby(ordered, key=len):
            if size >= SHORT_WORD_BYTES:
                parts += [self.word_log(w)[None] for w in same]
                continue
            group = list(same)
            parts += [self.equally_long_log(group[k : k + WORDS_AT_ONCE]) for k in range(0, len(group), WORDS_AT_ONCE)]
        return ordered, np.concatenate(parts)


class TextScorer:
    """Scores texts and remembers the words it has met, up to ``CACHED_WORDS`` and those of one slice."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.logs = np.empty((0, len(self.model.languages)))

    def texts_log(self, texts: Iterable[str]) -> np.ndarray:
        """Each language's log probability of each whole text."""
        words = [words_of(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.forget()
        new, logs = self.model.words_log(set().union(*words).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.logs = np.concatenate((self.logs, logs))
        at = (np.fromiter(map(self.known.__getitem__, w), dtype=np.int64, count=len(w)) for w in words)
        return np.array([self.logs[rows].sum(axis=0) for rows in at])


def piece_counts(docs: DataFrame, ranks: bytes, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each language's texts hold each piece of the vocabulary."""

    def count(batches):
        encoding = vocabulary(ranks)
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                total = np.zeros(encoding.n_vocab, dtype=np.int64)
                for t in texts:
                    spaced = b" " + b" ".join(words_of(t))
                    ids = encoding.encode_to_numpy(spaced.decode("utf-8", "replace"), disallowed_special=())
                    total += np.bincount(ids, minlength=encoding.n_vocab)
                held = np.flatnonzero(total)
                yield pd.DataFrame({"lang": language, "piece": held, "n": total[held]})

    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return texts.mapInPandas(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, ranks: bytes, rows: int = TRAINING_ROWS, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from at most about ``rows`` texts of each language.

    Rows with a null text or language, and texts over ``TRAINING_MAX_CHARS``, teach nothing.
    The model's size is that of the vocabulary times the languages.
    """
    usable = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    usable = usable.where(F.length("text") <= TRAINING_MAX_CHARS)
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    spread, wanted = F.pmod(F.xxhash64("text"), F.lit(1_000_000)), F.lit(False)
    for name, size in sizes.items():
        wanted |= (F.col("lang") == name) & (spread < int(1_000_000 * min(1.0, rows / size)))
    found = piece_counts(usable.where(wanted), ranks).toPandas()
    encoding = vocabulary(ranks)
    languages = sorted(found["lang"].unique())
    counts = np.full((encoding.n_vocab, len(languages)), SMOOTHING)
    column = found["lang"].map({name: k for k, name in enumerate(languages)})
    counts[found["piece"].to_numpy(dtype=np.int64), column.to_numpy(dtype=np.int64)] += found["n"].to_numpy()
    chances = counts / counts.sum(axis=0)
    tokens = ((encoding.decode_single_token_bytes(k), k) for k in range(encoding.n_vocab))
    # Words hold no whitespace, but for the space before them.
    return LanguageModel(languages, {t: chances[k] for t, k in tokens if t[1:].translate(None, _WHITESPACE) == t[1:]})


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the language's probability given the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the
    model has learned no language. Between equally likely languages the first by name wins.
    Existing columns of these names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def has_letter(text: str | None) -> bool:
        return text is not None and any(map(str.isalpha, text))

    @F.pandas_udf("lang_pred string, lang_score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shipped.value
        scorer = TextScorer(model)
        for batch in batches:
            judged = pd.DataFrame({"lang_pred": UNKNOWN, "lang_score": 0.0}, index=range(len(batch)))
            texts = pd.DataFrame({"text": batch.array})
            texts = texts[texts["text"].map(has_letter).astype(bool)] if model.languages else texts[:0]
            for part in slices(texts, "text"):
                log = scorer.texts_log(part["text"])
                best = log.max(axis=1, keepdims=True)
                judged.loc[part.index, "lang_pred"] = np.array(model.languages, dtype=object)[log.argmax(axis=1)]
                judged.loc[part.index, "lang_score"] = 1 / np.exp(np.maximum(log - best, -700)).sum(axis=1)
            yield judged

    judged = docs.drop("lang_pred", "lang_score").withColumn("_language", identify(F.col(text)))
    return judged.select("*", "_language.*").drop("_language")
