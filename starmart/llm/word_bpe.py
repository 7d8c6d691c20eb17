"""Token ids of whole texts by a word-based BPE tokenizer, each distinct word encoded once.

For tokenizers that drop white space and never let a token span it. Equal words then have equal
ids wherever they stand, so a task looks most words up instead of merging them again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starmart.llm.common import picked

WORDS_A_CALL = 1_000
#: What the vocabulary adds to the last token of a run of letters.
WORD_END = "</w>"
LETTERS_FIRST = r"^(?P<letters>\pL+)(?P<rest>[[:punct:]]*)$"


class WordEncoder:
    """Encodes texts with the tokenizer whose JSON definition is ``definition``; ``end`` follows each text's ids."""

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, dtype=bool)
        self.ends_word[[i for name, i in names.items() if name.endswith(WORD_END)]] = True
        self.end = np.array([end], dtype=np.uint32)

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32), np.array([len(i) for i in ids], dtype=np.int64)

    def encoded_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, many in one call."""
        parts = []
        for at in range(0, len(words), WORDS_A_CALL):
            part = words[at : at + WORDS_A_CALL]
            ids, _ = self.encoded([" ".join(part)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            # A letter whose lower case is more than a letter makes two runs of its word.
            parts.append((ids, np.diff(ends, prepend=0)) if len(ends) == len(part) else self.encoded(part))
        return tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else self.encoded([])

    def encoded_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words. Letters never share a token with punctuation after them."""
        cut = pc.extract_regex(words, LETTERS_FIRST)
        parts = pa.concat_arrays([pc.coalesce(pc.struct_field(cut, "letters"), words), pc.fill_null(pc.struct_field(cut, "rest"), "")]).dictionary_encode()
        names, used = parts.dictionary, parts.indices.to_numpy().reshape(2, -1).T.ravel()
        letters = pc.utf8_is_alpha(names)
        found = self.encoded_letters(names.filter(letters).to_pylist()), self.encoded(names.filter(pc.invert(letters)).to_pylist())
        ids, sizes = map(np.concatenate, zip(*found, strict=True))
        place = np.argsort(np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable"))
        return picked(ids, sizes, place[used]), sizes[place[used]].reshape(-1, 2).sum(axis=1)

    def __call__(self, texts: pd.Series) -> list[np.ndarray]:
        """The ids of each text and the end; null texts are empty."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string(), from_pandas=True).fill_null(""))
        words = split.flatten().dictionary_encode()
        ids, sizes = self.encoded_words(words.dictionary)
        wanted = words.indices.to_numpy()
        before = np.concatenate(([0], np.cumsum(sizes[wanted])))
        cuts = before[split.offsets.to_numpy()]
        return [np.concatenate((part, self.end)) for part in np.split(picked(ids, sizes, wanted), cuts[1:-1])]


@lru_cache(maxsize=2)
def word_encoder(definition: str, end: int) -> WordEncoder:
    return WordEncoder(definition, end)


def encoder(spark: SparkSession, path: str, end: int) -> Callable[[], WordEncoder]:
    """For :func:`starmart.llm.token_files.write_tokens`: the tokenizer file's definition travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        shipped = spark.sparkContext.broadcast(file.read())
    return lambda: word_encoder(shipped.value, end)
