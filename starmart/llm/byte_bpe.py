"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A text is halved down to leaves. What a half knows for sure are the tokens between its first
and last *seam*: a seam is a space after a character that is no white space. The split pattern
never matches across a seam, so tokens on one side of it do not depend on the other side. Two
neighbours join by encoding the text from the left half's last seam to the right half's first
one; where a half has no seam, that window grows over it and on. Joining is associative, and
each character is encoded once. Decoding joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Matches are encoded separately: contractions, words, numbers, other characters, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 16
LEAF_TOKENS = 1 << 16


@lru_cache(maxsize=4)
def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


@dataclass
class Piece:
    """A stretch of text: ``tokens`` encode it from ``first`` to ``last``, its outer seams.

    Without a seam, ``first`` and ``last`` are None and nothing is encoded yet.
    """

    start: int
    end: int
    first: int | None
    last: int | None
    tokens: list[np.ndarray]


class Encoder:
    """Encodes one text by halves."""

    def __init__(self, encoding: tiktoken.Encoding, text: str, leaf_chars: int = LEAF_CHARS):
        self.encoding, self.text, self.leaf_chars = encoding, text, leaf_chars

    def tokens(self) -> np.ndarray:
        if len(self.text) <= self.leaf_chars:
            return self.window(0, len(self.text))
        whole = self.piece(0, len(self.text))
        if whole.first is None:
            return self.window(0, len(self.text))
        return np.concatenate([self.window(0, whole.first), *whole.tokens, self.window(whole.last, len(self.text))])

    def window(self, start: int, end: int) -> np.ndarray:
        return self.encoding.encode_to_numpy(self.text[start:end], disallowed_special=())

    def piece(self, start: int, end: int) -> Piece:
        if end - start <= self.leaf_chars:
            first, last = self.seam(start, end, 1), self.seam(start, end, -1)
            return Piece(start, end, first, last, [] if first == last else [self.window(first, last)])
        middle = (start + end) // 2
        return self.join(self.piece(start, middle), self.piece(middle, end))

    def join(self, left: Piece, right: Piece) -> Piece:
        # The boundary itself may be a seam that neither half could see.
        cut = right.start if self.is_seam(right.start) else None
        if left.last is None and right.first is None:
            return Piece(left.start, right.end, cut, cut, [])
        if left.last is None:
            first = right.first if cut is None else cut
            return Piece(left.start, right.end, first, right.last, [self.window(first, right.first), *right.tokens])
        if right.first is None:
            last = left.last if cut is None else cut
            return Piece(left.start, right.end, left.first, last, [*left.tokens, self.window(left.last, last)])
        between = self.window(left.last, right.first)
        return Piece(left.start, right.end, left.first, right.last, [*left.tokens, between, *right.tokens])

    def is_seam(self, at: int) -> bool:
        return 0 < at < len(self.text) and self.text[at] == " " and not self.text[at - 1].isspace()

    def seam(self, start: int, end: int, step: int) -> int | None:
        """The first (``step`` 1) or last (-1) seam after ``start`` and before ``end``."""
        find = self.text.find if step == 1 else self.text.rfind
        at = find(" ", start + 1, end)
        while at != -1 and not self.is_seam(at):
            at = find(" ", at + 1, end) if step == 1 else find(" ", start + 1, at)
        return None if at == -1 else at


def decoded(encoding: tiktoken.Encoding, tokens: np.ndarray, leaf_tokens: int = LEAF_TOKENS) -> bytes:
    """The bytes of ``tokens``, joined from both halves."""
    if len(tokens) <= leaf_tokens:
        return encoding.decode_bytes(tokens)
    middle = len(tokens) // 2
    return decoded(encoding, tokens[:middle], leaf_tokens) + decoded(encoding, tokens[middle:], leaf_tokens)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def one_after_other(parts: Iterable[bytes | None], width: int = 1) -> tuple[pa.Buffer, pa.Buffer]:
    """Offsets, in items of ``width`` bytes, and the joined content of ``parts``: the buffers of an Arrow array.

    No part outlives its turn, so that a task holds a batch's results only once.
    """
    content, ends = bytearray(), array("i", [0])
    for part in parts:
        content += part or b""
        ends.append(len(content) // width)
    return pa.py_buffer(ends), pa.py_buffer(content)


def with_tokens(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text, an array of ints; null and empty texts have none.

    Special tokens' strings are ordinary text. An existing column ``out`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = vocabulary(shipped.value)
        offsets, ids = one_after_other((Encoder(encoding, t.as_py() or "").tokens().tobytes() for t in texts), width=4)
        items = pa.Array.from_buffers(pa.int32(), ids.size // 4, [None, ids])
        return pa.Array.from_buffers(pa.list_(pa.int32()), len(texts), [None, offsets], children=[items])

    return docs.withColumn(out, encode(text))


def with_decoded(docs: DataFrame, ranks: bytes, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in ``tokens`` stand for; null ids give no bytes."""
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoding = vocabulary(shipped.value)
        texts = (decoded(encoding, x.values.to_numpy()) if x.is_valid else None for x in ids)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, *one_after_other(texts)])

    return docs.withColumn(out, decode(tokens))
