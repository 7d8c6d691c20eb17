"""Encoding by halves equals encoding at once, and decoding gives the text back."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.byte_bpe import Encoder, decoded, one_after_other, read_ranks, vocabulary, with_decoded, with_tokens

ENCODING = vocabulary(read_ranks())


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab 'sltréñ1 \n\t.<|　字\x1c"), max_size=60), st.integers(1, 9))
def test_halves_equal_whole(text, leaf):
    tokens = Encoder(ENCODING, text, leaf).tokens()
    assert tokens.tolist() == ENCODING.encode_ordinary(text)
    assert decoded(ENCODING, tokens, 3) == text.encode()


@pytest.mark.parametrize("text", ["a" * 70_000, "word " * 40_000, " " * 70_000, "字" * 70_000 + " end"])
def test_very_long_texts(text):
    tokens = Encoder(ENCODING, text, 1000).tokens()
    assert np.array_equal(tokens, ENCODING.encode_ordinary(text))


def test_table_with_odd_rows(spark):
    texts = ["It's 42 <|endoftext|>", "", None, "It's 42 <|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    ranks = read_ranks()
    rows = with_decoded(with_tokens(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [list(r.tokens) for r in rows] == [ENCODING.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]
    assert with_tokens(docs.limit(0), ranks).count() == 0


def test_joined_results_are_held_once():
    tracemalloc.start()
    try:
        offsets, content = one_after_other(bytes(1_000_000) for _ in range(40))
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
    assert content.size == 40_000_000
    assert np.frombuffer(offsets, np.int32)[-1] == 40_000_000
