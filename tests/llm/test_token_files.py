"""Compressed token files: the coder's round trip, and ids as the tokenizer gives them for whole texts."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries, rans, token_files, word_bpe

LONG = "one Two, three! " * 200_000
# Made-up texts: empty, blank, special tokens' strings, letters that change with case or composition, other white space.
TEXTS = [None, "", " \n ", "a", "it's a|b | c", "<|endoftext|>x <|startoftext|>", "ẖ H̱ ΟΔΟΣ İI straße", "x\x85y\x1cz　w", "same", "same", LONG]


def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("size", [0, 1, rans.LANES, rans.LANES + 1, rans.CHECKPOINT_IDS, 2 * rans.CHECKPOINT_IDS + 7])
def test_coder_round_trip(size):
    ids = (np.random.default_rng(size).zipf(1.4, size) % 40_000).astype(np.uint32)
    table = rans.FrequencyTable(rans.slot_shares(np.bincount(ids, minlength=3)))
    block = rans.encode(ids, table)
    assert (rans.decode(block, table) == ids).all()
    for i in range(len(block.places)):
        at = i * rans.CHECKPOINT_IDS
        assert (rans.decode_from(block, i, table) == ids[at : at + rans.CHECKPOINT_IDS]).all()


def test_size_is_near_the_entropy():
    ids = np.random.default_rng(1).choice(4, 300_000, p=[0.7, 0.2, 0.09, 0.01]).astype(np.uint32)
    block = rans.encode(ids, rans.FrequencyTable(rans.slot_shares(np.bincount(ids))))
    bits = -sum(p * np.log2(p) for p in np.bincount(ids) / len(ids))
    assert block.stream.nbytes < 1.01 * bits * len(ids) / 8


def test_damage_is_found():
    ids = np.arange(5_000, dtype=np.uint32)
    table = rans.FrequencyTable(rans.slot_shares(np.bincount(ids)))
    block = rans.encode(ids, table)
    block.stream = block.stream.copy()
    block.stream[100] ^= 4
    with pytest.raises(ValueError, match="damaged block"):
        rans.decode(block, table)


def test_files_hold_every_document_in_order(spark):
    docs = spark.createDataFrame([(i // 2 if i < 4 else None if i == 5 else i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    encoder = word_bpe.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 7)
    token_files.write_tokens(token_files.in_order(docs, "doc_id", "text"), encoder, folder)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    direct, start = tokenizer(), 0
    wanted = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    for found, doc in zip(rows, wanted, strict=True):
        ids = [*direct.encode(doc.text or "", add_special_tokens=False).ids, 7]
        assert (found.doc_id, found.start) == (doc.doc_id, start)
        assert np.frombuffer(found.ids, dtype="<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    docs = spark.createDataFrame([], "doc_id string, text string")
    token_files.write_tokens(docs, word_bpe.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1), folder)
    assert token_files.read_tokens(spark, folder).collect() == []


def test_job_against_whole_texts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    direct, start = tokenizer(), 0
    for row in queries.token_file_digests(spark, str(tmp_path)).orderBy("doc_id").collect():
        ids = np.array([*direct.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
