"""Alignment of two tokenizers against a plain version over every token pair."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.common import arrow_slices
from starmart.llm.token_alignment import common_ends

# Made-up texts: none, blank, spaces that touch, characters that a tokenizer does not give back, other scripts, special tokens' strings.
TEXTS = [
    None, "", " ", "\n", "a", " a", "a ", "two  spaces", "a\n b\n \nc\t d", "▁mark", "a ▁ b", "naïve café déjà", "中文字 テスト", "🙂🙂 ok",
    "<|endoftext|> <s> </s> <0x41>", "it's 12345 tokens", "it's 12345 tokens", "nb\xa0sp a　b", "x\x1c y", "the cat sat on the mat " * 3_000, "z" * 3_000,
]


def plain(texts: list[str | None], folder: str) -> list[tuple]:
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    characters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(characters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            found.append((0, 0, [], []))
            continue
        ends_a, ends_b = ([*np.cumsum([*map(len, t)]).tolist()] for t in (bytes_a, bytes_b))
        shared = sorted(set(ends_a) & set(ends_b))
        groups, links, i, j = [], [], 0, 0
        for end in shared:
            x, y = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("seed", range(20))
def test_common_ends(seed):
    random = np.random.default_rng(seed)
    a, b = (np.unique(random.integers(0, 300, random.integers(0, 200))) for _ in range(2))
    found_a, found_b = common_ends(a, b, np.array([len(a)]), np.array([len(b)]))
    _, want_a, want_b = np.intersect1d(a, b, return_indices=True)
    assert (found_a.tolist(), found_b.tolist()) == (want_a.tolist(), want_b.tolist())


def test_job_against_plain_alignment(spark, tmp_path):
    spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.token_alignments(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, *w) for i, w in enumerate(plain(TEXTS, os.environ["TOKENIZER_DIR"]))]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_alignments(spark, str(tmp_path)).collect() == []


def test_slices_of_a_batch_cover_it_in_order():
    batch = pa.RecordBatch.from_pydict({"text": ["aaaa", None, "ñ", "", "bbbbbbbb", "c"]})
    parts = [part["text"].to_pylist() for part in arrow_slices(batch, "text", 5)]
    assert parts == [["aaaa", None], ["ñ", ""], ["bbbbbbbb"], ["c"]]
    assert list(arrow_slices(batch.slice(0, 0), "text", 5)) == []
