"""Vector links against all pairs, compared in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import vector_dedup
from starmart.llm.vector_dedup import CapFilters, code_size, near_duplicates


def brute_force(rows, least):
    def usable(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    root = list(range(len(rows)))
    links = [0] * len(rows)
    for i, (_, v, a) in enumerate(rows):
        for j in range(i):
            _, w, b = rows[j]
            if a is None or a != b or not usable(v) or not usable(w) or len(v) != len(w):
                continue
            x, y = np.array(v, dtype=float), np.array(w, dtype=float)
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    first = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], links[i], first[root[i]], rows[i][0] == first[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("chunk", [1000, 7])
def test_links_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_dedup, "CHUNK", chunk)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    rows = []
    for i in range(240):
        v = centres[i % 12] + rng.normal(size=24) * (0.25 if i % 12 else 0.02) if i % 3 else rng.normal(size=24)
        rows.append((1000 - i, [float(np.float32(x)) for x in v], i % 2))
    rows += [(2, rows[1][1], 1), (3, rows[1][1], 1), (3, rows[1][1], 1), (4, rows[1][1], None), (5, None, 1), (6, [], 1), (7, [0.0] * 24, 1)]
    rows += [(8, [float("nan")] * 24, 1), (9, [None] + [1.0] * 23, 1), (10, [float("inf")] * 24, 1), (11, [1.0, 2.0], 1), (12, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in near_duplicates(table).collect())
    assert got == brute_force(rows, 0.93)


@pytest.mark.parametrize("vectors", [10_000, 1_000_000, 100_000_000])
def test_close_vectors_meet_in_large_tables(vectors):
    rng = np.random.default_rng(8)
    one, other = rng.normal(size=(2, 2_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    filters = CapFilters(code_size(vectors))
    pairs = zip(filters.passed(one), filters.passed(0.93 * one + np.sqrt(1 - 0.93**2) * other), strict=True)
    missed = sum(not set(a) & set(b) for a, b in pairs)
    assert missed <= 2


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, node string")
    assert near_duplicates(table).count() == 0
