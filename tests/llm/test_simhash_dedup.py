"""Fingerprints and groups against all pairs."""

from __future__ import annotations

import random

import xxhash

from starmart.llm.simhash_dedup import fingerprint, near_duplicates, without_near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def corpus():
    rng = random.Random(8)
    texts = []
    for _ in range(30):
        words = [rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(rng.randint(1, 150))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "É%d" % rng.randint(0, 9)
    return texts + [None, "", " \n", texts[0].upper(), "one", "one"]


def test_groups_equal_all_pairs(spark):
    rows = [(1000 - i, t, "x") for i, t in enumerate(corpus())]
    rows += [rows[3], rows[3], (None, rows[5][1], "x"), (None, "alone with no name here", "x")]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    assert [fingerprint(t, 3) % (1 << 64) for _, t, _ in rows] == prints
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    first = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    got = near_duplicates(docs).collect()
    def order(pair):
        return pair[0] or 0, pair[1] or 0

    assert sorted(((r[0], r.component_id) for r in got), key=order) == sorted(((rows[i][0], first[root[i]]) for i in range(len(rows))), key=order)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(k or 0 for k in first.values())
    assert near_duplicates(docs.limit(0)).count() == 0 and without_near_duplicates(docs.limit(0)).count() == 0
