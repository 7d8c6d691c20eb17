"""Removed bytes against a plain search for earlier strings."""

from __future__ import annotations

import random

from starmart.llm.substring_dedup import LENGTH, PIECE, with_repeats


def brute_force(docs):
    seen, result = set(), {}
    for key, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            string = data[i : i + LENGTH]
            if string in seen:
                covered[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        result[key, text] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    return result


def corpus():
    rng = random.Random(9)
    words = ["lorem", "ipsum", "dölor", "sit", "amet", "x" * 40, "\n"]

    def prose(n):
        return " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n))

    shared, long = prose(60), prose(300)
    docs = [(i, prose(rng.randint(1, 50)) + shared[rng.randint(0, 200) : rng.randint(250, 500)] + prose(5)) for i in range(40)]
    docs += [(100 + i, long[:900] + prose(1) + long[900 + i :]) for i in range(8)]
    docs += [(200, "a" * 450), (201, "ab" * 200), (202, "a" * LENGTH), (203, "a" * (LENGTH - 1)), (204, ""), (205, None), (None, long)]
    huge = prose(30_000)
    assert len(huge) > PIECE
    docs += [(400, huge), (401, huge[PIECE - 300 : PIECE + 300])]
    docs += [(206, shared), (206, shared), (300, prose(20) * 4)]
    return docs


def test_removed_bytes_equal_plain_search(spark):
    docs = corpus()
    rows = with_repeats(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, low string")).collect()
    expected = brute_force(docs)
    assert len(rows) == len(docs)
    for row in rows:
        assert bytes(row.kept) == expected[row.doc_id, row.text], (row.doc_id, row.repeats)
        assert sum(s.end - s.start for s in row.repeats) == len((row.text or "").encode()) - len(row.kept)


def test_empty_table(spark):
    assert with_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
