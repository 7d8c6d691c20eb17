"""Every source stays less than one block from its share, and no row is lost."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.mixing import cycle_schedule, in_mixed_order, tempered_shares, with_slots


@given(st.dictionaries(st.text(max_size=3), st.integers(1, 40), min_size=1, max_size=8))
def test_less_than_one_block_from_share(shares):
    total, done = sum(shares.values()), Counter()
    for slot, (source, k) in enumerate(cycle_schedule(shares), 1):
        assert k == done[source]
        done[source] += 1
        assert all(abs(done[s] * total - slot * n) < total for s, n in shares.items())


@pytest.mark.parametrize("sized", [False, True])
def test_rows_follow_the_schedule(spark, sized):
    rows = [(i, "big" if i % 3 else "small", 1 + i % 4) for i in range(600)] + [(7, "small", None), (None, None, 3), (1, "other", 1), (1, "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot int").withColumnRenamed("mix_slot", "n").withColumn("mix_slot", F.lit("x"))
    shares = {"big": 2, "small": 3}
    mixed = in_mixed_order(with_slots(docs, shares, 10, F.col("n") if sized else None), 4).collect()
    assert Counter((r.doc_id, r.source, r.n) for r in mixed) == Counter(rows)
    slots = [r.mix_slot for r in mixed if r.mix_slot is not None]
    assert slots == sorted(slots) and len(slots) == 601
    assert all(r.mix_slot is None for r in mixed[601:])
    if not sized:
        sizes = Counter((r.source, r.mix_slot) for r in mixed[:601])
        assert sorted(sizes.values())[2:] == [10] * (len(sizes) - 2)
        schedule = cycle_schedule(shares)
        assert all(schedule[slot % 5][0] == source for source, slot in sizes)


def test_tempered_shares_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a" if i else "b") for i in range(101)], "doc_id long, source string")
    assert tempered_shares(docs, cycle=110) == {"a": 100, "b": 10}
    assert tempered_shares(docs.limit(0)) == {}
    assert with_slots(docs.limit(0), {}, 5).count() == 0
