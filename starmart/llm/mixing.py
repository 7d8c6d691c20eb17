"""Mixing sources to target weights by proportionate fair (Pfair) scheduling.

Each source's rows form blocks of equal size. With a share w of the mix, its k-th block is
released at slot floor((k-1)/w) and due by slot ceil(k/w); taking the released block with the
earliest deadline in every slot meets all deadlines. So after any number of slots each source
is less than one block away from its share. Shares are whole numbers of slots in a cycle, so
the schedule repeats: only one cycle is ever worked out, and rows find their slot by a join.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CYCLE = 1_000
BUCKET_ROWS = 2_000


def cycle_schedule(shares: dict[str, int]) -> list[tuple[str, int]]:
    """The source and its block number in the cycle (from 0), for each slot of one cycle."""
    total = sum(shares.values())
    jobs = sorted(
        ((k * total) // n, math.ceil((k + 1) * total / n), source, k) for source, n in shares.items() for k in range(n)
    )
    ready: list[tuple[int, str, int]] = []
    schedule, at = [], 0
    for slot in range(total):
        while at < len(jobs) and jobs[at][0] <= slot:
            heapq.heappush(ready, jobs[at][1:])
            at += 1
        _, source, k = heapq.heappop(ready)
        schedule.append((source, k))
    return schedule


def tempered_shares(docs: DataFrame, source: str = "source", exponent: float = 0.5, cycle: int = CYCLE) -> dict[str, int]:
    """Slots per cycle in proportion to each source's row count to the power ``exponent``.

    Below 1, small sources get more than their part of the rows. Each source gets a slot.
    """
    counts = docs.where(F.col(source).isNotNull()).groupBy(F.col(source).alias("s")).count().collect()
    total = sum(r["count"] ** exponent for r in counts)
    return {r.s: max(1, round(cycle * r["count"] ** exponent / total)) for r in counts}


def with_slots(
    docs: DataFrame,
    shares: dict[str, int],
    block_size: int,
    size: Column | None = None,
    source: str = "source",
    order_by: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``mix_slot``, the slot of a row's block in the mix, and ``mix_place``, its place inside.

    ``block_size`` counts rows, or the sum of ``size`` where that is given (a null size is 0).
    A row belongs to the block in which it starts. Within a source rows come in a random
    order fixed by ``seed`` and ``order_by``. No row is dropped or repeated: once a source is
    used up its slots stay empty, and the others keep their slots. Rows of a source without a
    share, or with none, have null slots. Equal rows get places of their own.
    """
    buckets = max(1, docs.count() // BUCKET_ROWS)
    amount = F.lit(1) if size is None else F.coalesce(size, F.lit(0))
    order = F.xxhash64(F.lit(seed), F.col(order_by))
    rows = docs.drop("mix_slot", "mix_place").withColumns(
        {"_size": amount.cast("long"), "_order": order, "_bucket": F.pmod(order, F.lit(buckets))}
    )
    # Running sums in two steps, so that a large source is never one task's window.
    totals = rows.groupBy(F.col(source).alias("_source"), "_bucket").agg(F.sum("_size").alias("_total"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    inside = Window.partitionBy(source, "_bucket").orderBy("_order", order_by, "_size")
    placed = rows.withColumn("_upto", F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    placed = placed.withColumn("_nth", F.row_number().over(inside))
    placed = placed.join(
        totals.withColumnRenamed("_bucket", "_b"),
        F.col(source).eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")),
    )
    start = F.col("_before") + F.coalesce("_upto", F.lit(0))

    spark, total = docs.sparkSession, sum(shares.values())
    cycle = [(s, shares[s], k, slot) for slot, (s, k) in enumerate(cycle_schedule(shares))]
    slots = spark.createDataFrame(cycle, "_name string, _share long, _k long, _slot long")
    per_source = slots.select("_name", "_share").distinct()
    block = F.floor(start / F.lit(block_size)).cast("long")
    mixed = (
        placed.withColumns({"_block": block, "_start": start})
        .join(F.broadcast(per_source), F.col(source) == F.col("_name"), "left")
        .drop("_name")
        .withColumns({"_turn": F.floor(F.col("_block") / F.col("_share")), "_own": F.col("_block") % F.col("_share")})
        .join(F.broadcast(slots.drop("_share")), (F.col(source) == F.col("_name")) & (F.col("_own") == F.col("_k")), "left")
    )
    place = F.struct((F.col("_start") % block_size).alias("start"), F.col("_bucket").alias("bucket"), F.col("_nth").alias("nth"))
    mixed = mixed.withColumns({"mix_slot": F.col("_turn") * total + F.col("_slot"), "mix_place": place})
    return mixed.select(*[c for c in docs.columns if c not in ("mix_slot", "mix_place")], "mix_slot", "mix_place")


def in_mixed_order(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows of :func:`with_slots` sorted across partitions, so that files written from them follow the mix."""
    keys = [F.col("mix_slot").asc_nulls_last(), F.col("mix_place")]
    ranged = docs.repartitionByRange(partitions, *keys) if partitions else docs.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)
