"""Dense ordinal keys and running totals over a global order, without a single-task window.

``row_number() OVER (ORDER BY ...)`` without a partition runs in one task, which
does not survive a dimension or a delivery log with billions of rows. Instead the
rows are range-partitioned on the order, sorted within each partition and
checkpointed (the range bounds are sampled, so the layout must be frozen before it
is read twice). Each row's position is then its index within its partition plus
the number of rows (or the total of a value) in all earlier partitions; those
figures, one number per partition, become a constant of the plan. The keyed table is thus no
join, and Spark still knows its size when it chooses how to join it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

_PART = "_sm_part"
_MONO = "_sm_mono"


def _frozen_ranges(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    # Without an explicit count the range exchange uses the shuffle partition setting
    # and adaptive execution may merge adjacent ranges, which keeps the global order.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    return ranged.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MONO))


def _offsets(tagged: DataFrame, *weights: Column) -> list[Column]:
    """Per weight, its total over all partitions before the row's own."""
    totals = {r[0]: r[1:] for r in tagged.groupBy(_PART).agg(*(F.coalesce(F.sum(w), F.lit(0)).cast("long") for w in weights)).collect()}
    none = (0,) * len(weights)
    columns = zip(*(totals.get(part, none) for part in range(max(totals, default=0) + 1)), strict=True)
    before = (",".join(map(str, accumulate(column[:-1], initial=0))) for column in columns)
    return [F.get(F.split(F.lit(text), ",").cast("array<bigint>"), F.col(_PART)) for text in before]


def with_dense_key(
    df: DataFrame,
    order: list[Column],
    key: str = "sk",
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``key`` = 1-based position of each row in ``order``.

    Keys are exactly 1..N with no gaps or repeats under any partitioning; rows that
    tie on the whole order receive consecutive keys in an arbitrary order, so the
    order should be total (for example all columns of a distinct table).
    """
    tagged = _frozen_ranges(df, order, num_partitions)
    (rows_before,) = _offsets(tagged, F.lit(1))
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return tagged.select((rows_before + local + 1).alias(key), *df.columns)


def with_running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    total: str,
    position: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``total`` = sum of ``value`` over all rows up to and including this one in ``order``.

    Optionally also append ``position``, the row's 1-based place in the order.
    The within-partition part is a window over one range partition, so no task
    holds more than one partition's rows.
    """
    tagged = _frozen_ranges(df, order, num_partitions)
    sum_before, rows_before = _offsets(tagged, F.col(value), F.lit(1))
    within = Window.partitionBy(_PART).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, 0)
    cols = [*df.columns, (sum_before + F.sum(value).over(within)).alias(total)]
    if position:
        local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
        cols.append((rows_before + local + 1).alias(position))
    return tagged.select(*cols)
