"""Lookup joins of facts to dimensions.

A dimension of at most ``SHARED_ROWS`` rows is broadcast, so that the facts stay where they are
read. Otherwise Spark picks the join from the sizes in bytes that it knows or measures while it
runs, and a shuffle splits skewed partitions (the walk-in customer, null keys). Callers narrow
the dimension to its key and the fetched attributes first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

_MARK = "_sm_mark"
#: Tables of up to this many rows go to every task whole. Callers narrow them to a key and a few values.
SHARED_ROWS = 2_000_000


def lookup(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Join ``left`` to a lookup table."""
    return left.join(right, on, how)


def shared(table: DataFrame) -> DataFrame:
    """``table``, broadcast by the joins that it takes part in where it has few enough rows.

    They are counted, so it should be one that is stored or checkpointed.
    """
    return F.broadcast(table) if table.count() <= SHARED_ROWS else table


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on equal columns where null equals null; the result has the columns of ``on`` once."""
    renamed = right.withColumnsRenamed({c: f"_sm_on_{i}" for i, c in enumerate(on)})
    equal = [F.col(f"`{c}`").eqNullSafe(F.col(f"_sm_on_{i}")) for i, c in enumerate(on)]
    joined = left.join(renamed, reduce(Column.__and__, equal), how)
    return joined.drop(*[f"_sm_on_{i}" for i in range(len(on))])


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that joins go by its true size.

    Spark takes what a join or filter leaves for about as large as its input, and would
    shuffle a large table to meet a few rows.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def missing_rows(rows: DataFrame, table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` that ``table`` lacks, by the values of ``columns``, null being equal to null.

    ``table`` may be far larger. Only a 64-bit hash of each row is shuffled; whole rows are then
    compared where hashes are equal. ``rows`` is read three times.
    """
    mark = F.xxhash64(*(F.col(f"`{c}`").cast("string") for c in columns)).alias(_MARK)
    own, others = rows.select(mark), table.select(mark)
    shared = settled(lookup(own, others, _MARK, "left_semi").distinct())
    alike = lookup(table.select("*", mark), shared, _MARK, "left_semi").select(*(F.col(f"`{c}`") for c in columns))
    candidates = lookup(rows.select("*", mark), shared, _MARK, "left_semi").select(*(F.col(f"`{c}`") for c in columns))
    return null_safe_join(rows, settled(null_safe_join(candidates, alike, columns, "left_semi")), columns, "left_anti")
