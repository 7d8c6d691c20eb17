"""Whole-table cleaning steps: cell repair, renames, column replacement, profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.text import repair_text


def repair_encoding(df: DataFrame) -> DataFrame:
    """Apply ``repair_text`` to every string column; other columns are untouched."""
    cols = [
        repair_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, refusing names that collide."""
    seen: dict[str, int] = {}
    for i, name in enumerate(names):
        if name in seen:
            raise ValueError(f"columns {seen[name] + 1} and {i + 1} both become {name!r}")
        seen[name] = i
    return df.toDF(*names)


def replace_columns(df: DataFrame, replaced: Sequence[str], appended: Sequence[Column]) -> DataFrame:
    """Drop ``replaced`` columns, keep the rest in source order, then append ``appended``."""
    drop = set(replaced)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop], *appended)


def fingerprint(df: DataFrame) -> str:
    """Text that tells whether two tables hold the same rows with the same columns, in one scan.

    Row order doesn't count, the number of copies does. Two 64-bit hashes of each row are summed.
    """
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0null")) for c in df.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    row = df.agg(F.count(F.lit(1)), *sums).collect()[0]
    return f"{','.join(df.columns)}:{':'.join(map(str, row))}"


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-null count and the table's row count.

    All counts come from a single aggregation pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)
    ]
    entries = [
        F.struct(
            F.lit(i + 1).alias("posicion"),
            F.lit(name).alias("columna"),
            F.lit(dtype).alias("tipo"),
            F.col(f"_nn{i}").alias("no_nulos"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*entries)).alias("e"), F.col("_rows").alias("filas")).select(
        F.col("e.posicion").cast("int").alias("posicion"),
        F.col("e.columna").alias("columna"),
        F.col("e.tipo").alias("tipo"),
        F.col("e.no_nulos").cast("long").alias("no_nulos"),
        F.col("filas").cast("long").alias("filas"),
    )
