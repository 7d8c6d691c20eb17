"""CSV sinks and sources for clean data and spreadsheet exports.

Clean data keeps the source text exactly: comma separator, header, quotes doubled
(not backslash-escaped), padding spaces kept. Empty text is written as an empty
field and therefore reads back as null, as in any CSV reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.store import Warehouse, read_or_empty


def write_clean_csv(df: DataFrame, root: str, name: str) -> bool:
    """Replace the clean CSV table ``name`` under ``root``; writes nothing and returns False when empty.

    Each write is a new version published through the table store, so replacing
    never deletes files and the previous version stays readable until the new one
    is complete.
    """
    if df.isEmpty():
        return False
    Warehouse(df.sparkSession, root).commit(replace={name: df}, fmt="csv")
    return True


def read_clean_csv(spark: SparkSession, root: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Read the current clean CSV table ``name`` with every column as text, no type inference.

    A table that was never written, because it had no rows, is empty with ``columns``.
    """
    return read_or_empty(Warehouse(spark, root), name, ", ".join(f"`{c}` string" for c in columns))


def spreadsheet_field(c: Column) -> Column:
    """A text field for a ``;`` file: quoted with doubled quotes when it holds ``;`` or ``"``; null is empty."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.contains(";") | c.contains('"'), quoted).otherwise(c)


def decimal_comma_text(c: Column) -> Column:
    """A decimal(38,2) as text with exactly two decimals after a comma, no thousands separators."""
    return F.coalesce(F.replace(c.cast("decimal(38,2)").cast("string"), F.lit("."), F.lit(",")), F.lit(""))


def write_text_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``(linea, texto)`` rows as a new text folder in ``linea`` order (ordered parts, or one).

    The folder must not exist yet; nothing is overwritten.
    """
    ordered = lines.orderBy("linea").select("texto")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("errorifexists").text(path)
