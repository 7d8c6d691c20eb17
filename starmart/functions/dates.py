"""Date parsing, calendar parts and day series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Day and month of one or two digits, four-digit year.
DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

MIN_SALE_DATE = dt.date(1980, 1, 1)

# Default calendar bounds, end exclusive.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def sale_date(c: Column) -> Column:
    """Day/month/year text -> DATE; null for anything else or an impossible day.

    Outer spaces are removed first. ISO dates, two-digit years, trailing times,
    ``31/02/2024`` and words give null. No range check.
    """
    t = F.trim(c)
    return F.concat_ws("-", *(F.regexp_extract(t, DAY_MONTH_YEAR, i) for i in (3, 2, 1))).try_cast("date")


def in_date_range(c: Column, as_of: dt.date, min_date: dt.date = MIN_SALE_DATE) -> Column:
    """True when the parsed sale date lies in [min_date, as_of]; never null."""
    d = sale_date(c)
    return F.coalesce(d.between(F.lit(min_date), F.lit(as_of)), F.lit(False))


def date_parts(c: Column) -> list[Column]:
    """Year, month, full English month name, weekday (Sunday 0) and quarter."""
    return [
        F.year(c).cast("long").alias("anio"),
        F.month(c).cast("long").alias("mes"),
        F.date_format(c, "MMMM").alias("nombre_mes"),
        (F.dayofweek(c) - 1).cast("long").alias("dia_semana"),
        F.quarter(c).cast("long").alias("trimestre"),
    ]


def date_series(spark: SparkSession, start: dt.date, end: dt.date, name: str = "fecha_id") -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    days = max((end - start).days, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
