"""Star schema builds: full (exact keys) and tolerant (numeric and trimmed keys)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, date_series
from starmart.operators import model
from starmart.operators.quality import integrity_verdict
from starmart.plans.cleaning import clean_table_name
from starmart.sources.store import Warehouse

MODEL_DATASETS = ["ventas", "productos", "clientes", "metodos_pago"]
STAR_TABLES = ["dim_productos", "dim_clientes", "dim_metodos_pago", "dim_calendario", "fct_ventas"]
TOLERANT_TABLES = ["dim_clientes", "dim_productos", "dim_metodos_pago", "fct_ventas"]
SIZES_SCHEMA = "tabla string, filas bigint"


class MissingDataset(RuntimeError):
    """A dataset the model needs has no clean table (missing, failed or empty)."""


def require_clean(warehouse: Warehouse, datasets: list[str] = MODEL_DATASETS) -> dict[str, DataFrame]:
    """The clean tables of ``datasets``; raises before anything is written when one is missing."""
    missing = [d for d in datasets if not warehouse.has(clean_table_name(d))]
    if missing:
        raise MissingDataset(f"no clean data for: {', '.join(missing)}")
    return {d: warehouse.table(clean_table_name(d)) for d in datasets}


def star_tables(
    spark: SparkSession,
    clean: dict[str, DataFrame],
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> dict[str, DataFrame]:
    """The five tables of the full model, from clean datasets."""
    productos = model.dim_productos(clean["productos"])
    clientes = model.dim_clientes(clean["clientes"])
    metodos = model.dim_metodos_pago(clean["metodos_pago"])
    calendario = model.dim_calendario(date_series(spark, *calendar))
    fact = model.fct_ventas(clean["ventas"], clientes, productos, metodos)
    return {
        "dim_productos": productos,
        "dim_clientes": clientes,
        "dim_metodos_pago": metodos,
        "dim_calendario": calendario,
        "fct_ventas": fact,
    }


def build_star(
    spark: SparkSession,
    warehouse: Warehouse,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    along: dict[str, DataFrame] | None = None,
) -> None:
    """Replace the five star tables in one commit, from the clean tables in ``warehouse``.

    Tables in ``along`` are replaced with them.
    """
    clean = require_clean(warehouse)
    warehouse.commit(replace=star_tables(spark, clean, calendar) | (along or {}))


def tolerant_tables(history: DataFrame, clientes_clean: DataFrame, productos_clean: DataFrame) -> dict[str, DataFrame]:
    """Dimensions and fact of the incremental model, from the whole sales history."""
    clientes = model.dim_clientes(clientes_clean)
    productos = model.dim_productos_incremental(productos_clean)
    metodos = model.dim_metodos_pago_derived(history)
    fact = model.fct_ventas_tolerant(history, clientes, productos, metodos)
    return {"dim_clientes": clientes, "dim_productos": productos, "dim_metodos_pago": metodos, "fct_ventas": fact}


def table_sizes(spark: SparkSession, warehouse: Warehouse, names: list[str]) -> DataFrame:
    """One row per table: ``tabla``, ``filas``."""
    rows = [(n, warehouse.table(n).count()) for n in names]
    return spark.createDataFrame(rows, SIZES_SCHEMA)


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Orphan counts of the fact's customer and product keys and the verdict."""
    return integrity_verdict(
        warehouse.table("fct_ventas"), warehouse.table("dim_clientes"), warehouse.table("dim_productos")
    )


def integrity_ok(warehouse: Warehouse) -> bool:
    row = check_integrity(warehouse).collect()[0]
    return bool(row["integro"])
