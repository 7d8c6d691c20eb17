"""From landed CSV files to the star, and on with the batch files that wait beside them.

Files of one dataset may differ in delimiter, header spelling, column order and columns. Each
file's cleaned header maps names to positions; a dataset is the union of its files by name.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import HEADER_ALIASES
from starmart.operators.joins import lookup, null_safe_join
from starmart.operators.keys import with_running_total
from starmart.operators.quality import Validation
from starmart.plans import star
from starmart.plans.cleaning import clean_table_name
from starmart.plans.incremental import HISTORY, in_columns
from starmart.plans.landing_clean import counts_per_file, file_roles, has_sale_rules, rejected_rows, validated_files
from starmart.sources import landing
from starmart.sources.quarantine import QUARANTINE
from starmart.sources.store import Warehouse

#: Batch files wait one level below the landing folder.
BATCH_CSV = r"^(.*/)?landing/[^/]+/new_data/[^/]+\.csv$"
FILE = "_sm_file"
#: Columns that the star reads, null throughout where no file has them.
MODEL_COLUMNS = {
    "ventas": ["id_venta", "fecha", "id_cliente", "id_producto", "cantidad", "metodo_pago"],
    "productos": ["id_producto", "categoria", "precio_unitario"],
    "clientes": ["id_cliente", "nombre"],
    "metodos_pago": ["metodo"],
}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def dataset_name(path: Column) -> Column:
    """The file name without its suffix and its trailing number."""
    return F.regexp_replace(landing.file_name(path), r"(_[0-9]+)?\.csv$", "")


def named_files(lines: DataFrame) -> DataFrame:
    """Per file: ``dataset``, ``nombres`` (aligned column names), the sale-rule columns and ``colision``.

    Sales files call the columns of the sale rules ``id_venta``, ``fecha`` and ``cantidad``. A file
    in which two columns then have one name is refused.
    """
    files = file_roles(lines, HEADER_ALIASES).withColumn("dataset", dataset_name(F.col("archivo")))

    def renamed(name: Column, at: Column) -> Column:
        place = at + 1
        return F.when(place == F.col("p_id"), "id_venta").when(place == F.col("p_fecha"), "fecha").when(place == F.col("p_cant"), "cantidad").otherwise(name)

    files = files.withColumn("nombres", F.when(has_sale_rules(), F.transform("nombres", renamed)).otherwise(F.col("nombres")))
    return files.withColumn("colision", F.size(F.array_distinct("nombres")) < F.size("nombres"))


def column_names(files: DataFrame) -> list[str]:
    """The names that any of the files has, in the order of their first positions."""
    names = files.select(F.posexplode("nombres").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at"))
    return [r["name"] for r in names.orderBy("at", "name").collect()]


def in_named_columns(rows: DataFrame, files: DataFrame, names: list[str]) -> DataFrame:
    """Rows with ``archivo`` and ``valores`` as a table of their file and ``names``, null where a file lacks the column."""
    known = lookup(rows.select("archivo", "valores"), files.select("archivo", "nombres"), "archivo", "inner")
    return known.select(F.col("archivo").alias(FILE), *(F.get("valores", F.array_position("nombres", F.lit(n)).cast("int") - 1).alias(n) for n in names))


@dataclass
class LandedRun:
    """The warehouse after a run; ``integro`` is the integrity verdict of a full load's star."""

    warehouse: Warehouse
    refused: list[str]
    integro: bool | None = None


def _validated(lines: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame, Validation]:
    """All files, those not refused, and the validation of the latter."""
    files = named_files(lines).persist(StorageLevel.MEMORY_AND_DISK)
    good = files.filter(~F.col("colision"))
    return files, good, validated_files(lines, good, as_of)


def load_files(lines: DataFrame, as_of: dt.date, warehouse: Warehouse) -> LandedRun:
    """Clean every top-level landed file, join them into datasets and replace the star.

    Rejects are quarantined by reason and file in the commit of the clean tables. Where a dataset
    of the model has no accepted row the previous star stays, and ``MissingDataset`` is raised.
    """
    files, good, v = _validated(lines.filter(F.col("archivo").rlike(landing.TOP_LEVEL_CSV)), as_of)
    try:
        per_dataset = lookup(counts_per_file(v, good), good.select("archivo", "dataset"), "archivo").groupBy("dataset")
        accepted = {r["dataset"] for r in per_dataset.agg(F.sum("aceptadas").alias("n")).filter("n > 0").collect()}
        clean = {}
        for dataset in sorted(accepted):
            own = good.filter(F.col("dataset") == dataset)
            names = column_names(own)
            rows = in_named_columns(v.accepted, own, names).drop(FILE).distinct()
            clean[clean_table_name(dataset)] = in_columns(rows, names + [c for c in MODEL_COLUMNS.get(dataset, []) if c not in names])
        warehouse.commit(replace=clean, append={QUARANTINE: rejected_rows(v, good)})
        missing = [d for d in star.MODEL_DATASETS if d not in accepted]
        if missing:
            raise star.MissingDataset(f"no accepted rows in landed files for: {', '.join(missing)}")
        star.build_star(warehouse.spark, warehouse)
        refused = [r["archivo"] for r in files.filter("colision").select("archivo").collect()]
        return LandedRun(warehouse, refused, star.integrity_ok(warehouse))
    finally:
        v.release()
        files.unpersist()


def described_facts(warehouse: Warehouse) -> DataFrame:
    """Each fact row with the customer's name, the product's category and the payment method it is linked to."""
    fact = warehouse.table("fct_ventas")
    for dimension, key, attribute in (("dim_clientes", "sk_cliente", "nombre"), ("dim_productos", "sk_producto", "categoria"), ("dim_metodos_pago", "sk_metodo_pago", "metodo")):
        fact = lookup(fact.drop(attribute), warehouse.table(dimension).select(key, attribute), key)
    return fact.select("id_venta", "fecha_id", "nombre", "categoria", "metodo", "cantidad", "monto_total")


def star_links(warehouse: Warehouse) -> DataFrame:
    """Row count of each star table, and how many fact rows have no row in it."""
    fact, calendar = warehouse.table("fct_ventas"), warehouse.table("dim_calendario")
    keys = {"dim_productos": "sk_producto", "dim_clientes": "sk_cliente", "dim_metodos_pago": "sk_metodo_pago"}
    unlinked = fact.agg(*(F.count_if(F.col(key).isNull()).alias(name) for name, key in keys.items())).first().asDict()
    unlinked |= {"dim_calendario": fact.join(calendar, "fecha_id", "left_anti").count(), "fct_ventas": 0}
    rows = [(name, warehouse.table(name).count(), unlinked[name]) for name in star.STAR_TABLES]
    return warehouse.spark.createDataFrame(rows, "tabla string, filas bigint, sin_enlace bigint")


def _clean_or_empty(warehouse: Warehouse, dataset: str) -> DataFrame:
    name = clean_table_name(dataset)
    schema = ", ".join(f"`{c}` string" for c in MODEL_COLUMNS[dataset])
    return warehouse.table(name) if warehouse.has(name) else warehouse.spark.createDataFrame([], schema)


def merge_batches(lines: DataFrame, as_of: dt.date, warehouse: Warehouse) -> DataFrame:
    """Merge the waiting batch files into the sales history, in the order of their paths; their counts.

    All files are compared with the history at once: a new row counts for the first file that
    brought it, and the history's size after each file is a running total. The history gains the
    columns that only batches have. Without new rows, history and star stay as they are.
    """
    files, good, v = _validated(lines.filter(F.col("archivo").rlike(BATCH_CSV)), as_of)
    names = column_names(good)
    history = _clean_or_empty(warehouse, "ventas")
    columns = history.columns + [c for c in names if c not in history.columns]
    brought = in_named_columns(v.accepted, good, names)
    firsts = in_columns(brought, [FILE, *columns]).groupBy(*map(_q, columns)).agg(F.min(FILE).alias(FILE))
    new = null_safe_join(firsts, in_columns(history, columns), columns, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_file = new.groupBy(F.col(FILE).alias("archivo")).agg(F.count(F.lit(1)).alias("nuevas"))
        counts = files.select("archivo").join(counts_per_file(v, good), "archivo", "left").join(per_file, "archivo", "left").fillna(0)
        report = with_running_total(counts, [F.col("archivo")], "nuevas", "_sm_added")
        report = report.select("archivo", "leidas", "duplicados", "rechazados", "nuevas", (F.lit(history.count()) + F.col("_sm_added")).alias("historia"))
        rejects = {QUARANTINE: rejected_rows(v, good)}
        added = new.drop(FILE)
        if added.isEmpty():
            warehouse.commit(replace={"lotes_archivos": report}, append=rejects)
        else:
            merged = in_columns(history, columns).unionByName(added)
            masters = (_clean_or_empty(warehouse, name) for name in ("clientes", "productos"))
            tables = star.tolerant_tables(merged, *masters) | {"lotes_archivos": report}
            grown = columns != history.columns or not warehouse.has(HISTORY)
            warehouse.commit(replace=tables | ({HISTORY: merged} if grown else {}), append=rejects | ({} if grown else {HISTORY: added}))
        return warehouse.table("lotes_archivos")
    finally:
        new.unpersist()
        v.release()
        files.unpersist()
