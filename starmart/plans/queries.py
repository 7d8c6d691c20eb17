"""Ready-to-run jobs over a folder of raw tables, one function per report or operation.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
tables as Parquet (``ventas``, ``ventas_nuevas``, ``clientes``, ``productos``,
``metodos_pago``, ``categorias``, ``archivos_csv``), and returns a DataFrame.
Jobs that write other results (clean data, exports) do so under a fresh run folder
inside the session's shared working folder (see ``starmart.session``).

The run date is ``spark.starmart.asOf`` when set, else ``DEFAULT_AS_OF``.
Each tables folder and run date has one warehouse, which outlives the session. Jobs that
read the star of a full load build it only where there is none yet.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_parts, in_date_range, sale_date
from starmart.functions.money import default_category, line_amount, line_revenue
from starmart.functions.numbers import decimal_comma, is_positive_quantity, numeric_key, quantity_int, trim_key
from starmart.operators import model
from starmart.operators.cleaning import profile_table, repair_encoding, replace_columns
from starmart.operators.joins import lookup, missing_rows, null_safe_join, settled, shared
from starmart.operators.keys import with_dense_key
from starmart.operators.quality import (
    distinct_rows,
    duplicate_rows,
    orphan_counts,
    sale_rules,
    split_valid,
    unlinked_count,
    validate_sales,
)
from starmart.plans import incremental, landed_load, landing_clean, reports, star
from starmart.plans.cleaning import clean_datasets, clean_table_name, outcomes_frame
from starmart.session import as_of_date, lasting_dir, new_run_dir
from starmart.sources.csv_io import read_clean_csv, write_clean_csv
from starmart.sources.quarantine import new_run, read_rejects, write_rejects
from starmart.sources.raw import files_stamp, read_raw_table
from starmart.sources.store import Warehouse

log = logging.getLogger(__name__)

DATASETS = ["ventas", "productos", "clientes", "metodos_pago", "categorias"]
#: Deliveries that one commit of the resumable load covers at least.
DELIVERIES_PER_STEP = 50
#: Commits that the resumable load makes at most. Each searches the history, so their number must not grow with the deliveries.
MAX_STEPS = 4
#: Days between sale and receipt from which on a sale counts as late.
LATE_DAYS = 30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, name)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ventas")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archivos_csv")


# --------------------------------------------------------------------------------------
# The warehouse of a tables folder: the full-load star, and the history that deliveries join
# --------------------------------------------------------------------------------------


#: Source files of the last full load, by :func:`files_stamp`, and the commit of its clean sales (``desde``).
SOURCES = "fuentes"
SOURCES_SCHEMA = "archivos string, desde string"


@dataclass
class FullLoadRun:
    """``lasting`` is what full loads replace and incremental loads extend; ``warehouse`` is the star as the last full load left it."""

    root: str
    lasting: Warehouse
    warehouse: Warehouse
    integro: bool | None = None


def warehouse_of(spark: SparkSession, tables_dir: str) -> FullLoadRun:
    """The folder that keeps the warehouse for ``tables_dir`` and the run date, whether built or not."""
    folder = tables_dir.rstrip("/")
    label = hashlib.sha256(f"{folder} {as_of_date(spark)}".encode()).hexdigest()[:12]
    root = f"{lasting_dir(spark)}/starmart-warehouses/{folder.rpartition('/')[2]}-{label}"
    return FullLoadRun(root, Warehouse(spark, f"{root}/warehouse"), Warehouse(spark, f"{root}/full-load"))


def run_full_load(spark: SparkSession, tables_dir: str) -> FullLoadRun:
    """Clean the five datasets, replace the exact-key star and check it; a failed load leaves the old star.

    Deliveries merged since the last full load are forgotten with the old star.
    """
    run = warehouse_of(spark, tables_dir)
    stamp = files_stamp(spark, tables_dir, DATASETS)
    outcomes = clean_datasets(spark, _readers(spark, tables_dir), as_of_date(spark), run.lasting)
    unusable = {o.dataset: o.error or "no accepted rows" for o in outcomes if o.counts is None or not o.counts["aceptadas"]}
    needed = {name: why for name, why in unusable.items() if name in star.MODEL_DATASETS}
    if needed:
        raise star.MissingDataset(f"datasets needed by the model are missing, failed or empty: {needed}")
    nothing = {incremental.DELIVERY_LOG: incremental.LOG_SCHEMA, incremental.STATE: incremental.STATE_SCHEMA}
    along = {name: spark.createDataFrame([], schema) for name, schema in nothing.items()}
    star.build_star(spark, run.lasting, along=along | {SOURCES: spark.createDataFrame([(stamp, run.lasting.version(incremental.HISTORY))], SOURCES_SCHEMA)})
    run.warehouse.share([*star.STAR_TABLES, SOURCES, *map(clean_table_name, star.MODEL_DATASETS)], run.lasting)
    if run.warehouse.has(reports.ENRICHED):
        reports.enrich(run.warehouse)
    run.integro = star.integrity_ok(run.warehouse)
    if not run.integro:
        log.warning("sales refer to customers or products that the masters lack")
    return run


def _readers(spark: SparkSession, tables_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """How to open each dataset; a table that can't be opened fails on its own."""
    return {name: partial(read_table, spark, tables_dir, name) for name in DATASETS}


def current_star(spark: SparkSession, tables_dir: str) -> FullLoadRun:
    """The star of the last full load for ``tables_dir``, loaded now where there is none or its source files have changed."""
    run = warehouse_of(spark, tables_dir)
    if run.warehouse.has(SOURCES) and run.warehouse.table(SOURCES).first()[0] == files_stamp(spark, tables_dir, DATASETS):
        return run
    return run_full_load(spark, tables_dir)


def _accepted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales after repair, read back from the current full load's clean table."""
    return current_star(spark, tables_dir).warehouse.table(clean_table_name("ventas"))


def _batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ventas_nuevas")


def merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales history merged with every delivery's accepted rows, without repeats."""
    as_of = as_of_date(spark)
    history = _accepted_sales(spark, tables_dir)
    deliveries = _batch_rows(spark, tables_dir).drop(*incremental.DELIVERY_KEYS)
    columns = history.columns + [c for c in deliveries.columns if c not in history.columns]
    history, batch = incremental.in_columns(history, columns), repair_encoding(incremental.in_columns(deliveries, columns))
    accepted = settled(validate_sales(batch, as_of, persist=False).accepted)
    return history.unionByName(missing_rows(accepted, history, columns))


def delivery_loader(spark: SparkSession, tables_dir: str, label: str | None = None) -> incremental.IncrementalLoader:
    """A loader that adds deliveries to the sales of the last full load and remembers which it applied.

    It extends the lasting warehouse, or with a ``label`` one of its own, which shares the clean
    sales' files. Each full load begins a new history for every label.
    """
    base = current_star(spark, tables_dir)
    wh = base.lasting
    if label is not None:
        wh = Warehouse(spark, f"{base.root}/{label}-{base.warehouse.version(incremental.HISTORY)}/warehouse")
        if not wh.has(incremental.HISTORY):
            wh.share([incremental.HISTORY], base.warehouse)
    clientes, productos = (read_table(spark, tables_dir, name) for name in ("clientes", "productos"))
    return incremental.IncrementalLoader(wh, clientes, productos, as_of_date(spark))


def branch_loader(spark: SparkSession, tables_dir: str, label: str) -> incremental.IncrementalLoader:
    """A loader for a copy of the lasting warehouse with all deliveries applied, to try corrections on.

    The copy shares the files behind its tables. Each change of the history begins a new one.
    """
    lasting = run_incremental(spark, tables_dir)
    loader = delivery_loader(spark, tables_dir)
    root = f"{lasting.root.removesuffix('/warehouse')}/{label}-{lasting.version(incremental.HISTORY)}/warehouse"
    loader.wh = Warehouse(spark, root)
    if not loader.wh.has(incremental.HISTORY):
        names = [incremental.HISTORY, incremental.DELIVERY_LOG, incremental.STATE, "fct_ventas", *incremental.TOLERANT_DIMS]
        loader.wh.share(names, lasting)
    return loader


def run_incremental(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Apply every delivery not yet applied to the lasting warehouse, in one step; returns the warehouse."""
    loader = delivery_loader(spark, tables_dir)
    loader.run(_batch_rows(spark, tables_dir))
    return loader.wh


# --------------------------------------------------------------------------------------
# Landed files
# --------------------------------------------------------------------------------------


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned header names of every file; ``rechazado`` where two cleaned names of the file are equal."""
    names = landing_clean.normalized_headers(_lines(spark, tables_dir))
    return names.select("archivo", "posicion", "original", "normalizado", F.col("colision").alias("rechazado"))


def alias_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales file headers aligned with the history's column names by the alias list."""
    return landing_clean.aliased_headers(_lines(spark, tables_dir))


def clean_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per landed file after parsing, repair, header cleaning and validation."""
    root = new_run_dir(spark, "landing")
    run = landing_clean.clean_landing_files(_lines(spark, tables_dir), as_of_date(spark), Warehouse(spark, f"{root}/warehouse"))
    return run.counts


def run_landed_load(spark: SparkSession, tables_dir: str) -> landed_load.LandedRun:
    """Take the landed files to a star of their own, which outlives the session."""
    warehouse = Warehouse(spark, f"{warehouse_of(spark, tables_dir).root}/landed")
    return landed_load.load_files(_lines(spark, tables_dir), as_of_date(spark), warehouse)


def load_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact built from the landed CSV files of all shops, with what each sale is linked to."""
    return landed_load.described_facts(run_landed_load(spark, tables_dir).warehouse)


def landed_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the star tables built from the landed files, and the sales that each leaves unlinked."""
    return landed_load.star_links(run_landed_load(spark, tables_dir).warehouse)


def load_landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each waiting batch file adds to the sales of the landed files."""
    warehouse = run_landed_load(spark, tables_dir).warehouse
    return landed_load.merge_batches(_lines(spark, tables_dir), as_of_date(spark), warehouse)


# --------------------------------------------------------------------------------------
# Cleaning and validation of the sales table
# --------------------------------------------------------------------------------------


def repair_encoding_clientes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer master with every text cell's encoding repaired."""
    return repair_encoding(read_table(spark, tables_dir, "clientes"))


def profile_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column type and non-null count of the raw sales table."""
    return profile_table(_sales(spark, tables_dir))


def replace_sale_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with date and quantity text replaced by typed values appended last."""
    sales = _sales(spark, tables_dir)
    return replace_columns(
        sales,
        ["fecha", "cantidad"],
        [sale_date(F.col("fecha")).alias("fecha_id"), quantity_int(F.col("cantidad")).alias("cantidad")],
    )


def rule_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sales carry an id."""
    sales = _sales(spark, tables_dir)
    return sales.agg(
        F.count(F.lit(1)).cast("long").alias("filas"),
        F.count_if(F.col("id_venta").isNotNull()).cast("long").alias("pasan"),
        F.count_if(F.col("id_venta").isNull()).cast("long").alias("fallan"),
    )


def rule_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct quantity text: is it a number above zero that fits an INT."""
    values = _sales(spark, tables_dir).select("cantidad").distinct()
    return values.select("cantidad", is_positive_quantity(F.col("cantidad")).alias("pasa"))


def rule_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct date text: parsed date and whether it lies in [1980-01-01, run date]."""
    values = _sales(spark, tables_dir).select("fecha").distinct()
    return values.select(
        "fecha",
        sale_date(F.col("fecha")).alias("fecha_dt"),
        in_date_range(F.col("fecha"), as_of_date(spark)).alias("pasa"),
    )


def split_valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sales rows with their overall rule verdict."""
    distinct = distinct_rows(_sales(spark, tables_dir))
    rules = sale_rules(F.col("id_venta"), F.col("cantidad"), F.col("fecha"), as_of_date(spark))
    return split_valid(distinct, rules)


def distinct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each whole sales row."""
    return distinct_rows(_sales(spark, tables_dir))


def duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of repeated sales rows."""
    return duplicate_rows(_sales(spark, tables_dir))


def _sales_validation(spark: SparkSession, tables_dir: str):
    return validate_sales(repair_encoding(_sales(spark, tables_dir)), as_of_date(spark), reread=True)


def validate_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales row tagged with its outcome; rejects are also quarantined."""
    v = _sales_validation(spark, tables_dir)
    write_rejects(v.rejects, Warehouse(spark, f"{new_run_dir(spark, 'validate')}/warehouse"), "ventas", new_run())
    return v.tagged


def all_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate copies and rule failures of one validation of the sales."""
    return _sales_validation(spark, tables_dir).rejects


def write_sales_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the sales rejects of one run and read that run back."""
    v = _sales_validation(spark, tables_dir)
    wh, run = Warehouse(spark, f"{new_run_dir(spark, 'rejects')}/warehouse"), new_run()
    write_rejects(v.rejects, wh, "ventas", run)
    v.release()
    return read_rejects(wh, model.SALES_COLUMNS, run[0])


def distinct_payment_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods seen in accepted sales, null included."""
    return _sales_validation(spark, tables_dir).accepted.select(F.col("metodo_pago").alias("metodo")).distinct()


def write_sales_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the accepted sales as clean CSV (twice, replacing) and read them back as text."""
    v = _sales_validation(spark, tables_dir)
    root = f"{new_run_dir(spark, 'clean_csv')}/limpio"
    write_clean_csv(v.accepted, root, "ventas_limpio.csv")
    write_clean_csv(v.accepted, root, "ventas_limpio.csv")
    v.release()
    return read_clean_csv(spark, root, "ventas_limpio.csv", model.SALES_COLUMNS)


def read_sales_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read clean sales CSV back with every column as exact text."""
    v = _sales_validation(spark, tables_dir)
    root = f"{new_run_dir(spark, 'clean_csv')}/limpio"
    write_clean_csv(v.accepted, root, "ventas_limpio.csv")
    v.release()
    return read_clean_csv(spark, root, "ventas_limpio.csv", model.SALES_COLUMNS)


def clean_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read, duplicate, rejected and accepted counts for each of the five datasets."""
    root = new_run_dir(spark, "clean")
    wh = Warehouse(spark, f"{root}/warehouse")
    outcomes = clean_datasets(spark, _readers(spark, tables_dir), as_of_date(spark), wh)
    return outcomes_frame(spark, outcomes)


# --------------------------------------------------------------------------------------
# Parsing of single columns (one row per distinct text)
# --------------------------------------------------------------------------------------


def _distinct(spark: SparkSession, tables_dir: str, table: str, column: str) -> DataFrame:
    return read_table(spark, tables_dir, table).select(column).distinct()


def decimal_comma_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct unit-price text with its numeric value."""
    values = _distinct(spark, tables_dir, "productos", "precio_unitario")
    return values.select("precio_unitario", decimal_comma(F.col("precio_unitario")).alias("precio"))


def default_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct category with its report label."""
    values = _distinct(spark, tables_dir, "productos", "categoria")
    return values.select("categoria", default_category(F.col("categoria")).alias("categoria_reporte"))


def sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sale date text with its parsed date."""
    values = _distinct(spark, tables_dir, "ventas", "fecha")
    return values.select("fecha", sale_date(F.col("fecha")).alias("fecha_id"))


def quantity_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct quantity text with its whole-number value."""
    values = _distinct(spark, tables_dir, "ventas", "cantidad")
    return values.select("cantidad", quantity_int(F.col("cantidad")).alias("cantidad_int"))


def customer_numeric_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct customer key text of the sales with its 64-bit value."""
    values = _distinct(spark, tables_dir, "ventas", "id_cliente")
    return values.select("id_cliente", numeric_key(F.col("id_cliente")).alias("clave"))


def product_trimmed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct product key text with outer spaces removed."""
    values = _distinct(spark, tables_dir, "productos", "id_producto")
    return values.select("id_producto", trim_key(F.col("id_producto")).alias("id_trim"))


def sale_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of each distinct parsed sale date."""
    dates = _sales(spark, tables_dir).select(sale_date(F.col("fecha")).alias("fecha_id")).distinct()
    return dates.filter(F.col("fecha_id").isNotNull()).select("fecha_id", *date_parts(F.col("fecha_id")))


# --------------------------------------------------------------------------------------
# Dimensions and keys
# --------------------------------------------------------------------------------------


def _saved(spark: SparkSession, label: str, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse(spark, f"{new_run_dir(spark, label)}/warehouse")
    return wh.save(name, df)


def build_dim_clientes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension from the repaired master, saved as ``dim_clientes``."""
    dim = model.dim_clientes(repair_encoding(read_table(spark, tables_dir, "clientes")))
    return _saved(spark, "dim_clientes", "dim_clientes", dim)


def build_dim_productos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension of the full load, saved as ``dim_productos``."""
    dim = model.dim_productos(repair_encoding(read_table(spark, tables_dir, "productos")))
    return _saved(spark, "dim_productos", "dim_productos", dim)


def build_dim_productos_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension of the incremental load, saved as ``dim_productos``."""
    dim = model.dim_productos_incremental(repair_encoding(read_table(spark, tables_dir, "productos")))
    return _saved(spark, "dim_productos_inc", "dim_productos", dim)


def build_dim_metodos_pago(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-method dimension from its master, saved as ``dim_metodos_pago``."""
    dim = model.dim_metodos_pago(repair_encoding(read_table(spark, tables_dir, "metodos_pago")))
    return _saved(spark, "dim_metodos_pago", "dim_metodos_pago", dim)


def build_dim_metodos_pago_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-method dimension derived from the merged sales history, replacing ``dim_metodos_pago``."""
    dim = model.dim_metodos_pago_derived(merged_history(spark, tables_dir))
    return _saved(spark, "dim_metodos_derived", "dim_metodos_pago", dim)


def sales_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sales rows numbered 1..N in code-point order of all columns."""
    distinct = distinct_rows(_sales(spark, tables_dir))
    return with_dense_key(distinct, model.code_point_order(distinct.columns), "sk")


def save_dim_productos_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save ``dim_productos`` twice under one name and read the name back."""
    wh = Warehouse(spark, f"{new_run_dir(spark, 'save_table')}/warehouse")
    dim = model.dim_productos(repair_encoding(read_table(spark, tables_dir, "productos")))
    wh.save("dim_productos", dim)
    return wh.save("dim_productos", dim)


# --------------------------------------------------------------------------------------
# Lookups over the accepted sales
# --------------------------------------------------------------------------------------


def lookup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales with customer, product and payment keys by exact text."""
    run = current_star(spark, tables_dir)
    wh = run.warehouse
    keyed = model.attach_exact_keys(
        _accepted_sales(spark, tables_dir), wh.table("dim_clientes"), wh.table("dim_productos"), wh.table("dim_metodos_pago")
    )
    return keyed.select(*model.SALES_COLUMNS, "sk_cliente", "sk_producto", "sk_metodo_pago")


def lookup_numeric_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales with customer and product keys by numeric key value."""
    sales = _accepted_sales(spark, tables_dir)
    clientes = model.dim_clientes(repair_encoding(read_table(spark, tables_dir, "clientes")))
    productos = model.dim_productos_incremental(repair_encoding(read_table(spark, tables_dir, "productos")))
    s = sales.withColumn("_kc", numeric_key(F.col("id_cliente"))).withColumn("_kp", numeric_key(F.col("id_producto")))
    cli = clientes.select(numeric_key(F.col("id_cliente")).alias("_kc"), "sk_cliente").filter(F.col("_kc").isNotNull())
    pro = productos.select(numeric_key(F.col("id_producto")).alias("_kp"), "sk_producto").filter(F.col("_kp").isNotNull())
    s = lookup(lookup(s, cli, "_kc"), pro, "_kp")
    return s.select(*model.SALES_COLUMNS, "sk_cliente", "sk_producto")


def lookup_trimmed_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales with the payment key of the dimension derived from them, by trimmed text."""
    sales = _accepted_sales(spark, tables_dir)
    metodos = model.dim_metodos_pago_derived(sales)
    s = sales.withColumn("_km", trim_key(F.col("metodo_pago")))
    dim = metodos.select(F.col("metodo").alias("_km"), "sk_metodo_pago").filter(F.col("_km").isNotNull())
    return lookup(s, dim, "_km").select(*model.SALES_COLUMNS, "sk_metodo_pago")


# --------------------------------------------------------------------------------------
# The full-load star and what is read from it
# --------------------------------------------------------------------------------------


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, validate, build the exact-key star and check it; sizes of the built tables.

    The new star becomes the current one for the jobs that read it.
    """
    run = run_full_load(spark, tables_dir)
    return star.table_sizes(spark, run.warehouse, star.STAR_TABLES)


def build_star_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the star from the clean datasets, replacing the warehouse's; sizes of the built tables."""
    wh = current_star(spark, tables_dir).warehouse
    star.build_star(spark, wh)
    return star.table_sizes(spark, wh, star.STAR_TABLES)


def fct_ventas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact of the full load."""
    return current_star(spark, tables_dir).warehouse.table("fct_ventas")


def check_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan customer and product keys of the fact, and the verdict."""
    return star.check_integrity(current_star(spark, tables_dir).warehouse)


def orphan_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan fact rows per checked dimension."""
    wh = current_star(spark, tables_dir).warehouse
    return orphan_counts(
        wh.table("fct_ventas"),
        {"clientes": (wh.table("dim_clientes"), "sk_cliente"), "productos": (wh.table("dim_productos"), "sk_producto")},
    )


def attach_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with customer name, product category and price fetched by surrogate key."""
    wh = current_star(spark, tables_dir).warehouse
    fact = wh.table("fct_ventas").select("id_venta", "fecha_id", "sk_cliente", "sk_producto", "cantidad")
    fact = lookup(fact, shared(wh.table("dim_clientes").select("sk_cliente", "nombre")), "sk_cliente")
    fact = lookup(fact, shared(wh.table("dim_productos").select("sk_producto", "categoria", "precio_unitario")), "sk_producto")
    return fact.select("id_venta", "fecha_id", "sk_cliente", "sk_producto", "cantidad", "nombre", "categoria", "precio_unitario")


def _priced_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = current_star(spark, tables_dir).warehouse
    fact = wh.table("fct_ventas").select("id_venta", "sk_producto", "cantidad")
    return lookup(fact, shared(wh.table("dim_productos").select("sk_producto", "precio_unitario")), "sk_producto")


def line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact line priced at the current unit price (unrounded double)."""
    priced = _priced_fact(spark, tables_dir)
    return priced.select(
        "id_venta", "sk_producto", "cantidad", "precio_unitario",
        line_amount(F.col("cantidad"), F.col("precio_unitario")).alias("monto_total"),
    )


def line_revenues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact line's revenue rounded to cents."""
    priced = _priced_fact(spark, tables_dir)
    return priced.select(
        "id_venta", "cantidad", "precio_unitario",
        line_revenue(F.col("cantidad"), F.col("precio_unitario")).alias("ingreso_total"),
    )


def _enriched_star(spark: SparkSession, tables_dir: str) -> Warehouse:
    run = current_star(spark, tables_dir)
    if not run.warehouse.has(reports.ENRICHED):
        reports.enrich(run.warehouse)
    return run.warehouse


def fct_ventas_enriquecida(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched sales fact, rebuilt from the current star and saved."""
    return reports.enrich(current_star(spark, tables_dir).warehouse)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue report per product category."""
    return model.sales_by_category(_enriched_star(spark, tables_dir).table("fct_ventas_enriquecida"))


def sales_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue report per customer name."""
    wh = _enriched_star(spark, tables_dir)
    return model.sales_by_customer(wh.table("fct_ventas_enriquecida"), wh.table("dim_clientes"))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue over all enriched sales."""
    return model.total_revenue(_enriched_star(spark, tables_dir).table("fct_ventas_enriquecida"))


def order_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category report ranked by revenue."""
    report = sales_by_category(spark, tables_dir)
    return model.ranked_by_revenue(report, "categoria", "orden")


def register_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both report views, published by name and read back."""
    views = reports.register_report_views(_enriched_star(spark, tables_dir))
    rows = reports.report_rows(views, "vista")
    return rows.withColumn(
        "vista", F.when(F.col("vista") == "categoria", reports.CATEGORY_VIEW).otherwise(reports.CUSTOMER_VIEW)
    )


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports exported as ``;`` CSV; the written lines."""
    views = reports.register_report_views(_enriched_star(spark, tables_dir))
    return reports.export_reports(views, f"{new_run_dir(spark, 'export')}/exports")


def build_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched fact, both reports, both exports and the total, from the current star."""
    run = current_star(spark, tables_dir)
    out = reports.build_reports(run.warehouse, f"{new_run_dir(spark, 'reports')}/exports")
    return out.rows


def updated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both revenue reports over the lasting warehouse, with all sales that incremental loads have merged."""
    wh = current_star(spark, tables_dir).lasting
    return reports.build_reports(wh, f"{new_run_dir(spark, 'reports')}/exports").rows


def warehouse_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, incremental load and reports, one after the other on the lasting warehouse; the reports."""
    run_full_load(spark, tables_dir)
    run_incremental(spark, tables_dir)
    return updated_reports(spark, tables_dir)


def key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of accepted sales that a dimension lacks or holds more than once, with the sales concerned."""
    wh, sales = current_star(spark, tables_dir).warehouse, _accepted_sales(spark, tables_dir)
    keys = {"dim_clientes": ("id_cliente", "id_cliente"), "dim_productos": ("id_producto", "id_producto"), "dim_metodos_pago": ("metodo_pago", "metodo")}
    audits = [model.key_matches(sales, key, wh.table(name), own).select(F.lit(name).alias("dimension"), "*") for name, (key, own) in keys.items()]
    return reduce(DataFrame.unionByName, audits).filter("coincidencias <> 1")


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue report per calendar month."""
    wh = _enriched_star(spark, tables_dir)
    return model.revenue_by_month(wh.table(reports.ENRICHED), wh.table("dim_calendario"))


def revenue_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue report per branch code."""
    wh = current_star(spark, tables_dir).warehouse
    return model.revenue_by(wh.table("fct_ventas"), wh.table("dim_productos"), "sucursal")


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and revenue per payment method; sales without a known one are a group."""
    wh = current_star(spark, tables_dir).warehouse
    per_key = model.revenue_by(wh.table("fct_ventas"), wh.table("dim_productos"), "sk_metodo_pago")
    named = lookup(per_key, wh.table("dim_metodos_pago").select("sk_metodo_pago", "metodo"), "sk_metodo_pago")
    return named.groupBy("metodo").agg(
        F.sum("total_operaciones").alias("total_operaciones"),
        F.sum("facturacion_total").cast("decimal(38,2)").alias("facturacion_total"),
    )


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows of all full and incremental loads per dataset, reason and run."""
    rejects = read_rejects(current_star(spark, tables_dir).lasting, [])
    return rejects.groupBy("archivo", "motivo", "run_ts").agg(F.count("*").alias("filas"))


# --------------------------------------------------------------------------------------
# Incremental load
# --------------------------------------------------------------------------------------


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales history merged with all accepted batch rows."""
    return merged_history(spark, tables_dir)


def fct_ventas_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant-key sales fact rebuilt from the merged history."""
    return run_incremental(spark, tables_dir).table("fct_ventas")


def unlinked_count_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the tolerant fact without a product."""
    return unlinked_count(run_incremental(spark, tables_dir).table("fct_ventas"))


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: read, duplicate, rejected and new rows, and the history size after it."""
    return run_incremental(spark, tables_dir).table(incremental.DELIVERY_LOG)


def incremental_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental load in groups of deliveries, each committed whole.

    A load that was stopped goes on after the last committed group when it is called again.
    """
    loader = delivery_loader(spark, tables_dir, "resumable")
    batches = _batch_rows(spark, tables_dir)
    waiting = loader.pending(batches).select(*incremental.DELIVERY_KEYS).distinct().count()
    loader.run(batches, deliveries_per_step=max(DELIVERIES_PER_STEP, math.ceil(waiting / MAX_STEPS)))
    return loader.wh.table(incremental.DELIVERY_LOG)


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery, its accepted sales and those dated at least 30 days before the UTC date it was received."""
    keys = incremental.DELIVERY_KEYS
    batches = repair_encoding(_batch_rows(spark, tables_dir))
    accepted = validate_sales(batches, as_of_date(spark), group_cols=keys, persist=False).accepted
    received = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("recibido").cast("timestamp")) / 86_400).cast("int"))
    late = F.datediff(received, sale_date(F.col("fecha"))) >= LATE_DAYS
    counts = accepted.groupBy(*keys).agg(F.count("*").alias("aceptadas"), F.count_if(late).alias("tardias"))
    return null_safe_join(batches.select(*keys).distinct(), counts, keys, "left").fillna(0, ["aceptadas", "tardias"])


# --------------------------------------------------------------------------------------
# Corrections and questions to the merged history
# --------------------------------------------------------------------------------------
