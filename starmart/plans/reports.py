"""Revenue reports: enriched fact, report views, spreadsheet export and the total."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import model
from starmart.operators.keys import with_dense_key
from starmart.sources.csv_io import decimal_comma_text, spreadsheet_field, write_text_lines
from starmart.sources.store import Warehouse

ENRICHED = "fct_ventas_enriquecida"
CATEGORY_VIEW = "reporte_ventas_categoria"
CUSTOMER_VIEW = "reporte_ventas_cliente"
CATEGORY_FILE = "ventas_por_categoria.csv"
CUSTOMER_FILE = "ventas_por_cliente.csv"


def enrich(warehouse: Warehouse) -> DataFrame:
    """Rebuild and store the enriched fact from the current fact and product dimension."""
    enriched = model.fct_ventas_enriquecida(warehouse.table("fct_ventas"), warehouse.table("dim_productos"))
    warehouse.commit(replace={ENRICHED: enriched})
    return warehouse.table(ENRICHED)


def register_report_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish both reports as temporary views over the stored enriched fact and read them back by name."""
    spark = warehouse.spark
    enriched = warehouse.table(ENRICHED)
    model.sales_by_category(enriched).createOrReplaceTempView(CATEGORY_VIEW)
    model.sales_by_customer(enriched, warehouse.table("dim_clientes")).createOrReplaceTempView(CUSTOMER_VIEW)
    return {CATEGORY_VIEW: spark.table(CATEGORY_VIEW), CUSTOMER_VIEW: spark.table(CUSTOMER_VIEW)}


def report_lines(report: DataFrame, group: str, count: str, archivo: str) -> DataFrame:
    """The export text of one report: header line, then one line per row in report order."""
    ranked = with_dense_key(report, model.report_order(group), "_sm_pos")
    header = ";".join([group, count, "facturacion_total"])
    body = ranked.select(
        (F.col("_sm_pos") + 1).alias("linea"),
        F.concat_ws(
            ";",
            spreadsheet_field(F.col(group)),
            F.col(count).cast("string"),
            decimal_comma_text(F.col("facturacion_total")),
        ).alias("texto"),
    )
    head = report.sparkSession.createDataFrame([(1, header)], "linea bigint, texto string")
    return head.unionByName(body).select(F.lit(archivo).alias("archivo"), "linea", "texto")


def export_reports(views: dict[str, DataFrame], folder: str, single_file: bool = False) -> DataFrame:
    """Write both reports as ``;`` CSV with decimal commas; returns the written lines."""
    cat = report_lines(views[CATEGORY_VIEW], "categoria", "total_operaciones", CATEGORY_FILE)
    cli = report_lines(views[CUSTOMER_VIEW], "nombre", "total_transacciones", CUSTOMER_FILE)
    for lines, name in ((cat, CATEGORY_FILE), (cli, CUSTOMER_FILE)):
        write_text_lines(lines, f"{folder}/{name}", single_file)
    return cat.unionByName(cli)


def report_rows(views: dict[str, DataFrame], label: str = "reporte") -> DataFrame:
    """Both reports stacked: label, grupo, operaciones, facturacion."""
    cat = views[CATEGORY_VIEW].select(
        F.lit("categoria").alias(label),
        F.col("categoria").alias("grupo"),
        F.col("total_operaciones").alias("operaciones"),
        F.col("facturacion_total").alias("facturacion"),
    )
    cli = views[CUSTOMER_VIEW].select(
        F.lit("cliente").alias(label),
        F.col("nombre").alias("grupo"),
        F.col("total_transacciones").alias("operaciones"),
        F.col("facturacion_total").alias("facturacion"),
    )
    return cat.unionByName(cli)


@dataclass
class ReportRun:
    rows: DataFrame
    lines: DataFrame
    total: Decimal


def build_reports(warehouse: Warehouse, export_folder: str) -> ReportRun:
    """Enriched fact, both views, both exports and the total revenue, from one star."""
    enriched = enrich(warehouse)
    views = register_report_views(warehouse)
    lines = export_reports(views, export_folder)
    total = model.total_revenue(enriched).collect()[0][0]
    return ReportRun(report_rows(views), lines, total)
