"""Star schema: dimensions with dense surrogate keys, sales facts, enriched fact, reports.

Only this module knows the sales schema's column names. Every other column of a
dataset passes through unchanged (open schemas), in source order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_parts, sale_date
from starmart.functions.money import default_category, line_amount, line_revenue
from starmart.functions.numbers import decimal_comma, numeric_key, quantity_int, trim_key
from starmart.operators.joins import lookup, settled, shared
from starmart.operators.keys import with_dense_key

SALES_COLUMNS = [
    "id_venta",
    "fecha",
    "hora",
    "id_cliente",
    "id_producto",
    "cantidad",
    "metodo_pago",
    "sucursal",
    "nro_ticket",
    "observaciones",
]
# Sales columns that the fact replaces by keys or typed values.
SALES_MODELLED = ["fecha", "id_cliente", "id_producto", "cantidad", "metodo_pago"]
FACT_KEYS = ["fecha_id", "sk_cliente", "sk_producto", "sk_metodo_pago", "cantidad", "monto_total"]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def code_point_order(columns: list[str]) -> list[Column]:
    """Ascending by code point (Spark compares strings as UTF-8 bytes), nulls last."""
    return [_q(c).asc_nulls_last() for c in columns]


def keyed_dimension(rows: DataFrame, natural_key: str, sk: str) -> DataFrame:
    """Whole-row distinct, then a dense key ordered by the natural key and the other columns."""
    distinct = rows.distinct()
    order = [natural_key, *[c for c in distinct.columns if c != natural_key]]
    return with_dense_key(distinct, code_point_order(order), sk)


def dim_productos(productos: DataFrame) -> DataFrame:
    """Products with ``sk_producto`` first and the price parsed to a double, moved last."""
    keyed = keyed_dimension(productos, "id_producto", "sk_producto")
    rest = [_q(c) for c in keyed.columns if c not in ("sk_producto", "precio_unitario")]
    return keyed.select("sk_producto", *rest, decimal_comma(F.col("precio_unitario")).alias("precio_unitario"))


def dim_productos_incremental(productos: DataFrame) -> DataFrame:
    """As ``dim_productos``, with the id trimmed and placed after the other text columns."""
    keyed = keyed_dimension(productos, "id_producto", "sk_producto")
    rest = [_q(c) for c in keyed.columns if c not in ("sk_producto", "id_producto", "precio_unitario")]
    return keyed.select(
        "sk_producto",
        *rest,
        trim_key(F.col("id_producto")).alias("id_producto"),
        decimal_comma(F.col("precio_unitario")).alias("precio_unitario"),
    )


def dim_clientes(clientes: DataFrame) -> DataFrame:
    """Customers with ``sk_cliente`` first; all columns stay text."""
    return keyed_dimension(clientes, "id_cliente", "sk_cliente")


def dim_metodos_pago(metodos: DataFrame) -> DataFrame:
    """Payment methods from their master, with ``sk_metodo_pago`` first."""
    first = "id_metodo" if "id_metodo" in metodos.columns else metodos.columns[0]
    return keyed_dimension(metodos, first, "sk_metodo_pago")


def dim_metodos_pago_derived(sales: DataFrame) -> DataFrame:
    """Payment methods seen in the sales, trimmed before the distinct; null is one member.

    They are settled, as Spark would take them for as large as the sales and join both by a
    shuffle, with all sales of a method in one task.
    """
    values = settled(sales.select(trim_key(F.col("metodo_pago")).alias("metodo")).distinct())
    return with_dense_key(values, code_point_order(["metodo"]), "sk_metodo_pago")


def dim_calendario(days: DataFrame) -> DataFrame:
    """Calendar rows for a ``fecha_id`` day series."""
    return days.select("fecha_id", *date_parts(F.col("fecha_id")))


def _narrow(dim: DataFrame, key: Column, key_name: str, attrs: list[str]) -> DataFrame:
    return shared(dim.select(key.alias(key_name), *attrs).filter(F.col(key_name).isNotNull()))


def attach_exact_keys(sales: DataFrame, clientes: DataFrame, productos: DataFrame, metodos: DataFrame) -> DataFrame:
    """Left-join sales to the three dimensions on exact text keys; adds sk columns and ``_sm_precio``.

    A sale whose key matches k dimension rows appears k times; unmatched keys get null.
    """
    s = sales.select(
        "*",
        F.col("id_cliente").alias("_sm_kc"),
        F.col("id_producto").alias("_sm_kp"),
        F.col("metodo_pago").alias("_sm_km"),
    )
    s = lookup(s, _narrow(metodos, F.col("metodo"), "_sm_km", ["sk_metodo_pago"]), "_sm_km")
    s = lookup(s, _narrow(clientes, F.col("id_cliente"), "_sm_kc", ["sk_cliente"]), "_sm_kc")
    s = lookup(
        s,
        _narrow(productos, F.col("id_producto"), "_sm_kp", ["sk_producto", F.col("precio_unitario").alias("_sm_precio")]),
        "_sm_kp",
    )
    return s.drop("_sm_kc", "_sm_kp", "_sm_km")


def attach_tolerant_keys(sales: DataFrame, clientes: DataFrame, productos: DataFrame, metodos: DataFrame) -> DataFrame:
    """Left-join sales by numeric customer and product keys and trimmed payment method."""
    s = sales.select(
        "*",
        numeric_key(F.col("id_cliente")).alias("_sm_kc"),
        numeric_key(F.col("id_producto")).alias("_sm_kp"),
        trim_key(F.col("metodo_pago")).alias("_sm_km"),
    )
    s = lookup(s, _narrow(metodos, F.col("metodo"), "_sm_km", ["sk_metodo_pago"]), "_sm_km")
    s = lookup(s, _narrow(clientes, numeric_key(F.col("id_cliente")), "_sm_kc", ["sk_cliente"]), "_sm_kc")
    s = lookup(
        s,
        _narrow(
            productos, numeric_key(F.col("id_producto")), "_sm_kp", ["sk_producto", F.col("precio_unitario").alias("_sm_precio")]
        ),
        "_sm_kp",
    )
    return s.drop("_sm_kc", "_sm_kp", "_sm_km")


def key_matches(sales: DataFrame, key: str, dimension: DataFrame, own_key: str) -> DataFrame:
    """Each distinct ``clave`` of the sales, how many dimension rows have it, and the sales that carry it.

    Both sides are counted per key before they are joined, so no sale is multiplied. Null matches nothing.
    """
    carried = sales.groupBy(_q(key).alias("clave")).agg(F.count(F.lit(1)).alias("ventas"))
    held = dimension.groupBy(_q(own_key).alias("clave")).agg(F.count(F.lit(1)).alias("_sm_n"))
    return lookup(carried, held, "clave").select("clave", F.coalesce("_sm_n", F.lit(0)).alias("coincidencias"), "ventas")


def typed_sales(sales: DataFrame) -> DataFrame:
    """Sales with date and quantity as values: less to move than their text when joined."""
    return sales.withColumns({"fecha": sale_date(F.col("fecha")), "cantidad": quantity_int(F.col("cantidad"))})


def fact_from_keyed(keyed: DataFrame, source_columns: list[str]) -> DataFrame:
    """Fact layout of keyed :func:`typed_sales`: pass-through text columns, then date, keys, quantity and line amount."""
    passthrough = [_q(c) for c in source_columns if c not in SALES_MODELLED]
    return keyed.select(
        *passthrough,
        F.col("fecha").alias("fecha_id"),
        F.col("sk_cliente").cast("long").alias("sk_cliente"),
        F.col("sk_producto").cast("long").alias("sk_producto"),
        F.col("sk_metodo_pago").cast("long").alias("sk_metodo_pago"),
        "cantidad",
        line_amount(F.col("cantidad"), F.col("_sm_precio")).alias("monto_total"),
    )


def fct_ventas(sales: DataFrame, clientes: DataFrame, productos: DataFrame, metodos: DataFrame) -> DataFrame:
    """Sales fact of the full load: exact text keys."""
    return fact_from_keyed(attach_exact_keys(typed_sales(sales), clientes, productos, metodos), sales.columns)


def fct_ventas_tolerant(sales: DataFrame, clientes: DataFrame, productos: DataFrame, metodos: DataFrame) -> DataFrame:
    """Sales fact of the incremental load: numeric and trimmed keys."""
    return fact_from_keyed(attach_tolerant_keys(typed_sales(sales), clientes, productos, metodos), sales.columns)


def fct_ventas_enriquecida(fact: DataFrame, productos: DataFrame) -> DataFrame:
    """Fact with price, category and per-line revenue; payment key, amount and pass-through dropped."""
    dim = shared(productos.select("sk_producto", "precio_unitario", "categoria"))
    joined = lookup(fact.select("id_venta", "fecha_id", "sk_cliente", "sk_producto", "cantidad"), dim, "sk_producto")
    return joined.select(
        "id_venta",
        "fecha_id",
        "sk_cliente",
        "sk_producto",
        "cantidad",
        "precio_unitario",
        "categoria",
        line_revenue(F.col("cantidad"), F.col("precio_unitario")).alias("ingreso_total"),
        F.col("fecha_id").alias("fecha_dt"),
    )


def sales_by_category(enriched: DataFrame) -> DataFrame:
    """Sales count and revenue per category; null categories grouped under the default label."""
    return enriched.groupBy(default_category(F.col("categoria")).alias("categoria")).agg(
        F.count("id_venta").cast("long").alias("total_operaciones"),
        F.sum("ingreso_total").cast("decimal(38,2)").alias("facturacion_total"),
    )


def sales_by_customer(enriched: DataFrame, clientes: DataFrame) -> DataFrame:
    """Sales count and revenue per customer name; unknown customers form one null group.

    Facts are first reduced to one row per customer key, so only that much crosses
    the join with the dimension.
    """
    per_key = enriched.groupBy("sk_cliente").agg(
        F.count("id_venta").alias("_sm_n"), F.sum("ingreso_total").alias("_sm_rev")
    )
    named = lookup(per_key, clientes.select("sk_cliente", "nombre"), "sk_cliente")
    return named.groupBy("nombre").agg(
        F.sum("_sm_n").cast("long").alias("total_transacciones"),
        F.sum("_sm_rev").cast("decimal(38,2)").alias("facturacion_total"),
    )


def revenue_by_month(enriched: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales count and revenue per month of the sale date; month name and quarter where the calendar has the day."""
    per_day = enriched.groupBy("fecha_id").agg(F.count("id_venta").alias("_sm_n"), F.sum("ingreso_total").alias("_sm_rev"))
    days = lookup(per_day, calendar.select("fecha_id", "nombre_mes", "trimestre"), "fecha_id")
    return days.groupBy(F.year("fecha_id").cast("long").alias("anio"), F.month("fecha_id").cast("long").alias("mes")).agg(
        F.max("nombre_mes").alias("nombre_mes"),
        F.max("trimestre").cast("long").alias("trimestre"),
        F.sum("_sm_n").alias("total_operaciones"),
        F.sum("_sm_rev").cast("decimal(38,2)").alias("facturacion_total"),
    )


def revenue_by(fact: DataFrame, productos: DataFrame, group: str) -> DataFrame:
    """Sales count and revenue per value of a fact column, null being one."""
    priced = lookup(fact.select(group, "id_venta", "cantidad", "sk_producto"), shared(productos.select("sk_producto", "precio_unitario")), "sk_producto")
    return priced.groupBy(group).agg(
        F.count("id_venta").alias("total_operaciones"),
        F.sum(line_revenue(F.col("cantidad"), F.col("precio_unitario"))).cast("decimal(38,2)").alias("facturacion_total"),
    )


def total_revenue(enriched: DataFrame) -> DataFrame:
    """One row: the exact sum of ``ingreso_total``, 0.00 for no facts."""
    return enriched.agg(
        F.coalesce(F.sum("ingreso_total"), F.lit(0)).cast("decimal(38,2)").alias("ingreso_total")
    )


def report_order(group: str) -> list[Column]:
    """Report order: revenue descending, then the group by code point, null last."""
    return [F.col("facturacion_total").desc_nulls_last(), F.col(group).asc_nulls_last()]


def ranked_by_revenue(report: DataFrame, group: str, position: str = "orden") -> DataFrame:
    """Prepend the 1-based position in report order."""
    return with_dense_key(report, report_order(group), position).withColumn(position, F.col(position).cast("int"))
