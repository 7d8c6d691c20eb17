"""A hand-worked example, end to end: clean, star, integrity, reports, incremental batch, replay.

The shop data below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import model
from starmart.plans import incremental, reports, star
from starmart.plans.cleaning import clean_datasets
from starmart.session import new_run_dir
from starmart.sources.store import Warehouse

AS_OF = dt.date(2026, 2, 9)
SALES = ["id_venta", "fecha", "id_cliente", "id_producto", "cantidad", "metodo_pago"]


def _frames(spark):
    s = "string"
    productos = spark.createDataFrame(
        [("1", "Lácteos", "12,50"), ("2", "Bebidas", "3,10"), ("3", None, "7,00"), ("4", "Bebidas", None)],
        f"id_producto {s}, categoria {s}, precio_unitario {s}",
    )
    clientes = spark.createDataFrame([("1", "Ana"), ("2", "Ana"), ("3", "JosÃ©")], "id_cliente string, nombre string")
    metodos = spark.createDataFrame([("1", "Efectivo"), ("2", "Crédito")], "id_metodo string, metodo string")
    ventas = spark.createDataFrame(
        [
            ("1", "31/01/2024", "1", "1", "2", "Efectivo"),
            ("1", "31/01/2024", "1", "1", "2", "Efectivo"),
            ("2", "5/2/2024", "2", "2", "3", "CrÃ©dito"),
            ("3", "01/01/1980", "3", "3", "1", "Efectivo"),
            ("4", "09/02/2026", "9", "4", "5", "Efectivo"),
            ("5", "15/03/2024", "3", "99", "1", "Vale"),
            (None, "15/03/2024", "1", "1", "1", "Efectivo"),
            ("7", "31/12/1979", "1", "1", "1", "Efectivo"),
            ("8", "10/02/2026", "1", "1", "1", "Efectivo"),
            ("9", "31/02/2024", "1", "1", "1", "Efectivo"),
            ("10", "15/03/2024", "1", "1", "0", "Efectivo"),
            ("11", "15/03/2024", "1", "1", "dos", "Efectivo"),
        ],
        ", ".join(f"{c} string" for c in SALES),
    )
    return {"ventas": ventas, "productos": productos, "clientes": clientes, "metodos_pago": metodos}


@pytest.fixture(scope="module")
def loaded(spark):
    root = new_run_dir(spark, "golden")
    wh = Warehouse(spark, f"{root}/warehouse")
    readers = {name: lambda df=df: df for name, df in _frames(spark).items()}
    outcomes = clean_datasets(spark, readers, AS_OF, wh)
    star.build_star(spark, wh)
    return root, wh, {o.dataset: o.counts for o in outcomes}


def test_validation_counts(loaded):
    _, _, counts = loaded
    assert counts["ventas"] == {"leidas": 12, "duplicados": 1, "rechazados": 6, "aceptadas": 5}


def test_integrity_fails_with_one_orphan_each(loaded):
    _, wh, _ = loaded
    row = star.check_integrity(wh).collect()[0]
    assert (row["huerfanos_clientes"], row["huerfanos_productos"], row["integro"]) == (1, 1, False)


def test_unknown_keys_have_no_amount(loaded):
    _, wh, _ = loaded
    fact = wh.table("fct_ventas")
    rows = {r["id_venta"]: r for r in fact.collect()}
    assert rows["4"]["monto_total"] is None and rows["5"]["monto_total"] is None
    assert rows["1"]["monto_total"] == 25.0


def test_reports_in_order(loaded):
    root, wh, _ = loaded
    run = reports.build_reports(wh, f"{root}/exports")
    assert run.total == Decimal("41.30")
    views = reports.register_report_views(wh)
    cat = views[reports.CATEGORY_VIEW]
    ordered = model.ranked_by_revenue(cat, "categoria").orderBy("orden").collect()
    assert [(r["categoria"], r["total_operaciones"], str(r["facturacion_total"])) for r in ordered] == [
        ("Lácteos", 1, "25.00"),
        ("Bebidas", 2, "9.30"),
        ("Sin Categoría", 2, "7.00"),
    ]
    cli = {r["nombre"]: (r["total_transacciones"], str(r["facturacion_total"])) for r in views[reports.CUSTOMER_VIEW].collect()}
    assert cli == {"Ana": (2, "34.30"), "José": (2, "7.00"), None: (1, "0.00")}
    lines = [r["texto"] for r in run.lines.filter(F.col("archivo") == reports.CATEGORY_FILE).orderBy("linea").collect()]
    assert lines == [
        "categoria;total_operaciones;facturacion_total",
        "Lácteos;1;25,00",
        "Bebidas;2;9,30",
        "Sin Categoría;2;7,00",
    ]


def test_revenue_by_month_and_method(loaded):
    _, wh, _ = loaded
    enriched = model.fct_ventas_enriquecida(wh.table("fct_ventas"), wh.table("dim_productos"))
    months = {tuple(r) for r in model.revenue_by_month(enriched, wh.table("dim_calendario")).collect()}
    assert months == {
        (1980, 1, None, None, 1, Decimal("7.00")),
        (2024, 1, "January", 1, 1, Decimal("25.00")),
        (2024, 2, "February", 1, 1, Decimal("9.30")),
        (2024, 3, "March", 1, 1, Decimal("0.00")),
        (2026, 2, "February", 1, 1, Decimal("0.00")),
    }
    by_method = model.revenue_by(wh.table("fct_ventas"), wh.table("dim_productos"), "sk_metodo_pago").collect()
    assert sorted((r[1], r[2]) for r in by_method) == [(1, Decimal("0.00")), (1, Decimal("9.30")), (3, Decimal("32.00"))]


def test_incremental_batch_and_replay(spark, loaded):
    _, base, _ = loaded
    root = new_run_dir(spark, "golden-inc")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.commit(replace={incremental.HISTORY: base.table(incremental.HISTORY)})
    frames = _frames(spark)
    batch = spark.createDataFrame(
        [("1", "31/01/2024", "1", "1", "2", "Efectivo", 1), ("12", "20/03/2024", "03", "2.0", "10", " Efectivo", 1)],
        ", ".join(f"{c} string" for c in SALES) + ", lote bigint",
    ).withColumn("recibido", F.lit(dt.datetime(2026, 1, 5, 10, 0)))
    loader = incremental.IncrementalLoader(wh, frames["clientes"], frames["productos"], AS_OF)
    assert loader.step(batch) == 1

    def state():
        fact = wh.table("fct_ventas")
        enriched = model.fct_ventas_enriquecida(fact, wh.table("dim_productos"))
        return (
            wh.table(incremental.HISTORY).count(),
            fact.count(),
            wh.table("dim_metodos_pago").count(),
            fact.filter(F.col("sk_producto").isNull()).count(),
            model.total_revenue(enriched).collect()[0][0],
        )

    assert state() == (6, 6, 3, 1, Decimal("72.30"))
    log = wh.table(incremental.DELIVERY_LOG).collect()
    assert [(r["leidas"], r["duplicados"], r["rechazados"], r["nuevas"], r["historia"]) for r in log] == [(2, 0, 0, 1, 6)]
    # The same delivery again is recognised as applied; a redelivery (new receipt time) adds nothing.
    assert loader.step(batch) == 0
    loader.step(batch.withColumn("recibido", F.lit(dt.datetime(2026, 1, 6, 10, 0))))
    assert state() == (6, 6, 3, 1, Decimal("72.30"))
    assert [r["nuevas"] for r in wh.table(incremental.DELIVERY_LOG).orderBy("recibido").collect()] == [1, 0]


def test_unlinked_count_is_observed_on_the_fact_write(spark, loaded):
    _, base, _ = loaded
    wh = Warehouse(spark, f"{new_run_dir(spark, 'golden-obs')}/warehouse")
    wh.commit(replace={incremental.HISTORY: base.table(incremental.HISTORY)})
    frames = _frames(spark)
    batch = spark.createDataFrame(
        [("12", "20/03/2024", "03", "2.0", "10", " Efectivo", 1)], ", ".join(f"{c} string" for c in SALES) + ", lote bigint"
    ).withColumn("recibido", F.lit(dt.datetime(2026, 1, 5, 10, 0)))
    loader = incremental.IncrementalLoader(wh, frames["clientes"], frames["productos"], AS_OF)
    loader.step(batch)
    assert loader.last_unlinked == 1
