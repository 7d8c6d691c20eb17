"""The lasting warehouse: later deliveries, isolated failures, failed loads. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest

from starmart.plans import incremental
from starmart.plans import queries as q
from starmart.plans.star import MissingDataset
from starmart.sources.quarantine import read_rejects
from starmart.sources.store import Warehouse
from starmart.streaming.deliveries import incremental_stream
from tests.test_golden_case import SALES, _frames

DELIVERY = ", ".join(f"{c} string" for c in SALES) + ", lote bigint, recibido timestamp"


@pytest.fixture
def tables(spark, tmp_path):
    for name, df in _frames(spark).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def deliver(spark, tables, sale, date, lote, received):
    rows = [(sale, date, "1", "1", "1", "Efectivo", lote, received)] * 2
    spark.createDataFrame(rows, DELIVERY).coalesce(1).write.mode("append").parquet(f"{tables}/ventas_nuevas.parquet")


def test_later_deliveries_are_applied_once(spark, tables):
    deliver(spark, tables, "20", "01/12/2025", None, dt.datetime(2025, 12, 31))
    for load in (q.incremental_load, q.incremental_restart):
        assert [(r.lote, r.leidas, r.duplicados, r.nuevas, r.historia) for r in load(spark, tables).collect()] == [(None, 2, 1, 1, 6)]
    assert incremental_stream(spark, tables).count() == 6
    deliver(spark, tables, "21", "02/12/2025", 2, dt.datetime(2025, 12, 31, 23))
    for load in (q.incremental_load, q.incremental_load, q.incremental_restart):
        assert sorted(r.historia for r in load(spark, tables).collect()) == [6, 7]
    assert incremental_stream(spark, tables).count() == 7
    late = {(r.lote, r.aceptadas, r.tardias) for r in q.late_deliveries(spark, tables).collect()}
    assert late == {(None, 1, 1), (2, 1, 0)}


def test_failing_datasets(spark, tables):
    # There is no table of categories here: the others are cleaned and the star is built.
    assert {r[0] for r in q.clean_all_datasets(spark, tables).collect()} == {"ventas", "productos", "clientes", "metodos_pago"}
    assert {r.tabla: r.filas for r in q.full_load(spark, tables).collect()}["fct_ventas"] == 5
    rejects = {(r.archivo, r.motivo): r.filas for r in q.rejects_by_reason(spark, tables).collect()}
    assert rejects == {("ventas", "duplicados"): 1, ("ventas", "fallo_rango_o_nulo"): 6}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(q, "DATASETS", ["ventas", "productos", "clientes"])
        patch.setattr(q, "read_table", lambda spark, folder, name: spark.read.parquet(f"{folder}/{name}.gone"))
        with pytest.raises(MissingDataset):
            q.full_load(spark, tables)
    assert q.fct_ventas(spark, tables).count() == 5


def test_full_load_returns_the_integrity_verdict(spark, tables):
    assert q.run_full_load(spark, tables).integro is False
    rows = [("1", "31/01/2024", "1", "1", "2", "Efectivo")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES)).write.mode("overwrite").parquet(f"{tables}/ventas.parquet")
    assert q.run_full_load(spark, tables).integro is True
    assert {r.motivo for r in q.rejects_by_reason(spark, tables).collect()} == {"duplicados", "fallo_rango_o_nulo"}


def test_replaced_sales_are_noticed(spark, tables):
    assert q.fct_ventas(spark, tables).count() == 5
    time.sleep(0.01)
    rows = [(str(i), "31/01/2024", "1", "1", "2", "Efectivo") for i in range(7)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES)).write.mode("overwrite").parquet(f"{tables}/ventas.parquet")
    assert q.fct_ventas(spark, tables).count() == 7


def test_reports_follow_incremental_sales(spark, tables):
    """Three runs share one warehouse; each finds it by its folder, as a new process would."""
    deliver(spark, tables, "20", "01/12/2025", 1, dt.datetime(2025, 12, 31))
    before = {r.grupo: r.facturacion for r in q.build_reports(spark, tables).collect() if r.reporte == "categoria"}
    q.incremental_load(spark, tables)
    after = {r.grupo: (r.operaciones, r.facturacion) for r in q.updated_reports(spark, tables).collect() if r.reporte == "categoria"}
    assert before["Lácteos"] == Decimal("25.00") and after["Lácteos"] == (2, Decimal("37.50"))
    cycle = [tuple(r) for r in q.warehouse_cycle(spark, tables).collect()]
    assert sorted(cycle, key=str) == sorted(map(tuple, q.updated_reports(spark, tables).collect()), key=str)
    assert sum(r[3] for r in cycle if r[0] == "categoria") == sum(r[3] for r in cycle if r[0] == "cliente") == Decimal("53.80")
    # The star of the full load is still there for the jobs that describe it.
    assert q.fct_ventas(spark, tables).count() == 5


def test_stopped_load_leaves_each_reject_once(spark, tables):
    deliver(spark, tables, "20", "01/12/2025", 1, dt.datetime(2025, 12, 31))
    batches = q.read_table(spark, tables, "ventas_nuevas")

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        q.delivery_loader(spark, tables).step(batches, before_publish=stop)
    loader = q.delivery_loader(spark, tables)
    assert loader.wh.table(incremental.DELIVERY_LOG).count() == 0
    assert loader.run(batches) == 1
    rejects = read_rejects(Warehouse(spark, loader.wh.root), SALES).filter("archivo = 'ventas_nuevas'")
    assert [(r.id_venta, r.motivo) for r in rejects.collect()] == [("20", "duplicados")]


def test_masters_in_another_order_keep_the_dimensions(spark, tables):
    deliver(spark, tables, "20", "01/12/2025", 1, dt.datetime(2025, 12, 31))
    dimension = q.run_incremental(spark, tables).version("dim_clientes")
    deliver(spark, tables, "21", "02/12/2025", 2, dt.datetime(2026, 1, 1))
    loader = q.delivery_loader(spark, tables)
    loader.clientes = loader.clientes.orderBy("nombre")
    loader.run(q.read_table(spark, tables, "ventas_nuevas"))
    assert loader.wh.version("dim_clientes") == dimension and loader.wh.table("fct_ventas").count() == 7
    deliver(spark, tables, "22", "03/12/2025", 3, dt.datetime(2026, 1, 2))
    loader = q.delivery_loader(spark, tables)
    loader.clientes = loader.clientes.filter("nombre <> 'José'")
    loader.run(q.read_table(spark, tables, "ventas_nuevas"))
    assert loader.wh.version("dim_clientes") > dimension and loader.wh.table("dim_clientes").count() == 2


def test_deliveries_may_lack_or_add_columns(spark, tables):
    rows = [("30", "01/12/2025", "1", "2", "nota", 1, dt.datetime(2025, 12, 31))]
    schema = "id_venta string, fecha string, id_producto string, cantidad string, nota string, lote bigint, recibido timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tables}/ventas_nuevas.parquet")
    merged = {r.id_venta: r for r in q.merge_history(spark, tables).collect()}
    assert len(merged) == 6 and merged["30"].metodo_pago is None and merged["30"].nota == "nota" and merged["1"].nota is None
    assert [r.nuevas for r in q.incremental_load(spark, tables).collect()] == [1]


def test_late_deliveries_use_the_utc_date(spark, tables):
    # Received on 31 December in UTC, still on the 30th in Bogotá.
    spark.createDataFrame([("20", "01/12/2025", "1", "1", "1", "Efectivo", 1)], DELIVERY.removesuffix(", recibido timestamp")).selectExpr(
        "*", "timestamp_seconds(1767146400) AS recibido"
    ).write.parquet(f"{tables}/ventas_nuevas.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Bogota"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.tardias for r in q.late_deliveries(spark, tables).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_key_audit(spark, tables):
    rows = [("1", "Ana"), ("1", "Eva"), ("3", "José")]
    spark.createDataFrame(rows, "id_cliente string, nombre string").write.mode("overwrite").parquet(f"{tables}/clientes.parquet")
    sales = [(str(i), "31/01/2024", c, "1", "2", m) for i, (c, m) in enumerate([("1", "Efectivo"), ("1", None), ("01", "Efectivo"), (None, "Vale"), ("3", "Efectivo")])]
    spark.createDataFrame(sales, ", ".join(f"{c} string" for c in SALES)).write.mode("overwrite").parquet(f"{tables}/ventas.parquet")
    assert {tuple(r) for r in q.key_audit(spark, tables).collect()} == {
        ("dim_clientes", "1", 2, 2), ("dim_clientes", "01", 0, 1), ("dim_clientes", None, 0, 1),
        ("dim_metodos_pago", None, 0, 1), ("dim_metodos_pago", "Vale", 0, 1),
    }
