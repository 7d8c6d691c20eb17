"""Loads of many deliveries and files, and joins with far larger tables. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from starmart.operators import model
from starmart.operators.joins import missing_rows
from starmart.operators.keys import with_dense_key
from starmart.operators.quality import distinct_rows, validate
from starmart.plans import incremental
from starmart.plans import queries as q
from starmart.streaming.deliveries import incremental_stream
from tests import test_warehouse
from tests.test_warehouse import deliver

tables = test_warehouse.tables


def test_stream_keeps_a_delivery_that_is_spread_over_files(spark, tables):
    for sale in ("20", "21", "22"):
        deliver(spark, tables, sale, "01/12/2025", 1, dt.datetime(2025, 12, 31))
    assert {"20", "21", "22"} <= {r.id_venta for r in incremental_stream(spark, tables).collect()}


def test_resumable_load_makes_few_commits(spark, tables, monkeypatch):
    monkeypatch.setattr(q, "DELIVERIES_PER_STEP", 1)
    for day in range(1, 8):
        deliver(spark, tables, str(20 + day), "01/12/2025", day, dt.datetime(2025, 12, day))
    steps = []
    step = incremental.IncrementalLoader.step
    monkeypatch.setattr(incremental.IncrementalLoader, "step", lambda *a, **k: steps.append(step(*a, **k)) or steps[-1])
    assert q.incremental_restart(spark, tables).count() == 7
    assert steps == [2, 2, 2, 1, 0]


def test_missing_rows_tell_nulls_apart(spark):
    schema = "a string, b string, n int"
    rows = spark.createDataFrame([("x", None, 1), (None, "x", 2), (None, None, 3), ("y", "z", 4)], schema)
    table = spark.createDataFrame([("x", None, 0), (None, None, 0), ("z", "y", 0)], schema)
    assert sorted(r.n for r in missing_rows(rows, table, ["a", "b"]).collect()) == [2, 4]


def plan_size(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_rows_without_copies_are_not_moved(spark):
    rows = spark.range(100).selectExpr("id", "CAST(id AS string) AS name")
    distinct = distinct_rows(rows)
    assert "Exchange" not in distinct._jdf.queryExecution().executedPlan().toString()
    assert distinct.count() == 100


def test_copies_of_different_rows_are_spread_over_tasks(spark):
    copies = validate(spark.range(200).selectExpr("id % 100 AS id"), persist=False).duplicates
    assert copies.count() == 100
    assert copies.select(F.spark_partition_id()).distinct().count() > 1


def test_copies_are_counted_by_whole_rows(spark):
    # The first two rows have the same hash, as nulls do not count in it.
    given = [("x", None), (None, "x"), (None, None), (None, None), ("y", "z"), ("y", "z"), ("y", "z"), ("z", "y")]
    df = spark.createDataFrame(given, "a string, b string")
    found = validate(df, reread=True, persist=False)
    assert Counter(map(tuple, found.accepted.collect())) == Counter({*given})
    assert Counter(map(tuple, found.duplicates.collect())) == {(None, None): 1, ("y", "z"): 2}
    assert found.counts().first()["leidas"] == len(given)


def test_payment_methods_of_many_sales_are_small_enough_to_broadcast(spark):
    sales = spark.range(3_000_000).selectExpr("CAST(id % 3 AS string) AS metodo_pago")
    assert plan_size(model.dim_metodos_pago_derived(sales)) < 1_000_000


def test_keyed_dimension_is_small_enough_to_broadcast(spark):
    names = spark.range(1000).selectExpr("CAST(id AS string) AS name")
    keyed = with_dense_key(names, [names.name.asc()], "sk")
    size = keyed._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(size)) < 1_000_000


def test_sales_are_not_moved_to_meet_few_products(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    fact = spark.range(9).selectExpr("id AS id_venta", "current_date() AS fecha_id", "id AS sk_cliente", "id AS sk_producto", "1 AS cantidad")
    productos = spark.range(5).selectExpr("id AS sk_producto", "1.5D AS precio_unitario", "'Varios' AS categoria")
    try:
        # Any dimension is now too large for Spark to broadcast on its own.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        enriched = model.fct_ventas_enriquecida(fact, productos)
        assert "SortMergeJoin" not in enriched._jdf.queryExecution().executedPlan().toString()
        assert enriched.where("categoria IS NULL").count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
