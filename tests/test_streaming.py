"""The delivery stream: one file per delivery, several triggers, a restart and a redelivery."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starmart.operators import model
from starmart.operators.cleaning import repair_encoding
from starmart.operators.model import SALES_COLUMNS
from starmart.operators.quality import validate_sales
from starmart.plans import incremental
from starmart.plans import queries as q
from starmart.session import new_run_dir
from starmart.sources.store import Warehouse
from starmart.streaming.deliveries import run_delivery_stream

AS_OF = dt.date(2026, 2, 9)


def test_stream_applies_each_delivery_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    base = q.current_star(spark, tables).warehouse
    root = new_run_dir(spark, "stream-test")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.commit(replace={incremental.HISTORY: base.table(incremental.HISTORY)})

    batches = q.read_table(spark, tables, "ventas_nuevas")
    keys = sorted((r["recibido"], r["lote"]) for r in batches.select("recibido", "lote").distinct().collect())
    landing = f"{root}/landing"

    def deliver(i: int, recibido, lote, name: str) -> None:
        rows = batches.filter((F.col("recibido") == F.lit(recibido)) & (F.col("lote") == lote))
        rows.coalesce(1).write.parquet(f"{landing}/{i:04d}-{name}")

    # Split the deliveries into one folder each, in receipt order, under one landing folder.
    first, rest = keys[: len(keys) // 2], keys[len(keys) // 2 :]
    for i, (recibido, lote) in enumerate(first):
        deliver(i, recibido, lote, f"lote{lote}")

    def stream() -> None:
        run_delivery_stream(
            spark,
            landing,
            incremental.IncrementalLoader(
                Warehouse(spark, wh.root), q.read_table(spark, tables, "clientes"), q.read_table(spark, tables, "productos"), AS_OF
            ),
            f"{root}/checkpoint",
            path_glob="*.parquet",
            max_files_per_trigger=2,
        )

    stream()
    assert Warehouse(spark, wh.root).table(incremental.DELIVERY_LOG).count() == len(first)

    # More deliveries arrive, one of them a replay of an applied delivery file; the stream restarts.
    for i, (recibido, lote) in enumerate(rest, start=len(first)):
        deliver(i, recibido, lote, f"lote{lote}")
    deliver(len(keys), *first[0], "replay")
    stream()

    final = Warehouse(spark, wh.root)
    log = final.table(incremental.DELIVERY_LOG)
    assert log.count() == len(keys)
    assert log.select("lote", "recibido").distinct().count() == len(keys)

    accepted = validate_sales(repair_encoding(batches.select(*SALES_COLUMNS)), AS_OF, persist=False).accepted
    expected = base.table(incremental.HISTORY).unionByName(accepted).distinct()
    history = final.table(incremental.HISTORY)
    assert history.count() == expected.count()
    assert history.exceptAll(expected).count() == 0 and expected.exceptAll(history).count() == 0
    # Later triggers append facts for new rows only; the result equals a full rebuild.
    fact = final.table("fct_ventas")
    rebuilt = model.fct_ventas_tolerant(
        history, final.table("dim_clientes"), final.table("dim_productos"), final.table("dim_metodos_pago")
    )
    assert fact.count() == rebuilt.count()
    assert fact.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(fact).isEmpty()
    expected_methods = model.dim_metodos_pago_derived(history)
    assert final.table("dim_metodos_pago").exceptAll(expected_methods).isEmpty()
    assert expected_methods.exceptAll(final.table("dim_metodos_pago")).isEmpty()
