"""Plan shape of the heavy jobs: no Python evaluation, no nested-loop or cartesian joins, pruned scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

from starmart.operators import model
from starmart.operators.cleaning import repair_encoding
from starmart.operators.quality import validate_sales
from starmart.plans import queries as q

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_validation_plan(spark, tables):
    v = validate_sales(repair_encoding(q.read_table(spark, tables, "ventas")), dt.date(2026, 2, 9), persist=False)
    plan = _plan(v.tagged)
    assert not [w for w in FORBIDDEN if w in plan]
    assert "partial_count" in plan  # duplicates are counted map-side before the shuffle


def test_fact_and_report_plans(spark, tables):
    wh = q.current_star(spark, tables).warehouse
    fact = model.fct_ventas(
        wh.table("ventas_limpio"), wh.table("dim_clientes"), wh.table("dim_productos"), wh.table("dim_metodos_pago")
    )
    plan = _plan(fact)
    assert not [w for w in FORBIDDEN if w in plan]
    assert "BroadcastHashJoin" in plan  # dimensions below the size threshold are broadcast
    report = _plan(q.sales_by_customer(spark, tables))
    assert not [w for w in FORBIDDEN if w in report]
    assert "ReadSchema: struct<id_venta:string,sk_cliente:bigint,ingreso_total:decimal(18,2)>" in report
