"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions import (
    date_series,
    decimal_comma,
    is_positive_quantity,
    normalized_header,
    numeric_key,
    quantity_int,
    repair_text,
    sale_date,
)
from starmart.functions.dates import CALENDAR_END, CALENDAR_START
from starmart.functions.text import aliased_header
from starmart.operators import model
from starmart.operators.cleaning import profile_table, rename_columns, replace_columns
from starmart.operators.keys import with_dense_key, with_running_total
from starmart.operators.quality import validate, validate_sales
from starmart.sources.csv_io import decimal_comma_text, read_clean_csv, spreadsheet_field, write_clean_csv
from starmart.sources.quarantine import read_rejects, write_rejects
from starmart.sources.store import Warehouse
from starmart.session import new_run_dir


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def _map(spark, values, fn):
    return {r["t"]: r["v"] for r in _one_col(spark, values).select("t", fn(F.col("t")).alias("v")).collect()}


def test_repair_encoding(spark):
    got = _map(spark, ["MÃ©todo", "Método", "Ã© €", None, "plain"], repair_text)
    assert got == {"MÃ©todo": "Método", "Método": "Método", "Ã© €": "Ã© €", None: None, "plain": "plain"}


def test_normalized_headers(spark):
    got = _map(spark, ["Método-Pago", "AÃ±o", "a - b", "Cant.", "ï»¿ID_Venta", " ID Venta "], normalized_header)
    assert got == {
        "Método-Pago": "metodo_pago",
        "AÃ±o": "ano",
        "a - b": "a___b",
        "Cant.": "cant.",
        "ï»¿ID_Venta": "id_venta",
        " ID Venta ": "id_venta",
    }


def test_alias_headers(spark):
    got = _map(spark, ["ï»¿ID_Venta", "M√©todo_Pago", "Método_Pago", "ID Venta", "metodo pago"], aliased_header)
    assert got == {
        "ï»¿ID_Venta": "id_venta",
        "M√©todo_Pago": "metodo_pago",
        "Método_Pago": "metodo_pago",
        "ID Venta": "id venta",
        "metodo pago": "metodo pago",
    }


def test_colliding_names_are_refused(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        rename_columns(df, ["ano", "ano"])


def test_quantities(spark):
    values = ["3.0", "2.5", "0.4", "0", "-1", "1,5", "NaN", "1d", "3000000000", None, " 3", "inf", "dos"]
    ints = _map(spark, values, quantity_int)
    assert (ints["3.0"], ints["2.5"], ints["0.4"], ints["-1"], ints[" 3"]) == (3, 3, 0, -1, 3)
    assert all(ints[v] is None for v in ["1,5", "NaN", "1d", "3000000000", None, "inf", "dos"])
    ok = _map(spark, values, is_positive_quantity)
    assert {v for v, p in ok.items() if p} == {"3.0", "2.5", "0.4", " 3"}


def test_numeric_keys(spark):
    got = _map(spark, ["12.0", "012", "12.5", "x", "9007199254740993", " 12 ", "", "99999999999999999999"], numeric_key)
    assert got == {
        "12.0": 12,
        "012": 12,
        "12.5": 13,
        "x": None,
        "9007199254740993": 9007199254740993,
        " 12 ": 12,
        "": None,
        "99999999999999999999": None,
    }


def test_parsing_a_sale_is_short_enough_for_java_to_compile(spark):
    texts = spark.range(3).selectExpr("CAST(id AS string) AS t")
    parsers = (sale_date, quantity_int, is_positive_quantity, numeric_key)
    parsed = texts.select(*(parse(texts.t).alias(f"{parse.__name__}_{i}") for i in range(2) for parse in parsers))
    stages = parsed._jdf.queryExecution().debug().codegenToSeq()
    assert 0 < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_sale_dates(spark):
    got = _map(spark, ["5/2/2024", "31/02/2024", "2024-02-05", "05/02/24", "05/02/2024 10:00", " 06/12/2022"], sale_date)
    assert got == {
        "5/2/2024": dt.date(2024, 2, 5),
        "31/02/2024": None,
        "2024-02-05": None,
        "05/02/24": None,
        "05/02/2024 10:00": None,
        " 06/12/2022": dt.date(2022, 12, 6),
    }


def test_decimal_comma(spark):
    assert _map(spark, ["12,50", "12.50", "7"], decimal_comma) == {"12,50": 12.5, "12.50": 12.5, "7": 7.0}
    with pytest.raises(PySparkException):
        _map(spark, ["1.234,50"], decimal_comma)


def test_calendar(spark):
    cal = model.dim_calendario(date_series(spark, CALENDAR_START, CALENDAR_END))
    rows = cal.orderBy("fecha_id").collect()
    assert len(rows) == 1825
    assert tuple(rows[0]) == (dt.date(2023, 1, 1), 2023, 1, "January", 0, 1)
    assert rows[-1]["fecha_id"] == dt.date(2027, 12, 30)


def test_dense_keys_under_any_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 5000).cast("string").alias("v"))
    expected = sorted(r["v"] for r in df.collect())
    for parts in (1, 3, 17):
        keyed = with_dense_key(df.repartition(parts), [F.col("v").asc_nulls_last()], "sk", num_partitions=parts)
        rows = keyed.orderBy("sk").collect()
        assert [r["sk"] for r in rows] == list(range(1, 5001))
        assert [r["v"] for r in rows] == expected


def test_running_total(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "k int, w int")
    out = with_running_total(df, [F.col("k")], "w", "tot", "pos", num_partitions=7).orderBy("k").collect()
    running = 0
    for i, r in enumerate(out):
        running += r["w"]
        assert (r["tot"], r["pos"]) == (running, i + 1)


def test_validation_splits_duplicates_first(spark):
    rows = [("1", "31/01/2024", "x", "0")] * 3 + [("2", "31/01/2024", "x", "1")] * 2 + [(None, "31/01/2024", "x", "1")]
    df = spark.createDataFrame(rows, "id_venta string, fecha string, otro string, cantidad string")
    v = validate_sales(df, dt.date(2026, 2, 9))
    tagged = [r["motivo"] for r in v.tagged.collect()]
    assert sorted(tagged, key=str) == sorted(["duplicados"] * 3 + ["fallo_rango_o_nulo"] * 2 + [None], key=str)
    assert v.counts().collect()[0].asDict() == {"leidas": 6, "duplicados": 3, "rechazados": 2, "aceptadas": 1}


def test_missing_rule_column_only_removes_duplicates(spark):
    df = spark.createDataFrame([("1", "x"), ("1", "x"), (None, "y")], "id_venta string, fecha string")
    v = validate_sales(df, dt.date(2026, 2, 9))
    assert v.warning and "cantidad" in v.warning
    assert v.accepted.count() == 2


def test_large_copy_classes_are_chunked(spark):
    from starmart.operators import quality

    old = quality.COPIES_PER_CHUNK
    quality.COPIES_PER_CHUNK = 7
    try:
        df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 3, "x string")
        dups = validate(df).duplicates.groupBy("x").count().collect()
        assert {r["x"]: r["count"] for r in dups} == {"a": 49, "b": 2}
    finally:
        quality.COPIES_PER_CHUNK = old


def test_replace_columns_keeps_order(spark):
    df = spark.createDataFrame([("1", "a", "2")], "x string, fecha string, y string")
    out = replace_columns(df, ["fecha"], [F.lit(1).alias("fecha_id")])
    assert out.columns == ["x", "y", "fecha_id"]


def test_profile(spark):
    df = spark.createDataFrame([("a", None), ("", "b"), (None, None)], "p string, q string")
    rows = [tuple(r) for r in profile_table(df).orderBy("posicion").collect()]
    assert rows == [(1, "p", "string", 2, 3), (2, "q", "string", 1, 3)]


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "archivo string, linea long, texto string")


def test_spreadsheet_fields(spark):
    df = spark.createDataFrame([("S.A.", "12345678.50"), ('a;"b"', "25"), (None, "0.004")], "n string, v string")
    got = df.select(spreadsheet_field(F.col("n")).alias("n"), decimal_comma_text(F.col("v")).alias("v")).collect()
    assert [tuple(r) for r in got] == [("S.A.", "12345678,50"), ('"a;""b"""', "25,00"), ("", "0,00")]


def test_clean_csv_round_trip(spark):
    # Values are made up to exercise quoting, padding, accents, line breaks and empty text.
    broken = [("2", "one\ntwo", 'a "b"\n\n,c', "end\n"), ("3", "one\r\ntwo", "x\ry", "\n")]
    rows = [("007", " padded ", 'quo"te', "a,b;c"), ("1.0", "José", "", None), *broken]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    root = f"{new_run_dir(spark, 'csv-test')}/clean"
    assert write_clean_csv(df, root, "t.csv")
    assert write_clean_csv(df, root, "t.csv")
    back = sorted(tuple(r) for r in read_clean_csv(spark, root, "t.csv", df.columns).collect())
    assert back == sorted([("007", " padded ", 'quo"te', "a,b;c"), ("1.0", "José", None, None), *broken])
    assert not write_clean_csv(df.limit(0), root, "empty.csv")
    empty = read_clean_csv(spark, root, "empty.csv", df.columns)
    assert empty.columns == df.columns and empty.count() == 0


def test_store_replace_and_failed_commit_keeps_previous(spark):
    wh = Warehouse(spark, f"{new_run_dir(spark, 'store-test')}/wh")
    wh.save("t", spark.range(3))
    wh.save("t", spark.range(5))
    assert wh.table("t").count() == 5

    def boom():
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        wh.commit(replace={"t": spark.range(9)}, before_publish=boom)
    assert Warehouse(spark, wh.root).table("t").count() == 5


def test_store_appends_and_compacts(spark):
    wh = Warehouse(spark, f"{new_run_dir(spark, 'store-append')}/wh")
    wh.commit(replace={"h": spark.range(3)})
    wh.commit(append={"h": spark.range(3, 5)})
    wh.commit(append={"h": spark.range(5, 6)})
    assert sorted(r["id"] for r in wh.table("h").collect()) == list(range(6))
    wh.compact("h")
    fresh = Warehouse(spark, wh.root)
    assert len(fresh._current("h")) == 1
    assert sorted(r["id"] for r in fresh.table("h").collect()) == list(range(6))
    wh.commit(replace={"h": spark.range(2)})
    assert Warehouse(spark, wh.root).table("h").count() == 2


def test_quarantine_appends_runs(spark):
    wh = Warehouse(spark, f"{new_run_dir(spark, 'q-test')}/warehouse")
    assert read_rejects(wh, ["id_venta"]).count() == 0
    df = spark.createDataFrame([("1", "duplicados"), (None, "fallo_rango_o_nulo")], "id_venta string, motivo string")
    write_rejects(df, wh, "ventas", ("run-a", dt.datetime(2026, 2, 9, 10)))
    write_rejects(df.limit(1), wh, "ventas", ("run-b", dt.datetime(2026, 2, 9, 11)))
    write_rejects(df.limit(0), wh, "ventas", ("run-c", dt.datetime(2026, 2, 9, 12)))
    # Rows of another dataset, with other columns, lie in the same quarantine.
    write_rejects(df.select("motivo", F.lit("x").alias("nombre")), wh, "clientes", ("run-d", dt.datetime(2026, 2, 9, 13)))
    fresh = Warehouse(spark, wh.root)
    assert read_rejects(fresh, ["id_venta"]).filter("archivo = 'ventas'").count() == 3
    one = read_rejects(fresh, ["id_venta", "nombre"], "run-b").collect()
    assert len(one) == 1 and one[0]["archivo"] == "ventas" and one[0]["run_ts"] == dt.datetime(2026, 2, 9, 11) and one[0]["nombre"] is None
    assert read_rejects(fresh, ["id_venta"], "run-c").count() == 0
    assert {r["nombre"] for r in read_rejects(fresh, ["nombre"], "run-d").collect()} == {"x"}


def test_merge_keeps_changed_rows_and_fills_missing_columns(spark):
    history = spark.createDataFrame([("1", "2")], "id_venta string, cantidad string")
    batch = spark.createDataFrame([("1", "3", "x"), ("1", "2", None)], "id_venta string, cantidad string, extra string")
    merged = history.unionByName(batch, allowMissingColumns=True).distinct()
    assert sorted(tuple(r) for r in merged.collect()) == [("1", "2", None), ("1", "3", "x")]


def test_total_revenue_of_no_facts(spark):
    empty = spark.createDataFrame([], "ingreso_total decimal(18,2)")
    assert str(model.total_revenue(empty).collect()[0][0]) == "0.00"
