"""Landed files of different shape on their way to the star and the history. The shops' files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans import landed_load
from starmart.plans import queries as q
from starmart.plans.star import MissingDataset
from starmart.sources.quarantine import read_rejects
from starmart.sources.store import Warehouse

FILES = {
    "landing/tienda_001/ventas_0001.csv": [
        "ID_Venta;Fecha;ID Cliente;ID_Producto;Cantidad;Método_Pago;Nota",
        "1;31/01/2024;1;10;2;Efectivo;a",
        "1;31/01/2024;1;10;2;Efectivo;a",
        "2;05/02/2024;9;10;0;Efectivo;",
        "3;05/02/2024;2;11;1;CrÃ©dito;",
    ],
    # The first sale again: other order, delimiter and spellings. The second file has no notes.
    "landing/tienda_002/ventas_0002.csv": ["﻿Nota,M√©todo_Pago,Cant.,id producto,id-cliente,FECHA VENTA,Venta_ID", "a,Efectivo,2,10,1,31/01/2024,1"],
    "landing/tienda_002/ventas_0003.csv": ["id_venta|fecha|id_cliente|id_producto|cantidad|metodo_pago\r", "3|05/02/2024|2|11|1|Crédito\r", "4|1/3/2024|1|12|5|Vale\r"],
    "landing/tienda_002/ventas_0004.csv": ["id_venta,venta id,fecha,cantidad,FECHA", "5,5,01/01/2024,1,01/01/2024"],
    "landing/tienda_001/productos_0001.csv": ["ID_Producto,Categoría,Precio Unitario", '10,Lácteos,"12,50"', "11,Bebidas,3"],
    "landing/tienda_001/clientes_0001.csv": ["id_cliente;nombre", "1;Ana", "2;José"],
    "landing/tienda_001/metodos_pago_0001.csv": ["id_metodo,MÃ©todo", "1,Efectivo", "2,Crédito"],
    "landing/tienda_001/new_data/ventas_nuevas_0001.csv": ["Cantidad;id_venta;Fecha;id_cliente;id_producto;método_pago;nota", "2;1;31/01/2024;1;10;Efectivo;a", "1;6;02/03/2024;01;10; Efectivo;"],
    "landing/tienda_001/new_data/ventas_nuevas_0002.csv": ["id_venta,fecha,id_cliente,id_producto,cantidad,metodo_pago,caja", "6,02/03/2024,01,10,1, Efectivo,", "7,02/03/2024,1,10,1,Efectivo,C3", "8,mal,1,10,1,Efectivo,C3"],
    "landing/tienda_001/new_data/ventas_nuevas_0003.csv": ["id_venta,fecha,cantidad"],
}


def land(spark, folder, files) -> str:
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "archivo string, linea long, texto string").write.mode("overwrite").parquet(f"{folder}/archivos_csv.parquet")
    return str(folder)


def landed(spark, folder) -> Warehouse:
    return Warehouse(spark, f"{q.warehouse_of(spark, folder).root}/landed")


def test_files_of_all_shapes_become_one_star(spark, tmp_path):
    folder = land(spark, tmp_path, FILES)
    facts = {tuple(r) for r in q.load_landed_files(spark, folder).collect()}
    day = dt.date
    # The third sale stands in two files, in both without a note.
    assert facts == {
        ("1", day(2024, 1, 31), "Ana", "Lácteos", "Efectivo", 2, 25.0),
        ("3", day(2024, 2, 5), "José", "Bebidas", "Crédito", 1, 3.0),
        ("4", day(2024, 3, 1), "Ana", None, None, 5, None),
    }
    files = landed_load.named_files(q.read_table(spark, folder, "archivos_csv"))
    assert [r.archivo for r in files.filter("colision").collect()] == ["landing/tienda_002/ventas_0004.csv"]
    sizes = {r.tabla: (r.filas, r.sin_enlace) for r in landed_load.star_links(landed(spark, folder)).collect()}
    assert sizes == {"dim_productos": (2, 1), "dim_clientes": (2, 0), "dim_metodos_pago": (2, 1), "dim_calendario": (1825, 0), "fct_ventas": (3, 0)}
    rejects = read_rejects(landed(spark, folder), ["id_venta", "nota"]).select("archivo", "motivo", "id_venta", "nota")
    assert {tuple(r) for r in rejects.collect()} == {
        ("landing/tienda_001/ventas_0001.csv", "duplicados", "1", "a"), ("landing/tienda_001/ventas_0001.csv", "fallo_rango_o_nulo", "2", None),
    }
    # A dataset that the model needs is gone: the star stays.
    before = landed(spark, folder).version("fct_ventas")
    land(spark, tmp_path, {name: lines for name, lines in FILES.items() if "clientes" not in name})
    with pytest.raises(MissingDataset, match="clientes"):
        q.landed_star(spark, folder)
    assert landed(spark, folder).version("fct_ventas") == before


def test_batches_join_the_history_by_name(spark, tmp_path):
    folder = land(spark, tmp_path, FILES)
    counts = {r.archivo[-8:-4]: tuple(r)[1:] for r in q.load_landed_batches(spark, folder).collect()}
    assert counts == {"0001": (2, 0, 0, 1, 4), "0002": (3, 0, 1, 1, 5), "0003": (0, 0, 0, 0, 5)}
    warehouse = landed(spark, folder)
    history = {r.id_venta: r for r in warehouse.table("ventas_limpio").collect()}
    assert history["7"].caja == "C3" and history["1"].caja is None and history["6"].nota is None
    # Tolerant keys: customer 01 is customer 1.
    assert {r.id_venta: r.sk_cliente for r in warehouse.table("fct_ventas").collect()}["6"] is not None
    again = landed_load.merge_batches(q.read_table(spark, folder, "archivos_csv"), dt.date(2026, 2, 9), warehouse)
    assert {r.nuevas for r in again.collect()} == {0} and warehouse.table("ventas_limpio").count() == 5
