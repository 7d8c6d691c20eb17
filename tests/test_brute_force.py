"""Jobs without reference SQL, checked against plain-Python versions over whole tables.

The landed files are parsed with Python's csv module; deliveries are validated and
applied one at a time with Python sets. Both read the same Parquet tables as the
Spark jobs.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from starmart.plans import queries as q

AS_OF = dt.date(2026, 2, 9)
DELIMS = [",", ";", "\t", "|"]
NULLS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"}
FOLDERS = ["sf0.001", "odd"]


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


# -- landed files -------------------------------------------------------------------


def _files(folder: str) -> dict[str, list[tuple[int, str]]]:
    files: dict[str, list[tuple[int, str]]] = defaultdict(list)
    for r in _rows(folder, "archivos_csv"):
        files[r["archivo"]].append((r["linea"], r["texto"]))
    return {k: sorted(v) for k, v in files.items()}


def _clean(n: int, text: str) -> str:
    text = text[:-1] if text.endswith("\r") else text
    return text[1:] if n == 1 and text.startswith("\ufeff") else text


def _delimiter(header: str) -> str:
    bare = re.sub(r'"[^"]*("|$)', "", header)
    counts = [bare.count(d) for d in DELIMS]
    return "," if max(counts) == 0 else DELIMS[counts.index(max(counts))]


def _split(text: str, d: str) -> list[str]:
    return next(csv.reader([text], delimiter=d, quotechar='"', doublequote=True, strict=False))


def _parsed(folder: str):
    out = {}
    for name, lines in _files(folder).items():
        header = _clean(1, lines[0][1]) if lines and lines[0][0] == 1 else ""
        d = _delimiter(header)
        names = _split(header, d)
        body = [(n, _clean(n, t)) for n, t in lines if n > 1]
        body = [(n, t) for n, t in body if t != ""]
        out[name] = (d, names, [(n, t, _split(t, d)) for n, t in body])
    return out


def _repair(s):
    if s is None or any(ord(c) > 255 for c in s):
        return s
    try:
        return bytes(ord(c) for c in s).decode("utf-8")
    except UnicodeDecodeError:
        return s


# Raw header names of the landed files that are not clean yet, and what they should become.
HEADERS = {
    "Cant.": "cant.", "Cantidad": "cantidad", "Categoría": "categoria", "Ciudad": "ciudad", "Descripción": "descripcion",
    "Email": "email", "Fecha": "fecha", "ID Cliente": "id_cliente", "ID_Categoria": "id_categoria", "ID_Cliente": "id_cliente",
    "ID_Metodo": "id_metodo", "ID_Producto": "id_producto", "ID_Venta": "id_venta", "Marca": "marca", "Metodo Pago": "metodo_pago",
    "MÃ©todo": "metodo", "Método": "metodo", "Método_Pago": "metodo_pago", "Nombre": "nombre", "Nombre Producto": "nombre_producto",
    "Precio Unitario": "precio_unitario", "Sucursal": "sucursal",
}


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_headers(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = set()
    for name, (_, names, _) in _parsed(tables).items():
        clean = [HEADERS.get(n, n) for n in names]
        refused = len(set(clean)) < len(clean)
        expected |= {(name, i + 1, raw, c, refused) for i, (raw, c) in enumerate(zip(names, clean))}
    got = {tuple(r) for r in q.normalize_headers(spark, tables).collect()}
    assert got == expected


# -- sales rules and deliveries -------------------------------------------------------


def _rounded(t):
    t = t.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        return Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _positive(t) -> bool:
    if t is None:
        return False
    r = _rounded(t)
    return r is not None and Decimal(t.strip(" ")) > 0 and r <= 2147483647


def _date_ok(t) -> bool:
    if t is None:
        return False
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t.strip(" "))
    if not m:
        return False
    try:
        d = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return False
    return dt.date(1980, 1, 1) <= d <= AS_OF


COLS = ["id_venta", "fecha", "hora", "id_cliente", "id_producto", "cantidad", "metodo_pago", "sucursal", "nro_ticket", "observaciones"]


def _validate(rows: list[tuple]):
    classes = Counter(rows)
    ok = {r for r in classes if r[0] is not None and _positive(r[5]) and _date_ok(r[1])}
    return classes, ok


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_incremental_load_one_delivery_at_a_time(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sales = [tuple(_repair(r[c]) for c in COLS) for r in _rows(tables, "ventas")]
    _, history = _validate(sales)
    history = set(history)
    deliveries = defaultdict(list)
    for r in _rows(tables, "ventas_nuevas"):
        deliveries[(r["recibido"].replace(tzinfo=None), r["lote"])].append(tuple(_repair(r[c]) for c in COLS))
    expected = set()
    for (recibido, lote), rows in sorted(deliveries.items()):
        classes, ok = _validate(rows)
        new = ok - history
        history |= ok
        expected.add(
            (lote, recibido, len(rows), len(rows) - len(classes), len(classes) - len(ok), len(new), len(history))
        )
    got = {tuple(r) for r in q.incremental_load(spark, tables).collect()}
    assert got == expected
    restarted = {tuple(r) for r in q.incremental_restart(spark, tables).collect()}
    assert restarted == expected


# -- landed files, cleaned ----------------------------------------------------------------

ALIASES = [("método_pago", "metodo_pago"), ("m√©todo_pago", "metodo_pago"), ("mâˆšâ©todo_pago", "metodo_pago"), ("ï»¿id_venta", "id_venta")]


def _is_sales_file(path: str) -> bool:
    return "ventas" in path.rsplit("/", 1)[-1].lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_alias_headers(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = set()
    for name, (_, names, _) in _parsed(tables).items():
        if not _is_sales_file(name):
            continue
        for i, raw in enumerate(names):
            aligned = raw.lower().strip()
            for old, new in ALIASES:
                aligned = aligned.replace(old, new)
            expected.add((name, i + 1, raw, aligned))
    got = {tuple(r) for r in q.alias_headers(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_landing_files(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = {}
    for name, (_, names, body) in _parsed(tables).items():
        clean = [HEADERS.get(n, n) for n in names]
        if len(set(clean)) != len(clean):
            continue
        rows = []
        for _, _, fields in body:
            if len(fields) > len(names):
                continue
            padded = fields + [None] * (len(names) - len(fields))
            rows.append(tuple(_repair(None if v is None or v in NULLS else v) for v in padded))
        classes = Counter(rows)

        def first(*parts):
            return next((i for i, c in enumerate(clean) if any(p in c for p in parts)), None)

        roles = (first("id_venta", "venta_id"), first("cant"), first("fecha"))
        if _is_sales_file(name) and None not in roles:
            ok = [r for r in classes if r[roles[0]] is not None and _positive(r[roles[1]]) and _date_ok(r[roles[2]])]
        else:
            ok = list(classes)
        expected[name] = (len(rows), len(rows) - len(classes), len(classes) - len(ok), len(ok))
    got = {r["archivo"]: tuple(r)[1:] for r in q.clean_landing_files(spark, tables).collect()}
    assert got == expected
