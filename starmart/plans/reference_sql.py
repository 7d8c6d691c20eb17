"""Reference SQL (DuckDB dialect) stating what several jobs in ``queries`` return.

Each constant is a single SELECT over the raw tables registered as views under
their own names (``ventas``, ``productos``, ...). They are written independently
of the Spark code, as a cross-check: the tests run both and compare the results
as bags of rows. The run date is fixed at 2026-02-09.
"""

from __future__ import annotations

AS_OF = "DATE '2026-02-09'"

SALES_COLS = ["id_venta", "fecha", "hora", "id_cliente", "id_producto", "cantidad", "metodo_pago", "sucursal", "nro_ticket", "observaciones"]


def _repair(c: str) -> str:
    hexed = f"array_to_string(list_transform(string_split({c}, ''), lambda ch: printf('%02x', unicode(ch))), '')"
    return (
        f"CASE WHEN regexp_matches({c}, '[\\x80-\\xFF]') AND regexp_matches({c}, '^[\\x00-\\xFF]*$') "
        f"THEN coalesce(try(decode(from_hex({hexed}))), {c}) ELSE {c} END"
    )


def _repaired(table: str, cols: list[str]) -> str:
    return "SELECT " + ", ".join(f"{_repair(c)} AS {c}" for c in cols) + f" FROM {table}"


_NUM = "'^[+-]?[0-9]+([.][0-9]+)?$'"


def _rounded(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, {_NUM}) THEN round(TRY_CAST({t} AS DECIMAL(38,10))) END)"


def _positive(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"coalesce(regexp_matches({t}, {_NUM}) AND NOT starts_with({t}, '-') AND regexp_matches({t}, '[1-9]') "
        f"AND {_rounded(c)} <= 2147483647, false)"
    )


_DMY = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"


def _date(c: str) -> str:
    t = f"trim({c}, ' ')"
    iso = (
        f"regexp_extract({t}, {_DMY}, 3) || '-' || lpad(regexp_extract({t}, {_DMY}, 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, {_DMY}, 1), 2, '0')"
    )
    return f"(CASE WHEN regexp_matches({t}, {_DMY}) THEN TRY_CAST({iso} AS DATE) END)"


def _rules(id_c: str, qty: str, date: str) -> str:
    return (
        f"coalesce({id_c} IS NOT NULL AND {_positive(qty)} AND "
        f"coalesce({_date(date)} BETWEEN DATE '1980-01-01' AND {AS_OF}, false), false)"
    )


_S = ", ".join(SALES_COLS)

# Equal-row classes of the repaired sales with copy counts and the rule verdict.
_SALES_CLASSES = (
    f"cls AS (SELECT {_S}, count(*) AS n FROM ({_repaired('ventas', SALES_COLS)}) GROUP BY ALL), "
    f"judged AS (SELECT *, {_rules('id_venta', 'cantidad', 'fecha')} AS ok FROM cls)"
)

_ORDER_ALL = ", ".join(f"{c} ASC NULLS LAST" for c in SALES_COLS)

RULE_NOT_NULL_SQL = """
SELECT count(*)::BIGINT AS filas,
       count(id_venta)::BIGINT AS pasan,
       (count(*) - count(id_venta))::BIGINT AS fallan
FROM ventas
"""

RULE_POSITIVE_SQL = f"SELECT cantidad, {_positive('cantidad')} AS pasa FROM (SELECT DISTINCT cantidad FROM ventas)"

QUANTITY_INT_SQL = f"SELECT cantidad, TRY_CAST({_rounded('cantidad')} AS INTEGER) AS cantidad_int FROM (SELECT DISTINCT cantidad FROM ventas)"

NUMERIC_KEY_SQL = f"SELECT id_cliente, TRY_CAST({_rounded('id_cliente')} AS BIGINT) AS clave FROM (SELECT DISTINCT id_cliente FROM ventas)"

SALE_DATE_SQL = f"SELECT fecha, {_date('fecha')} AS fecha_id FROM (SELECT DISTINCT fecha FROM ventas)"

RULE_DATE_RANGE_SQL = (
    f"SELECT fecha, {_date('fecha')} AS fecha_dt, "
    f"coalesce({_date('fecha')} BETWEEN DATE '1980-01-01' AND {AS_OF}, false) AS pasa "
    "FROM (SELECT DISTINCT fecha FROM ventas)"
)

TRIM_KEY_SQL = "SELECT id_producto, trim(id_producto, ' ') AS id_trim FROM (SELECT DISTINCT id_producto FROM productos)"

DECIMAL_COMMA_SQL = (
    "SELECT precio_unitario, CAST(replace(precio_unitario, ',', '.') AS DOUBLE) AS precio "
    "FROM (SELECT DISTINCT precio_unitario FROM productos)"
)

DEFAULT_CATEGORY_SQL = (
    "SELECT categoria, coalesce(categoria, 'Sin Categoría') AS categoria_reporte FROM (SELECT DISTINCT categoria FROM productos)"
)

DATE_PARTS_SQL = f"""
SELECT d AS fecha_id, year(d)::BIGINT AS anio, month(d)::BIGINT AS mes, monthname(d) AS nombre_mes,
       dayofweek(d)::BIGINT AS dia_semana, quarter(d)::BIGINT AS trimestre
FROM (SELECT DISTINCT {_date('fecha')} AS d FROM ventas) WHERE d IS NOT NULL
"""

PROFILE_TABLE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS posicion, '{c}' AS columna, 'string' AS tipo, count({c})::BIGINT AS no_nulos, "
    f"count(*)::BIGINT AS filas FROM ventas"
    for i, c in enumerate(SALES_COLS)
) + ")"

REPLACE_COLUMNS_SQL = (
    "SELECT id_venta, hora, id_cliente, id_producto, metodo_pago, sucursal, nro_ticket, observaciones, "
    f"{_date('fecha')} AS fecha_id, TRY_CAST({_rounded('cantidad')} AS INTEGER) AS cantidad FROM ventas"
)

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM ventas"

DUPLICATE_ROWS_SQL = f"""
WITH cls AS (SELECT {_S}, count(*) AS n FROM ventas GROUP BY ALL)
SELECT {_S} FROM (SELECT {_S}, unnest(range(1, n)) AS i FROM cls)
"""

SPLIT_VALID_SQL = f"SELECT *, {_rules('id_venta', 'cantidad', 'fecha')} AS valida FROM (SELECT DISTINCT * FROM ventas)"

SURROGATE_KEY_SQL = f"SELECT row_number() OVER (ORDER BY {_ORDER_ALL})::BIGINT AS sk, * FROM (SELECT DISTINCT * FROM ventas)"

REPAIR_ENCODING_SQL = _repaired("clientes", ["id_cliente", "nombre", "email", "ciudad", "fecha_alta"])

VALIDATE_SQL = f"""
WITH {_SALES_CLASSES}
SELECT {_S}, CASE WHEN ok THEN NULL ELSE 'fallo_rango_o_nulo' END AS motivo FROM judged
UNION ALL
SELECT {_S}, 'duplicados' AS motivo FROM (SELECT {_S}, unnest(range(1, n)) AS i FROM judged)
"""

ALL_REJECTS_SQL = f"""
WITH {_SALES_CLASSES}
SELECT {_S}, 'fallo_rango_o_nulo' AS motivo FROM judged WHERE NOT ok
UNION ALL
SELECT {_S}, 'duplicados' AS motivo FROM (SELECT {_S}, unnest(range(1, n)) AS i FROM judged)
"""

DISTINCT_VALUES_SQL = f"WITH {_SALES_CLASSES} SELECT DISTINCT metodo_pago AS metodo FROM judged WHERE ok"

READ_CLEAN_CSV_SQL = f"WITH {_SALES_CLASSES} SELECT {', '.join(f'nullif({c}, {chr(39)}{chr(39)}) AS {c}' for c in SALES_COLS)} FROM judged WHERE ok"

WRITE_CLEAN_CSV_SQL = READ_CLEAN_CSV_SQL


# Accepted batch rows (validated per whole batch table; accepted rows form a set either way).
_BATCH = f"""
bcls AS (SELECT {_S}, count(*) AS n FROM ({_repaired('ventas_nuevas', SALES_COLS)}) GROUP BY ALL),
bacc AS (SELECT {_S} FROM bcls WHERE {_rules('id_venta', 'cantidad', 'fecha')}),
hist AS (SELECT {_S} FROM judged WHERE ok UNION SELECT {_S} FROM bacc)
"""

MERGE_HISTORY_SQL = f"WITH {_SALES_CLASSES}, {_BATCH} SELECT * FROM hist"

INCREMENTAL_STREAM_SQL = MERGE_HISTORY_SQL

DIM_METODOS_PAGO_DERIVED_SQL = f"""WITH {_SALES_CLASSES}, {_BATCH}
SELECT row_number() OVER (ORDER BY metodo ASC NULLS LAST)::BIGINT AS sk_metodo_pago, metodo
FROM (SELECT DISTINCT trim(metodo_pago, ' ') AS metodo FROM hist)"""

LOOKUP_TRIMMED_KEY_SQL = f"""WITH {_SALES_CLASSES}, acc AS (SELECT {_S} FROM judged WHERE ok),
dm AS (SELECT row_number() OVER (ORDER BY metodo ASC NULLS LAST)::BIGINT AS sk_metodo_pago, metodo
       FROM (SELECT DISTINCT trim(metodo_pago, ' ') AS metodo FROM acc))
SELECT acc.*, dm.sk_metodo_pago FROM acc LEFT JOIN dm ON trim(acc.metodo_pago, ' ') = dm.metodo"""


CUSTOMER_RETENTION_SQL = f"""WITH {_SALES_CLASSES}, {_BATCH},
visits AS (SELECT DISTINCT TRY_CAST({_rounded('id_cliente')} AS BIGINT) AS k, date_trunc('month', {_date('fecha')})::DATE AS m FROM hist),
firsts AS (SELECT k, min(m) AS cohorte FROM visits WHERE k IS NOT NULL GROUP BY k)
SELECT cohorte, datediff('month', cohorte, m)::INTEGER AS meses, count(*)::BIGINT AS clientes
FROM visits JOIN firsts USING (k) GROUP BY ALL"""

# Each history row with its revenue: its product's prices, once for each customer row that it matches.
_SOLD = f"""
prices AS (SELECT TRY_CAST({_rounded('id_producto')} AS BIGINT) AS k, categoria, coalesce(CAST(replace(precio_unitario, ',', '.') AS DECIMAL(18,2)), 0) AS precio
           FROM (SELECT DISTINCT * FROM ({_repaired('productos', ['id_producto', 'nombre_producto', 'categoria', 'marca', 'precio_unitario'])}))),
holders AS (SELECT TRY_CAST({_rounded('id_cliente')} AS BIGINT) AS k, count(*) AS n
            FROM (SELECT DISTINCT * FROM ({_repaired('clientes', ['id_cliente', 'nombre', 'email', 'ciudad', 'fecha_alta'])})) WHERE k IS NOT NULL GROUP BY k),
sold AS (SELECT hist.*, categoria, TRY_CAST({_rounded('cantidad')} AS INTEGER) * coalesce(precio, 0) * coalesce(n, 1) AS ingreso
         FROM hist LEFT JOIN prices ON TRY_CAST({_rounded('hist.id_producto')} AS BIGINT) = prices.k
         LEFT JOIN holders ON TRY_CAST({_rounded('hist.id_cliente')} AS BIGINT) = holders.k)"""

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 OR count({c}) BETWEEN 1 AND count(*) - 1 THEN '{c}' END" for c in SALES_COLS[1:]
)

CONFLICTING_SALES_SQL = f"""WITH {_SALES_CLASSES}, {_BATCH}, {_SOLD},
revenue AS (SELECT id_venta, sum(ingreso)::DECIMAL(38,2) AS facturacion FROM sold GROUP BY id_venta)
SELECT id_venta, count(*)::BIGINT AS versiones, concat_ws(',', {_DIFFERING}) AS columnas, any_value(facturacion) AS facturacion
FROM hist JOIN revenue USING (id_venta) GROUP BY id_venta HAVING count(*) > 1"""

# Accepted sales that a single batch holds and the sales file lacks.
WITHDRAWAL_EFFECTS_SQL = f"""WITH {_SALES_CLASSES}, {_BATCH}, {_SOLD},
holding AS (SELECT {_S}, count(DISTINCT lote) AS lotes, min(lote) AS lote
            FROM (SELECT lote, {', '.join(f'{_repair(c)} AS {c}' for c in SALES_COLS)} FROM ventas_nuevas)
            WHERE {_rules('id_venta', 'cantidad', 'fecha')} GROUP BY {_S}),
own AS (SELECT lote, md5(CAST(ROW({_S}) AS VARCHAR)) AS fila FROM holding
        WHERE lotes = 1 AND md5(CAST(ROW({_S}) AS VARCHAR)) NOT IN (SELECT md5(CAST(ROW({_S}) AS VARCHAR)) FROM judged WHERE ok)),
amounts AS (SELECT md5(CAST(ROW({_S}) AS VARCHAR)) AS fila, sum(ingreso) AS ingreso FROM sold GROUP BY fila),
lost AS (SELECT lote, count(*) AS n, sum(ingreso) AS ingreso FROM own JOIN amounts USING (fila) GROUP BY lote)
SELECT lote, coalesce(n, 0)::BIGINT AS perdidas, ((SELECT count(*) FROM hist) - coalesce(n, 0))::BIGINT AS historia,
       coalesce(ingreso, 0)::DECIMAL(38,2) AS facturacion
FROM (SELECT DISTINCT lote FROM ventas_nuevas) LEFT JOIN lost USING (lote)"""

_YMD = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$'"
_DAY_FIRST = (
    f"CASE WHEN regexp_matches(trim(fecha, ' '), {_YMD}) THEN lpad(regexp_extract(trim(fecha, ' '), {_YMD}, 3), 2, '0') || '/' || "
    f"lpad(regexp_extract(trim(fecha, ' '), {_YMD}, 2), 2, '0') || '/' || regexp_extract(trim(fecha, ' '), {_YMD}, 1) END"
)

RECOVER_REJECTS_SQL = f"""WITH {_SALES_CLASSES}, {_BATCH},
rewritten AS (SELECT * REPLACE ({_DAY_FIRST} AS fecha) FROM (SELECT {_S} FROM judged WHERE NOT ok UNION SELECT {_S} FROM bcls))
SELECT {_S} FROM rewritten WHERE {_rules('id_venta', 'cantidad', 'fecha')} EXCEPT SELECT {_S} FROM hist"""


_LINES = "(SELECT archivo, linea, regexp_replace(texto, '\\r$', '') AS t FROM archivos_csv)"

DETECT_DELIMITER_SQL = f"""
WITH h AS (SELECT archivo, regexp_replace(regexp_replace(t, '^\ufeff', ''), '"[^"]*("|$)', '', 'g') AS b
           FROM {_LINES} WHERE linea = 1),
c AS (SELECT archivo,
             length(b) - length(replace(b, ',', '')) AS c1, length(b) - length(replace(b, ';', '')) AS c2,
             length(b) - length(replace(b, chr(9), '')) AS c3, length(b) - length(replace(b, '|', '')) AS c4 FROM h)
SELECT archivo,
       CASE WHEN greatest(c1, c2, c3, c4) = 0 THEN ','
            WHEN c1 >= greatest(c2, c3, c4) THEN ','
            WHEN c2 >= greatest(c3, c4) THEN ';'
            WHEN c3 >= c4 THEN chr(9) ELSE '|' END AS separador
FROM c"""

PREVIEW_ROWS_SQL = f"""
SELECT archivo, linea, texto FROM (
  SELECT a.archivo, a.linea, a.texto, row_number() OVER (PARTITION BY a.archivo ORDER BY a.linea) AS r
  FROM archivos_csv a WHERE a.linea > 1 AND regexp_replace(a.texto, '\\r$', '') <> '')
WHERE r <= 3"""

INGEST_FOLDER_SQL = f"""
SELECT archivo, regexp_replace(regexp_extract(archivo, '([^/]*)$', 1), '[.]csv$', '') AS dataset,
       count(*) FILTER (WHERE linea > 1 AND t <> '')::BIGINT AS filas
FROM {_LINES}
WHERE regexp_matches(archivo, '^(.*/)?landing/[^/]+/[^/]+[.]csv$')
GROUP BY archivo"""

# Query name -> reference SQL.
BY_QUERY: dict[str, str] = {
    "rule_not_null": RULE_NOT_NULL_SQL,
    "rule_positive": RULE_POSITIVE_SQL,
    "rule_date_range": RULE_DATE_RANGE_SQL,
    "quantity_int": QUANTITY_INT_SQL,
    "numeric_key": NUMERIC_KEY_SQL,
    "sale_date": SALE_DATE_SQL,
    "trim_key": TRIM_KEY_SQL,
    "decimal_comma": DECIMAL_COMMA_SQL,
    "default_category": DEFAULT_CATEGORY_SQL,
    "date_parts": DATE_PARTS_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "replace_columns": REPLACE_COLUMNS_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "split_valid": SPLIT_VALID_SQL,
    "surrogate_key": SURROGATE_KEY_SQL,
    "repair_encoding": REPAIR_ENCODING_SQL,
    "validate": VALIDATE_SQL,
    "all_rejects": ALL_REJECTS_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "read_clean_csv": READ_CLEAN_CSV_SQL,
    "write_clean_csv": WRITE_CLEAN_CSV_SQL,
    "merge_history": MERGE_HISTORY_SQL,
    "incremental_stream": INCREMENTAL_STREAM_SQL,
    "dim_metodos_pago_derived": DIM_METODOS_PAGO_DERIVED_SQL,
    "lookup_trimmed_key": LOOKUP_TRIMMED_KEY_SQL,
}
