"""Full-load front end over landed CSV files: parse, repair, rename, validate, store, count.

Files of any schema are handled together: each data line becomes an array of
values aligned to its file's header, and validation groups equal rows within a
file. A file whose cleaned header names collide is refused on its own; the other
files go on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import aliased_header, normalized_header, repair_text
from starmart.operators.joins import lookup
from starmart.operators.quality import Validation, sale_rules, validate
from starmart.sources import landing
from starmart.sources.quarantine import QUARANTINE, new_run, quarantine_rows
from starmart.sources.store import Warehouse

FILE_COUNTS_SCHEMA = "archivo string, leidas bigint, duplicados bigint, rechazados bigint, aceptadas bigint"


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file and header position: ``archivo``, ``posicion`` (1-based), ``original``."""
    header = landing.headers(lines)
    return header.select("archivo", F.posexplode("columnas").alias("pos", "original")).select(
        "archivo", (F.col("pos") + 1).cast("int").alias("posicion"), "original"
    )


def normalized_headers(lines: DataFrame, aliases: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Raw and cleaned header names with a per-file ``colision`` flag."""
    pos = header_positions(lines).withColumn("normalizado", normalized_header(F.col("original"), aliases))
    dup = pos.groupBy("archivo", "normalizado").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    bad = dup.select("archivo").distinct().withColumn("colision", F.lit(True))
    out = pos.join(bad, "archivo", "left")
    return out.withColumn("colision", F.coalesce("colision", F.lit(False)))


def aliased_headers(lines: DataFrame) -> DataFrame:
    """Sales files only: raw header names and their aligned form from the alias list."""
    pos = header_positions(lines).filter(F.lower(landing.file_name(F.col("archivo"))).contains("ventas"))
    return pos.select("archivo", "posicion", "original", aliased_header(F.col("original")).alias("alineado"))


def _first_position(names: Column, *parts: str) -> Column:
    idx = F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1)))
    hit = F.transform(idx, lambda i: F.when(_contains_any(F.try_element_at(names, i), parts), i))
    return F.array_min(hit)


def _contains_any(c: Column, parts: tuple[str, ...]) -> Column:
    cond = None
    for p in parts:
        cond = c.contains(p) if cond is None else cond | c.contains(p)
    return F.coalesce(cond, F.lit(False))


def file_roles(lines: DataFrame, aliases: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Per file: cleaned names, collision flag and the positions of the sale-rule columns."""
    names = normalized_headers(lines, aliases)
    per_file = names.groupBy("archivo").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("posicion", "normalizado"))), lambda s: s["normalizado"]
        ).alias("nombres"),
        F.max(F.col("colision").cast("int")).alias("_c"),
        F.max("posicion").alias("n_columnas"),
    )
    sales = F.lower(landing.file_name(F.col("archivo"))).contains("ventas")
    return per_file.select(
        "archivo",
        "nombres",
        "n_columnas",
        (F.col("_c") == 1).alias("colision"),
        sales.alias("es_venta"),
        _first_position(F.col("nombres"), "id_venta", "venta_id").alias("p_id"),
        _first_position(F.col("nombres"), "cant").alias("p_cant"),
        _first_position(F.col("nombres"), "fecha").alias("p_fecha"),
    )


@dataclass
class LandingRun:
    counts: DataFrame
    refused: DataFrame
    cached: list[DataFrame]

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def validated_files(lines: DataFrame, files: DataFrame, as_of: dt.date) -> Validation:
    """Parse, repair and validate the files of ``files`` (see :func:`file_roles`), each on its own.

    Records exclude blank and over-long lines. A row is its file (``archivo``) and the array ``valores``.
    """
    recs = landing.records(lines).filter(F.col("n_campos") <= F.col("n_columnas")).drop("n_columnas")
    recs = lookup(recs, files, "archivo", "inner")
    aligned = F.transform(
        F.sequence(F.lit(1), F.col("n_columnas")), lambda i: repair_text(F.try_element_at(F.col("valores"), i))
    )
    group = ["archivo", "es_venta", "p_id", "p_cant", "p_fecha"]

    def at(p: str) -> Column:
        return F.element_at(F.col("valores"), F.col(p))

    rules = F.when(has_sale_rules(), sale_rules(at("p_id"), at("p_cant"), at("p_fecha"), as_of)).otherwise(F.lit(True))
    return validate(recs.select(*group, aligned.alias("valores")), rules, group_cols=group, columns=["valores"])


def has_sale_rules() -> Column:
    """Whether a file of :func:`file_roles` holds sales with all columns that the sale rules need."""
    return F.col("es_venta") & F.col("p_id").isNotNull() & F.col("p_cant").isNotNull() & F.col("p_fecha").isNotNull()


def counts_per_file(v: Validation, files: DataFrame) -> DataFrame:
    """Outcome counts of each file, also of one without records."""
    found = files.select("archivo").join(v.counts(), "archivo", "left")
    return found.select("archivo", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("leidas", "duplicados", "rechazados", "aceptadas")))


def rejected_rows(v: Validation, files: DataFrame) -> DataFrame:
    """The rejects of all files for the quarantine, values by column name."""
    rejects = lookup(v.rejects.select("archivo", "valores", "motivo"), files.select("archivo", "nombres"), "archivo", "inner")
    return quarantine_rows(rejects, F.col("archivo"), F.map_from_arrays("nombres", "valores"), new_run())


def clean_landing_files(lines: DataFrame, as_of: dt.date, warehouse: Warehouse | None = None) -> LandingRun:
    """Parse, repair, validate and store every landed file; count outcomes per file.

    Accepted rows go to the ``archivos_limpio`` table (file, line values) with the cleaned header
    names in ``archivos_columnas``; rejects go to the quarantine, by reason and file.
    """
    roles = file_roles(lines).persist(StorageLevel.MEMORY_AND_DISK)
    refused = roles.filter(F.col("colision")).select("archivo")
    good = roles.filter(~F.col("colision"))
    v = validated_files(lines, good, as_of)
    if warehouse is not None:
        warehouse.commit(
            replace={
                "archivos_limpio": v.accepted.select("archivo", "valores"),
                "archivos_columnas": good.select("archivo", "nombres"),
            },
            append={QUARANTINE: rejected_rows(v, good)},
        )
    return LandingRun(counts_per_file(v, good), refused, [roles, v.classes])
