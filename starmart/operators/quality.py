"""Validation: whole-row duplicates, sale rules, quarantine tags and integrity checks.

Duplicates are found by aggregation, not by a window: rows are grouped on all
their columns with map-side partial aggregation, so a row repeated a billion times
collapses to one count per task before the shuffle. Each class of ``n`` equal rows
yields one kept row (then judged by the rules) and ``n - 1`` surplus copies. The
copies are regenerated from the class in chunks of bounded size, spread over tasks,
so no task materialises an unbounded group.

Most rows of a large table have no copy, and grouping them would fill each task's memory.
``counted_rows`` finds the repeated ones by a hash first and groups only those.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import in_date_range
from starmart.functions.numbers import is_positive_quantity
from starmart.operators.joins import lookup, settled

log = logging.getLogger(__name__)

REASON_DUPLICATE = "duplicados"
REASON_RULES = "fallo_rango_o_nulo"

_N = "_sm_copies"
_OK = "_sm_ok"
_CHUNK = "_sm_chunk"
# Surplus copies are regenerated in chunks of this many, spread over tasks.
COPIES_PER_CHUNK = 10_000
_MARK = "_sm_mark"
_MARKS = "_sm_marks"
_LIST = "_sm_list"
# Hashes of repeated rows go to every task in lists of about this many, up to this many in all.
MARKS_PER_LIST = 16
SHARED_MARKS = 20_000_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def sale_rule_columns(columns: Sequence[str]) -> tuple[dict[str, str] | None, str | None]:
    """Find the sale id, quantity and date columns by name substring.

    The first column containing ``id_venta`` or ``venta_id``, the first containing
    ``cant`` and the first containing ``fecha``. When one is missing the rules
    cannot run: returns ``(None, warning)``.
    """

    def first(*parts: str) -> str | None:
        return next((c for c in columns if any(p in c for p in parts)), None)

    found = {"id": first("id_venta", "venta_id"), "cantidad": first("cant"), "fecha": first("fecha")}
    missing = [role for role, col in found.items() if col is None]
    if missing:
        return None, f"sale rules skipped: no column for {', '.join(missing)}"
    return {role: col for role, col in found.items() if col is not None}, None


def sale_rules(id_col: Column, qty_col: Column, date_col: Column, as_of: dt.date) -> Column:
    """All three sale rules: id present, quantity above zero, date in [1980-01-01, as_of]. Never null."""
    return F.coalesce(
        id_col.isNotNull() & is_positive_quantity(qty_col) & in_date_range(date_col, as_of),
        F.lit(False),
    )


@dataclass
class Validation:
    """Outcome of one validation, kept as equal-row classes with their copy counts."""

    classes: DataFrame
    columns: list[str]
    group_cols: list[str] = field(default_factory=list)
    warning: str | None = None

    def _values(self, df: DataFrame) -> DataFrame:
        return df.select(*[_q(c) for c in self.group_cols + self.columns])

    @property
    def accepted(self) -> DataFrame:
        """Kept rows passing every rule: distinct, original text."""
        return self._values(self.classes.filter(F.col(_OK)))

    @property
    def failures(self) -> DataFrame:
        """Kept rows failing a rule (one per class)."""
        return self._values(self.classes.filter(~F.col(_OK)))

    @property
    def duplicates(self) -> DataFrame:
        """The surplus copies: a class of ``n`` equal rows gives ``n - 1`` rows."""
        repeated = self.classes.filter(F.col(_N) > 1).withColumn("_sm_extra", F.col(_N) - 1)
        last_chunk = F.floor((F.col("_sm_extra") - 1) / COPIES_PER_CHUNK).cast("long")
        chunks = repeated.withColumn(_CHUNK, F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
        n_parts = int(self.classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = chunks.repartition(n_parts, _CHUNK, *[_q(c) for c in self.group_cols + self.columns])
        size = F.least(F.lit(COPIES_PER_CHUNK).cast("long"), F.col("_sm_extra") - F.col(_CHUNK) * COPIES_PER_CHUNK)
        copies = spread.select("*", F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_sm_copy"))
        return self._values(copies)

    @property
    def tagged(self) -> DataFrame:
        """Every input row with ``motivo``: null (accepted), ``duplicados`` or ``fallo_rango_o_nulo``."""
        return (
            self.accepted.withColumn("motivo", F.lit(None).cast("string"))
            .unionByName(self.failures.withColumn("motivo", F.lit(REASON_RULES)))
            .unionByName(self.duplicates.withColumn("motivo", F.lit(REASON_DUPLICATE)))
        )

    @property
    def rejects(self) -> DataFrame:
        """Bag union of the surplus copies and the rule failures, tagged with ``motivo``."""
        return self.failures.withColumn("motivo", F.lit(REASON_RULES)).unionByName(
            self.duplicates.withColumn("motivo", F.lit(REASON_DUPLICATE))
        )

    def counts(self) -> DataFrame:
        """Per group (or one row): leidas, duplicados, rechazados, aceptadas; leidas is their sum."""
        grouped = self.classes.groupBy(*[_q(c) for c in self.group_cols]) if self.group_cols else self.classes.groupBy()
        return grouped.agg(
            F.sum(_N).cast("long").alias("leidas"),
            F.sum(F.col(_N) - 1).cast("long").alias("duplicados"),
            F.count_if(~F.col(_OK)).cast("long").alias("rechazados"),
            F.count_if(F.col(_OK)).cast("long").alias("aceptadas"),
        )

    def release(self) -> None:
        self.classes.unpersist()


def counted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct row of ``columns`` with the number of its copies, for tables that can be read again.

    Only a 64-bit hash of each row is shuffled. Rows whose hash occurs once have no copy and stay
    where they are read; the others are grouped by all their columns. ``df`` is read twice here
    and once by each use of the result.
    """
    cells = [_q(c) for c in columns]
    marked = df.select(*cells, F.xxhash64(*cells).alias(_MARK))
    marks = settled(marked.groupBy(_MARK).agg(F.count(F.lit(1)).alias(_N)).where(F.col(_N) > 1).select(_MARK))
    n = marks.count()
    if n == 0:
        return df.select(*cells, F.lit(1).cast("long").alias(_N))
    list_of = F.pmod(_MARK, F.lit(n // MARKS_PER_LIST + 1)).alias(_LIST)
    lists = marks.groupBy(list_of).agg(F.collect_list(_MARK).alias(_MARKS))
    found = lookup(marked.select("*", list_of), F.broadcast(lists) if n <= SHARED_MARKS else lists, _LIST)
    is_repeated = F.coalesce(F.array_contains(_MARKS, F.col(_MARK)), F.lit(False))
    repeated = settled(found.where(is_repeated).groupBy(*cells).agg(F.count(F.lit(1)).alias(_N)))
    return found.where(~is_repeated).select(*cells, F.lit(1).cast("long").alias(_N)).union(repeated)


def validate(
    df: DataFrame,
    rules: Column | None = None,
    group_cols: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    warning: str | None = None,
    persist: bool = True,
    reread: bool = False,
) -> Validation:
    """Group equal rows (within each ``group_cols`` group) and judge one copy per class.

    ``rules`` is a boolean expression over the value columns; rows where it is not
    true fail. Without rules only duplicates are removed. With ``reread``, for large tables that
    cost little to read again, only repeated rows are grouped, see :func:`counted_rows`.
    """
    value_cols = list(columns) if columns is not None else [c for c in df.columns if c not in set(group_cols)]
    all_cols = [*group_cols, *value_cols]
    classes = counted_rows(df, all_cols) if reread else df.groupBy(*map(_q, all_cols)).agg(F.count(F.lit(1)).alias(_N))
    ok = F.coalesce(rules, F.lit(False)) if rules is not None else F.lit(True)
    classes = classes.withColumn(_OK, ok)
    if persist:
        classes = classes.persist(StorageLevel.MEMORY_AND_DISK)
    if warning:
        log.warning(warning)
    return Validation(classes, value_cols, list(group_cols), warning)


def validate_sales(
    df: DataFrame, as_of: dt.date, group_cols: Sequence[str] = (), persist: bool = True, reread: bool = False
) -> Validation:
    """Validate a sales table: duplicates, then the sale rules on the columns found by name."""
    value_cols = [c for c in df.columns if c not in set(group_cols)]
    roles, warning = sale_rule_columns(value_cols)
    rules = None
    if roles is not None:
        rules = sale_rules(_q(roles["id"]), _q(roles["cantidad"]), _q(roles["fecha"]), as_of)
    return validate(df, rules, group_cols, value_cols, warning, persist, reread)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each whole row; nulls compare equal."""
    return counted_rows(df, df.columns).drop(_N)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """The surplus copies of repeated rows (a row seen n times yields n - 1 rows)."""
    return validate(df, persist=False, reread=True).duplicates


def split_valid(distinct: DataFrame, rules: Column) -> DataFrame:
    """Tag each row with ``valida``, the never-null verdict of ``rules``."""
    return distinct.withColumn("valida", F.coalesce(rules, F.lit(False)))


def orphan_rows(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is null or absent from the dimension."""
    return fact.join(dim.select(key).filter(F.col(key).isNotNull()), key, "left_anti")


def orphan_counts(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per dimension label: ``dimension``, ``huerfanos`` (0 when none)."""
    tagged = None
    for label, (dim, key) in dims.items():
        part = orphan_rows(fact.select(key), dim, key).select(F.lit(label).alias("dimension"))
        tagged = part if tagged is None else tagged.unionByName(part)
    assert tagged is not None
    one = tagged.agg(*[F.count_if(F.col("dimension") == label).alias(label) for label in dims])
    entries = [F.struct(F.lit(label).alias("dimension"), F.col(label).cast("long").alias("huerfanos")) for label in dims]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.dimension", "e.huerfanos")


def integrity_verdict(fact: DataFrame, dim_clientes: DataFrame, dim_productos: DataFrame) -> DataFrame:
    """One row: orphan counts for customers and products and ``integro`` when both are 0."""
    counts = orphan_counts(
        fact, {"clientes": (dim_clientes, "sk_cliente"), "productos": (dim_productos, "sk_producto")}
    )
    one = counts.agg(
        F.sum(F.when(F.col("dimension") == "clientes", F.col("huerfanos"))).cast("long").alias("huerfanos_clientes"),
        F.sum(F.when(F.col("dimension") == "productos", F.col("huerfanos"))).cast("long").alias("huerfanos_productos"),
    )
    return one.withColumn("integro", (F.col("huerfanos_clientes") == 0) & (F.col("huerfanos_productos") == 0))


def unlinked_count(fact: DataFrame) -> DataFrame:
    """One row: ``sin_producto``, the fact rows without a product key."""
    return fact.agg(F.count_if(F.col("sk_producto").isNull()).cast("long").alias("sin_producto"))
