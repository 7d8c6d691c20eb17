"""Incremental load: apply delivered sales batches to the history and rebuild the tolerant star.

Deliveries are applied set-wise rather than one at a time. Every delivery is
validated on its own (duplicates within the delivery, then the sale rules), its
accepted rows are tagged with the delivery's position in receipt order, and one
aggregation over history plus tagged rows gives both the merged history (distinct
rows) and, per row, the first delivery that brought it. A delivery's new rows are
those it brought first; the history size after it is a running total in receipt
order. The result equals applying the deliveries one by one, at the cost of one
shuffle instead of one per delivery, and a wholly rejected or replayed delivery
adds nothing.

``IncrementalLoader`` runs the same step over successive groups of deliveries and
commits history, star and delivery log together, so a stop at any point loses or
repeats nothing: applied deliveries are read back from the log and skipped.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.cleaning import fingerprint, repair_encoding
from starmart.operators.joins import lookup, missing_rows, null_safe_join, shared
from starmart.operators.keys import with_dense_key, with_running_total
from starmart.operators.quality import validate_sales
from starmart.plans.cleaning import clean_table_name
from starmart.functions.numbers import trim_key
from starmart.operators import model
from starmart.plans.star import tolerant_tables
from starmart.sources.quarantine import QUARANTINE, new_run, quarantined
from starmart.sources.store import Warehouse, read_or_empty

DELIVERY_KEYS = ["lote", "recibido"]
DELIVERY_LOG = "entregas"
#: One row about the tolerant star as committed: the history's size, and the masters that it was built from.
STATE = "estado"
STATE_SCHEMA = "historia bigint, maestros string"
HISTORY = clean_table_name("ventas")
LOG_SCHEMA = (
    "lote bigint, recibido timestamp, leidas bigint, duplicados bigint, rechazados bigint, nuevas bigint, historia bigint"
)
_ORD = "_sm_ord"
TOLERANT_DIMS = ["dim_clientes", "dim_productos", "dim_metodos_pago"]

log = logging.getLogger(__name__)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def receipt_order() -> list[Column]:
    return [F.col("recibido").asc_nulls_last(), F.col("lote").asc_nulls_last()]


@dataclass
class StepResult:
    """One step's outcome: the rows to append to the history, and the history with them."""

    added: DataFrame
    history: DataFrame
    log: DataFrame
    rejects: DataFrame
    cached: list[DataFrame]

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def _delivery_log(deliveries: DataFrame, counts: DataFrame, new_per_delivery: DataFrame, base: int) -> DataFrame:
    per_delivery = null_safe_join(deliveries, counts, DELIVERY_KEYS, "inner").join(new_per_delivery, _ORD, "left")
    per_delivery = per_delivery.withColumn("nuevas", F.coalesce("nuevas", F.lit(0)).cast("long"))
    logged = with_running_total(per_delivery, [F.col(_ORD)], "nuevas", "_sm_added")
    return logged.select(
        "lote",
        F.col("recibido").cast("timestamp").alias("recibido"),
        "leidas",
        "duplicados",
        "rechazados",
        "nuevas",
        (F.lit(base) + F.col("_sm_added")).cast("long").alias("historia"),
    )


def in_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``df``, null where it lacks one."""
    return df.select(*[_q(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def apply_deliveries(history: DataFrame, batches: DataFrame, as_of: dt.date, base: int | None = None) -> StepResult:
    """Merge the accepted rows of every delivery in ``batches`` into ``history``.

    ``batches`` holds the sales columns plus ``lote`` and ``recibido``; a delivery
    is one ``(lote, recibido)``. The history is a set of distinct rows, ``base`` of them where
    that is known. Sales columns that the deliveries lack are null.

    The history is only searched for the accepted rows that it already holds; the others are
    returned for appending.
    """
    cols = history.columns
    batch = repair_encoding(in_columns(batches, DELIVERY_KEYS + cols))
    v = validate_sales(batch, as_of, group_cols=DELIVERY_KEYS)
    counts = v.counts()
    deliveries = with_dense_key(counts.select(*DELIVERY_KEYS), receipt_order(), _ORD)
    accepted = null_safe_join(v.accepted, shared(deliveries), DELIVERY_KEYS, "inner")
    base = history.count() if base is None else base
    firsts_in_batch = accepted.groupBy(*[_q(c) for c in cols]).agg(F.min(_ORD).alias("_sm_first"))
    firsts_in_batch = firsts_in_batch.persist(StorageLevel.MEMORY_AND_DISK)

    new = missing_rows(firsts_in_batch, history, cols).persist(StorageLevel.MEMORY_AND_DISK)
    new_per_delivery = new.groupBy(F.col("_sm_first").alias(_ORD)).agg(F.count(F.lit(1)).alias("nuevas"))
    added = new.select(*[_q(c) for c in cols])
    log = _delivery_log(deliveries, counts, new_per_delivery, base)
    return StepResult(added, history.unionByName(added), log, v.rejects, [new, firsts_in_batch, v.classes])


class IncrementalLoader:
    """Applies deliveries to a warehouse in receipt order, resumable at any point."""

    def __init__(
        self,
        warehouse: Warehouse,
        clientes: DataFrame,
        productos: DataFrame,
        as_of: dt.date,
    ):
        self.wh = warehouse
        self.clientes = repair_encoding(clientes)
        self.productos = repair_encoding(productos)
        self.as_of = as_of
        self._masters: str | None = None
        self.last_unlinked: int | None = None

    def applied(self) -> DataFrame:
        return read_or_empty(self.wh, DELIVERY_LOG, LOG_SCHEMA)

    def pending(self, batches: DataFrame) -> DataFrame:
        """Rows of deliveries that the log does not yet record."""
        done = self.applied().select(*DELIVERY_KEYS)
        return null_safe_join(batches, done, DELIVERY_KEYS, "left_anti")

    def step(
        self,
        batches: DataFrame,
        max_deliveries: int | None = None,
        before_publish: Callable[[], None] | None = None,
    ) -> int:
        """Apply the next ``max_deliveries`` pending deliveries (all when None); returns how many."""
        todo = self.pending(batches)
        order = with_dense_key(todo.select(*DELIVERY_KEYS).distinct(), receipt_order(), _ORD)
        if max_deliveries is not None:
            order = order.filter(F.col(_ORD) <= max_deliveries)
        n = order.count()
        if n == 0:
            return 0
        chosen = null_safe_join(todo, shared(order.select(*DELIVERY_KEYS)), DELIVERY_KEYS, "left_semi")
        history = self.wh.table(HISTORY)
        state = read_or_empty(self.wh, STATE, STATE_SCHEMA).first()
        result = apply_deliveries(history, chosen, self.as_of, state["historia"] if state else None)
        along = {DELIVERY_LOG: result.log, QUARANTINE: quarantined(result.rejects, "ventas_nuevas", new_run())}
        self.merge(result.added, result.log.agg(F.max("historia").alias("historia")), along, before_publish)
        result.release()
        return n

    def merge(
        self,
        added: DataFrame,
        size: DataFrame,
        along: dict[str, DataFrame],
        before_publish: Callable[[], None] | None = None,
    ) -> None:
        """Append ``added``, which the history lacks, and bring the star up to date, in one commit.

        ``size`` has one row with the size of the history after it (``historia``). Tables in
        ``along`` are appended to in the same commit.
        """
        state = read_or_empty(self.wh, STATE, STATE_SCHEMA).first()
        # The warning figure (sales without a linked product) is observed while the
        # fact is written, without a separate job.
        unlinked = Observation("unlinked")

        def observed(fact: DataFrame) -> DataFrame:
            return fact.observe(unlinked, F.count_if(F.col("sk_producto").isNull()).alias("sin_producto"))

        previous_unlinked = 0
        masters = self.masters()
        if state and state["maestros"] == masters and self._methods_known(added):
            # Old facts depend only on their history rows and the dimensions, none of
            # which changed: append the facts of the new rows alone.
            dims = {name: self.wh.table(name) for name in TOLERANT_DIMS}
            new_facts = model.fct_ventas_tolerant(
                added, dims["dim_clientes"], dims["dim_productos"], dims["dim_metodos_pago"]
            )
            if self.last_unlinked is None:
                self.last_unlinked = self.wh.table("fct_ventas").filter(F.col("sk_producto").isNull()).count()
            previous_unlinked = self.last_unlinked
            replace, append = {}, {"fct_ventas": observed(new_facts)}
        else:
            star = tolerant_tables(self.wh.table(HISTORY).unionByName(added), self.clientes, self.productos)
            star["fct_ventas"] = observed(star["fct_ventas"])
            replace, append = star, {}
        replace[STATE] = size.select("historia", F.lit(masters).alias("maestros"))
        self.wh.commit(replace=replace, append=append | {HISTORY: added} | along, before_publish=before_publish)
        self.last_unlinked = previous_unlinked + int(unlinked.get["sin_producto"])
        if self.last_unlinked:
            log.warning("%d sales in the history have no linked product", self.last_unlinked)

    def masters(self) -> str:
        """What the customer and product masters hold, found in one scan a load."""
        if self._masters is None:
            self._masters = f"{fingerprint(self.clientes)} {fingerprint(self.productos)}"
        return self._masters

    def _methods_known(self, added: DataFrame) -> bool:
        """Whether the payment dimension has every method of the new rows (trimmed, null included)."""
        seen = added.select(trim_key(F.col("metodo_pago")).alias("metodo")).distinct()
        known = self.wh.table("dim_metodos_pago").select(F.col("metodo").alias("m"))
        return lookup(seen, known, F.col("metodo").eqNullSafe(F.col("m")), "left_anti").isEmpty()

    def run(self, batches: DataFrame, deliveries_per_step: int | None = None, max_steps: int | None = None) -> int:
        """Apply pending deliveries in steps until none is left (or ``max_steps`` is reached)."""
        steps = 0
        while max_steps is None or steps < max_steps:
            if self.step(batches, deliveries_per_step) == 0:
                break
            steps += 1
        return steps
