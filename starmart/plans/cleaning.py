"""Cleaning of landed datasets: repair, validate, quarantine, store the clean table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.cleaning import repair_encoding
from starmart.operators.quality import Validation, validate, validate_sales
from starmart.sources.quarantine import QUARANTINE, new_run, quarantined
from starmart.sources.store import Warehouse

log = logging.getLogger(__name__)

COUNT_COLUMNS = ["leidas", "duplicados", "rechazados", "aceptadas"]
COUNTS_SCHEMA = "dataset string, leidas bigint, duplicados bigint, rechazados bigint, aceptadas bigint"


def clean_table_name(dataset: str) -> str:
    return f"{dataset}_limpio"


def is_sales_dataset(name: str) -> bool:
    """Sales rules apply to datasets whose lower-cased name contains ``ventas``."""
    return "ventas" in name.lower()


def validate_dataset(df: DataFrame, name: str, as_of: dt.date) -> Validation:
    """Repair every text cell, then remove duplicates and (for sales) apply the sale rules."""
    repaired = repair_encoding(df)
    if is_sales_dataset(name):
        return validate_sales(repaired, as_of, reread=True)
    return validate(repaired, reread=True)


@dataclass
class CleanOutcome:
    dataset: str
    counts: dict[str, int] | None
    error: str | None = None
    warning: str | None = None


def clean_dataset(
    df: DataFrame,
    name: str,
    as_of: dt.date,
    warehouse: Warehouse,
    run: tuple[str, dt.datetime] | None = None,
) -> CleanOutcome:
    """Validate one dataset; replace its clean table and quarantine its rejects in one commit.

    The clean table is left untouched when no row is accepted.
    """
    v = validate_dataset(df, name, as_of)
    try:
        counts = v.counts().collect()[0].asDict()
        if counts["leidas"] is None:
            counts = dict.fromkeys(COUNT_COLUMNS, 0)
        rejected = counts["duplicados"] or counts["rechazados"]
        warehouse.commit(
            replace={clean_table_name(name): v.accepted} if counts["aceptadas"] else {},
            append={QUARANTINE: quarantined(v.rejects, name, run or new_run())} if rejected else {},
        )
        return CleanOutcome(name, {k: int(counts[k]) for k in COUNT_COLUMNS}, warning=v.warning)
    finally:
        v.release()


def clean_datasets(
    spark: SparkSession,
    datasets: dict[str, Callable[[], DataFrame]],
    as_of: dt.date,
    warehouse: Warehouse,
    concurrency: int = 4,
) -> list[CleanOutcome]:
    """Clean every dataset; a failure to read or clean one is recorded and the others still run.

    Datasets are independent, so their jobs are submitted from a few threads at
    once and share the cluster instead of queueing behind the largest.
    """
    run = new_run()

    def one(name: str, read: Callable[[], DataFrame]) -> CleanOutcome:
        try:
            return clean_dataset(read(), name, as_of, warehouse, run)
        except Exception as exc:  # isolate the failing dataset, keep the others
            log.error("dataset %s failed: %s", name, exc)
            return CleanOutcome(name, None, error=str(exc))

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(one, name, read) for name, read in datasets.items()]
        return [f.result() for f in futures]


def outcomes_frame(spark: SparkSession, outcomes: list[CleanOutcome]) -> DataFrame:
    """Counts of the datasets that were cleaned, one row each."""
    rows = [(o.dataset, *[o.counts[k] for k in COUNT_COLUMNS]) for o in outcomes if o.counts is not None]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)
