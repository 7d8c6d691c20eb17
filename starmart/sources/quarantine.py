"""Quarantine of rejected rows: an append-only warehouse table, partitioned by reason.

Rejects are published in the same commit as the data that they were kept out of, so a load that
stops leaves neither or both. Rows of any dataset fit, as each keeps its values by column name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import Warehouse, read_or_empty

QUARANTINE = "rechazos"
QUARANTINE_SCHEMA = "archivo string, run_ts timestamp, run_id string, valores map<string,string>, motivo string"


def new_run() -> tuple[str, dt.datetime]:
    """A run id and the run's time (UTC, second precision), shared by all rows of the run."""
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}", now


def quarantined(rejects: DataFrame, source: str, run: tuple[str, dt.datetime]) -> DataFrame:
    """Rows carrying ``motivo`` in the form of the quarantine, tagged with their source and run."""
    names = [c for c in rejects.columns if c != "motivo"]
    values = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*(F.col(f"`{c}`").cast("string") for c in names)))
    return quarantine_rows(rejects, F.lit(source), values, run)


def quarantine_rows(rejects: DataFrame, source: Column, values: Column, run: tuple[str, dt.datetime]) -> DataFrame:
    run_id, run_ts = run
    return rejects.select(
        source.alias("archivo"), F.lit(run_ts).cast("timestamp").alias("run_ts"), F.lit(run_id).alias("run_id"), values.alias("valores"), "motivo"
    )


def write_rejects(rejects: DataFrame, warehouse: Warehouse, source: str, run: tuple[str, dt.datetime]) -> None:
    """Append rejects on their own, for jobs that publish nothing else."""
    warehouse.commit(append={QUARANTINE: quarantined(rejects, source, run)})


def read_rejects(warehouse: Warehouse, columns: list[str], run_id: str | None = None) -> DataFrame:
    """Read the quarantine back (one run when ``run_id`` is given), ``columns`` as text, then motivo, archivo, run_ts.

    Where nothing was rejected there are no rows.
    """
    rows = read_or_empty(warehouse, QUARANTINE, QUARANTINE_SCHEMA)
    if run_id is not None:
        rows = rows.filter(F.col("run_id") == run_id)
    return rows.select(*[F.col("valores")[c].alias(c) for c in columns], "motivo", "archivo", "run_ts")
