"""The incremental load as a Structured Streaming query.

Delivered batch files are read as a file stream; each micro-batch is applied with
``IncrementalLoader.step`` from ``foreachBatch``. Two records make every delivery
count exactly once: the stream's checkpoint (which files were taken) and the
warehouse's delivery log, committed atomically with the history and the star, so
a micro-batch replayed after a failure finds its deliveries applied and skips
them. No watermark is set: a late sale is as valid as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import queries as q
from starmart.plans.incremental import HISTORY, IncrementalLoader
from starmart.sources.store import Warehouse


def run_delivery_stream(
    spark: SparkSession,
    source: str,
    loader: IncrementalLoader,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every delivery file under ``source`` (searched recursively) not yet applied, then stop.

    ``path_glob`` selects file names (for example ``*.parquet``). One micro-batch takes all waiting
    files, as each searches the history once and a delivery may be spread over several files.
    With ``max_files_per_trigger`` it takes so many, in order of arrival; each file must then hold
    whole deliveries.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": path_glob or "*"}
    schema = spark.read.options(**options).parquet(source).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        loader.wh.refresh()
        loader.step(batch)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def incremental_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered batches into the history of the last full load; the history so far.

    The stream's checkpoint lies beside its warehouse, so a later call takes only new files.
    """
    loader = q.delivery_loader(spark, tables_dir, "stream")
    run_delivery_stream(
        spark,
        f"{tables_dir.rstrip('/')}/ventas_nuevas.parquet",
        loader,
        f"{loader.wh.root}/stream-checkpoint",
        path_glob="*.parquet",
    )
    return Warehouse(spark, loader.wh.root).table(HISTORY)
