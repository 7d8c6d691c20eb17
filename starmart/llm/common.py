"""Helpers shared by the text and vector operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import pairwise
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that this process has stored.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Later jobs then depend on files that outlive any executor, not on the work before. The
    shuffle files behind the table are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files behind a table of :func:`stored` that no later step reads."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def slices(batch: pd.DataFrame, text: str, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Consecutive parts of a batch with about ``chars`` characters each, so that a task's arrays stay small."""
    part = batch[text].str.len().fillna(0).cumsum() // chars
    for _, rows in batch.groupby(part, sort=False):
        yield rows


def arrow_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` bytes of ``column`` each.

    Nothing is copied, while :func:`slices` needs the whole batch as a table.
    """
    part = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in pairwise(cuts):
        if start < end:
            yield batch.slice(start, end - start)


def picked(ids: np.ndarray, sizes: np.ndarray, wanted: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
    """The ids of the ``wanted`` entries, one after the other; entry ``i`` has ``sizes[i]`` of ``ids``, from ``first[i]`` on."""
    taken = sizes[wanted]
    first = np.cumsum(sizes) - sizes if first is None else first
    return ids[np.repeat(first[wanted] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]


def is_held_out(doc_id: str, modulus: int, remainder: int):
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has the long columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Each round points every node's larger neighbours, then its smaller ones,
    to the smallest node around it (large-star and small-star), until no link changes. A
    node with very many links is an aggregate and a join key, never one task's list; the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(_directed(links))
    before = None
    while True:
        larger = _stars(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger_only=True)
        edges = stored(_stars(larger, larger_only=False))
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself."""
    centres = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    around = edges.join(centres, "a")
    if larger_only:
        around = around.where("b > a")
    else:
        around = around.union(centres.select("a", F.col("a").alias("b"), "m"))
    return _directed(around.select(F.col("b").alias("a"), F.col("m").alias("b")))
