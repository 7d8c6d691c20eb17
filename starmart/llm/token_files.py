"""Token ids of a corpus as compressed files that are decoded in parallel.

A folder holds two Parquet tables. ``frequencies`` is the frequency table that all blocks share.
``blocks`` has the ids, coded by :mod:`starmart.llm.rans`, one row a block of whole documents in
corpus order. Blocks don't depend on each other. ``shard`` and ``first`` (ids of the shard before
the block) say where it belongs; shards follow each other in the order of their numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import discard, slices, stored
from starmart.llm.rans import LANES, Block, FrequencyTable, decode, encode, slot_shares

#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 19
#: Texts are encoded in calls of about this many characters.
SLICE_CHARS = 32_000_000

Encode = Callable[[pd.Series], list[np.ndarray]]


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where that is enough, else four."""
    return ids.astype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4").tobytes()


def _wide(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, dtype="<u2" if len(data) == 2 * size else "<u4").astype(np.uint32)


def in_order(docs: DataFrame, *by: str | Column) -> DataFrame:
    """Rows sorted across partitions."""
    return docs.repartitionByRange(*by).sortWithinPartitions(*by)


def write_tokens(docs: DataFrame, encoder: Callable[[], Encode], folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids to the new folder ``folder``, in the order of the rows of ``docs``.

    ``encoder()`` is called in each task and returns the function from texts to arrays of ids.
    Nulls are passed to it as they are. Keys may be null or repeat: each row is a document.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, shard, first = encoder(), TaskContext.get().partitionId(), 0
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_CHARS)):
            ids = ids_of(part["text"])
            sizes = np.array([len(i) for i in ids])
            places = first + np.cumsum(sizes) - sizes
            first += int(sizes.sum())
            yield pd.DataFrame({"shard": shard, "first": places, "size": sizes, "key": part["key"].array, "ids": [*map(_narrow, ids)]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    placed = stored(rows.mapInPandas(tokens, f"shard int, first long, size long, key {key_type}, ids binary"))
    counts = placed.mapInPandas(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, dtype=np.int64)
    by_id[counts["id"]] = counts["n"]
    shares = slot_shares(by_id)
    used = np.flatnonzero(shares)
    spark = docs.sparkSession
    table = pd.DataFrame({"id": used, "share": shares[used]})
    spark.createDataFrame(table, "id long, share long").coalesce(1).write.parquet(f"{folder}/frequencies")

    shipped = spark.sparkContext.broadcast(shares)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequencies, open_rows, size = FrequencyTable(shipped.value), [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                last = open_rows[-1] if open_rows else None
                # Files may be read in any order: a block ends where the next row does not follow.
                if last and (size >= BLOCK_IDS or (row.shard, row.first) != (last.shard, last.first + last.size)):
                    yield _block(open_rows, frequencies)
                    open_rows, size = [], 0
                open_rows.append(row)
                size += row.size
        if open_rows:
            yield _block(open_rows, frequencies)

    schema = f"shard int, first long, size long, keys array<{key_type}>, sizes array<long>, stream binary, states binary, places array<long>, checks array<long>"
    placed.mapInPandas(blocks, schema).write.parquet(f"{folder}/blocks")
    discard(placed)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        ids = [_wide(data, size) for data, size in zip(batch["ids"], batch["size"], strict=True)]
        n = np.bincount(np.concatenate(ids)) if ids else total
        total, n = (total, n) if len(total) >= len(n) else (n, total)
        total[: len(n)] += n
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"id": seen, "n": total[seen]})


def _block(rows: list, frequencies: FrequencyTable) -> pd.DataFrame:
    coded = encode(np.concatenate([_wide(r.ids, r.size) for r in rows]), frequencies)
    row = {
        "shard": rows[0].shard,
        "first": rows[0].first,
        "size": coded.size,
        "keys": [r.key for r in rows],
        "sizes": [r.size for r in rows],
        "stream": coded.stream.tobytes(),
        "states": coded.states.tobytes(),
        "places": coded.places,
        "checks": coded.checks,
    }
    return pd.DataFrame([row])


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder: ``key``, ``start`` (ids of all documents before it) and ``ids``, little-endian 32-bit integers.

    Blocks are decoded and checked on their own, wherever Spark reads them.
    """
    table = spark.read.parquet(f"{folder}/frequencies").toPandas()
    shares = np.zeros(int(table["id"].max()) + 1 if len(table) else 0, dtype=np.int64)
    shares[table["id"]] = table["share"]
    shipped = spark.sparkContext.broadcast(shares)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequencies = FrequencyTable(shipped.value)
        for row in (r for batch in batches for r in batch.itertuples(index=False)):
            states = np.frombuffer(row.states, dtype="<u8").reshape(-1, LANES)
            ids = decode(Block(row.size, np.frombuffer(row.stream, dtype="<u4"), states, row.places, row.checks), frequencies)
            ends = np.cumsum(row.sizes)
            parts = [part.tobytes() for part in np.split(ids, ends[:-1])]
            yield pd.DataFrame({"shard": row.shard, "start": row.first + ends - row.sizes, "key": row.keys, "ids": parts})

    blocks = spark.read.parquet(f"{folder}/blocks")
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()
    decoded = blocks.mapInPandas(documents, f"shard int, start long, key {key_type}, ids binary")
    # One row a shard: as many as the tasks that wrote the files.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("size").alias("n")).select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return decoded.join(F.broadcast(shards), "shard").select(F.col("key").alias(key), (F.col("before") + F.col("start")).alias("start"), "ids")
