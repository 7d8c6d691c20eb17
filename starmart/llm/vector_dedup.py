"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes those nearest to it. Directions form random
product codes: each is a pair of short codewords, one for each half of the (randomly rotated)
coordinates. So a vector's filters are listed from two short score lists, without trying all
pairs. Every vector passes the same number of filters in each of several independent codes, so
close vectors share one almost surely; vectors are joined on them, and every cosine is then
verified. The codes grow with the table, which keeps the number of vectors that pass a filter
about constant.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import connected_components, stored

CODES = 4
FILTERS_PER_CODE = 10
VECTORS_PER_FILTER = 200
LEAST_DIMS = 16
CHUNK = 1_000
GROUP_ROWS = 20_000


def code_size(vectors: int) -> int:
    """Codewords for each half, so that a filter gets about ``VECTORS_PER_FILTER`` of ``vectors``."""
    return max(8, math.ceil(math.sqrt(vectors * FILTERS_PER_CODE / VECTORS_PER_FILTER)))


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes of ``size`` x ``size`` directions; each gives a vector its ``per_code`` nearest."""

    size: int
    codes: int = CODES
    per_code: int = FILTERS_PER_CODE
    seed: int = 11

    def directions(self, dims: int, code: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rotation and both codebooks of one code."""
        rng = np.random.default_rng((self.seed, code, dims))
        rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        halves = [rng.normal(size=(self.size, d)) for d in (dims - dims // 2, dims // 2)]
        return rotation, *(h / np.linalg.norm(h, axis=1, keepdims=True) for h in halves)

    def passed(self, units: np.ndarray) -> np.ndarray:
        """The filters of each row of ``units``, in rising order."""
        # Short vectors are rotated into more dimensions, where directions differ enough.
        dims = max(units.shape[1], LEAST_DIMS)
        few, found = min(self.per_code, self.size), []
        for code in range(self.codes):
            rotation, left, right = self.directions(dims, code)
            turned = units @ rotation[: units.shape[1]]
            first, second = turned[:, : dims - dims // 2] @ left.T, turned[:, dims - dims // 2 :] @ right.T
            # The best sums are made of the best scores of each half.
            rows, columns = (np.argpartition(-half, few - 1, axis=1)[:, :few] for half in (first, second))
            sums = np.take_along_axis(first, rows, 1)[:, :, None] + np.take_along_axis(second, columns, 1)[:, None]
            best = np.argpartition(-sums.reshape(len(units), -1), self.per_code - 1, axis=1)[:, : self.per_code]
            row, column = np.take_along_axis(rows, best // few, 1), np.take_along_axis(columns, best % few, 1)
            found.append((code * self.size + row) * self.size + column)
        return np.sort(np.concatenate(found, axis=1), axis=1)


def units_of(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def links_in_cell(cell: pd.DataFrame, code: int, min_cosine: float, across: bool) -> pd.DataFrame:
    """Verified links among the vectors that pass one filter.

    ``links`` sums, per vector, the copies it is linked with, for pairs that share no smaller
    filter; ``root`` is the same for vectors connected here.
    """
    units = units_of(cell["vector"])
    near = units @ units.T >= min_cosine
    np.fill_diagonal(near, False)
    if across:
        near &= cell["own"].to_numpy()[:, None] != cell["own"].to_numpy()
    some = near.any(axis=1)
    if not some.any():
        return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
    near, cell = near[some][:, some], cell[some]
    earlier = [f[f < code] for f in cell["filters"]]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    passes = np.zeros((len(cell), len(names)), dtype=np.float32)
    passes[np.repeat(np.arange(len(cell)), [len(f) for f in earlier]), column] = 1
    counted = near & (passes @ passes.T == 0)
    label, before = np.arange(len(cell)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(near, label, len(label)).min(axis=1))
        label = label[label]
    node = cell["node"].to_numpy()
    return pd.DataFrame({"node": node, "links": counted @ cell["copies"].to_numpy(), "root": node[label]})


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row for each vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least ``min_cosine``.
    Null labels, vectors of different lengths, and vectors that are null, empty, zero or hold
    null or non-finite numbers link with nothing. Equal vectors are compared as one and linked
    with each other. Rows that repeat an id count as vectors of their own. ``component_id`` is
    the smallest id reachable by links; ``kept`` marks the vector that has it.
    """
    number = F.col("vector")
    usable = (
        F.col("label").isNotNull()
        & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).cast("string").alias("label"))
    rows = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector")))
    distinct = stored(
        rows.where("node is not null").groupBy("node", "label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    )
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    filters = CapFilters(code_size(largest))

    numbers = vectors.schema[vector].dataType.simpleString()

    def decode(batches):
        for batch in batches:
            batch["dims"] = batch["vector"].map(len)
            for _, same in batch.groupby("dims"):
                yield same.assign(filters=list(filters.passed(units_of(same["vector"]))))

    passing = distinct.select("node", "label", "vector", "copies").mapInPandas(
        decode, f"node long, label string, vector {numbers}, copies long, dims int, filters array<long>"
    )
    passing = stored(passing)
    cells = passing.withColumn("code", F.explode("filters"))
    # A filter that catches very many vectors is compared chunk by chunk, each pair of chunks on its own.
    sizes = cells.groupBy("label", "dims", "code").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    cells = cells.join(sizes.where("chunks > 1"), ["label", "dims", "code"], "left").fillna(1, "chunks")
    cells = cells.withColumn("own", F.pmod("node", "chunks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    groups = max(1, passing.count() * CODES * FILTERS_PER_CODE // GROUP_ROWS)
    cell = ["label", "dims", "code", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    cells = cells.select(*cell, "node", "vector", "copies", "filters", "own")
    cells = cells.withColumn("part", F.pmod(F.xxhash64("label", "dims", "code", "low", "high"), F.lit(groups)))

    def verify(part: pd.DataFrame) -> pd.DataFrame:
        by_cell = part.groupby(["label", "dims", "code", "low", "high"])
        return pd.concat([links_in_cell(c, at[2], min_cosine, at[3] != at[4]) for at, c in by_cell])

    found = stored(cells.groupBy("part").applyInPandas(verify, "node long, links long, root long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = distinct.select("node", "copies", "first").join(components, "node", "left").join(counts, "node", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "node")))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = joined.join(smallest, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    result = rows.select("id", "node").join(linked, "node", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
