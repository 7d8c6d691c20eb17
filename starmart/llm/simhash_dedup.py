"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its word shingles.
Two fingerprints within the maximum distance agree on one of their halves up to half of that
distance. So each half is a table: every fingerprint looks up the small Hamming ball around
its own halves there, and full distances are verified on what it meets.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import connected_components, stored

HALF = 32


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one text, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[s:e], seed) for s, e in spans], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text", out: str = "simhash") -> DataFrame:
    """Add the fingerprint of each whole text; a null text has no words."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, simhash(text))


def close_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in column ``simhash`` that differ in at most ``max_distance`` bits."""
    radius = max_distance // 2
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(HALF), r)]
    low, high = F.col("simhash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("simhash", HALF)
    halves = prints.select("simhash", F.posexplode(F.array(low, high)).alias("half", "key"))
    table = halves.select("half", "key", F.col("simhash").alias("b"))
    ball = F.transform(F.array([F.lit(f).cast("long") for f in flips]), lambda f: F.col("key").bitwiseXOR(f))
    probes = halves.select("half", F.explode(ball).alias("key"), F.col("simhash").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.join(table, ["half", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key``, ``row`` (a hash of key and text), ``simhash``, ``component_id`` and ``keeper``.

    Texts link when their fingerprints differ in at most ``max_distance`` bits; texts without
    words have fingerprint 0 and link like any other. ``component_id`` is the smallest key
    reachable by links, nulls aside, and ``keeper`` the ``row`` of one document that has it.
    Equal fingerprints are compared once, so copies cost no links. Repeated rows stay rows.
    """
    row = F.xxhash64(F.col(key), F.col(text)).alias("row")
    prints = with_fingerprint(docs.select(F.col(key).alias("id"), row, F.col(text).alias("t")), shingle_words, "t")
    rows = stored(prints.select("id", "row", "simhash"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    distinct = stored(rows.groupBy("simhash").agg(first))
    components = connected_components(close_fingerprints(distinct, max_distance))
    grouped = distinct.join(components, distinct["simhash"] == components["node"], "left")
    grouped = stored(grouped.select("simhash", "first", F.coalesce("component", "simhash").alias("component")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    members = grouped.select("simhash", "component").join(firsts, "component")
    return rows.join(members, "simhash").select(
        F.col("id").alias(key), "row", "simhash", F.col("first.id").alias("component_id"), F.col("first.row").alias("keeper")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group, the one with the smallest key."""
    keepers = near_duplicates(docs, shingle_words, max_distance, key, text).select(F.col("keeper").alias("_row")).distinct()
    marked = docs.withColumn("_row", F.xxhash64(F.col(key), F.col(text)))
    return marked.join(keepers, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
