"""Removal of byte strings that occur earlier in the corpus, by distributed prefix doubling.

Sorting every suffix of a corpus would move each byte many times. Two facts shorten the work.
First, equal strings of ``LENGTH`` bytes have their smallest hashed gram (of ``GRAM`` bytes) at
the same place, so it is enough to rank the positions of smallest grams, one in about 32. Such
an *anchor* stands for the run of string starts that share it. Second, a position whose rank is
unique can't begin a repeat and drops out.

So ranks double inside a task up to the gram. Spark then ranks the anchors at growing lengths:
by gram, by the whole run's text (equal runs after the first are repeats throughout), and last,
for first runs that share only their gram, by each string of full length. After every round
only positions that are not yet decided go on. Ranks are hashes of 64 bits for a string and of
128 for a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import discard, stored

LENGTH = 100
GRAM = 37
#: String starts that one anchor can stand for; a 64-bit mask holds them.
RUN = LENGTH - GRAM + 1
PIECE = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(17).integers(0, 1 << 64, 256, dtype=np.uint64)
_POWERS = np.full(2 * PIECE + 2 * LENGTH, _BASE)
_POWERS[0] = 1
_POWERS = np.cumprod(_POWERS, dtype=np.uint64)
#: A spot packs a text's version, a byte offset and a number below ``RUN`` into one long, in this order.
VERSION_SHIFT, OFFSET_SHIFT = 38, 6
_PLACE = np.uint64((1 << 20) - 1)


def _mixed(ranks: np.ndarray) -> np.ndarray:
    ranks = (ranks ^ (ranks >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ranks ^ (ranks >> np.uint64(32))


def _prefix_ranks(codes: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * _POWERS[: len(codes)], dtype=np.uint64)))


def _span_ranks(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ranks of the spans of one buffer, equal for equal bytes in any buffer."""
    return _mixed((prefix[ends] - prefix[starts]) * _POWERS[len(_POWERS) - 1 - starts])


def _gram_ranks(codes: np.ndarray) -> np.ndarray:
    """Ranks of the ``GRAM`` bytes from each position, by doubling: 1, 2, 4 ... 32, and 32 + 4 + 1."""
    ranks, size = {1: codes}, 1
    while size < 32:
        half = ranks[size]
        ranks[2 * size] = half[:-size] * _POWERS[size] + half[size:]
        size *= 2
    n = len(codes) - GRAM + 1
    return (ranks[32][:n] * _POWERS[4] + ranks[4][32 : 32 + n]) * _POWERS[1] + codes[36 : 36 + n]


def anchor_runs(pieces: list[bytes]) -> pd.DataFrame:
    """The runs of string starts in each piece that share an anchor: first and last start, and ranks."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    codes = _CODES[data]
    grams = _gram_ranks(codes)
    # Smallest gram, leftmost among equals, of the RUN grams from each start.
    smallest = (_mixed(grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < RUN:
        smallest = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    anchors = (smallest & _PLACE).astype(np.int64)
    long = sizes >= LENGTH
    # Strings don't cross pieces: runs are cut where a piece's starts begin and end.
    first, last = begins[long], (begins + sizes)[long] - LENGTH
    cuts = np.unique(np.concatenate((np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, first, last + 1)))
    low, high = cuts, np.append(cuts[1:], len(anchors)) - 1
    piece = np.searchsorted(first, low, side="right") - 1
    inside = (piece >= 0) & (low <= last[piece]) & (low < len(anchors))
    low, high, piece = low[inside], high[inside], np.flatnonzero(long)[piece[inside]]
    prefix = _prefix_ranks(codes)
    return pd.DataFrame(
        {
            "piece": piece,
            "low": low - begins[piece],
            "high": high - begins[piece],
            "gram": grams[anchors[low]].view(np.int64),
            "run": _span_ranks(prefix, low, high + LENGTH).view(np.int64),
        }
    )


def _pieces(rows):
    """Each text in parts that overlap by all but one byte of a string, gathered to buffers of ``PIECE`` bytes."""
    buffer, keys, held = [], [], 0
    for key, data in rows:
        for at in range(0, max(1, len(data) - LENGTH + 1), PIECE):
            part = data[at : at + PIECE + LENGTH - 1]
            if held and held + len(part) > PIECE:
                yield buffer, keys
                buffer, keys, held = [], [], 0
            buffer.append(part)
            keys.append((*key, at))
            held += len(part)
    if held >= LENGTH:
        yield buffer, keys


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _anchors(batches):
    for batch in batches:
        rows = (((i, v), _encoded(t)) for i, v, t in zip(batch["id"], batch["version"], batch["text"], strict=True))
        for buffer, keys in _pieces((k, d) for k, d in rows if len(d) >= LENGTH):
            runs = anchor_runs(buffer)
            ids, versions, offsets = (pd.Series(x) for x in zip(*keys, strict=True))
            piece = runs["piece"].to_numpy()
            low = runs["low"].to_numpy() + offsets.to_numpy()[piece]
            yield pd.DataFrame(
                {
                    "id": ids.astype("Int64").take(piece).array,
                    "spot": _spots(versions.to_numpy()[piece], low, (runs["high"] - runs["low"]).to_numpy()),
                    "gram": runs["gram"],
                    "run": runs["run"],
                }
            )


def _spots(version, offset, number):
    return (version << VERSION_SHIFT) | (offset << OFFSET_SHIFT) | number


def _offsets_and_numbers(spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (spots & ((1 << VERSION_SHIFT) - 1)) >> OFFSET_SHIFT, spots & ((1 << OFFSET_SHIFT) - 1)


def _strings(batches):
    """Ranks of all strings that start in the ``runs`` of each text, with the place in the run."""
    for batch in batches:
        for key, version, text, runs in zip(batch["id"], batch["version"], batch["text"], batch["runs"], strict=True):
            codes = _CODES[np.frombuffer(_encoded(text), dtype=np.uint8)]
            lows, sizes = _offsets_and_numbers(np.asarray(runs))
            sizes = sizes + 1
            for at in range(0, len(codes), PIECE):
                here = (lows >= at) & (lows < at + PIECE)
                if not here.any():
                    continue
                prefix = _prefix_ranks(codes[at : at + PIECE + RUN + LENGTH])
                low, size = lows[here], sizes[here]
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start = np.repeat(low, size) + place - at
                ranks = _span_ranks(prefix, start, start + LENGTH).view(np.int64)
                ids = pd.array([key] * len(ranks), dtype="Int64")
                yield pd.DataFrame({"string": ranks, "id": ids, "spot": _spots(version, start + at, place)})


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["key"]) & (a["version"] == b["key_version"])


def with_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row with ``repeats``, the byte spans that strings of ``LENGTH`` bytes cover which start earlier too.

    Earlier means at a smaller ``key`` (a long; null comes first) or further up in the same
    text. Spans are judged on the input, do not touch and are sorted; ``kept`` holds the other
    bytes. Null texts count as empty and, like all texts under ``LENGTH`` bytes, lose nothing.
    Repeated rows count as one document and get the same result; different texts with one key
    follow each other by their hash.
    """
    version = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND((1 << 25) - 1)
    rows = docs.select(F.col(key).cast("long").alias("id"), version.alias("version"), F.col(text).alias("text"))
    runs = stored(rows.mapInPandas(_anchors, "id long, spot long, gram long, run long"))

    # Round 1: anchors whose gram occurs once begin no repeat.
    repeated = runs.groupBy("gram").count().where("count > 1").select("gram")
    open_runs = stored(runs.join(repeated.hint("shuffle_hash"), "gram", "left_semi"))
    discard(runs)
    # Round 2: of equal runs all but the first are repeats.
    first = stored(open_runs.groupBy("gram", "run").agg(F.min(F.struct("id", "spot")).alias("at")).select("gram", "at.*"))
    spots = stored(open_runs.select("id", "spot"))
    discard(open_runs)
    shared = first.groupBy("gram").agg(F.count("*").alias("runs"))
    by_gram, first = first, stored(first.join(shared, "gram").drop("gram"))
    discard(by_gram)
    # Round 3: first runs that share their gram are told apart string by string.
    of_text = [F.col("id").alias("key"), F.shiftright("spot", VERSION_SHIFT).alias("key_version")]
    by_text = first.where("runs > 1").groupBy(*of_text).agg(F.collect_set("spot").alias("runs"))
    texts = rows.join(by_text, _same_document(rows, by_text)).select("id", "version", "text", "runs")
    strings = texts.mapInPandas(_strings, "string long, id long, spot long")
    starts = stored(strings.groupBy("string").agg(F.min(F.struct("id", "spot")).alias("at")).select("at.*"))
    place = F.col("spot").bitwiseAND((1 << OFFSET_SHIFT) - 1)
    run = F.col("spot") - place - F.shiftleft(place, OFFSET_SHIFT)
    new = stored(starts.select("id", run.alias("spot"), place.alias("place")).groupBy("id", "spot").agg(F.bit_or(F.expr("shiftleft(1L, int(place))")).alias("new")))

    whole = first.where("runs = 1").select("id", "spot", F.lit(-1).cast("long").alias("new"))
    marks = spots.select("id", "spot", F.lit(None).cast("long").alias("new"), F.lit(True).alias("is_run"))
    marks = marks.union(whole.union(new).withColumn("is_run", F.lit(False)))
    marks = stored(
        marks.groupBy(*of_text).agg(
            F.collect_list(F.when(F.col("is_run"), F.col("spot"))).alias("runs"),
            F.collect_list(F.when(~F.col("is_run"), F.col("spot"))).alias("first"),
            F.collect_list("new").alias("new"),
        )
    )
    for table in (spots, first, starts, new):
        discard(table)
    kept = [c for c in docs.columns if c not in ("repeats", "kept")]
    inner = docs.select(F.struct(*kept).alias("row"), F.col(key).cast("long").alias("id"), version.alias("version"), F.col(text).alias("text"))
    cut_out = F.pandas_udf(_cut, "repeats array<struct<start:long,end:long>>, kept binary")
    cut = inner.join(marks, _same_document(inner, marks), "left").select("row", cut_out("text", "runs", "first", "new").alias("cut"))
    return cut.select("row.*", "cut.*")


def _cut(text: pd.Series, runs: pd.Series, first: pd.Series, new: pd.Series) -> pd.DataFrame:
    rows = []
    for t, *marks in zip(text, runs, first, new, strict=True):
        data = _encoded(t)
        spans = [] if marks[0] is None else repeated_spans(len(data), *marks)
        parts, at = [], 0
        for start, end in spans:
            parts.append(data[at:start])
            at = end
        rows.append(([{"start": s, "end": e} for s, e in spans], b"".join((*parts, data[at:]))))
    return pd.DataFrame(rows, columns=["repeats", "kept"])


def repeated_spans(size: int, runs: np.ndarray, first: np.ndarray, new: np.ndarray) -> list[tuple[int, int]]:
    """Bytes covered by repeated strings.

    All starts in ``runs`` are repeats, save those of the runs in ``first`` whose bit is set in ``new``.
    """
    lows, last = _offsets_and_numbers(np.unique(runs))
    fresh = dict(zip(_offsets_and_numbers(first)[0].tolist(), new.tolist(), strict=True))
    change = np.zeros(size + 1, dtype=np.int32)
    for low, more in zip(lows.tolist(), last.tolist(), strict=True):
        mask = fresh.get(low, 0)
        if mask == 0:
            change[low] += 1
            change[low + more + LENGTH] -= 1
        elif mask != -1:
            starts = np.array([low + k for k in range(more + 1) if not mask >> k & 1], dtype=np.int64)
            change[starts] += 1
            change[starts + LENGTH] -= 1
    covered = np.concatenate(([0], (np.cumsum(change[:-1]) > 0).astype(np.int8), [0]))
    edges = np.flatnonzero(np.diff(covered))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
