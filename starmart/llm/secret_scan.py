"""Secrets in texts, told apart from copied examples by who holds them.

Patterns find candidates. Each candidate's hash is then counted over the whole corpus by
distinct repositories and owners: a value that many owners hold is a widely copied example,
one that a single owner holds looks live. All steps are built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3
MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretKind:
    """``group`` of ``pattern`` is the secret value; shorter ones than ``min_chars`` are dropped.

    What matches ``layout`` is taken out of the value, so that copies in another layout are equal.
    """

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    layout: str = ""


#: Assigned values, cloud access keys and long hexadecimal strings are always reported.
BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", r"[0-9a-f]{24,}"),
)
#: Tokens with a vendor's own form: code hosts, chat, signed web tokens. Reported unless widely copied.
VENDOR_KIND = SecretKind(
    "vendor",
    r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+",
)
#: Whole private keys, known by their body; reported like vendor tokens. Without an end mark, a key ends with its
#: header fields and base64 lines. Line breaks may be escaped, as in JSON.
KEY_KIND = SecretKind(
    VENDOR_KIND.name,
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"([^-]*+(?:-(?!----)[^-]*+)*+(?=-----END [A-Z ]*PRIVATE KEY-----)"
    r"|(?:(?:[\r\n]|\\[rn])++[A-Z][A-Za-z-]++:\x20[^\r\n\\]*+)*+"
    r"(?:(?:(?:\\[rn]|[\s\"'+,])*+[A-Za-z0-9+/]{20,}+=*+)++"
    r"(?:(?:[\r\n]|\\[rn])++\x20*+[A-Za-z0-9+/]++=*+(?=\x20*+(?:[\r\n\"'\\]|\z)))?+)?+)"
    r"(?:-----END [A-Z ]*PRIVATE KEY-----)?+",
    group=1,
    min_chars=0,
    layout=r"\\[rn]|[\s\"'+,]",
)
KINDS = (*BASE_KINDS, VENDOR_KIND, KEY_KIND)

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def kind_spans(text: Column, kind: SecretKind, rank: int) -> Column:
    """Leftmost, non-overlapping matches of one kind, with character offsets (end exclusive)."""
    pattern = F.lit(kind.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        value = F.regexp_extract(piece["found"], kind.pattern, kind.group)
        if kind.layout:
            value = F.regexp_replace(value, kind.layout, "")
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), value.alias("value")
        )
        kept = F.when(F.length(value) >= kind.min_chars, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    found = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(F.rlike(text, pattern), found).otherwise(F.array().cast(_SPANS))


def with_spans(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add every candidate in the whole text, by start and then by kind; null texts have none."""
    found = [kind_spans(F.col(text), kind, rank) for rank, kind in enumerate(KINDS)]
    return docs.withColumn(out, F.coalesce(F.array_sort(F.concat(*found)), F.array().cast(_SPANS)))


def value_ownership(candidates: DataFrame, repository: str, owner: str) -> DataFrame:
    """Distinct repositories and owners of each candidate value, by the value's hash.

    Repeats are summed up before each shuffle, so an example in every text is one row a task.
    A null repository or owner counts as one of its own.
    """
    holders = candidates.select(
        F.explode("spans.value").alias("_value"), F.col(owner).alias("_owner"), F.col(repository).alias("_repository")
    ).select(F.sha2("_value", 256).alias("value_hash"), "_owner", "_repository")
    by_owner = holders.distinct().groupBy("value_hash", "_owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan(
    docs: DataFrame,
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Each row's candidates as ``secrets``, an array of spans with ``live``.

    ``live`` is false where at least ``example_owners`` owners hold the value. Vendor tokens
    that are examples are left out; the base kinds are always listed. Rows without candidates
    (also null and empty texts) have an empty array. Repeated rows each get the same array.
    Columns are those of ``docs`` without an earlier ``secrets``.
    """
    found = with_spans(docs.drop("secrets"), text, "_spans")
    # Rows without candidates get keys of their own, so that they don't meet in one task.
    listed_key = F.when(F.size("_spans") > 0, F.sha2(F.to_json("_spans"), 256)).otherwise(F.xxhash64(repository).cast("string"))
    found = found.withColumn("_key", listed_key)
    candidates = found.where(F.size("_spans") > 0).select(
        F.col("_spans").alias("spans"), F.col("_key").alias("key"), F.col(repository).alias("r"), F.col(owner).alias("o")
    )
    owners = value_ownership(candidates, "r", "o").where(F.col("owners") >= example_owners)
    # Rows with equal candidates share one verdict, found once for each distinct list.
    spans = candidates.select("key", F.explode("spans").alias("span")).distinct()
    judged = spans.withColumn("value_hash", F.sha2("span.value", 256)).join(owners.select("value_hash", "owners"), "value_hash", "left")
    live = F.col("owners").isNull()
    judged = judged.where(live | (F.col("span.kind") != VENDOR_KIND.name)).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("span.start", "span.rank", "span.end", "span.kind", "span.value", live.alias("live")))).alias("secrets")
    )
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,live:boolean>>")
    joined = found.join(judged.withColumnRenamed("key", "_k"), F.col("_key") == F.col("_k"), "left")
    kept = [c for c in docs.columns if c != "secrets"]
    return joined.select(*kept, F.coalesce("secrets", empty).alias("secrets"))


def masked(text: Column, secrets: Column) -> Column:
    """The text with every live secret replaced by a mask; overlapping ones share one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(MASK)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        rest = F.substr(text, state["at"] + 1, F.length(text))
        return F.concat(F.array_join(state["parts"], ""), rest)

    live = F.filter(secrets, lambda s: s["live"])
    return F.when(F.size(live) > 0, F.aggregate(live, start, step, finish)).otherwise(text)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
