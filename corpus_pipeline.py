"""From raw documents to token ids for training, in stages.

Toxic documents go, one document stays of each group of near duplicates, live secrets are
masked, sources are mixed, and texts become token ids. Each stage is written before the next
reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, mixing, secret_scan, simhash_dedup, toxicity
from starmart.llm.common import stored
from starmart.llm.queries import BLOCK_CHARS, TOXIC_FROM, read, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject; those without text stay."""
    model = toxicity_model(docs, read(spark, folder, "labels"))
    scored = toxicity.with_toxicity(docs, model, out="_toxicity")
    return scored.where((F.col("_toxicity") < TOXIC_FROM) | (F.length(F.coalesce("text", F.lit(""))) == 0)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return simhash_dedup.without_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked unless they are widely copied examples."""
    found = secret_scan.scan(docs).withColumn("_text", secret_scan.masked(F.col("text"), F.col("secrets")))
    changed = {"text": F.col("_text"), "n_chars": F.col("n_chars") + F.length("_text") - F.length("text")}
    masked = F.exists("secrets", lambda s: s["live"])
    return found.select(*(F.when(masked, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in the order of the mix: file by file and row by row."""
    mixed = mixing.with_slots(docs, mixing.tempered_shares(docs), BLOCK_CHARS, F.length("text"))
    return mixing.in_mixed_order(mixed).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, whether they decode to its text, and its place in the mix.

    ``shard`` and ``shard_row`` give the order of the files read; they are null for rows that
    come from no file.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_name").alias("shard"), F.col("_metadata.row_index").alias("shard_row"))
    except AnalysisException:
        placed = docs.select("*", F.lit(None).cast("string").alias("shard"), F.lit(None).cast("long").alias("shard_row"))
    ranks = byte_bpe.read_ranks()
    tokens = byte_bpe.with_decoded(byte_bpe.with_tokens(placed, ranks), ranks)
    lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "shard", "shard_row", "tokens", lossless.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
