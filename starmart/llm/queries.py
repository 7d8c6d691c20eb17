"""Ready-made jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder.

Each takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    byte_bpe,
    language_id,
    language_model,
    mixing,
    quality_cascade,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    token_alignment,
    token_files,
    toxicity,
    vector_dedup,
    word_bpe,
)
from starmart.llm.common import is_held_out
from starmart.session import ensure_checkpoint_dir

TOXIC_FROM = 0.3
BLOCK_CHARS = 100_000
#: Follows each document's ids in the token files.
END_ID = 1


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the figures behind them."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_cascade.with_quality(read(spark, folder, "documents").select("doc_id", "text"), measures=measures)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of each document when sources are mixed by the square root of their size."""
    docs = read(spark, folder, "documents")
    shares = mixing.tempered_shares(docs)
    mixed = mixing.with_slots(docs.select("doc_id", "source", F.length("text").alias("chars")), shares, BLOCK_CHARS, F.col("chars"))
    return mixed.select("doc_id", "source", "chars", "mix_slot", "mix_place.*")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from labelled documents outside the held-out quarter."""
    rows = toxicity.training_rows(docs, labels.where(~is_held_out("doc_id", 4, 2)))
    return toxicity.train(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model learned from three quarters of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, read(spark, folder, "labels")), out="score")
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), "score", predicted)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier in the corpus."""
    cut = substring_dedup.with_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return vector_dedup.near_duplicates(read(spark, folder, "embeddings"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a language model of nine tenths of them."""
    docs, held_out = read(spark, folder, "documents").select("doc_id", "text"), is_held_out("doc_id", 10, 0)
    model = language_model.train(docs.where(~held_out))
    scored = language_model.with_scores(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.with_tokens(read(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    decoded = byte_bpe.with_decoded(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds what looks like a secret, and how many of those look live."""
    found = secret_scan.scan(read(spark, folder, "documents").select("doc_id", "text", "source"))
    secrets = F.col("secrets")

    def count(kind: str):
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    names = [kind.name for kind in secret_scan.BASE_KINDS]
    base = secret_scan.listed(F.filter(secrets, lambda s: s["kind"].isin(names)))
    live = F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *map(count, names), F.sha2(base, 256).alias("base_sha256"), secret_scan.listed(secrets).alias("spans"), live)


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 3 bits."""
    found = simhash_dedup.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model learned from two thirds of them."""
    docs, held_out = read(spark, folder, "documents"), is_held_out("doc_id", 3, 1)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = language_id.train(docs.where(~held_out), ranks)
    judged = language_id.with_language(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the compressed token files, with a checksum of what was read back."""
    files = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files/{uuid.uuid4().hex}"
    encoder = word_bpe.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    token_files.write_tokens(token_files.in_order(read(spark, folder, "documents").select("doc_id", "text"), "doc_id"), encoder, files)
    found = token_files.read_tokens(spark, files)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer group and link in each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align(read(spark, folder, "documents").select("doc_id", "text"), definition, model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    digests = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")
    counted = token_alignment.with_link_counts(digests, token_alignment.vocabulary_size(model))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
