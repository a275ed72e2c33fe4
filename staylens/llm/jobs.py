"""Corpus jobs: each applies one operator to its whole table and returns one digest row per item.

A job takes ``(spark, tables_dir)``. The digests (hashes and counts) let two runs,
or two implementations, be compared without moving the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    bpe,
    decontamination,
    filter_audit,
    infilling,
    line_dedup,
    nearest,
    pii,
    quality,
    simhash,
    substring_dedup,
    token_store,
)
from staylens.llm.common import stored
from staylens.llm.words import tokenizer_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document: does it stay, and how sure are the rules?"""
    measured = quality.measured(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    return quality.judged(stored(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", "n_symbol_words"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    encoded = bpe.encoded(documents(spark, tables_dir).select("doc_id", "text"), tokenizer_path())
    decoded = bpe.decoded(encoded.select("doc_id", "token_ids"), tokenizer_path())
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as compressed token files and reads every document back from them."""
    folder = token_store.written(documents(spark, tables_dir).select("doc_id", "text"), tokenizer_path())
    return token_store.tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.grouped(documents(spark, tables_dir)).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    return substring_dedup.deduplicated(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    marked = decontamination.marked(documents(spark, tables_dir).select("doc_id", "text"), benchmark)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_dedup.deduplicated(documents(spark, tables_dir)).select("doc_id", "n_dropped_lines", "text")


def private_documents(spark: SparkSession, tables_dir: str, key: str = "staylens") -> DataFrame:
    """Every document with stand-ins for personal data. Production runs pass a secret key."""
    return pii.pseudonymized(documents(spark, tables_dir), key).select("doc_id", "n_entities", "text")


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, and the text restored from it, as digests."""
    examples = infilling.infilling_examples(documents(spark, tables_dir).select("doc_id", "text"))
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order they could be applied in."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return filter_audit.interactions(filter_audit.outcomes(documents(spark, tables_dir), labels))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, found among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest.nearest(vectors, F.col("vec_id") % 20 == 0)
