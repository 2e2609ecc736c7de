"""One job per operation: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateledger.llm import decontamination, fingerprints, html_text, mixing, near_duplicates, packing, quality, sharding
from crateledger.llm import source_divergence, token_files, topk, toxicity
from crateledger.session import new_run_dir


def byte_tokenizer() -> str:
    """The byte-level tokenizer's file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.taken_words(_read(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_read(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return topk.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    path = new_run_dir(spark, "shards")
    sharding.write_shards(_read(spark, folder, "documents"), path, 40)
    return sharding.read_shards(spark, path).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.predictions(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_read(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_read(spark, folder, "documents"), byte_tokenizer(), keep_ids=False)


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.predictions(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    target = new_run_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, folder, "documents"), target, byte_tokenizer())
    return token_files.read_token_files(spark, target)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints.edit_robustness(_read(spark, folder, "documents"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark item."""
    return decontamination.benchmark_hits(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence.source_divergence(_read(spark, folder, "documents"))
