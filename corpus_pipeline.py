"""From collected documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables that holds the labels. Null and empty texts and repeated
rows pass the filters like others (one row of a doc_id is left after near
duplicates; rows without one all stay); columns of any name keep their values;
an empty table gives no pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateledger.llm import mixing, near_duplicates, packing, quality, toxicity
from crateledger.llm.jobs import byte_tokenizer
from crateledger.llm.storage import set_aside
from crateledger.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity grammar doesn't reject."""
    kept, names = set_aside(docs, {"doc_id", "text"})
    scored = toxicity.score_toxicity(kept, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("toxicity") < 0.5).select(*names)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality rules don't reject."""
    kept, names = set_aside(docs, {"doc_id", "text"})
    scored = quality.score_quality(kept, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("quality") >= 0.3).select(*names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources meet their target shares; some come more than once."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens, with their ids."""
    return packing.pack(docs, byte_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_run_dir(spark, f"corpus-{uuid.uuid4().hex[:6]}")
    for i, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
