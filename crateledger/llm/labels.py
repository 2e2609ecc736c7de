"""Labelled training rows, held-out rows and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Classifiers learn from at most this many labelled documents of each class.
TRAINING_ROWS = 10_000


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum; its label is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0.0 or 1.0) of up to ``rows`` documents per class.

    Taken in the order of a hash of the id, so reruns agree. Null labels and
    labels of held-out documents are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id"), F.col(label).cast("double").alias("label"))
    order = F.xxhash64("doc_id")
    sample = usable.where("label = 1").orderBy(order).limit(rows).unionByName(
        usable.where("label = 0").orderBy(order).limit(rows))
    # The sample's size is bounded by ``rows``.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
