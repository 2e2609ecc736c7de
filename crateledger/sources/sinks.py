"""Writing layer tables: each write replaces the table as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    A rerun on the same input gives the same table. Spark deletes the old files
    before it commits the new ones: a run that stops in between leaves no
    table, and its phase has to be run again. ``partition_by`` (for example year and month of a fact)
    lets later reads prune partitions by their filters.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
