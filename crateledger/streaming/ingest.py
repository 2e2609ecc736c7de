"""Continuous ingest of export batches into the raw tables.

Export files land in a folder; a file stream reads them with the export's
declared schema, applies the same typing as the batch ingest and appends to a
Parquet table through the file sink. The source offsets and the sink's commit
log live in the checkpoint folder, so a stopped job restarts where it left
off and every landed row reaches the table exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crateledger.sources import exports
from crateledger.sources.schemas import EXPORTS


def run_ingest_stream(
    spark: SparkSession,
    export_name: str,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file landed so far, then stop.

    Running it again later picks up only files landed since; the checkpoint
    records which files and which output were committed.
    """
    reader = spark.readStream.schema(EXPORTS[export_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = transform(reader.parquet(landing_dir))
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_order_lines_stream(spark, landing_dir, table_dir, checkpoint_dir, max_files_per_trigger=None) -> None:
    """Sales-line export batches into the raw sales table."""
    run_ingest_stream(spark, "order_lines", landing_dir, table_dir, checkpoint_dir, exports.ingest_order_lines,
                      max_files_per_trigger)


def ingest_load_freight_stream(spark, landing_dir, table_dir, checkpoint_dir, max_files_per_trigger=None) -> None:
    """Load export batches into the raw freight table."""
    run_ingest_stream(spark, "load_freight", landing_dir, table_dir, checkpoint_dir, exports.ingest_load_freight,
                      max_files_per_trigger)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a stream-written table (the sink's log decides)."""
    return spark.read.parquet(table_dir)
