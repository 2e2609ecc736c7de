"""Tables written once to shared storage and read back."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateledger.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from the same committed rows, whatever executors
    are lost, and nothing upstream is computed twice.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, used: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with all columns but ``used`` renamed, and the columns that name them back.

    In between, an operation can add columns of any name.
    """
    names = [c if c in used else f"_kept_{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(now).alias(name) for now, name in zip(names, df.columns)]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
