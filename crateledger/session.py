"""SparkSession construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs: adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured below the threshold),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crateledger", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """A folder on storage every executor can see.

    Uses the cluster's ``spark.checkpoint.dir`` when set, else the SQL
    warehouse folder. On a cluster the latter must not be a local path: each
    executor would write to a disk of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        local = root.startswith(("/", "file:")) or ":" not in root
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                             f"the warehouse folder {root} is local to each machine")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/crateledger/{purpose}-{uuid.uuid4().hex[:12]}"
