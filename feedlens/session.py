"""Session settings and the shared work folder for tables written by jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs are tuned for (session-level, reversible)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their output tables and progress logs under it. It must be a folder every
    executor can reach; the library never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/feedlens/{job}/{run_id or uuid.uuid4().hex}"


def materialize(df, job: str):
    """Write ``df`` under the checkpoint root and return it read back.

    Cuts the lineage of a small intermediate that several outputs read, so the work
    behind it runs once; the folder is shared storage, never a machine-local one.
    """
    path = job_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
