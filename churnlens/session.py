"""Spark session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions, and dates are
# computed in UTC whatever the machine's zone is.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "churnlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster that would
    lose state when an executor or the driver host goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Use the configured checkpoint folder, or else ``default``, or else one
    beside the warehouse's tables, which all executors reach as well."""
    default = default or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(default)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
