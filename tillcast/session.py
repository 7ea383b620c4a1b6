"""Spark session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, adaptive execution (runtime
# coalescing and skew-join splitting) and the UI off for batch runs.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Merges prune the stored table to the touched partitions even when their list is too long to broadcast.
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tillcast", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their lineage cuts, streaming checkpoints and default outputs
    there, so that every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tillcast/{job}-{uuid.uuid4().hex[:12]}"
