"""Session-level helpers: where jobs keep their own tables and checkpoints.

Stateful jobs (loads, merges, versioned tables, materialized aggregates) write under one
shared work root.  On a cluster that root is the folder the cluster names in
``spark.checkpoint.dir``; it must live on a shared file system (HDFS, S3, ABFS...), never
on one machine's local disk.  Only a local-mode session without that setting gets a
fresh scratch folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder of the cluster")
        root = tempfile.mkdtemp(prefix="salesyard-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name no earlier run has used, under the work root; Spark creates it on write."""
    return f"{work_root(spark)}/salesyard/{label}-{uuid.uuid4().hex[:12]}"
