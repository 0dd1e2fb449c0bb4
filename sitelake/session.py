"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Target size of one scan split and one shuffle partition: large enough to keep task counts sane,
#: small enough to sort and aggregate in executor memory without heavy spilling.
PARTITION_BYTES = 256 * 1024 * 1024


def partition_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES, min_partitions: int = 200) -> dict:
    """Scan split size and initial shuffle partition count for jobs reading ``input_bytes``.

    Adaptive execution then coalesces small shuffle partitions and splits
    skewed ones, so the initial count only needs to be large enough.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app: str = "sitelake", input_bytes: int | None = None,
                  **conf: str) -> SparkSession:
    """Return a session with the settings every sitelake job relies on (UTC, AQE).

    With ``input_bytes`` (the size of the tables a run reads) split and
    shuffle partition sizes are derived from :func:`partition_settings`;
    explicit ``conf`` entries win.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    sizing = partition_settings(input_bytes) if input_bytes else {}
    for key, value in {**DEFAULTS, **sizing, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; a job that needs one fails
    rather than falling back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/DataFrame checkpoints at ``spark.checkpoint.dir`` and return it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared work root for one run's outputs."""
    return os.path.join(work_root(spark), "sitelake", kind, uuid.uuid4().hex)
