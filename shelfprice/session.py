"""Session settings and the shared work folder.

Jobs that write tables (history appends, snapshot exports, refresh state
versions, stream checkpoints) put them under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a job
never overwrites or removes anything it did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew splits),
# naive local timestamps, Arrow for the few Python passes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app: str = "shelfprice", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) and
    visible to every executor; a machine-local folder is only acceptable when
    driver and executors are one process.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="shelfprice-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared work folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    # the checkpoint dir gets its own uuid child; write beside it in the parent
    base = root.rstrip("/")
    path = f"{base}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
    local = _strip_scheme(path)
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
    return path
