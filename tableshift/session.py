"""Session helpers: settings, the shared work folder, and a ready session.

Library code never assumes a machine-local folder. Anything it writes for its
own use (staging copies, stream checkpoints, default targets) goes under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def setting(spark: SparkSession, key: str, default=None):
    """A session setting, or ``default`` when it is unset."""
    value = spark.conf.get(key, None)
    return default if value is None or value == "" else value


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, staging and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, which
    is then also registered as its checkpoint folder.
    """
    configured = setting(spark, CHECKPOINT_DIR_KEY)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="tableshift-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/tableshift/{purpose}/{uuid.uuid4().hex}"


def build_session(app_name: str = "tableshift", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    and its skew handling splits oversized shuffle partitions. The web UI is
    off: jobs are meant to run unattended. ``checkpoint_dir`` names the
    shared folder when the cluster does not set ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.parquet.enableVectorizedReader", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    return builder.getOrCreate()
