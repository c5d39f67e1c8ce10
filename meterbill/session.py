"""Session settings and the shared work folder of a billing job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every billing job relies on: zone-free times, adaptive joins that split
# hot subscriptions, and exact decimal arithmetic that fails instead of truncating.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

WORK_DIR_CONF = "spark.meterbill.workDir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a running session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "meterbill") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share for intermediate tables and outputs.

    Taken from ``spark.meterbill.workDir`` or the session's checkpoint folder
    (``spark.checkpoint.dir``). Only a local-mode session without either gets a
    fresh temporary folder, which is then also made its checkpoint folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint)
        return checkpoint
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir or spark.meterbill.workDir"
        )
    folder = tempfile.mkdtemp(prefix="meterbill-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df, name: str):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes ``df`` once (a
    reliable RDD checkpoint computes it twice unless cached), keeps columnar
    storage, and makes a later ``count()`` a metadata read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
