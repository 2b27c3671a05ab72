"""Session helpers: a configured SparkSession and shared output locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for display, adaptive execution
# (coalescing and skew-join splitting at runtime) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Remove reliable checkpoint files once the DataFrames that made them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "feedlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints live under it, so they survive the
    loss of any executor. It is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables are written."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def dataset_tag(location: str) -> str:
    """A short stable name for an input folder, used to keep outputs apart."""
    name = os.path.basename(location.rstrip("/")) or "data"
    digest = hashlib.sha1(location.encode("utf-8")).hexdigest()[:8]
    return f"{name}-{digest}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for a derived table that several branches of one job read (for
    example experiment units feeding many tests), so the raw log is scanned
    once. The files go to the shared checkpoint folder, so they survive the
    loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys: str):
    """Hash-partition ``df`` by ``keys`` into the session's shuffle partition count.

    Before a Python-heavy grouped stage (one model fit per group) this keeps
    the groups on many tasks; adaptive execution would otherwise merge the
    small shuffle output into one task and fit every group serially.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
