"""Idempotent writers: partition overwrite, keyed outbox appends and a day ledger.

A job may be retried after any failure, so every writer here leaves the same
stored result when it runs twice with the same input.
"""

from __future__ import annotations

import datetime as dt
import random
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, PySparkException

from feedlens.session import materialize

# How often a text is written anew when other runs write at the same moment.
OUTBOX_TRIES = 10

SLICE_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in
      ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")],
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("text", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("run_id", T.StringType()),
])


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its schema; an absent table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty partitioned table at ``path`` if nothing is stored there yet."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException:
        (spark.createDataFrame([], schema).write.mode("append")
         .partitionBy(*partition_by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole stored table."""
    df.write.mode("overwrite").parquet(path)


def not_stored(spark: SparkSession, df: DataFrame, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The rows of ``df`` whose key is not stored yet."""
    existing = read_stored(spark, path, schema).select(*keys)
    return df.join(existing, [df[k].eqNullSafe(existing[k]) for k in keys], "left_anti")


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
               schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows of ``df`` whose key is not stored yet (at-most-once per key)."""
    fresh = not_stored(spark, df, path, keys, schema)
    fresh.select(*[f.name for f in schema.fields]).write.mode("append").partitionBy(*partition_by).parquet(path)


def write_outbox(spark: SparkSession, texts: DataFrame, path: str) -> None:
    """Deliver report and alert texts as rows keyed by (kind, key, metric).

    Chat delivery is replaced by a table that a sender process reads; a rerun
    for the same key adds nothing.

    Spark clears the folder's temporary files after every write, also those of another run that writes at
    the same moment. A write is therefore repeated until all its texts are stored.
    """
    rows, keys = materialize(texts.select(*[f.name for f in OUTBOX_SCHEMA.fields])), ["kind", "key", "metric"]
    for left in reversed(range(OUTBOX_TRIES)):
        try:
            append_new(spark, rows, path, keys, OUTBOX_SCHEMA)
            if not_stored(spark, rows, path, keys, OUTBOX_SCHEMA).isEmpty():
                return
        except (Py4JJavaError, PySparkException):
            if not left:
                raise
        time.sleep(random.uniform(0, 2))
    raise RuntimeError(f"other runs kept removing the texts written to {path}")


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The texts to send, one for each (kind, key, metric).

    Two runs at the same moment can both find a key missing and store its text twice; a sender that reads the
    outbox here still sends one.
    """
    return read_stored(spark, path, OUTBOX_SCHEMA).groupBy("kind", "key", "metric").agg(F.min("text").alias("text"))


def write_daily_slices(df: DataFrame, path: str, day: dt.date) -> None:
    """Replace the partition of ``day`` with the slices in ``df``, also when there are none."""
    overwrite_table(df.where(F.col("event_date") == F.lit(day)).drop("event_date"), f"{path}/event_date={day}")
