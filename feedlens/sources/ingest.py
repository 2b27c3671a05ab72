"""Load raw logs with a declared schema and store them by validity and event date.

A stored log is one folder: ``valid=true`` holds the valid rows and ``valid=false``
the quarantine, whose rows carry a reason. Both are partitioned by UTC event
date, so later jobs that read a date range prune whole folders. Each load reads
its source once and replaces the whole stored log, so rows that a correction
removed from the source are gone from the log too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import is_valid_time, utc_date
from feedlens.sources import sinks
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, POSTS_SCHEMA, read_events


def _reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for ok, label in checks:
        expr = F.when(~ok, F.lit(label)) if expr is None else expr.when(~ok, F.lit(label))
    return expr


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every input row with ``event_date``, ``valid`` and the first failed check as ``reason``."""
    checks = [(F.col("user_id").isNotNull(), "missing user_id"),
              (F.col("time").isNotNull(), "missing time"),
              (F.coalesce(is_valid_time("time"), F.lit(False)), "unset clock"),
              (F.coalesce(F.col("action").isin("view", "like"), F.lit(False)), "unknown action")]
    reason = _reason(checks)
    return feed.select(*feed.columns, utc_date("time").alias("event_date"),
                       reason.isNull().alias("valid"), reason.alias("reason"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """As :func:`classify_feed`; a null receiver does not make a message invalid."""
    checks = [(F.col("user_id").isNotNull(), "missing user_id"),
              (F.col("time").isNotNull(), "missing time"),
              (F.coalesce(is_valid_time("time"), F.lit(False)), "unset clock")]
    reason = _reason(checks)
    return messages.select(*messages.columns, utc_date("time").alias("event_date"),
                           reason.isNull().alias("valid"), reason.alias("reason"))


def _store(spark: SparkSession, classified: DataFrame, path: str) -> DataFrame:
    (classified.hint("rebalance", "valid", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("valid", "event_date").parquet(path))
    return spark.read.schema(classified.schema).parquet(path).select(*[c for c in classified.columns if c != "reason"])


def ingest_feed_actions(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Load the feed log into the stored log at ``path``.

    Returns what is stored: one row per input row with ``event_date`` and ``valid``.
    """
    return _store(spark, classify_feed(read_events(spark, source, FEED_SCHEMA)), path)


def ingest_message_actions(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Load the message log into the stored log at ``path``, as :func:`ingest_feed_actions`."""
    return _store(spark, classify_messages(read_events(spark, source, MESSAGE_SCHEMA)), path)


def stored_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored log with the columns of ``schema`` and ``event_date``, for any operator that takes the raw log.

    Quarantined rows are included, as in the raw log: a user with an unknown
    action was active that day. Operators drop rows without a clock themselves
    and prune by ``event_date``.
    """
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("valid", T.BooleanType()),
                                           T.StructField("event_date", T.DateType())])).parquet(path).drop("valid")


def ingest_posts(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Store one row per post; repeated rows of a post are identical, so any copy is kept."""
    raw = read_events(spark, source, POSTS_SCHEMA)
    sinks.overwrite_table(raw.dropDuplicates(["post_id"]), table_path)
    return spark.read.schema(POSTS_SCHEMA).parquet(table_path)
