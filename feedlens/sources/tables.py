"""Declared schemas of the raw logs and readers that enforce them.

The app's raw tables are read with a fixed schema. A file whose columns or
types differ fails the load instead of being silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("batch", T.IntegerType()),
])

EXPERIMENTS_SCHEMA = T.StructType([
    T.StructField("exp_id", T.IntegerType()),
    T.StructField("exp_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
])

CAMPAIGNS_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("hashtag", T.StringType()),
])

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "posts": POSTS_SCHEMA,
    "event_deliveries": DELIVERY_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when a stored file does not carry the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_events(spark: SparkSession, location: str, schema: T.StructType,
                fmt: str = "parquet", options: dict[str, str] | None = None,
                strict: bool = True) -> DataFrame:
    """Read a log with a declared schema.

    With ``strict`` (the default) the file's own schema is compared with the
    declared one first; any difference in column names, order or types raises
    :class:`SchemaMismatch`. The comparison reads only file metadata.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if strict and fmt == "parquet":
        found = reader.load(location).schema
        if _shape(found) != _shape(schema):
            raise SchemaMismatch(
                f"{location}: expected {_shape(schema)}, found {_shape(found)}")
    return reader.schema(schema).load(location)


def table_path(base: str, name: str) -> str:
    """Location of a named table in a folder of Parquet files."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the app's tables from ``base`` with its declared schema."""
    return read_events(spark, table_path(base, name), SCHEMAS[name])


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_actions")


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "message_actions")


def posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "posts")


def deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_deliveries")


def experiments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "experiments")


def campaigns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "campaigns")
