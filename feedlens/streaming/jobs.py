"""Streaming jobs over the feed and message logs.

Each job reads the logs with ``readStream``, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` with idempotent table
writes, so a micro-batch replayed after a failure or a restart leaves the
stored result unchanged.

Quarter-hour jobs count each micro-batch with ordinary aggregations, which spill to disk, so a backlog
of months fits. Buckets that no later row can change are stored at once. Only the counts per user of the
last hours are kept for the next micro-batch, beside the checkpoint, however long a job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import bucket_start, is_like, is_view, safe_ratio, utc_minute, valid_rows, with_day
from feedlens.functions.frames import evenly, scalar
from feedlens.operators.anomaly import alert_text, iqr_bands, relative_change, to_long, verdict
from feedlens.sources import sinks
from feedlens.sources.tables import DELIVERY_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA

BUCKET_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    *[T.StructField(c, T.LongType()) for c in ("feed_users", "likes", "views")],
    T.StructField("ctr", T.DoubleType()),
    *[T.StructField(c, T.LongType()) for c in ("messages", "messenger_users")],
])

VERDICT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("up", T.DoubleType()), T.StructField("is_alert", T.BooleanType()),
])

BATCH_ID = T.StructField("batch_id", T.LongType())
STORED_BUCKET_SCHEMA = T.StructType([*BUCKET_SCHEMA.fields, BATCH_ID])
STORED_VERDICT_SCHEMA = T.StructType([*VERDICT_SCHEMA.fields, T.StructField("deviation", T.DoubleType()), BATCH_ID])

OPEN_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("is_feed", T.BooleanType()),
    *[T.StructField(c, T.LongType()) for c in ("user_id", "n", "likes", "views")],
    T.StructField("last_time", T.TimestampType()), BATCH_ID, T.StructField("slot", T.IntegerType()),
])

# How far behind the largest event time a row may be and still be counted.
LATENESS = dt.timedelta(hours=2)

KPI_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("dau", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
])

PARTIAL_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("likes", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


def read_log_stream(spark: SparkSession, location: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a log: one file, a folder of part files or a glob of them."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(location)


def tagged_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid rows of both logs as one stream; ``is_feed`` tells them apart."""
    f = valid_rows(feed).select("time", F.lit(True).alias("is_feed"), "user_id", "action")
    m = valid_rows(messages).select("time", F.lit(False).alias("is_feed"), "user_id",
                                    F.lit(None).cast("string").alias("action"))
    return f.unionByName(m)


def user_counts(rows: DataFrame) -> DataFrame:
    """Counts per bucket, log and user, from rows that hold such counts."""
    return rows.groupBy("ts", "is_feed", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "likes", "views")], F.max("last_time").alias("last_time"))


def _open_path(checkpoint: str) -> str:
    return f"{checkpoint}/open_buckets"


def open_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts of the buckets that still take rows, as the last micro-batch left them."""
    held = sinks.read_stored(spark, _open_path(checkpoint), OPEN_SCHEMA)
    return held.where(F.col("batch_id") == F.lit(scalar(held, F.max("batch_id"))))


def close_buckets(events: DataFrame, batch_id: int, checkpoint: str, minutes: int, lateness: dt.timedelta) -> DataFrame:
    """Counts of the buckets that no later row can change; those of the others are kept for the next micro-batch.

    A row is too late if the largest time of all earlier micro-batches, over both logs, lies
    ``lateness`` or more past the end of its bucket. Open counts lie in two slots in turn: a micro-batch
    reads one and replaces the other, so a repeated one finds what it had found before.
    """
    path = _open_path(checkpoint)
    held = sinks.read_stored(events.sparkSession, path, OPEN_SCHEMA).where(
        (F.col("slot") == (batch_id - 1) % 2) & (F.col("batch_id") == batch_id - 1)).drop("batch_id", "slot")
    # The bucket of the largest event time is always open, so this is the largest time of all earlier micro-batches.
    before = scalar(held, F.max(F.unix_micros("last_time")))
    new = events.agg(F.max(F.unix_micros("time")).alias("last"), F.count(F.lit(1)).alias("n")).first()
    now = max((t for t in (before, new["last"]) if t is not None), default=None)
    wait = (int(minutes) * 60 + int(lateness.total_seconds())) * 10**6

    def is_open(at: int | None) -> Column:
        return F.lit(True) if at is None else F.unix_micros("ts") + wait > at

    rows = events.select(
        bucket_start("time", minutes).alias("ts"), "is_feed", "user_id", F.lit(1).cast("bigint").alias("n"),
        *[F.when(hit, 1).otherwise(0).cast("bigint").alias(c) for c, hit in (("likes", is_like()), ("views", is_view()))],
        F.col("time").alias("last_time")).where(is_open(before)).unionByName(held)
    kept = user_counts(rows.where(is_open(now))).withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("slot", F.lit(batch_id % 2))
    sinks.overwrite_partitions(kept.select(*OPEN_SCHEMA.fieldNames()), path, ("slot",))
    # A backlog has about as many users and buckets as rows: to count them before they are dealt out would only fill memory.
    return user_counts(evenly(rows.where(~is_open(now)), new["n"], "ts", "is_feed", "user_id"))


def bucket_metrics(counts: DataFrame) -> DataFrame:
    """The six metrics per bucket from ``user_counts``; buckets that miss either log are left out."""
    def total(name: str, of_feed: bool) -> Column:
        return F.sum(F.when(F.col("is_feed") == of_feed, F.col(name)))
    named = F.col("user_id").isNotNull()
    buckets = counts.groupBy("ts").agg(
        F.count_if(F.col("is_feed") & named).alias("feed_users"), total("likes", True).alias("likes"), total("views", True).alias("views"),
        total("n", False).alias("messages"), F.count_if(~F.col("is_feed") & named).alias("messenger_users"))
    return (buckets.where(F.col("likes").isNotNull() & (F.col("messages") > 0))
            .withColumn("ctr", safe_ratio("likes", "views", 3)).select(*BUCKET_SCHEMA.fieldNames()))


def store_buckets(closed: DataFrame, batch_id: int, sink_path: str) -> None:
    """Store the buckets that a micro-batch has closed under its id; a replayed batch replaces what it had written."""
    sinks.overwrite_partitions(bucket_metrics(closed).withColumn("batch_id", F.lit(batch_id).cast("bigint")), sink_path, ("batch_id",))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def append_closed_buckets(spark: SparkSession, events: DataFrame, sink_path: str, checkpoint: str, minutes: int = 15,
                          lateness: dt.timedelta = LATENESS) -> None:
    """Take the new events of a stream and append each bucket to ``sink_path`` once, when no later row can count."""
    sinks.ensure_table(spark, sink_path, STORED_BUCKET_SCHEMA, ("batch_id",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_buckets(close_buckets(batch, batch_id, checkpoint, minutes, lateness), batch_id, sink_path)

    _run(events, handle, checkpoint)


def current_buckets(spark: SparkSession, sink_path: str, checkpoint: str, minutes: int = 15) -> DataFrame:
    """All stored buckets, and those that have ended but still take late rows."""
    stored = sinks.read_stored(spark, sink_path, STORED_BUCKET_SCHEMA).select(*BUCKET_SCHEMA.fieldNames())
    held = open_counts(spark, checkpoint)
    # The bucket of the largest event time has not ended, so it is always held.
    now = scalar(held, F.max(F.unix_micros("last_time")))
    return stored if now is None else stored.unionByName(bucket_metrics(held.where(F.unix_micros("ts") + int(minutes) * 60 * 10**6 <= now)))


def stream_intraday_metrics(spark: SparkSession, feed: DataFrame, messages: DataFrame, sink_path: str,
                            checkpoint: str, minutes: int = 15, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The six metrics of every bucket that has ended, from streams of both logs."""
    append_closed_buckets(spark, tagged_events(feed, messages), sink_path, checkpoint, minutes, lateness)
    return current_buckets(spark, sink_path, checkpoint, minutes)


def delivered_events(deliveries: DataFrame) -> DataFrame:
    """Valid rows of a queue that carries both services."""
    known = valid_rows(deliveries).where(F.col("service").isin("feed", "message"))
    return known.select("time", (F.col("service") == "feed").alias("is_feed"), "user_id", "action")


def stream_deliveries(spark: SparkSession, deliveries: DataFrame, landing_path: str, sink_path: str, checkpoint: str,
                      minutes: int = 15, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The six metrics from a recorded queue, one micro-batch for each delivery in order of its number ``batch``.

    A delivery is stored whole in its own folder under ``landing_path`` before the stream sees it, so its
    rows are judged by earlier deliveries alone. A restart first finishes the delivery it finds there, then
    goes on with the next number.
    """
    schema = T.StructType([f for f in DELIVERY_SCHEMA.fields if f.name != "batch"] + [DELIVERY_SCHEMA["batch"]])
    sinks.ensure_table(spark, landing_path, schema, ("batch",))

    def take() -> None:
        events = delivered_events(spark.readStream.schema(schema).parquet(landing_path))
        append_closed_buckets(spark, events, sink_path, checkpoint, minutes, lateness)

    take()
    landed = scalar(sinks.read_stored(spark, landing_path, schema), F.max("batch"))
    waiting = deliveries if landed is None else deliveries.where(F.col("batch") > landed)
    # One number for each delivery, some tens a day.
    for number in sorted(r["batch"] for r in waiting.select("batch").distinct().collect()):
        sinks.overwrite_partitions(deliveries.where(F.col("batch") == number), landing_path, ("batch",))
        take()
    return current_buckets(spark, sink_path, checkpoint, minutes)


def judge_buckets(spark: SparkSession, batch_id: int, bucket_path: str, verdict_path: str,
                  outbox_path: str | None, a: float = 4.0, n: int = 5) -> None:
    """Judge the buckets stored by one micro-batch, writing its verdicts and one text per alert.

    A smoothed band looks back over ``n`` + 2 buckets, so only these are read
    besides the new ones. Verdicts are kept under the batch id and texts under
    their bucket and metric, so a replayed batch repeats neither.
    """
    buckets = sinks.read_stored(spark, bucket_path, STORED_BUCKET_SCHEMA)
    earlier = buckets.where(F.col("batch_id") < batch_id).orderBy(F.col("ts").desc()).limit(n + 2)
    recent = earlier.unionByName(buckets.where(F.col("batch_id") == batch_id))
    banded = relative_change(iqr_bands(to_long(recent, ids=("ts", "batch_id")), a=a, n=n, causal=True))
    judged = (banded.where((F.col("batch_id") == batch_id) & F.col("low").isNotNull() & F.col("up").isNotNull())
              .withColumn("is_alert", verdict()).withColumnRenamed("change", "deviation"))
    sinks.overwrite_partitions(judged.select(*STORED_VERDICT_SCHEMA.fieldNames()), verdict_path, ("batch_id",))
    if outbox_path:
        alerts = (sinks.read_stored(spark, verdict_path, STORED_VERDICT_SCHEMA)
                  .where((F.col("batch_id") == batch_id) & F.col("is_alert"))
                  .select(F.lit("stream_alert").alias("kind"), utc_minute("ts", "T").alias("key"),
                          "metric", alert_text("Stream alert").alias("text")))
        sinks.write_outbox(spark, alerts, outbox_path)


def stream_intraday_alerts(spark: SparkSession, feed: DataFrame, messages: DataFrame, bucket_path: str,
                           verdict_path: str, outbox_path: str | None, checkpoint: str, minutes: int = 15,
                           a: float = 4.0, n: int = 5) -> DataFrame:
    """Judge each bucket once, as soon as it closes; returns every stored verdict.

    An alert cannot wait for late rows: those that arrive after their bucket has
    been judged do not change it.
    """
    sinks.ensure_table(spark, bucket_path, STORED_BUCKET_SCHEMA, ("batch_id",))
    sinks.ensure_table(spark, verdict_path, STORED_VERDICT_SCHEMA, ("batch_id",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_buckets(close_buckets(batch, batch_id, checkpoint, minutes, dt.timedelta(0)), batch_id, bucket_path)
        judge_buckets(batch.sparkSession, batch_id, bucket_path, verdict_path, outbox_path, a, n)

    _run(tagged_events(feed, messages), handle, checkpoint)
    return sinks.read_stored(spark, verdict_path, STORED_VERDICT_SCHEMA).select(*VERDICT_SCHEMA.fieldNames())


def upsert_daily_kpis(spark: SparkSession, batch: DataFrame, batch_id: int, partial_path: str,
                      sink_path: str) -> None:
    """Fold one micro-batch of feed rows into the per-day KPI table.

    The batch is reduced to per-(day, user) partial counts stored under its
    batch id, so a replayed batch overwrites its own partials. The KPIs of
    every day the batch touched are then recomputed from all partials of that
    day and replace that day's partition; late rows update their own day.
    """
    partial = (with_day(valid_rows(batch)).groupBy("day", "user_id")
               .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
               .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    sinks.overwrite_partitions(partial.select(*PARTIAL_SCHEMA.fieldNames()), partial_path, ("day", "batch_id"))
    touched = [r["day"] for r in sinks.read_stored(spark, partial_path, PARTIAL_SCHEMA)
               .where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    if not touched:
        return
    parts = sinks.read_stored(spark, partial_path, PARTIAL_SCHEMA).where(F.col("day").isin(touched))
    kpis = (parts.groupBy("day").agg(F.count_distinct("user_id").alias("dau"),
                                      F.sum("likes").cast("bigint").alias("likes"),
                                      F.sum("views").cast("bigint").alias("views"))
            .withColumn("ctr", safe_ratio("likes", "views")))
    sinks.overwrite_partitions(kpis.select(*KPI_SCHEMA.fieldNames()), sink_path, ("day",))


def stream_daily_kpis(spark: SparkSession, feed: DataFrame, partial_path: str, sink_path: str,
                      checkpoint: str) -> DataFrame:
    """Keep per-day feed KPIs up to date as rows arrive; returns the stored table."""
    sinks.ensure_table(spark, sink_path, KPI_SCHEMA, ("day",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_daily_kpis(batch.sparkSession, batch, batch_id, partial_path, sink_path)

    _run(feed, handle, checkpoint)
    return sinks.read_stored(spark, sink_path, KPI_SCHEMA).select(*KPI_SCHEMA.fieldNames())


def _table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream a named table; the braces make its path a glob, which may match a file or a folder."""
    return read_log_stream(spark, f"{base.rstrip('/')}/{{{name}.parquet}}", schema)


def feed_stream(spark: SparkSession, base: str) -> DataFrame:
    return _table_stream(spark, base, "feed_actions", FEED_SCHEMA)


def message_stream(spark: SparkSession, base: str) -> DataFrame:
    return _table_stream(spark, base, "message_actions", MESSAGE_SCHEMA)
