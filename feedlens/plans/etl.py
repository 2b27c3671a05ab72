"""Nightly slice ETL, its resumable history backfill and the morning KPI report."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, utc_date, valid_rows, within_days
from feedlens.operators.activity import dimension_slices, user_day_activity
from feedlens.operators.metrics import daily_kpis, last_days
from feedlens.sources import sinks
from feedlens.sources.sinks import LEDGER_SCHEMA, SLICE_SCHEMA


def slices_for_days(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Slice rows for every UTC day from ``start`` to ``end`` in one plan.

    Units are (user, gender, os, age) combinations from that day's feed rows
    without nulls, kept when the user sent a message the same day. Both logs
    are cut to the date range at the scan.
    """
    f = within_days(feed, start, end)
    m = within_days(messages, start, end)
    units = user_day_activity(f, m, audience="both")
    return dimension_slices(units).select(*SLICE_SCHEMA.fieldNames())


def daily_slices_etl(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of,
                     table_path: str) -> DataFrame:
    """Write yesterday's slices (the day before ``as_of``) as that day's partition.

    Creates the table if absent and replaces only the partition of that day,
    so a rerun leaves the table unchanged and other days are untouched.
    Returns the stored rows of the day.
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    sinks.ensure_table(spark, table_path, SLICE_SCHEMA, ("event_date",))
    sinks.write_daily_slices(slices_for_days(feed, messages, day, day), table_path, day)
    return (sinks.read_stored(spark, table_path, SLICE_SCHEMA)
            .where(F.col("event_date") == F.lit(day)).select(*SLICE_SCHEMA.fieldNames()))


def slice_history_backfill(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of,
                           table_path: str, chunk_days: int = 14,
                           stop_after_chunks: int | None = None) -> DataFrame:
    """Rebuild the slice table for every complete day, resumably.

    Days run in chunks of ``chunk_days``; each chunk is one Spark job that
    replaces its day partitions and then records the days in a ledger next to
    the table. A restart reads the ledger and skips finished days. A chunk that
    was written but not recorded is simply rewritten, which changes nothing.
    ``stop_after_chunks`` ends the run early (used to exercise a restart).
    """
    last = as_date(as_of) - dt.timedelta(days=1)
    first_row = valid_rows(feed).where(F.col("time") < F.lit(dt.datetime.combine(
        as_date(as_of), dt.time(), dt.timezone.utc))).agg(F.min("time").alias("t")).first()
    sinks.ensure_table(spark, table_path, SLICE_SCHEMA, ("event_date",))
    if first_row is None or first_row["t"] is None:
        return sinks.read_stored(spark, table_path, SLICE_SCHEMA).select(*SLICE_SCHEMA.fieldNames())
    first = spark.range(1).select(utc_date(F.lit(first_row["t"])).alias("d")).first()["d"]
    ledger_path = table_path.rstrip("/") + "_finished_days"
    done = {r["event_date"] for r in sinks.read_stored(spark, ledger_path, LEDGER_SCHEMA)
            .select("event_date").distinct().collect()}
    todo = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [d for d in todo if d not in done]
    run_id = uuid.uuid4().hex
    chunks = 0
    for i in range(0, len(todo), chunk_days):
        if stop_after_chunks is not None and chunks >= stop_after_chunks:
            break
        days = todo[i:i + chunk_days]
        part = slices_for_days(feed, messages, days[0], days[-1]).where(F.col("event_date").isin(days))
        sinks.overwrite_partitions(part, table_path, ("event_date",))
        sinks.append_new(spark, spark.createDataFrame([(d, run_id) for d in days], LEDGER_SCHEMA),
                         ledger_path, ["event_date"], LEDGER_SCHEMA)
        chunks += 1
    return sinks.read_stored(spark, table_path, SLICE_SCHEMA).select(*SLICE_SCHEMA.fieldNames())


def report_text() -> F.Column:
    """Summary line of one day's KPIs."""
    return F.format_string("Feed report for %s: DAU %d, views %d, likes %d, CTR %s",
                           F.date_format("day", "yyyy-MM-dd"), F.col("dau"), F.col("views"), F.col("likes"),
                           F.coalesce(F.format_number(F.bround("ctr", 3), 3), F.lit("n/a")))


def daily_kpi_report(spark: SparkSession, feed: DataFrame, as_of, outbox_path: str | None = None,
                     days: int = 7) -> DataFrame:
    """KPIs for the last ``days`` complete days; yesterday's summary goes to the outbox once."""
    kpis = daily_kpis(last_days(feed, as_of, days))
    if outbox_path:
        yesterday = as_date(as_of) - dt.timedelta(days=1)
        texts = (kpis.where(F.col("day") == F.lit(yesterday))
                 .select(F.lit("daily_report").alias("kind"), F.col("day").cast("string").alias("key"),
                         F.lit("kpis").alias("metric"), report_text().alias("text")))
        sinks.write_outbox(spark, texts, outbox_path)
    return kpis
