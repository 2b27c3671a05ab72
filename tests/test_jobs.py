"""Stored jobs: reruns change nothing, other partitions stay, restarts resume."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.plans import alerts, etl
from feedlens.sources import ingest, sinks, tables
from tests import rows as R
from tests.helpers import assert_same_rows, rows_of_spark


def _slices(spark, path):
    return rows_of_spark(sinks.read_stored(spark, path, sinks.SLICE_SCHEMA).select(*sinks.SLICE_SCHEMA.fieldNames()))


def test_daily_etl_rerun_and_other_days(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/slices"
    feed, msgs = tables.feed(spark, sf001), tables.messages(spark, sf001)
    etl.daily_slices_etl(spark, feed, msgs, "2025-04-27", path)
    first = _slices(spark, path)
    etl.daily_slices_etl(spark, feed, msgs, "2025-04-28", path)
    etl.daily_slices_etl(spark, feed, msgs, "2025-04-28", path)
    after = _slices(spark, path)
    assert {r for r in after if r[0] == dt.date(2025, 4, 26)} == set(first)
    day = [r for r in after if r[0] == dt.date(2025, 4, 27)]
    assert len(day) == len(set(day)) and day
    assert_same_rows(day, rows_of_spark(etl.slices_for_days(feed, msgs, "2025-04-27", "2025-04-27")), "day")


def test_backfill_resumes_without_duplicates(spark, tiny, scratch_dir):
    path = f"{scratch_dir}/history"
    feed, msgs = tables.feed(spark, tiny), tables.messages(spark, tiny)
    etl.slice_history_backfill(spark, feed, msgs, "2025-04-28", path, chunk_days=5, stop_after_chunks=2)
    partial = _slices(spark, path)
    etl.slice_history_backfill(spark, feed, msgs, "2025-04-28", path, chunk_days=5)
    resumed = _slices(spark, path)
    clean_path = f"{scratch_dir}/clean"
    etl.slice_history_backfill(spark, feed, msgs, "2025-04-28", clean_path, chunk_days=7)
    assert_same_rows(resumed, _slices(spark, clean_path), "resume")
    assert set(partial) <= set(resumed)
    ledger = spark.read.parquet(path + "_finished_days")
    assert ledger.count() == ledger.select("event_date").distinct().count()


def test_ingest_splits_every_row_once(spark, odd, scratch_dir):
    src = tables.table_path(odd, "feed_actions")
    raw = spark.read.parquet(src)
    first = rows_of_spark(ingest.ingest_feed_actions(spark, src, f"{scratch_dir}/feed"))
    out = ingest.ingest_feed_actions(spark, src, f"{scratch_dir}/feed")
    assert len(first) == raw.count() == out.count()
    assert_same_rows(rows_of_spark(out), first, "rerun")
    bad = spark.read.parquet(f"{scratch_dir}/feed/valid=false")
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert out.where("valid").where(~F.col("action").isin("view", "like")).count() == 0
    cols = raw.columns
    assert_same_rows(rows_of_spark(out.select(*cols)), rows_of_spark(raw), "rows")


def test_ingest_rejects_a_different_schema(spark, scratch_dir):
    import pytest
    from feedlens.sources.tables import SchemaMismatch
    path = f"{scratch_dir}/wrong"
    spark.createDataFrame([(1, "x")], "user_id int, action string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        ingest.ingest_feed_actions(spark, path, f"{scratch_dir}/f")


def test_posts_ingest_collapses_copies(spark, odd, scratch_dir):
    n = ingest.ingest_posts(spark, tables.table_path(odd, "posts"), f"{scratch_dir}/posts").count()
    raw = spark.read.parquet(tables.table_path(odd, "posts"))
    assert n == raw.select("post_id").distinct().count()
    ingest.ingest_posts(spark, tables.table_path(odd, "posts"), f"{scratch_dir}/posts")
    assert spark.read.parquet(f"{scratch_dir}/posts").count() == n


def test_report_and_alert_outbox_write_once(spark, sf001, scratch_dir):
    box = f"{scratch_dir}/outbox"
    feed, msgs = tables.feed(spark, sf001), tables.messages(spark, sf001)
    for _ in range(2):
        etl.daily_kpi_report(spark, feed, "2025-04-28", box)
        out = alerts.intraday_alert_scan(spark, feed, msgs, "2025-04-28 13:40", box)
    texts = spark.read.parquet(box)
    assert texts.where("kind = 'daily_report'").count() == 1
    assert texts.where("kind = 'alert'").count() == out.where("is_alert").count()
    assert texts.groupBy("kind", "key", "metric").count().where("count > 1").count() == 0


def test_alert_scan_on_made_up_outage(spark, scratch_dir):
    # Twelve steady quarter hours, then a collapse of views in the last closed bucket.
    base = dt.datetime(2025, 3, 4, 8, 0, tzinfo=dt.timezone.utc)
    feed_rows, msg_rows = [], []
    for b in range(13):
        views = 2 if b == 12 else 20 + (b % 3)
        for i in range(views):
            feed_rows.append((100 + i, "view", base + dt.timedelta(minutes=15 * b, seconds=i)))
        msg_rows.append((1, 2, base + dt.timedelta(minutes=15 * b)))
    out = {r["metric"]: r for r in alerts.intraday_alert_scan(
        spark, R.feed(spark, feed_rows), R.messages(spark, msg_rows), base + dt.timedelta(minutes=15 * 13 + 5)).collect()}
    assert out["views"]["is_alert"] and not out["messages"]["is_alert"]
    assert out["views"]["ts"] == (base + dt.timedelta(minutes=180)).replace(tzinfo=None)


def test_operators_read_the_stored_partitioned_log(spark, sf001, scratch_dir):
    from feedlens.operators import experiments, metrics
    ingest.ingest_feed_actions(spark, tables.table_path(sf001, "feed_actions"), f"{scratch_dir}/feed")
    ingest.ingest_message_actions(spark, tables.table_path(sf001, "message_actions"), f"{scratch_dir}/messages")
    stored = ingest.stored_log(spark, f"{scratch_dir}/feed", tables.FEED_SCHEMA)
    messages = ingest.stored_log(spark, f"{scratch_dir}/messages", tables.MESSAGE_SCHEMA)
    raw, exps = tables.feed(spark, sf001), tables.experiments(spark, sf001)
    assert_same_rows(rows_of_spark(metrics.daily_kpis(stored)), rows_of_spark(metrics.daily_kpis(raw)), "kpis")
    assert_same_rows(rows_of_spark(experiments.experiment_units(stored, exps)),
                     rows_of_spark(experiments.experiment_units(raw, exps)), "units")
    slices = etl.slices_for_days(stored, messages, "2025-04-20", "2025-04-21")
    assert "PartitionFilters: [isnotnull(event_date" in slices._jdf.queryExecution().toString()
    assert_same_rows(rows_of_spark(slices), rows_of_spark(etl.slices_for_days(
        raw, tables.messages(spark, sf001), "2025-04-20", "2025-04-21")), "slices")


def test_reruns_follow_a_corrected_source(spark, scratch_dir):
    noon = dt.datetime(2025, 3, 4, 12, tzinfo=dt.timezone.utc)
    day_before = noon - dt.timedelta(days=1)
    messages = R.messages(spark, [(1, 2, noon)])
    for number, rows in enumerate(([(1, "view", noon), (2, "VIEW", noon), (1, "like", day_before)], [(1, "like", day_before)])):
        log = R.feed(spark, rows)
        log.write.parquet(f"{scratch_dir}/source{number}")
        loaded = ingest.ingest_feed_actions(spark, f"{scratch_dir}/source{number}", f"{scratch_dir}/log")
        assert loaded.count() == len(rows)
        slices = etl.daily_slices_etl(spark, log, messages, "2025-03-05", f"{scratch_dir}/slices")
        assert slices.count() == (3 if number == 0 else 0)


def test_parallel_runs_send_one_text(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    from feedlens.sources import sinks
    path = f"{scratch_dir}/outbox"
    texts = spark.createDataFrame([("alert", "2025-04-28T13:15", "views", "a"), ("report", "2025-04-27", None, "b")], sinks.OUTBOX_SCHEMA)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: sinks.write_outbox(spark, texts, path), range(4)))
    assert sorted(r["text"] for r in sinks.read_outbox(spark, path).collect()) == ["a", "b"]
    assert sinks.read_outbox(spark, f"{scratch_dir}/none").count() == 0


def test_charts_of_the_latest_days(spark):
    import datetime as dt

    from feedlens.operators import metrics
    kpis = spark.createDataFrame([(dt.date(2025, 4, d), d, 1, 2, 0.5) for d in range(1, 11)], "day date, dau long, likes long, views long, ctr double")
    rows = metrics.chart_series(kpis, latest=3).where("metric = 'dau'").collect()
    assert [(r["position"], r["value"]) for r in rows] == [(1, 8.0), (2, 9.0), (3, 10.0)]
