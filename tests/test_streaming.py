"""Streaming jobs agree with their batch counterparts and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators.metrics import daily_kpis, intraday_metrics
from feedlens.plans.alerts import alert_history_replay
from feedlens.sources import tables
from feedlens.streaming import jobs
from tests.helpers import assert_same_rows, rows_of_spark


def _paths(d, *names):
    return [f"{d}/{n}" for n in names]


def test_stream_metrics_match_batch_and_restart(spark, tiny, scratch_dir):
    sink, cp = _paths(scratch_dir, "buckets", "cp")
    def run():
        return jobs.stream_intraday_metrics(spark, jobs.feed_stream(spark, tiny),
                                            jobs.message_stream(spark, tiny), sink, cp)
    first = rows_of_spark(run())
    batch = intraday_metrics(tables.feed(spark, tiny), tables.messages(spark, tiny)).select(
        "ts", "feed_users", "likes", "views", "ctr", "messages", "messenger_users")
    want = rows_of_spark(batch)
    latest = max(r[0] for r in want)
    expected = want if len(first) == len(want) else [r for r in want if r[0] != latest]
    assert_same_rows(first, expected, "stream")
    again = rows_of_spark(run())
    assert_same_rows(again, first, "restart")


def test_stream_alerts_match_replay(spark, tiny, scratch_dir):
    buckets, verdicts, outbox, cp = _paths(scratch_dir, "b", "v", "o", "cp")
    def run():
        return jobs.stream_intraday_alerts(spark, jobs.feed_stream(spark, tiny),
                                           jobs.message_stream(spark, tiny), buckets, verdicts, outbox, cp)
    got = rows_of_spark(run())
    replay = alert_history_replay(tables.feed(spark, tiny), tables.messages(spark, tiny)).select(
        "ts", "metric", "value", "low", "up", "is_alert")
    want = rows_of_spark(replay)
    stream_ts = {r[0] for r in got}
    latest = max(r[0] for r in want)
    assert_same_rows(got, [r for r in want if r[0] in stream_ts], "alerts")
    assert {r[0] for r in want} - stream_ts <= {latest}
    texts = spark.read.parquet(outbox).count()
    assert texts == sum(1 for r in got if r[5])
    again = rows_of_spark(run())
    assert_same_rows(again, got, "restart")
    assert spark.read.parquet(outbox).count() == texts


def test_stream_daily_kpis_match_batch(spark, tiny, scratch_dir):
    partials, sink, cp = _paths(scratch_dir, "p", "s", "cp")
    def run():
        return jobs.stream_daily_kpis(spark, jobs.feed_stream(spark, tiny), partials, sink, cp)
    got = rows_of_spark(run())
    want = rows_of_spark(daily_kpis(tables.feed(spark, tiny)))
    assert_same_rows(got, want, "daily")
    assert_same_rows(rows_of_spark(run()), want, "restart")


def test_daily_kpi_upsert_is_idempotent_per_batch(spark, tiny, scratch_dir):
    partials, sink = _paths(scratch_dir, "p", "s")
    feed = tables.feed(spark, tiny)
    early = feed.where(F.col("time") < F.lit("2025-04-01"))
    late = feed.where(F.col("time") >= F.lit("2025-04-01"))
    jobs.upsert_daily_kpis(spark, early, 0, partials, sink)
    jobs.upsert_daily_kpis(spark, late, 1, partials, sink)
    jobs.upsert_daily_kpis(spark, late, 1, partials, sink)  # a replayed micro-batch
    got = rows_of_spark(spark.read.schema(jobs.KPI_SCHEMA).parquet(sink).select(*jobs.KPI_SCHEMA.fieldNames()))
    assert_same_rows(got, rows_of_spark(daily_kpis(feed)), "upsert")


def test_stream_metrics_over_two_batches(spark, tiny, scratch_dir):
    from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA
    feed, msgs = tables.feed(spark, tiny), tables.messages(spark, tiny)
    cut = F.lit("2025-04-10 12:07:00").cast("timestamp")
    for name, df in (("feed", feed), ("msgs", msgs)):
        df.where(F.col("time") < cut).coalesce(1).write.parquet(f"{scratch_dir}/{name}/a")
        df.where((F.col("time") >= cut) | F.col("time").isNull()).coalesce(1).write.parquet(f"{scratch_dir}/{name}/b")
    fs = jobs.read_log_stream(spark, f"{scratch_dir}/feed/*", FEED_SCHEMA, max_files_per_trigger=1)
    ms = jobs.read_log_stream(spark, f"{scratch_dir}/msgs/*", MESSAGE_SCHEMA, max_files_per_trigger=1)
    got = rows_of_spark(jobs.stream_intraday_metrics(spark, fs, ms, f"{scratch_dir}/sink", f"{scratch_dir}/cp"))
    want = rows_of_spark(intraday_metrics(feed, msgs).select(
        "ts", "feed_users", "likes", "views", "ctr", "messages", "messenger_users"))
    latest = max(r[0] for r in want)
    assert len({r[0] for r in got}) == len(got)
    assert_same_rows(got, [r for r in want if r[0] != latest] if len(got) < len(want) else want, "two batches")


def _log(spark, rows, schema):
    """Made-up events: (user, action or None, minutes after midnight of 1 March)."""
    events = spark.createDataFrame(rows, "user_id long, action string, minute int").withColumn(
        "time", F.timestamp_seconds(F.lit(1740787200) + F.col("minute") * 60))
    return events.select(*[(F.col(f.name) if f.name in events.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in schema.fields])


def test_tables_stored_as_folders_are_streamed(spark, tiny, scratch_dir):
    tables.feed(spark, tiny).repartition(3).write.parquet(f"{scratch_dir}/feed_actions.parquet")
    got = jobs.stream_daily_kpis(spark, jobs.feed_stream(spark, scratch_dir), *_paths(scratch_dir, "p", "s", "cp"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(daily_kpis(tables.feed(spark, tiny))), "folder")


def _queue(spark, rows):
    """Made-up deliveries: (delivery, service, user, action, minutes after midnight of 1 March)."""
    return spark.createDataFrame([(*r[:4], float(r[4])) for r in rows], "batch int, service string, user_id long, action string, minute double").withColumn(
        "time", F.timestamp_micros((F.lit(1740787200 * 10**6) + F.col("minute") * 60 * 10**6).cast("long"))).select(*tables.DELIVERY_SCHEMA.fieldNames())


def test_late_rows_are_judged_by_earlier_deliveries(spark, scratch_dir):
    rows = [(1, "message", 9, None, 4), (1, "feed", 1, "view", 1), (1, "feed", 1, "view", 100),
            # 134.9 minutes is less than two hours past the end of the first bucket, so delivery 3 still counts there.
            (2, "feed", 2, "view", 2), (2, "feed", 3, "like", 134.9), (3, "feed", 4, "view", 3), (3, "message", 4, None, 135),
            (4, "feed", 5, "view", 3), (4, "message", 5, None, 101), (4, "Feed", 5, "view", 3000), (4, "feed", 5, "view", -29013120 + 3)]
    got = jobs.stream_deliveries(spark, _queue(spark, rows), *_paths(scratch_dir, "in", "out", "cp"))
    assert sorted((r["ts"].hour * 60 + r["ts"].minute, r["feed_users"], r["views"], r["messages"]) for r in got.collect()) == [(0, 3, 3, 1), (90, 1, 1, 1)]


def by_definition(rows, lateness=7200, width=900):
    """The metrics of recorded deliveries in plain Python, from sorted (batch, service, user, action, seconds)."""
    latest, kept = None, {}
    for number in sorted({r[0] for r in rows}):
        delivery = [r for r in rows if r[0] == number]
        for _, service, user, action, at in delivery:
            start = at // width * width
            if latest is None or latest < start + width + lateness:
                kept.setdefault(start, []).append((service, user, action))
        latest = max([r[4] for r in delivery] + ([] if latest is None else [latest]))
    out = []
    for start, events in kept.items():
        feed, sent = ([e for e in events if e[0] == s] for s in ("feed", "message"))
        if feed and sent and start + width <= latest:
            likes, views = (sum(e[2] == a for e in feed) for a in ("like", "view"))
            out.append((start, len({e[1] for e in feed}), likes, views, round(likes / views, 3) if views else None,
                        len(sent), len({e[1] for e in sent})))
    return sorted(out)


def test_deliveries_equal_the_definition_after_restarts(spark, tiny, scratch_dir, monkeypatch):
    queue = tables.deliveries(spark, tiny)
    valid = jobs.valid_rows(queue).where("service IN ('feed', 'message')")
    want = by_definition([tuple(r) for r in valid.select("batch", "service", "user_id", "action", F.unix_micros("time") / 10**6).collect()])
    paths = _paths(scratch_dir, "in", "out", "cp")
    # Stop after some deliveries, then fail between landing one and reading it, then fail while writing buckets.
    jobs.stream_deliveries(spark, queue.where("batch <= 5"), *paths)
    for name, target in (("append_closed_buckets", jobs), ("overwrite_partitions", jobs.sinks)):
        real, calls = getattr(target, name), []

        def fails(*args):
            calls.append(1)
            if len(calls) == 4:
                raise OSError("made-up failure")
            return real(*args)
        with monkeypatch.context() as patch:
            patch.setattr(target, name, fails)
            with pytest.raises(Exception, match="made-up failure"):
                jobs.stream_deliveries(spark, queue, *paths)
    for _ in range(2):
        got = jobs.stream_deliveries(spark, queue, *paths).withColumn("ts", F.unix_seconds("ts"))
        assert_same_rows(rows_of_spark(got), [tuple(float(x) if i == 4 and x is not None else x for i, x in enumerate(r)) for r in want], "deliveries")


def test_state_holds_only_open_buckets(spark, scratch_dir):
    landing, sink, cp = _paths(scratch_dir, "in", "out", "cp")
    held = []
    for first in range(1, 10, 4):
        rows = [(n, s, u, "view", 60 * n + m) for n in range(first, first + 4) for s in ("feed", "message") for u in range(5) for m in (0, 20, 40)]
        jobs.stream_deliveries(spark, _queue(spark, rows), landing, sink, cp)
        held.append(jobs.open_counts(spark, cp).count())
    assert held[0] == held[1] == held[2] < 150


def test_failed_batches_are_repeated_without_gaps(spark, tiny, scratch_dir, monkeypatch):
    def run(name):
        return jobs.stream_intraday_alerts(spark, jobs.feed_stream(spark, tiny), jobs.message_stream(spark, tiny),
                                           *_paths(f"{scratch_dir}/{name}", "b", "v", "o", "cp"))
    want = rows_of_spark(run("clean"))
    for step, writer in enumerate(("overwrite_partitions", "write_outbox")):
        real = getattr(jobs.sinks, writer)

        def fails(*args, calls=[], real=real):
            real(*args)
            calls.append(1)
            if len(calls) == (3 if step == 0 else 1):
                raise OSError("made-up failure after a write")

        with monkeypatch.context() as patch:
            patch.setattr(jobs.sinks, writer, fails)
            with pytest.raises(Exception, match="made-up failure"):
                run(writer)
        assert_same_rows(rows_of_spark(run(writer)), want, writer)
        assert spark.read.parquet(f"{scratch_dir}/{writer}/o").count() == sum(1 for r in want if r[5])


def test_closed_buckets_of_a_backlog_never_enter_a_state_store(spark, tiny, scratch_dir):
    cp = f"{scratch_dir}/cp"
    got = jobs.stream_intraday_alerts(spark, jobs.feed_stream(spark, tiny), jobs.message_stream(spark, tiny),
                                      *_paths(scratch_dir, "b", "v", "o"), cp)
    assert got.count() and not os.path.exists(f"{cp}/state")
    # The band of a bucket judged at once takes no later row, so only the running quarter hour is held.
    assert jobs.open_counts(spark, cp).select("ts").distinct().count() == 1


def test_metrics_of_a_backlog_are_stored_in_one_micro_batch(spark, tiny, scratch_dir):
    sink, cp = _paths(scratch_dir, "buckets", "cp")
    got = jobs.stream_intraday_metrics(spark, jobs.feed_stream(spark, tiny), jobs.message_stream(spark, tiny), sink, cp)
    stored = spark.read.parquet(sink)
    assert [r["batch_id"] for r in stored.select("batch_id").distinct().collect()] == [0]
    # Buckets of the last two hours still take rows; all others are stored.
    assert 0 <= got.count() - stored.count() <= 8


def test_users_of_a_backlog_are_counted_after_its_rows_are_dealt_out(spark, tiny, scratch_dir, monkeypatch, capsys):
    events = jobs.tagged_events(spark.read.parquet(f"{tiny}/feed_actions.parquet"), spark.read.parquet(f"{tiny}/message_actions.parquet"))
    want = rows_of_spark(jobs.close_buckets(events, 0, f"{scratch_dir}/short", 15, jobs.LATENESS))
    monkeypatch.setattr("feedlens.functions.frames.TASK_ROWS", events.count() // 20)
    closed = jobs.close_buckets(events, 0, f"{scratch_dir}/long", 15, jobs.LATENESS)
    closed.explain()
    above, below = capsys.readouterr().out.split("20), REPARTITION_BY_NUM")
    assert "HashAggregate" in above and "HashAggregate" not in below
    assert_same_rows(rows_of_spark(closed), want, "counts")
