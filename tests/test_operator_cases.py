"""Operators on small hand-made rows, including the awkward cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.functions.columns import safe_ratio, utc_date
from feedlens.operators import activity, anomaly, campaigns, metrics, retention
from feedlens.operators.experiments import experiment_buckets
from tests import rows as R


def test_received_counts_do_not_fan_out(spark):
    # User 1 sends one message and receives one each from two users of different ages.
    msgs = R.messages(spark, [(1, 2, R.at("2025-03-03"), 1, 30, "iOS"),
                              (2, 1, R.at("2025-03-03"), 0, 20, "iOS"),
                              (3, 1, R.at("2025-03-03"), 1, 50, "Android")])
    got = {r["user_id"]: r for r in activity.user_message_activity(msgs).collect()}
    assert (got[1]["messages_sent"], got[1]["messages_received"], got[1]["users_received"]) == (1, 2, 2)
    assert len(got) == 3


def test_audience_both_and_any(spark):
    day = "2025-03-03"
    # feed-only user 10, receive-only user 11, user 12 views and sends.
    feed = R.feed(spark, [(10, "view", R.at(day)), (12, "view", R.at(day)), (12, "like", R.at(day))])
    msgs = R.messages(spark, [(12, 11, R.at(day), 0, 40, "Android")])
    both = activity.user_day_activity(feed, msgs, "both").collect()
    assert [r["user_id"] for r in both] == [12]
    anyone = {r["user_id"]: r for r in activity.user_day_activity(feed, msgs, "any").collect()}
    assert set(anyone) == {10, 11, 12}
    assert anyone[11]["messages_received"] == 1 and anyone[11]["gender"] is None
    assert anyone[12]["likes"] == 1 and anyone[12]["messages_sent"] == 1


def test_slices_sum_to_the_same_totals_per_dimension(spark, sf001):
    from feedlens.sources import tables
    units = activity.user_day_activity(tables.feed(spark, sf001), tables.messages(spark, sf001), "any")
    sums = (activity.dimension_slices(units).groupBy("event_date", "dimension")
            .agg(*[F.sum(c).alias(c) for c in activity.SLICE_COUNTERS]))
    spread = sums.groupBy("event_date").agg(*[(F.max(c) - F.min(c)).alias(c) for c in activity.SLICE_COUNTERS])
    assert all(all(v == 0 for v in r[1:]) for r in spread.collect())


def test_ratio_rounding_and_zero_division(spark):
    r = spark.range(1).select(safe_ratio(F.lit(1), F.lit(0)).alias("a"),
                              safe_ratio(F.lit(1), F.lit(16), 3).alias("b")).first()
    assert r["a"] is None and r["b"] == 0.062


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        d = spark.range(1).select(utc_date(F.lit(R.at("2025-03-03", 1))).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == dt.date(2025, 3, 3)


def test_fill_gaps_keeps_silent_buckets(spark):
    feed = R.feed(spark, [(1, "view", R.at("2025-03-03", 10, 1)), (1, "view", R.at("2025-03-03", 10, 31))])
    msgs = R.messages(spark, [(2, 1, R.at("2025-03-03", 10, 2)), (2, 1, R.at("2025-03-03", 10, 33))])
    feed = feed.unionByName(R.feed(spark, [(1, "like", R.at("2025-03-03", 10, 16))]))
    plain = metrics.intraday_metrics(feed, msgs)
    assert plain.count() == 2
    filled = {r["hm"]: r for r in metrics.intraday_metrics(feed, msgs, fill_gaps=True).collect()}
    assert set(filled) == {"10:00", "10:15", "10:30"}
    assert filled["10:15"]["messages"] == 0 and filled["10:15"]["likes"] == 1


def test_combined_dau_counts_senders(spark):
    feed = R.feed(spark, [(1, "view", R.at("2025-03-03"))])
    msgs = R.messages(spark, [(2, 3, R.at("2025-03-03")), (4, 1, R.at("2025-03-04"))])
    got = {r["day"]: r["dau"] for r in metrics.combined_dau(feed, msgs, "2025-03-04").collect()}
    assert got == {dt.date(2025, 3, 3): 2}


def test_unset_clock_rows_are_dropped(spark):
    feed = R.feed(spark, [(1, "view", R.at("1970-01-01", 0)), (1, "view", None), (2, "view", R.at("2025-03-03"))])
    assert [r["dau"] for r in metrics.daily_kpis(feed).collect()] == [1]


def test_quantile_takes_floor_index(spark):
    # Ten users with CTR 0.1 .. 1.0 in one bucket: element floor(0.9 * 10) = 10th value.
    units = spark.createDataFrame([(1, 1, "control", 7, i, 10, i / 10) for i in range(1, 11)],
                                  "exp_id int, exp_group int, arm string, user_id bigint, likes bigint, views bigint,"
                                  " ctr double")
    got = experiment_buckets(units.withColumn("user_id", F.lit(7).cast("bigint")), buckets=1).first()
    assert got["ctr_p90"] == 1.0 and got["users"] == 10


def test_iqr_band_matches_pandas(spark):
    values = [10, 12, 11, 13, 12, 11, 14, 40]
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    series = spark.createDataFrame([("m", base + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)],
                                   "metric string, ts timestamp, value double")
    got = anomaly.with_verdicts(series).orderBy("ts").collect()
    s = pd.Series(values, dtype=float)
    q25 = s.shift(1).rolling(5).quantile(0.25)
    q75 = s.shift(1).rolling(5).quantile(0.75)
    up = (q75 + 4 * (q75 - q25)).rolling(5, center=True, min_periods=1).mean()
    low = (q25 - 4 * (q75 - q25)).rolling(5, center=True, min_periods=1).mean()
    for i, r in enumerate(got):
        for mine, theirs in ((r["q25"], q25[i]), (r["q75"], q75[i]), (r["up"], up[i]), (r["low"], low[i])):
            assert (mine is None and np.isnan(theirs)) or mine == pytest.approx(theirs)
    last = got[-1]
    assert last["low"] == pytest.approx(5.6667, abs=1e-4) and last["up"] == pytest.approx(17.6667, abs=1e-4)
    assert last["is_alert"] and last["deviation"] == pytest.approx(40 / 14 - 1)


def test_causal_band_uses_only_the_past(spark):
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    vals = [float(v) for v in [5, 6, 5, 7, 6, 5, 6, 7, 5, 6]]
    def mk(vs):
        return spark.createDataFrame([("m", base + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(vs)],
                                     "metric string, ts timestamp, value double")
    short = {r["ts"]: (r["low"], r["up"]) for r in anomaly.iqr_bands(mk(vals[:8]), causal=True).collect()}
    full = {r["ts"]: (r["low"], r["up"]) for r in anomaly.iqr_bands(mk(vals), causal=True).collect()}
    assert all(full[t] == short[t] for t in short)


def test_retention_of_a_small_cohort(spark):
    # Three users start on day 0; one returns on day 1 and two on day 2.
    d0, d1, d2 = "2025-03-03", "2025-03-04", "2025-03-05"
    feed = R.feed(spark, [(1, "view", R.at(d0)), (2, "view", R.at(d0)), (3, "view", R.at(d0)),
                          (1, "view", R.at(d1)), (2, "view", R.at(d2)), (3, "view", R.at(d2))])
    got = {r["day_number"]: r["retention"] for r in retention.cohort_retention(feed).collect()}
    assert got == {0: 1.0, 1: pytest.approx(1 / 3), 2: pytest.approx(2 / 3)}


def test_new_users_sum_to_distinct_users(spark, sf001):
    from feedlens.sources import tables
    feed = tables.feed(spark, sf001)
    total = retention.new_users(feed).agg(F.sum("new_users")).first()[0]
    assert total == retention.first_activity(feed).count()


def test_hashtag_matching(spark):
    # Made-up post texts exercising the tag rules.
    texts = {1: "Today #MyLittleFact: cats purr", 2: "#mylittlefacts are fun", 3: "see ＃mylittlefact",
             4: "x#mylittlefact", 5: "#my_little_fact", 6: None, 7: "end #mylittlefact\n", 8: "(#MYLITTLEFACT)",
             9: "#mylittlefact_2"}
    p = R.posts(spark, [(k, 100 + k, R.at("2025-04-08"), v) for k, v in texts.items()] +
                [(1, 101, R.at("2025-04-08"), texts[1])])
    camp = spark.createDataFrame([(2, "fm", "flashmob", dt.date(2025, 4, 7), dt.date(2025, 4, 13), "#mylittlefact")],
                                 "campaign_id int, campaign_name string, kind string, start_date date,"
                                 " end_date date, hashtag string")
    got = sorted(r["post_id"] for r in campaigns.tagged_posts(p, camp).collect())
    assert got == [1, 7, 8]


def test_group_totals_equal_bucket_sums(spark, sf001):
    from feedlens.operators import experiments as ex
    from feedlens.sources import tables
    units = ex.experiment_units(tables.feed(spark, sf001), tables.experiments(spark, sf001))
    b = experiment_buckets(units).groupBy("exp_id", "exp_group").agg(
        F.sum("users").alias("u"), F.sum("likes").alias("l"), F.sum("views").alias("v"))
    g = units.groupBy("exp_id", "exp_group").agg(F.count(F.lit(1)).alias("u"), F.sum("likes").alias("l"),
                                                 F.sum("views").alias("v"))
    assert sorted(b.collect()) == sorted(g.collect())


def test_linearized_likes_sum_to_zero_in_control(spark, sf001):
    from feedlens.operators import experiments as ex
    from feedlens.sources import tables
    units = ex.experiment_units(tables.feed(spark, sf001), tables.experiments(spark, sf001))
    sums = ex.linearized_likes(units).where("arm = 'control'").groupBy("exp_id").agg(F.sum("lin_likes")).collect()
    assert all(abs(r[1]) < 1e-6 for r in sums)


def test_monthly_cohorts(spark):
    feed = R.feed(spark, [(1, "view", R.at("2025-03-03")), (1, "view", R.at("2025-04-20")),
                          (2, "view", R.at("2025-03-30")), (3, "view", R.at("2025-04-02"))])
    got = {(r["cohort_date"], r["day_number"]): r["active_users"]
           for r in retention.cohort_retention(feed, grain="month").collect()}
    assert got == {(dt.date(2025, 3, 1), 0): 2, (dt.date(2025, 3, 1), 1): 1, (dt.date(2025, 4, 1), 0): 1}


def test_sent_and_received_split(spark):
    msgs = R.messages(spark, [(1, 2, R.at("2025-03-03")), (1, None, R.at("2025-03-03")), (3, 1, R.at("2025-03-03"))])
    sent = {r["user_id"]: (r["messages_sent"], r["users_sent"]) for r in activity.messages_sent(msgs).collect()}
    recv = {r["user_id"]: r["messages_received"] for r in activity.messages_received(msgs).collect()}
    assert sent == {1: (1, 1), 3: (1, 1)} and recv == {2: 1, 1: 1}


def test_closed_buckets_window(spark):
    feed = R.feed(spark, [(1, "view", R.at("2025-04-26", 23, 59)), (1, "view", R.at("2025-04-27", 0, 0)),
                          (1, "view", R.at("2025-04-28", 13, 29)), (1, "view", R.at("2025-04-28", 13, 31))])
    kept = metrics.closed_buckets(feed, "2025-04-28 13:40").count()
    assert kept == 2
