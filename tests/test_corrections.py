"""Edge cases of campaign, retention and alert jobs on made-up rows."""

import datetime as dt

from feedlens.functions.columns import utc_minute
from feedlens.operators import audience, campaigns, retention
from tests.rows import at, feed


def test_alert_keys_are_utc_in_any_zone(spark):
    rows = spark.createDataFrame([(at("2025-10-26", 0, 15),), (at("2025-10-26", 1, 15),)], "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # clocks go back between the two
        assert [r[0] for r in rows.select(utc_minute("ts", "T")).collect()] == ["2025-10-26T00:15", "2025-10-26T01:15"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_campaign_before_the_log_has_no_rows(spark):
    log = feed(spark, [(1, "view", at("2025-03-10")), (1, "like", at("2025-03-11"))])
    d = dt.date
    plan = spark.createDataFrame([(1, "old", "ads", d(2025, 3, 1), d(2025, 3, 5), None)],
                                 "campaign_id int, campaign_name string, kind string, start_date date, end_date date, hashtag string")
    assert campaigns.campaign_metric_series(log, plan).count() == 0


def test_tags_match_any_case_of_any_alphabet(spark):
    rows = spark.createDataFrame([("so #МойФакт!", "#мойфакт")], "text string, tag string")
    assert rows.where(rows.text.rlike("x") | campaigns.F.rlike("text", campaigns.tag_pattern(rows.tag))).count() == 1


def test_gap_lists_cohort_days_of_other_sources(spark):
    log = feed(spark, [(1, "view", at("2025-03-10"), 1, 30, "iOS", 0, "partner"), (2, "view", at("2025-03-11"))])
    assert {r.cohort_date.day for r in retention.retention_gap(log).collect()} == {10, 11}


def test_day_before_a_gap_has_no_baseline(spark):
    log = feed(spark, [(1, "view", at("2025-03-03")), (1, "view", at("2025-03-06"))])
    report = audience.audience_drop_report(log, dt.date(2025, 3, 6), dt.date(2025, 3, 3))
    assert [r.users_baseline for r in report.where("section = 'daily'").collect()] == [None, None]
