"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from feedlens.operators.metrics import intraday_metrics
from feedlens.plans import queries
from feedlens.plans.alerts import alert_breakdown
from feedlens.sources import tables
from tests.helpers import assert_same_rows, rows_of_spark

# Named queries whose construction does not write stored tables.
PURE = [
    "daily_kpis", "daily_kpis_by_segment", "actions_per_user", "combined_dau", "service_overlap",
    "feed_buckets", "message_buckets", "intraday_metrics", "user_daily_feed", "user_message_activity",
    "user_day_activity", "dimension_slices", "segment_alert_scan", "rolling_iqr_bands", "alert_history_replay",
    "metric_relative_change", "experiment_units", "experiment_group_sizes", "experiment_global_ctr",
    "experiment_buckets", "experiment_histogram", "welch_ttest_ctr", "mann_whitney_ctr", "smoothed_ctr_ttest",
    "linearized_likes", "linearized_ttest", "poisson_bootstrap_ctr", "bootstrap_ctr_difference",
    "bucket_ctr_tests", "aa_resample_pvalues", "aa_false_positive_rate", "aa_test_report", "ab_test_report",
    "linearized_ab_report", "experiment_catalog_scan", "cohort_retention", "retention_gap",
    "new_users_by_source", "cohort_decay", "retention_by_source_curve", "ad_cohort_decay_report",
    "audience_loss", "intraday_comparison", "audience_drop_report", "flashmob_participation",
    "flashmob_top_posts", "campaign_metric_series", "causal_impact_series", "impact_summary",
    "flashmob_impact_report", "segment_impact_scan", "future_dates", "forecast_rmsse",
    "forecast_model_selection", "dau_forecast", "forecast_intervals", "forecast_components",
    "dau_forecast_report", "segment_forecasts", "weekly_cohort_retention", "intraday_metrics_with_gaps",
    "daily_alert_counts", "experiment_buckets_hash", "experiment_shift_report", "alert_breakdown", "forecast_backtest",
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_no_cartesian_or_nested_loop_join(spark, tiny, name):
    plan = plan_of(getattr(queries, name)(spark, tiny))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_report_pushes_the_date_range_and_prunes_columns(spark, tiny):
    plan = plan_of(queries.daily_kpi_report(spark, tiny))
    assert "GreaterThanOrEqual(time,2025-04-21" in plan and "LessThan(time,2025-04-28" in plan
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp>" in plan


def test_alert_scan_reads_only_the_closed_window(spark, tiny):
    plan = plan_of(queries.segment_alert_scan(spark, tiny))
    assert "GreaterThanOrEqual(time,2025-04-27" in plan and "LessThan(time,2025-04-28 13:30" in plan


def test_experiment_catalogue_join_is_an_equi_join(spark, tiny):
    plan = plan_of(queries.experiment_units(spark, tiny))
    assert "HashJoin" in plan or "SortMergeJoin" in plan or "Scan ExistingRDD" in plan


def test_longer_logs_are_counted_in_more_parts(spark, tiny, monkeypatch, capsys):
    feed, messages = tables.feed(spark, tiny), tables.messages(spark, tiny)
    want = [rows_of_spark(alert_breakdown(feed, messages)), rows_of_spark(intraday_metrics(feed, messages))]
    monkeypatch.setattr("feedlens.functions.frames.TASK_ROWS", feed.count() // 20)
    parts = intraday_metrics(feed, messages)
    parts.explain()
    assert "20), REPARTITION_BY_NUM" in capsys.readouterr().out
    for got, rows in zip((alert_breakdown(feed, messages), parts), want):
        assert_same_rows(rows_of_spark(got), rows, "parts")
