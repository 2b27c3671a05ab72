"""Named queries over a folder of the app's tables.

Each function takes ``(spark, base)``, where ``base`` is a folder holding
``feed_actions.parquet``, ``message_actions.parquet``, ``posts.parquet``,
``experiments.parquet`` and ``campaigns.parquet``, and returns a DataFrame.
Jobs that store results write under the session's warehouse folder, in a
sub-folder named after the input folder, so reruns replace their own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import activity, audience, campaigns, experiments, metrics, retention, timeseries
from feedlens.plans import alerts, etl, experiment_reports, forecasting
from feedlens.session import checkpoint_root, dataset_tag, materialize, warehouse_root
from feedlens.sources import ingest, tables
from feedlens.streaming import jobs

# Default parameters of the named queries: the report date (the first
# unfinished day of the logs) and the moment of the live alert check.
AS_OF = dt.date(2025, 4, 28)
NOW = dt.datetime(2025, 4, 28, 13, 40, tzinfo=dt.timezone.utc)


def output_path(spark: SparkSession, base: str, name: str) -> str:
    """Where a job over ``base`` stores the table ``name``."""
    return f"{warehouse_root(spark)}/feedlens/{dataset_tag(base)}/{name}"


# --- daily metrics -------------------------------------------------------

def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return metrics.daily_kpis(tables.feed(spark, base))


def daily_kpis_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return metrics.daily_kpis_by_segment(tables.feed(spark, base))


def actions_per_user(spark: SparkSession, base: str) -> DataFrame:
    return metrics.actions_per_user(tables.feed(spark, base))


def combined_dau(spark: SparkSession, base: str) -> DataFrame:
    return metrics.combined_dau(tables.feed(spark, base), tables.messages(spark, base), AS_OF)


def service_overlap(spark: SparkSession, base: str) -> DataFrame:
    return metrics.service_overlap(tables.feed(spark, base), tables.messages(spark, base))


def feed_buckets(spark: SparkSession, base: str) -> DataFrame:
    return metrics.feed_buckets(tables.feed(spark, base))


def message_buckets(spark: SparkSession, base: str) -> DataFrame:
    return metrics.message_buckets(tables.messages(spark, base))


def intraday_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.intraday_metrics(tables.feed(spark, base), tables.messages(spark, base))


# --- per-user activity and slices ----------------------------------------

def user_daily_feed(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_daily_feed(tables.feed(spark, base))


def user_message_activity(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_message_activity(tables.messages(spark, base))


def user_day_activity(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_day_activity(tables.feed(spark, base), tables.messages(spark, base), "both")


def dimension_slices(spark: SparkSession, base: str) -> DataFrame:
    units = activity.user_day_activity(tables.feed(spark, base), tables.messages(spark, base), "any")
    return activity.dimension_slices(units)


# --- stored jobs ---------------------------------------------------------

def ingest_feed_actions(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_feed_actions(spark, tables.table_path(base, "feed_actions"),
                                      output_path(spark, base, "feed_actions"))


def ingest_message_actions(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_message_actions(spark, tables.table_path(base, "message_actions"),
                                         output_path(spark, base, "message_actions"))


def ingest_posts(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_posts(spark, tables.table_path(base, "posts"), output_path(spark, base, "posts"))


def daily_slices_etl(spark: SparkSession, base: str) -> DataFrame:
    return etl.daily_slices_etl(spark, tables.feed(spark, base), tables.messages(spark, base), AS_OF,
                                output_path(spark, base, "daily_slices"))


def slice_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    return etl.slice_history_backfill(spark, tables.feed(spark, base), tables.messages(spark, base), AS_OF,
                                      output_path(spark, base, "slice_history"))


def daily_kpi_report(spark: SparkSession, base: str) -> DataFrame:
    return etl.daily_kpi_report(spark, tables.feed(spark, base), AS_OF, output_path(spark, base, "outbox"))


# --- alerting ------------------------------------------------------------

def intraday_alert_scan(spark: SparkSession, base: str) -> DataFrame:
    return alerts.intraday_alert_scan(spark, tables.feed(spark, base), tables.messages(spark, base), NOW,
                                      output_path(spark, base, "outbox"))


def segment_alert_scan(spark: SparkSession, base: str) -> DataFrame:
    return alerts.segment_alert_scan(tables.feed(spark, base), tables.messages(spark, base), NOW)


def rolling_iqr_bands(spark: SparkSession, base: str) -> DataFrame:
    return alerts.rolling_iqr_bands(tables.feed(spark, base), tables.messages(spark, base))


def alert_history_replay(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alert_history_replay(tables.feed(spark, base), tables.messages(spark, base))


def metric_relative_change(spark: SparkSession, base: str) -> DataFrame:
    return alerts.metric_relative_change(tables.feed(spark, base), tables.messages(spark, base))


# --- experiments ---------------------------------------------------------

SEED = 20250317  # default seed of the resampling queries


def _single_use_units(spark: SparkSession, base: str) -> DataFrame:
    return experiments.experiment_units(tables.feed(spark, base), tables.experiments(spark, base))


def _units(spark: SparkSession, base: str, kinds=None) -> DataFrame:
    """Experiment units computed once, for tests that read them in several branches."""
    return materialize(experiments.experiment_units(tables.feed(spark, base), tables.experiments(spark, base), kinds))


def experiment_units(spark: SparkSession, base: str) -> DataFrame:
    return _single_use_units(spark, base).select("exp_id", "exp_group", "user_id", "likes", "views", "ctr")


def experiment_group_sizes(spark: SparkSession, base: str) -> DataFrame:
    return experiments.group_sizes(_single_use_units(spark, base))


def experiment_global_ctr(spark: SparkSession, base: str) -> DataFrame:
    return experiments.global_ctr(_single_use_units(spark, base))


def experiment_buckets(spark: SparkSession, base: str) -> DataFrame:
    return experiments.experiment_buckets(_units(spark, base)).drop("arm")


def experiment_histogram(spark: SparkSession, base: str) -> DataFrame:
    return experiments.experiment_histogram(_units(spark, base))


def welch_ttest_ctr(spark: SparkSession, base: str) -> DataFrame:
    return experiments.welch_ttest_ctr(_single_use_units(spark, base), tables.experiments(spark, base))


def mann_whitney_ctr(spark: SparkSession, base: str) -> DataFrame:
    return experiments.mann_whitney_ctr(_units(spark, base), tables.experiments(spark, base))


def smoothed_ctr_ttest(spark: SparkSession, base: str) -> DataFrame:
    return experiments.smoothed_ctr_ttest(_units(spark, base), tables.experiments(spark, base))


def linearized_likes(spark: SparkSession, base: str) -> DataFrame:
    return experiments.linearized_likes(_units(spark, base)).select(
        "exp_id", "exp_group", "user_id", "likes", "views", "lin_likes")


def linearized_ttest(spark: SparkSession, base: str) -> DataFrame:
    return experiments.linearized_ttest(_units(spark, base), tables.experiments(spark, base))


def poisson_bootstrap_ctr(spark: SparkSession, base: str) -> DataFrame:
    return experiments.poisson_bootstrap(_units(spark, base), 2000, SEED).drop("arm")


def bootstrap_ctr_difference(spark: SparkSession, base: str) -> DataFrame:
    return experiments.bootstrap_difference(experiments.poisson_bootstrap(_units(spark, base), 2000, SEED),
                                            tables.experiments(spark, base))


def bucket_ctr_tests(spark: SparkSession, base: str) -> DataFrame:
    return experiments.bucket_ctr_tests(_units(spark, base), tables.experiments(spark, base))


def aa_resample_pvalues(spark: SparkSession, base: str) -> DataFrame:
    return experiments.aa_resample(_units(spark, base, ("aa",)), 10000, 500, SEED)


def aa_false_positive_rate(spark: SparkSession, base: str) -> DataFrame:
    return experiments.false_positive_rate(experiments.aa_resample(_units(spark, base, ("aa",)), 10000, 500, SEED),
                                           tables.experiments(spark, base))


def aa_test_report(spark: SparkSession, base: str) -> DataFrame:
    return experiment_reports.aa_test_report(tables.feed(spark, base), tables.experiments(spark, base), seed=SEED)


def ab_test_report(spark: SparkSession, base: str) -> DataFrame:
    return experiment_reports.ab_test_report(tables.feed(spark, base), tables.experiments(spark, base), seed=SEED)


def linearized_ab_report(spark: SparkSession, base: str) -> DataFrame:
    return experiment_reports.linearized_ab_report(tables.feed(spark, base), tables.experiments(spark, base))


def experiment_catalog_scan(spark: SparkSession, base: str) -> DataFrame:
    return experiment_reports.experiment_catalog_scan(tables.feed(spark, base), tables.experiments(spark, base))


# --- retention and audience ---------------------------------------------

LOSS_DAY = dt.date(2025, 4, 19)       # default day of interest of the audience-drop queries
LOSS_BASELINE = dt.date(2025, 4, 18)  # and its baseline day
AD_COHORT = dt.date(2025, 3, 27)      # default cohort of the cohort-decay query


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention.cohort_retention(tables.feed(spark, base))


def retention_gap(spark: SparkSession, base: str) -> DataFrame:
    return retention.retention_gap(tables.feed(spark, base))


def new_users_by_source(spark: SparkSession, base: str) -> DataFrame:
    return retention.new_users(tables.feed(spark, base))


def cohort_decay(spark: SparkSession, base: str) -> DataFrame:
    return retention.cohort_decay(tables.feed(spark, base), AD_COHORT, "ads")


def retention_by_source_curve(spark: SparkSession, base: str) -> DataFrame:
    return retention.retention_curve(tables.feed(spark, base))


def ad_cohort_decay_report(spark: SparkSession, base: str) -> DataFrame:
    return retention.ad_cohort_decay(tables.feed(spark, base), tables.campaigns(spark, base))


def audience_loss(spark: SparkSession, base: str) -> DataFrame:
    return audience.audience_loss(tables.feed(spark, base), LOSS_DAY, LOSS_BASELINE)


def intraday_comparison(spark: SparkSession, base: str) -> DataFrame:
    return audience.intraday_comparison(tables.feed(spark, base), LOSS_DAY, LOSS_BASELINE)


def audience_drop_report(spark: SparkSession, base: str) -> DataFrame:
    return audience.audience_drop_report(tables.feed(spark, base), LOSS_DAY, LOSS_BASELINE)


# --- campaigns -----------------------------------------------------------

def flashmob_participation(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.flashmob_participation(tables.posts(spark, base), tables.feed(spark, base),
                                            tables.campaigns(spark, base))


def flashmob_top_posts(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.flashmob_top_posts(tables.posts(spark, base), tables.feed(spark, base),
                                        tables.campaigns(spark, base))


def campaign_metric_series(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.campaign_metric_series(tables.feed(spark, base), tables.campaigns(spark, base))


# --- campaign effects and forecasts --------------------------------------

CUTOFF = dt.date(2025, 3, 29)  # first holdout day of the forecast model selection
HORIZON = 30


def causal_impact_series(spark: SparkSession, base: str) -> DataFrame:
    return forecasting.campaign_impact(tables.feed(spark, base), tables.campaigns(spark, base))


def impact_summary(spark: SparkSession, base: str) -> DataFrame:
    impact = forecasting.campaign_impact(tables.feed(spark, base), tables.campaigns(spark, base))
    return timeseries.impact_summary(impact, ("campaign_id", "metric"))


def flashmob_impact_report(spark: SparkSession, base: str) -> DataFrame:
    return forecasting.flashmob_impact_report(tables.feed(spark, base), tables.campaigns(spark, base))


def segment_impact_scan(spark: SparkSession, base: str) -> DataFrame:
    return forecasting.segment_impact_scan(tables.feed(spark, base), tables.campaigns(spark, base))


def _dau(spark: SparkSession, base: str) -> DataFrame:
    return forecasting.dau_series(tables.feed(spark, base), tables.messages(spark, base), AS_OF)


def future_dates(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.future_dates(_dau(spark, base), HORIZON)


def forecast_rmsse(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.baseline_rmsse(_dau(spark, base), CUTOFF)


def forecast_model_selection(spark: SparkSession, base: str) -> DataFrame:
    return forecasting.model_selection(_dau(spark, base), ("series",), CUTOFF).drop("series")


def dau_forecast(spark: SparkSession, base: str) -> DataFrame:
    fc = forecasting.forecast_with_selection(_dau(spark, base), ("series",), CUTOFF, HORIZON, seasons=(7,))
    return fc.select("h", "day", "forecast")


def forecast_intervals(spark: SparkSession, base: str) -> DataFrame:
    fc = forecasting.forecast_with_selection(_dau(spark, base), ("series",), CUTOFF, HORIZON, 0.9, seasons=(7,))
    return fc.select("h", "day", "forecast", "lower", "upper")


def forecast_components(spark: SparkSession, base: str) -> DataFrame:
    fc = forecasting.forecast_with_selection(_dau(spark, base), ("series",), CUTOFF, HORIZON, seasons=(7,))
    return fc.select("h", "day", "forecast", "trend", F.col("season_part").alias("seasonal"))


def dau_forecast_report(spark: SparkSession, base: str) -> DataFrame:
    fc = forecasting.forecast_with_selection(_dau(spark, base), ("series",), CUTOFF, HORIZON)
    return fc.select("h", "day", "forecast", "lower", "upper", "trend", F.col("season_part").alias("seasonal"),
                     "season", "alpha", "beta", "phi", "gamma", "holdout_rmsse")


def segment_forecasts(spark: SparkSession, base: str) -> DataFrame:
    series = forecasting.segment_dau_series(tables.feed(spark, base), tables.messages(spark, base), AS_OF)
    fc = forecasting.forecast_with_selection(series, ("segment", "segment_value"), CUTOFF, HORIZON, seasons=(7,))
    return fc.select("segment", "segment_value", "h", "day", "forecast", "lower", "upper", "trend",
                     F.col("season_part").alias("seasonal"), "holdout_rmsse")


# --- streaming -----------------------------------------------------------

def checkpoint_path(spark: SparkSession, base: str, name: str) -> str:
    """Streaming checkpoint of a job over ``base``, under the cluster's checkpoint folder.

    The path also names the output folder, so a checkpoint always belongs to
    the sink it has been feeding; a new output location starts a new stream.
    """
    sink = dataset_tag(output_path(spark, base, name))
    return f"{checkpoint_root(spark)}/feedlens/{dataset_tag(base)}/{sink}"


def stream_intraday_metrics(spark: SparkSession, base: str) -> DataFrame:
    return jobs.stream_intraday_metrics(spark, jobs.feed_stream(spark, base), jobs.message_stream(spark, base),
                                        output_path(spark, base, "stream_buckets"),
                                        checkpoint_path(spark, base, "stream_intraday_metrics"))


def stream_intraday_alerts(spark: SparkSession, base: str) -> DataFrame:
    return jobs.stream_intraday_alerts(spark, jobs.feed_stream(spark, base), jobs.message_stream(spark, base),
                                       output_path(spark, base, "stream_alert_buckets"),
                                       output_path(spark, base, "stream_verdicts"),
                                       output_path(spark, base, "outbox"),
                                       checkpoint_path(spark, base, "stream_intraday_alerts"))


def stream_intraday_metrics_lateness(spark: SparkSession, base: str) -> DataFrame:
    """The six quarter-hour metrics of a recorded queue; rows up to two hours late still count."""
    return jobs.stream_deliveries(spark, tables.deliveries(spark, base), output_path(spark, base, "deliveries"),
                                  output_path(spark, base, "delivery_buckets"),
                                  checkpoint_path(spark, base, "stream_intraday_metrics_lateness"))


def stream_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return jobs.stream_daily_kpis(spark, jobs.feed_stream(spark, base),
                                  output_path(spark, base, "stream_kpi_partials"),
                                  output_path(spark, base, "stream_daily_kpis"),
                                  checkpoint_path(spark, base, "stream_daily_kpis"))


# --- further views -------------------------------------------------------

def weekly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention by acquisition source with weekly cohorts (Monday weeks) and weeks as the age."""
    return retention.cohort_retention(tables.feed(spark, base), grain="week")


def intraday_metrics_with_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The six intraday metrics for every quarter hour of the log, silent buckets as zeros.

    Unlike the alerting input, a bucket where one service logged nothing is
    kept, so a total outage of either service shows up as a run of zeros.
    """
    return metrics.intraday_metrics(tables.feed(spark, base), tables.messages(spark, base), fill_gaps=True)


def daily_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.daily_alert_counts(tables.feed(spark, base), tables.messages(spark, base))


def experiment_value_distributions(spark: SparkSession, base: str) -> DataFrame:
    """Distributions of smoothed CTR and linearized likes per experiment group, to see why their tests disagree."""
    return experiments.value_distributions(_units(spark, base))


def bootstrap_ctr_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Distributions of the bootstrapped CTR of both groups and of their difference."""
    return experiments.bootstrap_distribution(experiments.poisson_bootstrap(_units(spark, base), 2000, SEED))


def report_chart_series(spark: SparkSession, base: str) -> DataFrame:
    """The four charts of the morning report over the last seven complete days, sorted for plotting."""
    return metrics.chart_series(metrics.daily_kpis(metrics.last_days(tables.feed(spark, base), AS_OF, 7)))


def weekly_audience_flow(spark: SparkSession, base: str) -> DataFrame:
    """New, retained, returned and lost feed users per complete week and acquisition source."""
    return retention.weekly_flow(tables.feed(spark, base), AS_OF)


def experiment_buckets_hash(spark: SparkSession, base: str) -> DataFrame:
    """Experiment groups in 50 buckets by a hash that other systems share, with the tests on bucket CTR."""
    return experiments.tested_buckets(_units(spark, base))


def experiment_shift_report(spark: SparkSession, base: str) -> DataFrame:
    """How many users' CTR rose or fell in each experiment against their own time before it."""
    return experiments.experiment_shift(tables.feed(spark, base), tables.experiments(spark, base))


def alert_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Which OS, countries and cities moved the metric of every past alert."""
    return alerts.alert_breakdown(tables.feed(spark, base), tables.messages(spark, base))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts of combined daily active users for every past week, each from the days before it, with their errors."""
    return timeseries.backtest(_dau(spark, base), ("series",), AS_OF - dt.timedelta(days=1)).drop("series")
