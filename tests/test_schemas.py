"""Every named query returns its documented columns and types."""

import pytest

from feedlens.plans import queries

OUTPUT = {
    "experiment_value_distributions": (
        "exp_id int, metric string, exp_group int, bin int, bin_lo double, bin_hi double, users bigint"),
    "bootstrap_ctr_distribution": (
        "exp_id int, series string, bin int, bin_lo double, bin_hi double, replicates bigint"),
    "report_chart_series": "chart int, metric string, position int, day date, value double",
    "weekly_audience_flow": (
        "week date, source string, active bigint, new_users bigint, retained bigint, returned bigint, "
        "lost bigint"),
    "daily_alert_counts": "day date, metric string, judged bigint, alerts bigint",
    "user_daily_feed": (
        "event_date date, user_id bigint, gender int, os string, age int, likes bigint, "
        "views bigint"),
    "user_message_activity": (
        "event_date date, user_id bigint, messages_sent bigint, users_sent bigint, "
        "messages_received bigint, users_received bigint"),
    "user_day_activity": (
        "event_date date, user_id bigint, gender int, os string, age int, likes bigint, "
        "views bigint, messages_sent bigint, users_sent bigint, messages_received bigint, "
        "users_received bigint"),
    "dimension_slices": (
        "event_date date, dimension string, dimension_value string, views bigint, likes bigint, "
        "messages_received bigint, messages_sent bigint, users_received bigint, users_sent bigint"),
    "daily_kpis": "day date, dau bigint, likes bigint, views bigint, ctr double",
    "daily_kpis_by_segment": (
        "day date, os string, source string, country string, dau bigint, likes bigint, "
        "views bigint, ctr double"),
    "actions_per_user": "day date, events bigint, users bigint, actions_per_user double",
    "combined_dau": "day date, dau bigint",
    "service_overlap": "day date, feed_only bigint, messenger_only bigint, both bigint, total bigint",
    "feed_buckets": (
        "ts timestamp, date date, hm string, users bigint, likes bigint, views bigint, ctr double"),
    "message_buckets": "ts timestamp, date date, hm string, users bigint, messages bigint",
    "intraday_metrics": (
        "ts timestamp, date date, hm string, feed_users bigint, messenger_users bigint, "
        "likes bigint, views bigint, ctr double, messages bigint"),
    "segment_alert_scan": (
        "os string, metric string, ts timestamp, value double, low double, up double, "
        "is_alert boolean"),
    "rolling_iqr_bands": (
        "metric string, ts timestamp, value double, q25 double, q75 double, low double, up double"),
    "alert_history_replay": (
        "metric string, ts timestamp, value double, low double, up double, is_alert boolean, "
        "deviation double"),
    "metric_relative_change": "metric string, ts timestamp, value double, previous double, change double",
    "experiment_units": "exp_id int, exp_group int, user_id bigint, likes bigint, views bigint, ctr double",
    "experiment_group_sizes": "exp_id int, exp_group int, users bigint, users_with_ctr bigint",
    "experiment_global_ctr": "exp_id int, exp_group int, likes bigint, views bigint, global_ctr double",
    "experiment_buckets": (
        "exp_id int, exp_group int, bucket int, users bigint, likes bigint, views bigint, "
        "bucket_ctr double, ctr_p90 double"),
    "experiment_histogram": "exp_id int, exp_group int, bin int, bin_lo double, bin_hi double, users bigint",
    "welch_ttest_ctr": (
        "exp_id int, n_control bigint, n_treatment bigint, mean_control double, "
        "mean_treatment double, effect double, t double, df double, p_value double"),
    "mann_whitney_ctr": (
        "exp_id int, n_control bigint, n_treatment bigint, u double, z double, p_value double"),
    "smoothed_ctr_ttest": (
        "exp_id int, g_control double, g_treatment double, effect double, t double, df double, "
        "p_value double"),
    "linearized_likes": (
        "exp_id int, exp_group int, user_id bigint, likes bigint, views bigint, lin_likes double"),
    "linearized_ttest": (
        "exp_id int, control_ctr double, n_control bigint, n_treatment bigint, effect double, "
        "t double, df double, p_value double"),
    "poisson_bootstrap_ctr": "exp_id int, exp_group int, replicate int, ctr double",
    "bootstrap_ctr_difference": (
        "exp_id int, replicates bigint, mean_diff double, lo double, hi double, "
        "share_positive double"),
    "bucket_ctr_tests": (
        "exp_id int, n_control bigint, n_treatment bigint, effect double, t double, "
        "t_p_value double, u double, mw_p_value double"),
    "aa_resample_pvalues": "exp_id int, replicate int, t double, p_value double",
    "aa_false_positive_rate": "exp_id int, replicates bigint, fpr double, p_bins array<bigint>",
    "aa_test_report": (
        "exp_id int, n_control bigint, n_treatment bigint, effect double, t double, df double, "
        "p_value double, replicates bigint, fpr double"),
    "ab_test_report": "exp_id int, method string, effect double, statistic double, p_value double",
    "linearized_ab_report": (
        "exp_id int, control_ctr double, lin_effect double, lin_t double, lin_p_value double, "
        "ctr_effect double, ctr_t double, ctr_p_value double"),
    "experiment_catalog_scan": (
        "exp_id int, n_control bigint, n_treatment bigint, ctr_effect double, ctr_p_value double, "
        "mw_u double, mw_p_value double, lin_effect double, lin_p_value double"),
    "cohort_retention": (
        "source string, cohort_date date, day_number int, cohort_size bigint, active_users bigint, "
        "retention double"),
    "retention_gap": (
        "cohort_date date, day_number int, retention_organic double, retention_ads double, "
        "gap double"),
    "new_users_by_source": "day date, source string, new_users bigint",
    "cohort_decay": "day_number int, day date, cohort_size bigint, survivors bigint, lost_share double",
    "retention_by_source_curve": (
        "source string, day_number int, at_risk bigint, active bigint, retention double"),
    "ad_cohort_decay_report": (
        "campaign_id int, day_number int, day date, cohort_size bigint, returning bigint, "
        "share double"),
    "audience_loss": (
        "dimension string, dimension_value string, users_baseline bigint, users_day bigint, "
        "retained bigint, lost bigint, net bigint, rank int"),
    "intraday_comparison": "slot string, users_day bigint, users_baseline bigint, diff bigint",
    "audience_drop_report": (
        "section string, dimension string, key string, users_day bigint, users_baseline bigint, "
        "diff bigint, rank int"),
    "flashmob_participation": (
        "campaign_id int, day date, tagged_posts bigint, authors bigint, views bigint, "
        "likes bigint"),
    "flashmob_top_posts": "campaign_id int, place int, post_id bigint, author_id bigint, likes bigint",
    "campaign_metric_series": "campaign_id int, metric string, day date, period string, value double",
    "causal_impact_series": (
        "campaign_id int, metric string, day date, period string, actual double, predicted double, "
        "lower double, upper double, point_effect double, cumulative_effect double, "
        "cumulative_lower double, cumulative_upper double, cumulative_sd double"),
    "impact_summary": (
        "campaign_id int, metric string, post_days bigint, actual_avg double, "
        "predicted_avg double, avg_effect double, rel_effect double, total_effect double, "
        "total_lower double, total_upper double, p_value double, verdict string"),
    "flashmob_impact_report": (
        "campaign_id int, metric string, post_days bigint, actual_avg double, "
        "predicted_avg double, avg_effect double, rel_effect double, total_effect double, "
        "total_lower double, total_upper double, p_value double, verdict string"),
    "segment_impact_scan": (
        "campaign_id int, segment string, segment_value string, metric string, post_days bigint, "
        "actual_avg double, predicted_avg double, avg_effect double, rel_effect double, "
        "total_effect double, total_lower double, total_upper double, p_value double, "
        "verdict string"),
    "future_dates": "h int, day date",
    "forecast_rmsse": "method string, holdout_days bigint, rmsse double",
    "forecast_model_selection": (
        "cand_id int, season int, alpha double, beta double, phi double, gamma double, "
        "train_days bigint, holdout_days bigint, rmsse double, selected boolean"),
    "dau_forecast": "h int, day date, forecast double",
    "forecast_intervals": "h int, day date, forecast double, lower double, upper double",
    "forecast_components": "h int, day date, forecast double, trend double, seasonal double",
    "dau_forecast_report": (
        "h int, day date, forecast double, lower double, upper double, trend double, "
        "seasonal double, season int, alpha double, beta double, phi double, gamma double, "
        "holdout_rmsse double"),
    "segment_forecasts": (
        "segment string, segment_value string, h int, day date, forecast double, lower double, "
        "upper double, trend double, seasonal double, holdout_rmsse double"),
    "weekly_cohort_retention": (
        "source string, cohort_date date, day_number int, cohort_size bigint, active_users bigint, "
        "retention double"),
    "intraday_metrics_with_gaps": (
        "ts timestamp, date date, hm string, feed_users bigint, messenger_users bigint, "
        "likes bigint, views bigint, ctr double, messages bigint"),
}


@pytest.mark.parametrize("name", sorted(OUTPUT))
def test_output_columns(spark, tiny, name):
    df = getattr(queries, name)(spark, tiny)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == OUTPUT[name]
