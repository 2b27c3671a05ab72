"""Campaign-effect and DAU-forecast jobs built from the time-series operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import before_day, valid_rows, with_day
from feedlens.operators import campaigns as camp
from feedlens.operators import timeseries as ts
from feedlens.operators.metrics import combined_dau
from feedlens.session import materialize

SEGMENT_DIMENSIONS = ("os", "source", "country")


def campaign_impact(feed: DataFrame, campaigns: DataFrame, kinds: tuple[str, ...] | None = None,
                    level: float = 0.95) -> DataFrame:
    """Daily counterfactual and effects for the five metric series of each campaign."""
    c = campaigns if kinds is None else campaigns.where(F.col("kind").isin(*kinds))
    series = camp.campaign_metric_series(feed, c)
    return ts.causal_impact(series, ("campaign_id", "metric"), level)


def flashmob_impact_report(feed: DataFrame, campaigns: DataFrame, level: float = 0.95) -> DataFrame:
    """Effect of each flashmob on CTR, actions per user, DAU, likes and views."""
    impact = campaign_impact(feed, campaigns, ("flashmob",), level)
    return ts.impact_summary(impact, ("campaign_id", "metric"))


def segment_metric_series(feed: DataFrame, campaigns: DataFrame,
                          dims: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """The five daily metrics per segment value of each dimension, labelled pre/post per campaign.

    Rows are expanded once into (segment, segment_value) pairs and aggregated
    in a single shuffle for all dimensions together.
    """
    pairs = ", ".join(f"'{d}', CAST({d} AS STRING)" for d in dims)
    stacked = valid_rows(feed).select("*", F.expr(f"stack({len(dims)}, {pairs}) AS (segment, segment_value)"))
    return camp.campaign_metric_series(stacked, campaigns, by=("segment", "segment_value"))


def segment_impact_scan(feed: DataFrame, campaigns: DataFrame, level: float = 0.95) -> DataFrame:
    """Campaign effect for every metric and segment series at once, one summary row each."""
    keys = ("campaign_id", "segment", "segment_value", "metric")
    impact = ts.causal_impact(segment_metric_series(feed, campaigns), keys, level)
    return ts.impact_summary(impact, keys)


def dau_series(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Combined DAU of complete days as a keyed series."""
    return combined_dau(feed, messages, as_of).select(F.lit("dau").alias("series"), "day",
                                                      F.col("dau").cast("double").alias("value"))


def segment_dau_series(feed: DataFrame, messages: DataFrame, as_of,
                       dims: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Users active in the feed or sending messages per day and segment value of each dimension."""
    pairs = ", ".join(f"'{d}', CAST({d} AS STRING)" for d in dims)
    parts = []
    for log in (feed, messages):
        rows = with_day(valid_rows(log).where(before_day("time", as_of)))
        parts.append(rows.select("day", "user_id",
                                 F.expr(f"stack({len(dims)}, {pairs}) AS (segment, segment_value)")))
    both = parts[0].unionByName(parts[1])
    return (both.groupBy("segment", "segment_value", "day").agg(F.count_distinct("user_id").alias("value"))
            .withColumn("value", F.col("value").cast("double")))


def model_selection(series: DataFrame, keys: tuple[str, ...], cutoff, seasons=(7, 24)) -> DataFrame:
    """Holdout RMSSE of every candidate setting per series, with the best one marked."""
    return ts.select_best(ts.score_candidates(series, keys, cutoff, ts.candidate_grid(seasons=seasons)), keys)


def forecast_with_selection(series: DataFrame, keys: tuple[str, ...], cutoff, horizon: int = 30,
                            level: float = 0.9, seasons=(7, 24)) -> DataFrame:
    """Choose settings on the holdout, refit on every complete day and forecast with bands and parts."""
    series = materialize(series)
    chosen = model_selection(series, keys, cutoff, seasons).where("selected")
    return ts.forecast(series, chosen, keys, horizon, level)
