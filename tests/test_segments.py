"""Segment-level series, effects and forecasts: one series per segment value, consistent with the totals."""

from pyspark.sql import functions as F

from feedlens.operators.metrics import combined_dau
from feedlens.plans import forecasting, queries
from feedlens.sources import tables


def test_segment_dau_covers_every_active_user(spark, sf001):
    feed, msgs = tables.feed(spark, sf001), tables.messages(spark, sf001)
    seg = forecasting.segment_dau_series(feed, msgs, "2025-04-28")
    per_dim = seg.groupBy("segment", "day").agg(F.sum("value").alias("s"))
    total = combined_dau(feed, msgs, "2025-04-28")
    short = per_dim.join(total, "day").where(F.col("s") < F.col("dau"))
    assert short.count() == 0
    assert seg.select("segment").distinct().count() == 3


def test_segment_forecasts_shape(spark, sf001):
    out = queries.segment_forecasts(spark, sf001).cache()
    per = out.groupBy("segment", "segment_value").agg(F.count("*").alias("n"), F.min("h"), F.max("h")).collect()
    assert per and all(r["n"] == 30 and r["min(h)"] == 1 and r["max(h)"] == 30 for r in per)
    assert out.where(~((F.col("lower") <= F.col("forecast")) & (F.col("forecast") <= F.col("upper")))).count() == 0
    assert out.where(F.abs(F.col("trend") + F.col("seasonal") - F.col("forecast")) > 1e-6).count() == 0


def test_segment_impact_rows_per_series(spark, sf001):
    out = queries.segment_impact_scan(spark, sf001)
    keys = ["campaign_id", "segment", "segment_value", "metric"]
    assert out.count() == out.select(*keys).distinct().count() > 0
    bad = out.where(F.col("p_value").isNotNull() & ((F.col("p_value") < 0) | (F.col("p_value") > 1)))
    assert bad.count() == 0


def test_forecast_report_uses_the_selected_setting(spark, sf001):
    chosen = queries.forecast_model_selection(spark, sf001).where("selected").collect()
    report = queries.dau_forecast_report(spark, sf001).collect()
    assert len(chosen) == 1 and len(report) == 30
    assert {(r["season"], r["alpha"], r["beta"], r["phi"], r["gamma"]) for r in report} == {
        (chosen[0]["season"], chosen[0]["alpha"], chosen[0]["beta"], chosen[0]["phi"], chosen[0]["gamma"])}
