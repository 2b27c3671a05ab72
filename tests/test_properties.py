"""Results do not depend on how the input is partitioned, and simple laws hold."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import activity, metrics, retention
from feedlens.operators import experiments as ex
from feedlens.sources import tables
from tests.helpers import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("parts", [1, 7])
def test_metrics_survive_repartitioning(spark, sf001, parts):
    feed, msgs = tables.feed(spark, sf001), tables.messages(spark, sf001)
    shuffled_feed, shuffled_msgs = feed.repartition(parts), msgs.repartition(parts)
    for op in (lambda f, m: metrics.daily_kpis(f), lambda f, m: metrics.intraday_metrics(f, m),
               lambda f, m: activity.dimension_slices(activity.user_day_activity(f, m, "any"))):
        assert_same_rows(rows_of_spark(op(shuffled_feed, shuffled_msgs)), rows_of_spark(op(feed, msgs)), "parts")


def test_day_zero_retention_is_one(spark, sf001):
    ret = retention.cohort_retention(tables.feed(spark, sf001))
    day0 = ret.where("day_number = 0")
    assert day0.count() == ret.select("source", "cohort_date").distinct().count()
    assert day0.where(F.col("retention") != 1.0).count() == 0


def test_segment_totals_match_daily_totals(spark, sf001):
    feed = tables.feed(spark, sf001)
    seg = metrics.daily_kpis_by_segment(feed).groupBy("day").agg(
        F.sum("likes").alias("l"), F.sum("views").alias("v"), F.sum("dau").alias("d"))
    joined = seg.join(metrics.daily_kpis(feed), "day")
    assert joined.where((F.col("l") != F.col("likes")) | (F.col("v") != F.col("views")) |
                        (F.col("d") < F.col("dau"))).count() == 0


def test_resampling_ignores_partitioning(spark, sf001):
    units = ex.experiment_units(tables.feed(spark, sf001), tables.experiments(spark, sf001)).where("exp_id = 1")
    a = ex.aa_resample(units.repartition(2), replicates=30, size=50, seed=9)
    b = ex.aa_resample(units.repartition(9, "user_id"), replicates=30, size=50, seed=9)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b), "aa")
