"""Audience-drop analysis: who did not come back, by time of day and by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, bucket_start, hm_label, in_days, valid_rows, with_day

LOSS_DIMENSIONS = ("os", "country", "city")


def _two_days(feed: DataFrame, day, baseline) -> DataFrame:
    d, b = as_date(day), as_date(baseline)
    rows = valid_rows(feed).where(in_days("time", d, d) | in_days("time", b, b))
    if "event_date" in feed.columns:
        rows = rows.where(F.col("event_date").isin(d, b))
    return with_day(rows)


def audience_loss(feed: DataFrame, day, baseline, dims: tuple[str, ...] = LOSS_DIMENSIONS) -> DataFrame:
    """Users present on ``baseline`` and ``day`` per segment value, who was lost, and a rank by losses.

    Strings are compared exactly as stored and null is a value of its own.
    Values are ranked within each dimension by users lost (ties share a rank).
    """
    d, b = as_date(day), as_date(baseline)
    rows = _two_days(feed, d, b)
    pairs = ", ".join(f"'{c}', CAST({c} AS STRING)" for c in dims)
    stacked = rows.select("user_id", "day", F.expr(f"stack({len(dims)}, {pairs}) AS (dimension, dimension_value)"))
    per_user = (stacked.groupBy("dimension", "dimension_value", "user_id")
                .agg(F.bool_or(F.col("day") == F.lit(b)).alias("_b"), F.bool_or(F.col("day") == F.lit(d)).alias("_d")))
    counts = per_user.groupBy("dimension", "dimension_value").agg(
        F.count_if("_b").alias("users_baseline"), F.count_if("_d").alias("users_day"),
        F.count_if(F.col("_b") & F.col("_d")).alias("retained"))
    counts = (counts.withColumn("lost", F.col("users_baseline") - F.col("retained"))
              .withColumn("net", F.col("users_day") - F.col("users_baseline")))
    rank = F.rank().over(Window.partitionBy("dimension").orderBy(F.col("lost").desc()))
    return counts.withColumn("rank", rank.cast("int")).select(
        "dimension", "dimension_value", "users_baseline", "users_day", "retained", "lost", "net", "rank")


def intraday_comparison(feed: DataFrame, day, baseline, minutes: int = 60) -> DataFrame:
    """Distinct active users per time-of-day slot on ``day`` and ``baseline``, with the difference."""
    d, b = as_date(day), as_date(baseline)
    rows = _two_days(feed, d, b).withColumn("slot", hm_label(bucket_start("time", minutes)))
    out = rows.groupBy("slot").agg(
        F.count_distinct(F.when(F.col("day") == F.lit(d), F.col("user_id"))).alias("users_day"),
        F.count_distinct(F.when(F.col("day") == F.lit(b), F.col("user_id"))).alias("users_baseline"))
    return out.withColumn("diff", F.col("users_day") - F.col("users_baseline"))


def audience_drop_report(feed: DataFrame, day, baseline, minutes: int = 60) -> DataFrame:
    """The dashboard behind a drop in active users, as one long table.

    Sections: ``daily`` (DAU per date against the day before), ``intraday``
    (users per slot on the two dates) and ``breakdown`` (users per OS,
    country and city value on the two dates, ranked by users lost).
    """
    from feedlens.operators.metrics import daily_kpis
    w = Window.orderBy("day")
    daily = (daily_kpis(feed).select("day", "dau")
             .withColumn("_prev", F.when(F.lag("day").over(w) == F.date_sub("day", 1), F.lag("dau").over(w)))
             .select(F.lit("daily").alias("section"), F.lit(None).cast("string").alias("dimension"),
                     F.col("day").cast("string").alias("key"), F.col("dau").alias("users_day"),
                     F.col("_prev").alias("users_baseline"), (F.col("dau") - F.col("_prev")).alias("diff"),
                     F.lit(None).cast("int").alias("rank")))
    hourly = intraday_comparison(feed, day, baseline, minutes).select(
        F.lit("intraday").alias("section"), F.lit(None).cast("string").alias("dimension"),
        F.col("slot").alias("key"), "users_day", "users_baseline", "diff", F.lit(None).cast("int").alias("rank"))
    loss = audience_loss(feed, day, baseline).select(
        F.lit("breakdown").alias("section"), "dimension", F.col("dimension_value").alias("key"),
        "users_day", "users_baseline", F.col("net").alias("diff"), "rank")
    return daily.unionByName(hourly).unionByName(loss)
