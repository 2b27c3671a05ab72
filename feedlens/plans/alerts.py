"""Quarter-hour alert scans: the live check, its per-segment variant and a history replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    bucket_start, is_like, is_view, safe_ratio, utc_date, utc_minute, valid_rows, within_days,
)
from feedlens.functions.frames import broadcast_small, evenly
from feedlens.operators.anomaly import alert_text, with_verdicts, latest_point, to_long, iqr_bands, relative_change, verdict
from feedlens.operators.metrics import closed_buckets, intraday_metrics
from feedlens.session import materialize
from feedlens.sources import sinks


def intraday_alert_scan(spark: SparkSession, feed: DataFrame, messages: DataFrame, now,
                        outbox_path: str | None = None, a: float = 4.0, n: int = 5,
                        minutes: int = 15) -> DataFrame:
    """Check the last closed bucket of the six metrics against their rolling IQR band.

    Only buckets with both feed and message rows are used. One row per metric
    for the last bucket; alerting metrics also get one outbox text each, and a
    rerun for the same ``now`` adds none.
    """
    wide = intraday_metrics(closed_buckets(feed, now, minutes), closed_buckets(messages, now, minutes), minutes)
    series = to_long(wide)
    last = latest_point(with_verdicts(series, a=a, n=n, causal=False))
    out = last.select("metric", "ts", "value", "low", "up", "is_alert", "deviation")
    if outbox_path:
        texts = out.where("is_alert").select(F.lit("alert").alias("kind"),
                                             utc_minute("ts", "T").alias("key"),
                                             "metric", alert_text().alias("text"))
        sinks.write_outbox(spark, texts, outbox_path)
    return out


def segment_alert_scan(feed: DataFrame, messages: DataFrame, now, by: tuple[str, ...] = ("os",),
                       a: float = 4.0, n: int = 5, minutes: int = 15) -> DataFrame:
    """The alert scan run separately for every segment; rows count under their own segment value."""
    wide = intraday_metrics(closed_buckets(feed, now, minutes), closed_buckets(messages, now, minutes), minutes,
                            by=by)
    series = to_long(wide, ids=(*by, "ts"))
    keys = (*by, "metric")
    banded = iqr_bands(series, by=keys, a=a, n=n, causal=False).withColumn(
        "is_alert", F.coalesce((F.col("value") < F.col("low")) | (F.col("value") > F.col("up")), F.lit(False)))
    return latest_point(banded, by=keys).select(*by, "metric", "ts", "value", "low", "up", "is_alert")


def rolling_iqr_bands(feed: DataFrame, messages: DataFrame, a: float = 4.0, n: int = 5,
                      causal: bool = False, minutes: int = 15) -> DataFrame:
    """The band of each of the six intraday metrics at every bucket of the history."""
    series = to_long(intraday_metrics(feed, messages, minutes))
    return iqr_bands(series, a=a, n=n, causal=causal).select("metric", "ts", "value", "q25", "q75", "low", "up")


def alert_history_replay(feed: DataFrame, messages: DataFrame, a: float = 4.0, n: int = 5,
                         minutes: int = 15) -> DataFrame:
    """Replay the alert rule over every past bucket with causal bands, so no verdict uses later data."""
    series = to_long(intraday_metrics(feed, messages, minutes))
    out = with_verdicts(series, a=a, n=n, causal=True)
    return (out.where(F.col("low").isNotNull() & F.col("up").isNotNull())
            .select("metric", "ts", "value", "low", "up", "is_alert", "deviation"))


def _by_dimension(log: DataFrame, buckets: DataFrame, dims: tuple[str, ...], counts: list[Column], users: str, minutes: int) -> DataFrame:
    """Metrics of the rows in ``buckets`` alone, per bucket and value of each dimension."""
    days = buckets.agg(F.min(utc_date("ts")).alias("lo"), F.max(utc_date("ts")).alias("hi")).first()
    rows = log.limit(0) if days["lo"] is None else within_days(valid_rows(log), days["lo"], days["hi"])
    wanted = rows.withColumn("ts", bucket_start("time", minutes)).join(broadcast_small(buckets), "ts", "left_semi")
    # A user's rows in a bucket are added up first, so the dimensions multiply these sums and not the events.
    sums = evenly(wanted, log, "ts", "user_id").groupBy("ts", "user_id", *dims).agg(*counts)
    names = [c for c in sums.columns if c not in ("ts", "user_id", *dims)]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dims])
    values = evenly(sums.select("ts", "user_id", *names, F.inline(pairs)), log, "ts", "dimension", "dimension_value", "user_id")
    return values.groupBy("ts", "dimension", "dimension_value").agg(
        F.count_distinct("user_id").alias(users), *[F.sum(n).alias(n) for n in names])


def alert_breakdown(feed: DataFrame, messages: DataFrame, a: float = 4.0, n: int = 5, minutes: int = 15,
                    dims: tuple[str, ...] = ("os", "country", "city")) -> DataFrame:
    """Which values of each dimension moved an alerting metric against the bucket before, largest change first.

    Alerts come from the replayed rule. Only rows of the alerts' buckets and of those before them are
    read again. A value without rows counts as 0 there, but has no CTR.
    """
    order = Window.partitionBy("metric").orderBy("ts")
    series = to_long(intraday_metrics(feed, messages, minutes)).withColumn("before", F.lag("ts").over(order))
    judged = iqr_bands(series, a=a, n=n, causal=True).where("low IS NOT NULL AND up IS NOT NULL")
    alerts = materialize(judged.where(verdict()).select("metric", "ts", F.explode(F.array(
        F.struct(F.lit(True).alias("now"), F.col("ts").alias("bucket")), F.struct(F.lit(False).alias("now"), F.col("before").alias("bucket")))).alias("_side"))
        .select("metric", "ts", "_side.now", "_side.bucket"))

    in_feed = ("feed_users", "likes", "views", "ctr")
    parts = []
    for metrics, log, users, counts in (
            (in_feed, feed, "feed_users", [F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")]),
            (("messages", "messenger_users"), messages, "messenger_users", [F.count(F.lit(1)).alias("messages")])):
        buckets = alerts.where(F.col("metric").isin(*metrics)).select(F.col("bucket").alias("ts")).distinct()
        found = _by_dimension(log, buckets, dims, counts, users, minutes)
        if "ctr" in metrics:
            found = found.withColumn("ctr", safe_ratio("likes", "views", 3))
        parts.append(to_long(found, metrics, ("ts", "dimension", "dimension_value")).withColumnRenamed("ts", "bucket"))
    sides = parts[0].union(parts[1]).join(broadcast_small(alerts), ["metric", "bucket"])

    def side(now: Column) -> Column:
        value = F.max(F.when(now, F.col("value")))
        return F.when(F.col("metric") == "ctr", value).otherwise(F.coalesce(value, F.lit(0.0)))

    changes = sides.groupBy("metric", "ts", "dimension", "dimension_value").agg(
        side(F.col("now")).alias("value"), side(~F.col("now")).alias("previous")).withColumn(
        "change", F.round(F.col("value") - F.col("previous"), 3))
    place = Window.partitionBy("metric", "ts", "dimension").orderBy(F.abs("change").desc_nulls_last())
    return changes.withColumn("rank", F.rank().over(place))


def metric_relative_change(feed: DataFrame, messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Relative change of each intraday metric from the previous bucket."""
    series = to_long(intraday_metrics(feed, messages, minutes))
    return relative_change(series).select("metric", "ts", "value", "previous", "change")


def daily_alert_counts(feed: DataFrame, messages: DataFrame, a: float = 4.0, n: int = 5,
                       minutes: int = 15) -> DataFrame:
    """Per UTC day and metric: buckets judged by the replayed rule and how many of them alerted.

    A quick view of how noisy the rule is for each metric, and of the days an
    incident made it fire.
    """
    replay = alert_history_replay(feed, messages, a, n, minutes)
    return (replay.groupBy(utc_date("ts").alias("day"), "metric")
            .agg(F.count(F.lit(1)).alias("judged"), F.count_if("is_alert").alias("alerts")))
