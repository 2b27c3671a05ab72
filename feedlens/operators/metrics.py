"""Daily and intraday product metrics over the feed and message logs.

All operators drop rows with an unset clock, count repeated rows each time and
compare ``action`` exactly (``like`` and ``view``). Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    before, bucket_start, hm_label, is_like, is_view, safe_ratio, utc_date, valid_rows, with_day,
)
from feedlens.functions.frames import broadcast_small, evenly


def feed_counts() -> list:
    """Aggregates shared by the feed metrics: distinct users, likes and views."""
    return [F.count_distinct("user_id").alias("dau"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_view()).alias("views")]


def daily_kpis(feed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Feed DAU, likes, views and CTR per UTC day (and optional segment keys).

    Null segment values are kept as their own group. CTR is likes / views,
    NULL when there are no views.
    """
    daily = (with_day(valid_rows(feed))
             .groupBy("day", *by)
             .agg(*feed_counts()))
    return daily.select("day", *by, "dau", "likes", "views",
                        safe_ratio("likes", "views").alias("ctr"))


def daily_kpis_by_segment(feed: DataFrame, by: tuple[str, ...] = ("os", "source", "country")) -> DataFrame:
    """Feed KPIs per day for every combination of the segment columns."""
    return daily_kpis(feed, by)


def actions_per_user(feed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Feed events per active user per day, every action value counted."""
    daily = (with_day(valid_rows(feed)).groupBy("day", *by)
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))
    return daily.select("day", *by, "events", "users",
                        safe_ratio("events", "users").alias("actions_per_user"))


def last_days(df: DataFrame, as_of, days: int = 7, ts: str = "time") -> DataFrame:
    """Rows from ``as_of - days`` up to, not including, ``as_of`` (UTC days)."""
    import datetime as dt
    from feedlens.functions.columns import as_date, within_days
    end = as_date(as_of) - dt.timedelta(days=1)
    start = as_date(as_of) - dt.timedelta(days=days)
    return within_days(df, start, end, ts)


def closed_buckets(df: DataFrame, now, minutes: int = 15, ts: str = "time") -> DataFrame:
    """Rows from the previous day's 00:00 (UTC) up to, not including, the bucket still open at ``now``."""
    import datetime as dt
    from feedlens.functions.columns import as_instant, midnight
    t = as_instant(now)
    width = 60 * int(minutes)
    hi = dt.datetime.fromtimestamp((int(t.timestamp()) // width) * width, tz=dt.timezone.utc)
    lo = midnight(t.date() - dt.timedelta(days=1))
    out = df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))
    if "event_date" in df.columns:
        out = out.where(F.col("event_date").between(F.lit(lo.date()), F.lit(hi.date())))
    return out


def _in_buckets(log: DataFrame, minutes: int) -> DataFrame:
    """Valid rows with the UTC bucket ``ts`` that holds them, dealt by bucket and user."""
    return evenly(valid_rows(log).withColumn("ts", bucket_start("time", minutes)), log, "ts", "user_id")


def feed_buckets(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """Feed users, likes, views and CTR (3 places, half-even) per UTC bucket."""
    b = (_in_buckets(feed, minutes)
         .groupBy("ts").agg(F.count_distinct("user_id").alias("users"),
                            F.count_if(is_like()).alias("likes"),
                            F.count_if(is_view()).alias("views")))
    return b.select("ts", utc_date("ts").alias("date"), hm_label("ts").alias("hm"),
                    "users", "likes", "views", safe_ratio("likes", "views", 3).alias("ctr"))


def message_buckets(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Distinct senders and messages per UTC bucket."""
    b = (_in_buckets(messages, minutes)
         .groupBy("ts").agg(F.count_distinct("user_id").alias("users"),
                            F.count(F.lit(1)).alias("messages")))
    return b.select("ts", utc_date("ts").alias("date"), hm_label("ts").alias("hm"), "users", "messages")


INTRADAY_METRICS = ("feed_users", "likes", "views", "ctr", "messages", "messenger_users")


def intraday_metrics(feed: DataFrame, messages: DataFrame, minutes: int = 15,
                     fill_gaps: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Six feed and messenger metrics per bucket, the input of alerting.

    By default only buckets with both feed and message rows are kept (an inner
    join). With ``fill_gaps`` every bucket between the first and the last one
    with any row is returned, with zero counts where a log is silent. ``by``
    computes the metrics separately per segment column present in both logs.
    """
    f = (_in_buckets(feed, minutes)
         .groupBy(*by, "ts").agg(F.count_distinct("user_id").alias("feed_users"),
                                 F.count_if(is_like()).alias("likes"),
                                 F.count_if(is_view()).alias("views")))
    m = (_in_buckets(messages, minutes)
         .groupBy(*by, "ts").agg(F.count_distinct("user_id").alias("messenger_users"),
                                 F.count(F.lit(1)).alias("messages")))
    keys = [*by, "ts"]
    counters = ("feed_users", "likes", "views", "messenger_users", "messages")
    on = [F.col(f"f.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    if not fill_gaps:
        joined = (f.alias("f").join(m.alias("m"), on, "inner")
                  .select(*[F.col(f"f.{k}").alias(k) for k in keys], *counters))
    else:
        both = (f.alias("f").join(m.alias("m"), on, "full")
                .select(*[F.coalesce(F.col(f"f.{k}"), F.col(f"m.{k}")).alias(k) for k in keys], *counters))
        # The spine has one row per bucket of the observed span: its size is set
        # by the time range, not by the number of events.
        span = both.groupBy(*by).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
        spine = span.select(*by, F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {int(minutes)} MINUTES")))
                            .alias("ts"))
        joined = (spine.alias("s")
                  .join(both.alias("b"), [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left")
                  .select(*[F.col(f"s.{k}").alias(k) for k in keys],
                          *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters]))
    return joined.select(*by, "ts", utc_date("ts").alias("date"), hm_label("ts").alias("hm"),
                         "feed_users", "messenger_users", "likes", "views",
                         safe_ratio("likes", "views", 3).alias("ctr"), "messages")


def active_user_days(feed: DataFrame, messages: DataFrame, as_of=None) -> DataFrame:
    """Distinct (day, user_id, in_feed, in_messenger) for users active in either service.

    Messenger activity means sending; receiving does not count. Days on or
    after ``as_of`` (unfinished) are left out when it is given.
    """
    f = valid_rows(feed)
    m = valid_rows(messages)
    if as_of is not None:
        f = before(f, as_of)
        m = before(m, as_of)
    f = with_day(f).select("day", "user_id", F.lit(True).alias("in_feed"), F.lit(False).alias("in_messenger"))
    m = with_day(m).select("day", "user_id", F.lit(False).alias("in_feed"), F.lit(True).alias("in_messenger"))
    return (f.unionByName(m).groupBy("day", "user_id")
            .agg(F.bool_or("in_feed").alias("in_feed"), F.bool_or("in_messenger").alias("in_messenger")))


def combined_dau(feed: DataFrame, messages: DataFrame, as_of=None) -> DataFrame:
    """Users active in the feed or the messenger per complete day (the series to forecast)."""
    return (active_user_days(feed, messages, as_of).groupBy("day")
            .agg(F.count(F.lit(1)).alias("dau")))


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily users of the feed only, the messenger only and both."""
    days = active_user_days(feed, messages)
    out = days.groupBy("day").agg(
        F.count_if(F.col("in_feed") & ~F.col("in_messenger")).alias("feed_only"),
        F.count_if(~F.col("in_feed") & F.col("in_messenger")).alias("messenger_only"),
        F.count_if(F.col("in_feed") & F.col("in_messenger")).alias("both"))
    return out.withColumn("total", F.col("feed_only") + F.col("messenger_only") + F.col("both"))


def chart_series(kpis: DataFrame, latest: int | None = None) -> DataFrame:
    """Daily KPIs as four charts (DAU, likes, views, CTR) of numbered points, sorted for plotting.

    With ``latest``, only that many days are drawn, up to the last one.
    """
    if latest is not None:
        kpis = kpis.orderBy(F.col("day").desc()).limit(latest)
    points = F.array(*[F.struct(F.lit(i).alias("chart"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                       for i, m in enumerate(("dau", "likes", "views", "ctr"), 1)])
    place = F.row_number().over(Window.partitionBy("chart").orderBy("day"))
    return (kpis.select("day", F.inline(points)).select("chart", "metric", place.alias("position"), "day", "value")
            .orderBy("chart", "position"))


def histogram(df: DataFrame, col: str, by: tuple[str, ...] = (), bins: int = 20,
              shared_by: tuple[str, ...] = ()) -> DataFrame:
    """Counts of ``col`` on equal-width bins numbered from 0.

    The range (min to max of non-null values) is shared by all rows with the
    same ``shared_by`` keys, so groups in ``by`` can be plotted together. A
    value falls in ``min(floor((v - lo) / width), bins - 1)``; when the range
    is empty every value is in bin 0.
    """
    v = df.where(F.col(col).isNotNull())
    if shared_by:
        rng = v.groupBy(*shared_by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
        v = v.join(broadcast_small(rng), list(shared_by))
    else:
        v = v.withColumn("_all", F.lit(0))
        rng = v.groupBy("_all").agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
        v = v.join(rng, "_all").drop("_all")
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = v.withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
                          .otherwise(F.least(F.floor((F.col(col) - F.col("_lo")) / width), F.lit(bins - 1)))
                          .cast("int"))
    keys = list(dict.fromkeys([*shared_by, *by]))
    out = binned.groupBy(*keys, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("users"))
    bin_lo = F.col("_lo") + F.col("bin") * width
    return out.select(*keys, "bin", bin_lo.alias("bin_lo"), (bin_lo + width).alias("bin_hi"), "users")
