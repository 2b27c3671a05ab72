"""Campaign analytics: flashmob hashtag participation, prize winners and the
pre/post daily metric series used for effect estimation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import is_like, is_view, safe_ratio, utc_date, valid_rows, with_day, within_days
from feedlens.functions.frames import join_null_safe, scalar
from feedlens.session import materialize

# A tag matches when it starts with an ASCII '#', case-insensitively, and is
# neither preceded nor followed by a letter, digit or underscore.
TAG_BOUNDARY = "[^\\p{L}\\p{Nd}_]"


def tag_pattern(hashtag: Column) -> Column:
    """Regular expression matching ``hashtag`` as a whole tag anywhere in a text."""
    return F.concat(F.lit(f"(?iu)(^|{TAG_BOUNDARY})\\Q"), hashtag, F.lit(f"\\E($|{TAG_BOUNDARY})"))


def campaign_days(campaigns: DataFrame, kind: str) -> DataFrame:
    """One row per campaign of ``kind`` and date of its window (size set by the catalogue)."""
    c = campaigns.where((F.col("kind") == kind) & (F.col("start_date") <= F.col("end_date")))
    return c.select("campaign_id", "hashtag", "start_date", "end_date",
                    F.explode(F.sequence("start_date", "end_date")).alias("day"))


def _within_campaigns(df: DataFrame, days: DataFrame, ts: str) -> DataFrame:
    """Rows dated within the span of all campaign days (one value pair read from the small catalogue)."""
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return df if span["lo"] is None else within_days(df, span["lo"], span["hi"], ts)


def tagged_posts(posts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct posts created within a flashmob's window whose text carries its hashtag.

    Copies of a post are removed last, when few posts are left and their texts are no longer needed.
    """
    days = campaign_days(campaigns, "flashmob").where(F.col("hashtag").isNotNull())
    dated = _within_campaigns(posts, days, "created_at").withColumn("day", utc_date("created_at"))
    return (dated.join(days, "day").where(F.rlike(F.col("text"), tag_pattern(F.col("hashtag"))))
            .select("campaign_id", "post_id", "author_id", F.col("day").alias("created_day"))
            .dropDuplicates(["campaign_id", "post_id"]))


def _window_feed(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Valid feed rows dated inside a flashmob window, tagged with the campaign."""
    days = campaign_days(campaigns, "flashmob").select("campaign_id", "day")
    rows = _within_campaigns(valid_rows(feed), days, "time")
    return with_day(rows).select("day", "post_id", "action").join(days, "day")


def flashmob_participation(posts: DataFrame, feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per flashmob and day: tagged posts created, their authors, and views and likes of tagged posts.

    Feed rows are reduced to counts per (campaign, day, post) before they meet
    the tagged posts, so a very popular post costs one row per day.
    """
    tagged = tagged_posts(posts, campaigns)
    created = (tagged.groupBy("campaign_id", F.col("created_day").alias("day"))
               .agg(F.count_distinct("post_id").alias("tagged_posts"), F.count_distinct("author_id").alias("authors")))
    per_post = (_window_feed(feed, campaigns).groupBy("campaign_id", "day", "post_id")
                .agg(F.count_if(is_view()).alias("_v"), F.count_if(is_like()).alias("_l")))
    reach = (per_post.join(tagged.select("campaign_id", "post_id"), ["campaign_id", "post_id"])
             .groupBy("campaign_id", "day").agg(F.sum("_v").alias("views"), F.sum("_l").alias("likes")))
    spine = campaign_days(campaigns, "flashmob").select("campaign_id", "day")
    out = spine.join(created, ["campaign_id", "day"], "left").join(reach, ["campaign_id", "day"], "left")
    return out.select("campaign_id", "day",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("tagged_posts", "authors", "views", "likes")])


def flashmob_top_posts(posts: DataFrame, feed: DataFrame, campaigns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tagged posts with the most likes during each flashmob (ties: smaller post_id).

    ``row_number() <= k`` lets Spark keep only the top rows per task before
    the shuffle.
    """
    tagged = tagged_posts(posts, campaigns)
    likes = (_window_feed(feed, campaigns).where(is_like())
             .groupBy("campaign_id", "post_id").agg(F.count(F.lit(1)).alias("likes")))
    cand = (tagged.join(likes, ["campaign_id", "post_id"], "left")
            .withColumn("likes", F.coalesce("likes", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("campaign_id").orderBy(F.col("likes").desc(), F.col("post_id").asc())
    return (cand.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
            .select("campaign_id", F.col("place").cast("int").alias("place"), "post_id", "author_id", "likes"))


CAMPAIGN_METRICS = ("ctr", "actions_per_user", "dau", "likes", "views")


def daily_metric_series(feed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Five daily feed metrics in long form ``(by..., metric, day, value)`` from one aggregation."""
    daily = (with_day(valid_rows(feed)).groupBy(*by, "day")
             .agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("user_id").alias("dau"),
                  F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    wide = daily.select(*by, "day", safe_ratio("likes", "views").alias("ctr"),
                        safe_ratio("_rows", "dau").alias("actions_per_user"),
                        *[F.col(c).cast("double").alias(c) for c in ("dau", "likes", "views")])
    return wide.unpivot([*by, "day"], list(CAMPAIGN_METRICS), "metric", "value")


def with_silent_days(series: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Each series on every day of the log: counts are zero on days without rows, ratios null."""
    span = series.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    days = F.explode(F.sequence(F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date")))
    spine = series.select(*by, "metric").distinct().select(*by, "metric", days.alias("day"))
    full = join_null_safe(spine, series, [*by, "metric", "day"], "left")
    return full.withColumn("value", F.when(F.col("metric").isin("dau", "likes", "views"),
                                           F.coalesce("value", F.lit(0.0))).otherwise(F.col("value")))


def campaign_metric_series(feed: DataFrame, campaigns: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily metrics labelled 'pre' (before the campaign) or 'post' (within its window).

    Campaigns are expanded to their labelled dates, from the first date of the
    series to the campaign end, and equi-joined with the series on the date.
    The daily series is materialized once, so the log is scanned one time.
    Series of segments (``by``) also have the days on which a segment was silent.
    """
    series = materialize(daily_metric_series(feed, by))
    first = scalar(series, F.min("day"))
    if by:
        series = with_silent_days(series, by)
    labelled = campaigns.where(F.col("end_date") >= F.lit(first)).select("campaign_id", "start_date",
                                F.explode(F.sequence(F.lit(first), F.col("end_date"))).alias("day"))
    labelled = labelled.withColumn("period", F.when(F.col("day") < F.col("start_date"), "pre").otherwise("post"))
    return (series.join(labelled.drop("start_date"), "day")
            .select("campaign_id", *by, "metric", "day", "period", "value"))
