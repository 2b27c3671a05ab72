"""Cohorts and retention: first activity, daily cohorts by acquisition source,
cohort decay and paid-campaign cohorts.

Raw feed rows are first reduced to one row per (user, day); every join below
runs on that reduced table, so a user with a huge share of raw rows costs one
row per active day.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, safe_ratio, utc_date, valid_rows, with_day
from feedlens.functions.frames import join_null_safe, scalar
from feedlens.session import materialize


def user_day_firsts(feed: DataFrame) -> DataFrame:
    """One row per (user, day) with valid feed rows, carrying that day's earliest (time, source)."""
    return (with_day(valid_rows(feed)).groupBy("user_id", "day")
            .agg(F.min(F.struct("time", "source")).alias("_first")))


def _firsts_of(user_day: DataFrame) -> DataFrame:
    first = user_day.groupBy("user_id").agg(F.min("_first").alias("_f"))
    return first.select("user_id", utc_date("_f.time").alias("cohort_date"), F.col("_f.source").alias("source"))


def activity(feed: DataFrame):
    """``(user_days, firsts, last_date)`` from a single scan of the feed.

    The (user, day) table is materialized once: cohorts, activity and the last
    date all derive from it, so the raw log is read one time.
    """
    ud = materialize(user_day_firsts(feed))
    return ud.select("user_id", "day"), _firsts_of(ud), scalar(ud, F.max("day"))


def first_activity(feed: DataFrame) -> DataFrame:
    """Each user's cohort date (UTC date of the first row) and the source of that earliest row.

    Ties in time go to the smaller source; a null source is kept as its own value.
    """
    return _firsts_of(user_day_firsts(feed))


def _periods_between(start: str, end: str, grain: str):
    if grain == "day":
        return F.datediff(end, start)
    if grain == "week":
        return (F.datediff(end, start) / 7).cast("int")
    if grain == "month":
        return F.months_between(end, start).cast("int")
    raise ValueError("grain must be 'day', 'week' or 'month'")


def _to_grain(days: DataFrame, firsts: DataFrame, grain: str):
    """Move activity and cohort dates to the start of their week or month."""
    if grain == "day":
        return days, firsts
    def start(c):
        return F.date_trunc(grain, F.col(c)).cast("date")
    return (days.select("user_id", start("day").alias("day")).distinct(),
            firsts.withColumn("cohort_date", start("cohort_date")))


def _retention(days: DataFrame, firsts: DataFrame, grain: str = "day") -> DataFrame:
    days, firsts = _to_grain(days, firsts, grain)
    active = (days.join(firsts, "user_id")
              .withColumn("day_number", _periods_between("cohort_date", "day", grain))
              .groupBy("source", "cohort_date", "day_number").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = firsts.groupBy("source", "cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = join_null_safe(active, sizes, ["source", "cohort_date"])
    return out.select("source", "cohort_date", F.col("day_number").cast("int").alias("day_number"),
                      "cohort_size", "active_users",
                      safe_ratio("active_users", "cohort_size").alias("retention"))


def cohort_retention(feed: DataFrame, grain: str = "day") -> DataFrame:
    """Users active exactly N periods after their cohort period, per source and cohort, with their share.

    ``grain`` is 'day' (the default), 'week' or 'month'; ``day_number`` then
    counts periods of that length.
    """
    days, firsts, _ = activity(feed)
    return _retention(days, firsts, grain)


def retention_gap(feed: DataFrame, a: str = "organic", b: str = "ads") -> DataFrame:
    """Retention of source ``a`` minus that of ``b`` per cohort date and cohort age.

    A source with a cohort but no active member has retention 0; a source with
    no cohort that day has NULL.
    """
    days, firsts, last = activity(feed)
    ret = _retention(days, firsts)
    sizes = ret.select("source", "cohort_date", "cohort_size").distinct()
    spine = (sizes.select("cohort_date").distinct()
             .select("cohort_date", F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), "cohort_date")))
                     .alias("day_number")))
    sz = sizes.groupBy("cohort_date").pivot("source", [a, b]).agg(F.first("cohort_size"))
    act = (ret.where(F.col("source").isin(a, b)).groupBy("cohort_date", "day_number")
           .pivot("source", [a, b]).agg(F.first("active_users")))
    out = (spine.join(sz.select("cohort_date", F.col(a).alias("_sa"), F.col(b).alias("_sb")), "cohort_date", "left")
           .join(act.select("cohort_date", "day_number", F.col(a).alias("_aa"), F.col(b).alias("_ab")),
                 ["cohort_date", "day_number"], "left"))
    ra = F.when(F.col("_sa").isNotNull(), F.coalesce(F.col("_aa"), F.lit(0)) / F.col("_sa"))
    rb = F.when(F.col("_sb").isNotNull(), F.coalesce(F.col("_ab"), F.lit(0)) / F.col("_sb"))
    return out.select("cohort_date", F.col("day_number").cast("int").alias("day_number"),
                      ra.alias(f"retention_{a}"), rb.alias(f"retention_{b}"), (ra - rb).alias("gap"))


def new_users(feed: DataFrame) -> DataFrame:
    """First-time feed users per day and source."""
    return (first_activity(feed).groupBy(F.col("cohort_date").alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("new_users")))


def cohort_decay(feed: DataFrame, cohort, source: str = "ads") -> DataFrame:
    """Survivors of one cohort (first day ``cohort``, source ``source``) day by day, zero-filled."""
    day0 = as_date(cohort)
    days, firsts, last = activity(feed)
    members = (firsts
               .where((F.col("cohort_date") == F.lit(day0)) & (F.col("source") == F.lit(source)))
               .select("user_id"))
    size = members.agg(F.count(F.lit(1)).alias("cohort_size")).where("cohort_size > 0")
    spine = size.select("cohort_size", F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), F.lit(day0))))
                        .alias("day_number"))
    surv = (days.where(F.col("day") >= F.lit(day0)).join(members, "user_id")
            .groupBy(F.datediff("day", F.lit(day0)).alias("day_number"))
            .agg(F.count(F.lit(1)).alias("survivors")))
    out = spine.join(surv, "day_number", "left").withColumn("survivors", F.coalesce("survivors", F.lit(0)).cast("bigint"))
    return out.select(F.col("day_number").cast("int").alias("day_number"),
                      F.date_add(F.lit(day0), F.col("day_number")).alias("day"),
                      "cohort_size", "survivors",
                      (1 - F.col("survivors") / F.col("cohort_size")).alias("lost_share"))


def retention_curve(feed: DataFrame) -> DataFrame:
    """Retention per source and day number, pooled over all cohorts observed that long.

    ``at_risk`` counts users whose cohort date plus the day number is not after
    the last feed date; ``active`` those of them active on that day.
    """
    days, firsts, last = activity(feed)
    sizes = firsts.groupBy("source", "cohort_date").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.groupBy("source").agg(F.min("cohort_date").alias("_c0"))
    dates = starts.select("source", "_c0", F.explode(F.sequence("_c0", F.lit(last))).alias("cohort_date"))
    run = Window.partitionBy("source").orderBy("cohort_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = (join_null_safe(dates, sizes, ["source", "cohort_date"], "left")
           .withColumn("_cum", F.sum(F.coalesce("_size", F.lit(0))).over(run))
           .select("source", "_c0", F.datediff(F.lit(last), "cohort_date").alias("day_number"),
                   F.col("_cum").alias("at_risk")))
    active = (days.join(firsts, "user_id")
              .groupBy("source", F.datediff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active")))
    out = join_null_safe(cum, active, ["source", "day_number"], "left")
    return out.select("source", F.col("day_number").cast("int").alias("day_number"),
                      F.col("at_risk").cast("bigint").alias("at_risk"),
                      F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                      safe_ratio(F.coalesce("active", F.lit(0)), "at_risk").alias("retention"))


def ad_cohort_decay(feed: DataFrame, campaigns: DataFrame, horizon: int = 14) -> DataFrame:
    """For each paid campaign: users it brought in and how many returned on each later day.

    Members first appear within the campaign window with source 'ads'. Day
    numbers run from the campaign start through ``horizon``, up to the last
    feed date.
    """
    days, firsts, last = activity(feed)
    ads = campaigns.where(F.col("kind") == "ads").select("campaign_id", "start_date", "end_date")
    windows = ads.select("campaign_id", "start_date", F.explode(F.sequence("start_date", "end_date")).alias("cohort_date"))
    members = (firsts.where(F.col("source") == "ads")
               .join(windows, "cohort_date").select("campaign_id", "start_date", "user_id"))
    sizes = members.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("cohort_size"))
    spine = (ads.select("campaign_id", "start_date",
                        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_number"))
             .withColumn("day", F.date_add("start_date", F.col("day_number")))
             .where(F.col("day") <= F.lit(last)))
    back = (days.join(members, "user_id")
            .withColumn("day_number", F.datediff("day", "start_date"))
            .where(F.col("day_number").between(0, horizon))
            .groupBy("campaign_id", "day_number").agg(F.count_distinct("user_id").alias("returning")))
    out = (spine.join(sizes, "campaign_id", "left").join(back, ["campaign_id", "day_number"], "left")
           .withColumn("cohort_size", F.coalesce("cohort_size", F.lit(0)).cast("bigint"))
           .withColumn("returning", F.coalesce("returning", F.lit(0)).cast("bigint")))
    return out.select("campaign_id", F.col("day_number").cast("int").alias("day_number"), "day",
                      "cohort_size", "returning", safe_ratio("returning", "cohort_size").alias("share"))


def weekly_flow(feed: DataFrame, as_of) -> DataFrame:
    """New, retained, returned and lost users per complete Monday week and source of the user's first row.

    Every active week of a user counts as new, retained (active the week before too) or returned.
    If the user is absent in the next week, that week counts them as lost.
    Of first rows at the same time, the smaller source counts; a missing source only if there is no other.
    """
    first = F.struct("time", F.col("source").isNull().alias("unknown"), "source")
    weeks = (with_day(valid_rows(feed)).groupBy("user_id", F.date_trunc("week", "day").cast("date").alias("week"))
             .agg(F.min(first).alias("_first")))
    user = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(user), F.lead("week").over(user)
    seen = weeks.select("week", F.first("_first").over(user).getField("source").alias("source"),
                        before.alias("_before"), F.coalesce(after == F.date_add("week", 7), F.lit(False)).alias("_stays"))
    is_new, is_kept = F.col("_before").isNull(), F.coalesce(F.col("_before") == F.date_sub("week", 7), F.lit(False))
    flags = {"active": F.lit(True), "new_users": is_new, "retained": is_kept, "returned": ~is_new & ~is_kept, "lost": F.lit(False)}
    here = F.struct(F.col("week"), *[c.cast("long").alias(k) for k, c in flags.items()])
    there = F.struct(F.date_add("week", 7).alias("week"),
                     *[(~F.col("_stays") if k == "lost" else F.lit(False)).cast("long").alias(k) for k in flags])
    return (seen.select("source", F.inline(F.array(here, there)))
            .where(F.date_add("week", 6) < F.lit(as_date(as_of)))
            .groupBy("week", "source").agg(*[F.sum(k).alias(k) for k in flags]))
