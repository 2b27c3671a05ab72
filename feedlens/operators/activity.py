"""Per-user daily activity and the gender / OS / age slice roll-up.

Every join here runs after aggregation, on one row per (day, user), so a user
who produces a large share of the raw rows cannot skew a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import is_like, is_view, valid_rows, with_day

USER_ATTRS = ("gender", "os", "age")
MESSAGE_COUNTERS = ("messages_sent", "users_sent", "messages_received", "users_received")
SLICE_COUNTERS = ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")
SLICE_DIMENSIONS = ("gender", "os", "age")


def user_daily_feed(feed: DataFrame) -> DataFrame:
    """Likes and views per UTC day, user and the user's gender, OS and age.

    A null attribute is its own value, so a user whose rows disagree on an
    attribute gets one row per combination.
    """
    return (with_day(valid_rows(feed), name="event_date")
            .groupBy("event_date", "user_id", *USER_ATTRS)
            .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))


def _message_roles(messages: DataFrame) -> DataFrame:
    """Each message as a 'sent' row for its sender and, with a known receiver, a 'received' row for the receiver.

    Both sides then come out of one aggregation over one scan of the log.
    """
    m = with_day(valid_rows(messages), name="event_date")
    roles = F.array(
        F.struct(F.col("user_id").alias("uid"), F.lit(True).alias("sent"), F.col("receiver_id").alias("partner")),
        F.struct(F.col("receiver_id").alias("uid"), F.lit(False).alias("sent"), F.col("user_id").alias("partner")))
    return (m.select("event_date", *USER_ATTRS, F.explode(roles).alias("r"))
            .where(F.col("r.uid").isNotNull())
            .select("event_date", F.col("r.uid").alias("user_id"), F.col("r.sent").alias("sent"),
                    F.col("r.partner").alias("partner"), *USER_ATTRS))


def _message_activity(messages: DataFrame) -> DataFrame:
    """Per day and user: the four message counters and the number of sent rows.

    Two hash aggregations, first per (user, role, partner) and then per user,
    count partners exactly without distinct aggregates, and the log is read once.
    """
    pairs = (_message_roles(messages).groupBy("event_date", "user_id", "sent", "partner")
             .agg(F.count(F.lit(1)).alias("_n")))
    sent, known = F.col("sent"), F.col("partner").isNotNull()
    out = pairs.groupBy("event_date", "user_id").agg(
        F.sum(F.when(sent & known, F.col("_n")).otherwise(0)).alias("messages_sent"),
        F.count_if(sent & known).alias("users_sent"),
        F.sum(F.when(~sent, F.col("_n")).otherwise(0)).alias("messages_received"),
        F.count_if(~sent).alias("users_received"),
        F.sum(F.when(sent, F.col("_n")).otherwise(0)).alias("sent_rows"))
    return out.select("event_date", "user_id", *[F.col(c).cast("bigint").alias(c)
                                                 for c in (*MESSAGE_COUNTERS, "sent_rows")])


def _sender_attributes(messages: DataFrame) -> DataFrame:
    """Per day and sender: each attribute when all their sent rows agree on it, else NULL."""
    m = with_day(valid_rows(messages), name="event_date")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for a in USER_ATTRS:
        aggs += [F.min(a).alias(f"_{a}_lo"), F.max(a).alias(f"_{a}_hi"), F.count(a).alias(f"_{a}_n")]
    per_user = m.groupBy("event_date", "user_id").agg(*aggs)
    return per_user.select("event_date", "user_id", *[
        F.when((F.col(f"_{a}_n") == F.col("_rows")) & (F.col(f"_{a}_lo") == F.col(f"_{a}_hi")),
               F.col(f"_{a}_lo")).alias(a) for a in USER_ATTRS])


def user_message_activity(messages: DataFrame, with_sent_rows: bool = False) -> DataFrame:
    """Messages sent and received per day and user, with distinct partners each way.

    A user appears on a day when they sent any message or received one with a
    known receiver. Only sends with a known receiver count as ``messages_sent``.
    Absent sides are 0. Sender attributes play no part.
    """
    out = _message_activity(messages)
    return out.select("event_date", "user_id", *MESSAGE_COUNTERS, *(["sent_rows"] if with_sent_rows else []))


def messages_sent(messages: DataFrame) -> DataFrame:
    """Per day and sender: messages with a known receiver and distinct receivers."""
    return user_message_activity(messages, with_sent_rows=True).where("sent_rows > 0").select(
        "event_date", "user_id", "messages_sent", "users_sent")


def messages_received(messages: DataFrame) -> DataFrame:
    """Per day and receiver: messages received and distinct senders (never split by sender attributes)."""
    return user_message_activity(messages).where("messages_received > 0").select(
        "event_date", "user_id", "messages_received", "users_received")


def user_day_activity(feed: DataFrame, messages: DataFrame, audience: str = "both") -> DataFrame:
    """Feed and messenger counters per (day, user, gender, os, age) on one row.

    ``audience='both'`` keeps feed combinations (without null attributes) whose
    user sent a message that day. ``audience='any'`` keeps every feed
    combination plus users with message activity and no feed row that day; those
    take their attributes from their sent rows when all agree. Missing counters
    are 0. The two sides meet in one join on (day, user).
    """
    if audience not in ("both", "any"):
        raise ValueError("audience must be 'both' or 'any'")
    fd = user_daily_feed(feed)
    msg = _message_activity(messages)
    counters = ("likes", "views", *MESSAGE_COUNTERS)
    if audience == "both":
        fd = fd.where(F.col("gender").isNotNull() & F.col("os").isNotNull() & F.col("age").isNotNull())
        out = fd.join(msg.where(F.col("sent_rows") > 0).select("event_date", "user_id", *MESSAGE_COUNTERS),
                      ["event_date", "user_id"], "inner")
        return out.select("event_date", "user_id", *USER_ATTRS, *counters)
    msg = msg.join(_sender_attributes(messages), ["event_date", "user_id"], "left")
    f, m = fd.alias("f"), msg.alias("m")
    joined = f.join(m, (F.col("f.event_date") == F.col("m.event_date")) & (F.col("f.user_id") == F.col("m.user_id")),
                    "full")
    in_feed = F.col("f.user_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("f.event_date"), F.col("m.event_date")).alias("event_date"),
        F.coalesce(F.col("f.user_id"), F.col("m.user_id")).alias("user_id"),
        *[F.when(in_feed, F.col(f"f.{a}")).otherwise(F.col(f"m.{a}")).alias(a) for a in USER_ATTRS],
        *[F.coalesce(F.col(f"f.{c}"), F.lit(0)).cast("bigint").alias(c) for c in ("likes", "views")],
        *[F.coalesce(F.col(f"m.{c}"), F.lit(0)).cast("bigint").alias(c) for c in MESSAGE_COUNTERS])


def dimension_slices(user_day: DataFrame, dims: tuple[str, ...] = SLICE_DIMENSIONS) -> DataFrame:
    """Sum the six counters per day, dimension and value of each of ``dims``.

    One pass: each row is expanded into one row per dimension and the result is
    aggregated once (a grouping-set roll-up), so the input is shuffled a single
    time. Values become text; integers are written in plain decimal and null
    stays null. ``users_sent`` and ``users_received`` are sums of per-user
    distinct counts, not distinct people.
    """
    pairs = ", ".join(f"'{d}', CAST({d} AS STRING)" for d in dims)
    stacked = user_day.select("event_date", *SLICE_COUNTERS,
                              F.expr(f"stack({len(dims)}, {pairs}) AS (dimension, dimension_value)"))
    return (stacked.groupBy("event_date", "dimension", "dimension_value")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in SLICE_COUNTERS])
            .select("event_date", "dimension", "dimension_value", *SLICE_COUNTERS))
