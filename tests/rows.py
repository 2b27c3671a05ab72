"""Builders of small made-up log rows for unit tests."""

import datetime as dt

from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, POSTS_SCHEMA

UTC = dt.timezone.utc


def at(day: str, hh: int = 12, mm: int = 0, ss: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hh, mm, ss, tzinfo=UTC)


def feed(spark, rows):
    """rows: (user_id, action, time, gender, age, os, exp_group, source, post_id, country, city); tail optional."""
    full = []
    for r in rows:
        user, action, time = r[0], r[1], r[2]
        gender, age, os_, grp, src, post, country, city = (list(r[3:]) + [1, 30, "iOS", 0, "organic", 1, "A", "a"][len(r) - 3:])[:8]
        full.append((user, post, action, time, gender, age, country, city, os_, src, grp))
    return spark.createDataFrame(full, FEED_SCHEMA)


def messages(spark, rows):
    """rows: (sender, receiver, time, gender, age, os); attributes optional."""
    full = []
    for r in rows:
        sender, receiver, time = r[0], r[1], r[2]
        gender, age, os_ = (list(r[3:]) + [1, 30, "iOS"][len(r) - 3:])[:3]
        full.append((sender, receiver, time, "organic", 0, gender, age, "A", "a", os_))
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def posts(spark, rows):
    return spark.createDataFrame(rows, POSTS_SCHEMA)
