"""Time, ratio and hashing expressions.

Dates and buckets are computed from epoch seconds, so they are UTC whatever
the session time zone. Filters on the raw ``time`` column are written as
ranges so Parquet can skip row groups.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
EPOCH_DAY = dt.date(1970, 1, 1)


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_instant(value) -> dt.datetime:
    """Accept a datetime or ISO string; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def midnight(day) -> dt.datetime:
    """UTC midnight at the start of ``day`` as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant (naive input is UTC)."""
    return F.lit(as_instant(value))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def bucket_start(ts: Column | str, minutes: int = 15) -> Column:
    """Start of the UTC bucket of ``minutes`` that holds ``ts``, aligned to midnight."""
    width = 60 * int(minutes)
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(secs / width) * width)


def hm_label(ts: Column | str) -> Column:
    """UTC time of day of ``ts`` as ``HH:mm``."""
    secs = F.pmod(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts), F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"))


def is_valid_time(ts: str = "time") -> Column:
    """True for rows with a set clock: time present and its UTC date not 1970-01-01."""
    c = F.col(ts)
    return c.isNotNull() & ((c < ts_lit(midnight(EPOCH_DAY))) |
                            (c >= ts_lit(midnight(EPOCH_DAY + dt.timedelta(days=1)))))


def valid_rows(df: DataFrame, ts: str = "time") -> DataFrame:
    """Drop rows whose clock is unset (null or the 1970-01-01 placeholder)."""
    return df.where(is_valid_time(ts))


def with_day(df: DataFrame, ts: str = "time", name: str = "day") -> DataFrame:
    """Add the UTC date of ``ts``; reuse a stored ``event_date`` partition column when present."""
    if "event_date" in df.columns and name != "event_date":
        return df.withColumn(name, F.col("event_date"))
    return df.withColumn(name, utc_date(ts))


def in_days(ts: str, start, end) -> Column:
    """``ts`` falls on a UTC date from ``start`` to ``end``, both inclusive (a pushable range)."""
    lo = midnight(start)
    hi = midnight(as_date(end) + dt.timedelta(days=1))
    return (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))


def within_days(df: DataFrame, start, end, ts: str = "time") -> DataFrame:
    """Rows dated (UTC) ``start`` to ``end`` inclusive.

    The range on the raw timestamp lets Parquet skip row groups; on a stored
    log partitioned by ``event_date`` the same range also prunes folders.
    """
    out = df.where(in_days(ts, start, end))
    if "event_date" in df.columns:
        out = out.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return out


def before(df: DataFrame, day, ts: str = "time") -> DataFrame:
    """Rows earlier than UTC midnight of ``day``, pruning ``event_date`` partitions when present."""
    out = df.where(before_day(ts, day))
    if "event_date" in df.columns:
        out = out.where(F.col("event_date") < F.lit(as_date(day)))
    return out


def before_day(ts: str, day) -> Column:
    """``ts`` is earlier than UTC midnight of ``day``."""
    return F.col(ts) < F.lit(midnight(day))


def is_like(action: str = "action") -> Column:
    """Exactly the string ``like``; other spellings are not likes."""
    return F.col(action) == F.lit("like")


def is_view(action: str = "action") -> Column:
    """Exactly the string ``view``."""
    return F.col(action) == F.lit("view")


def utc_minute(ts: str, separator: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm`` of a timestamp in UTC, whatever the session time zone."""
    clock = F.expr(f"CAST(timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({ts})) AS STRING)")
    return F.concat(F.substring(clock, 1, 10), F.lit(separator), F.substring(clock, 12, 5))


def safe_ratio(num: Column | str, den: Column | str, scale: int | None = None) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL; optionally rounded half-even."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    ratio = F.when(d != 0, n.cast("double") / d.cast("double"))
    return F.bround(ratio, scale) if scale is not None else ratio


def hash_bucket(col: Column | str, buckets: int = 50) -> Column:
    """Stable bucket 0..buckets-1 from a 64-bit hash of the value alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(int(buckets))).cast("int")


# The number whose XXH64 hash with Spark's fixed seed, 42, is 0. Spark seeds the hash of a column with that of the one before it.
_RESETS_SEED = -365884300664092260


def portable_bucket(col: Column | str, buckets: int = 50) -> Column:
    """Bucket 0..buckets-1 of a whole number that other systems can reproduce.

    It is the XXH64 hash with seed 0 of the number's 8 bytes, little-endian, taken as unsigned, modulo ``buckets``.
    """
    c = F.col(col) if isinstance(col, str) else col
    signed = F.xxhash64(F.lit(_RESETS_SEED), c.cast("bigint"))
    return F.pmod(F.pmod(signed, F.lit(buckets)) + F.when(signed < 0, (1 << 64) % buckets).otherwise(0), F.lit(buckets)).cast("int")


_MANTISSA = (1 << 53) - 1


def hash_uniform(*cols: Column) -> Column:
    """A uniform double in [0, 1) fixed by the values of ``cols``.

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned, so a
    seeded resample gives the same draws on any cluster layout.
    """
    return (F.xxhash64(*cols).bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53))


def _poisson_cdf(mean: float, upto: int) -> list[float]:
    acc, term, out = 0.0, math.exp(-mean), []
    for k in range(upto + 1):
        acc += term
        out.append(acc)
        term *= mean / (k + 1)
    return out


def poisson_weight(u: Column, mean: float = 1.0, upto: int = 16) -> Column:
    """Inverse-CDF draw from Poisson(``mean``) for a uniform ``u``; capped at ``upto + 1``."""
    expr = None
    for k, cdf in enumerate(_poisson_cdf(mean, upto)):
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(upto + 1))
