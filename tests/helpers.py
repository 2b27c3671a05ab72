"""Comparison helpers: run result SQL in DuckDB and compare row multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

APP_TABLES = ("feed_actions", "message_actions", "posts", "experiments", "campaigns")


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in APP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of_spark(df, digits=9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql, digits=9):
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.5g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel, absolute):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=absolute)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=absolute)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, absolute) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, label="", rel=1e-7, absolute=1e-10):
    """Row multisets are equal; floats agree within a relative or absolute tolerance."""
    if Counter(got) == Counter(want):
        return
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        if not _close(a, b, rel, absolute):
            missing = list((Counter(want) - Counter(got)).elements())[:3]
            extra = list((Counter(got) - Counter(want)).elements())[:3]
            raise AssertionError(f"{label}: row {a} vs expected {b}; missing {missing}; unexpected {extra}")
