"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value of its own; the keys appear once."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = l.join(r, cond, how)
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) if how in ("full", "outer", "full_outer")
                else (F.col(f"_r.{k}") if how in ("right", "right_outer") else F.col(f"_l.{k}")).alias(k)
                for k in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)


def scalar(df: DataFrame, expr) -> object:
    """Evaluate a one-row aggregate and return its single value (for plan bounds such as a last date)."""
    return df.agg(expr.alias("_v")).first()["_v"]


def broadcast_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Compute a table of few narrow rows once and broadcast it; if it has more rows, leave the join to the planner."""
    df = materialize(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# A task that counts this many distinct users holds some 200 MB.
TASK_ROWS = 2_000_000


def evenly(df: DataFrame, log: DataFrame | int, *keys: str) -> DataFrame:
    """Hash-partition rows taken from a large ``log`` (or from one of so many rows) by ``keys``, into more parts the longer it is.

    What a task has to hold to count distinct users then stays the same as the log grows. Rows of a short log stay where they are.
    """
    parts = (log if isinstance(log, int) else log.count()) // TASK_ROWS
    return df.repartition(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys) if parts else df
