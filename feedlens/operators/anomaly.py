"""Rolling interquartile alert bands over long metric series.

A series is long: ``(series keys..., ts, value)``. Windows are partitioned by
the series keys, so each window task holds one series, whose length is set by
its time span (96 quarter hours a day), not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import utc_minute
from feedlens.operators.metrics import INTRADAY_METRICS


def to_long(wide: DataFrame, metrics: tuple[str, ...] = INTRADAY_METRICS,
            ids: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Unpivot metric columns into ``(ids..., metric, value double)``."""
    typed = wide.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return typed.unpivot(list(ids), list(metrics), "metric", "value")


def iqr_bands(series: DataFrame, by: tuple[str, ...] = ("metric",), order: str = "ts",
              value: str = "value", a: float = 4.0, n: int = 5, causal: bool = False) -> DataFrame:
    """Add ``q25``, ``q75``, ``low`` and ``up`` to each point of each series.

    ``q25`` and ``q75`` are linearly interpolated quantiles of the previous
    ``n`` values (the current one excluded), NULL until ``n`` exist. The raw band
    is ``q75 + a*IQR`` / ``q25 - a*IQR``; it is then smoothed by the mean of
    the non-null raw values of the rows from two before to two after, or, when
    ``causal``, from two before through the current row, so that a verdict only
    uses data that existed at its time.
    """
    w = Window.partitionBy(*by).orderBy(order)
    prev = w.rowsBetween(-n, -1)
    full = F.count(value).over(prev) == n
    q25 = F.when(full, F.percentile(value, 0.25).over(prev))
    q75 = F.when(full, F.percentile(value, 0.75).over(prev))
    banded = (series.withColumn("q25", q25).withColumn("q75", q75)
              .withColumn("_up", F.col("q75") + a * (F.col("q75") - F.col("q25")))
              .withColumn("_low", F.col("q25") - a * (F.col("q75") - F.col("q25"))))
    smooth = w.rowsBetween(-2, 0 if causal else 2)
    return (banded.withColumn("up", F.avg("_up").over(smooth))
            .withColumn("low", F.avg("_low").over(smooth))
            .drop("_up", "_low"))


def relative_change(series: DataFrame, by: tuple[str, ...] = ("metric",), order: str = "ts",
                    value: str = "value") -> DataFrame:
    """Add ``previous`` (the prior point of the series) and ``change = |1 - value/previous|``."""
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(value).over(w)
    return (series.withColumn("previous", prev)
            .withColumn("change", F.when(F.col("previous") != 0,
                                         F.abs(1 - F.col(value) / F.col("previous")))))


def verdict(value: str = "value") -> Column:
    """Strictly outside the band; no band means no alert."""
    return F.coalesce((F.col(value) < F.col("low")) | (F.col(value) > F.col("up")), F.lit(False))


def with_verdicts(series: DataFrame, by: tuple[str, ...] = ("metric",), a: float = 4.0, n: int = 5,
           causal: bool = False) -> DataFrame:
    """Bands, verdict and deviation from the previous point for every point of every series."""
    banded = relative_change(iqr_bands(series, by=by, a=a, n=n, causal=causal), by=by)
    return (banded.withColumn("is_alert", verdict())
            .withColumnRenamed("change", "deviation"))


def latest_point(df: DataFrame, by: tuple[str, ...] = ("metric",), order: str = "ts") -> DataFrame:
    """The last point of each series (largest ``order``)."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def alert_text(kind_label: str = "Alert") -> Column:
    """Outbox text of an alerting point: metric, value and deviation."""
    return F.format_string(
        kind_label + " %s at %s: value %s, deviation %s",
        F.col("metric"), utc_minute("ts"),
        F.format_number("value", 3),
        F.coalesce(F.format_string("%.2f%%", F.col("deviation") * 100), F.lit("n/a")))
