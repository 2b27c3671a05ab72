"""Campaign-effect estimation and forecasting over many daily series at once.

Series are long DataFrames ``(keys..., day, value)``. The heavy work -- turning
events into daily values -- is ordinary Spark aggregation. Each series is
short (one value per day), so model fitting runs per group with
``applyInPandas``; for forecasting the groups are (series, candidate setting)
pairs, so a grid search spreads over the cluster instead of looping in one task.
"""

from __future__ import annotations

import sys

import datetime as dt
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from feedlens.functions.columns import as_date, safe_ratio
from feedlens.functions.frames import join_null_safe, scalar
from feedlens.functions.stats import normal_two_sided_p
from feedlens.operators import models
from feedlens.session import spread


def _field_types(df: DataFrame, keys: tuple[str, ...]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


# --- counterfactual -----------------------------------------------------

IMPACT_FIELDS = [
    T.StructField("day", T.DateType()), T.StructField("period", T.StringType()),
    T.StructField("actual", T.DoubleType()), T.StructField("predicted", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("point_effect", T.DoubleType()), T.StructField("cumulative_effect", T.DoubleType()),
    T.StructField("cumulative_lower", T.DoubleType()), T.StructField("cumulative_upper", T.DoubleType()),
    T.StructField("cumulative_sd", T.DoubleType()),
]


def causal_impact(series: DataFrame, keys: tuple[str, ...], level: float = 0.95) -> DataFrame:
    """Counterfactual for the 'post' days of each series from a local-level fit on its 'pre' days.

    Pre days carry the one-step-ahead fit; post days the forecast, its
    interval, the pointwise effect and the running total with its interval.
    The total's variance accounts for the shared level uncertainty, so it is
    not the sum of the pointwise variances.
    """
    schema = T.StructType([*_field_types(series, keys), *IMPACT_FIELDS])
    names = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        pre = pdf[pdf["period"] == "pre"]
        post = pdf[pdf["period"] == "post"]
        model = models.fit_local_level(pre["value"].to_numpy(float))
        out = pd.DataFrame({"day": pdf["day"].to_numpy(), "period": pdf["period"].to_numpy(),
                            "actual": pdf["value"].to_numpy(float)})
        for c in ("predicted", "lower", "upper", "point_effect", "cumulative_effect",
                  "cumulative_lower", "cumulative_upper", "cumulative_sd"):
            out[c] = np.nan
        if model is not None:
            n_pre, n_post = len(pre), len(post)
            out.loc[: n_pre - 1, "predicted"] = model.one_step
            if n_post:
                mean, lo, hi, cum_sd, z = models.level_forecast(model, n_post, level)
                actual = post["value"].to_numpy(float)
                effect = actual - mean
                cum = np.nancumsum(effect)
                idx = slice(n_pre, n_pre + n_post)
                out.loc[out.index[idx], "predicted"] = mean
                out.loc[out.index[idx], "lower"] = lo
                out.loc[out.index[idx], "upper"] = hi
                out.loc[out.index[idx], "point_effect"] = effect
                out.loc[out.index[idx], "cumulative_effect"] = cum
                out.loc[out.index[idx], "cumulative_lower"] = cum - z * cum_sd
                out.loc[out.index[idx], "cumulative_upper"] = cum + z * cum_sd
                out.loc[out.index[idx], "cumulative_sd"] = cum_sd
            out.loc[: n_pre - 1, "point_effect"] = out["actual"][:n_pre] - out["predicted"][:n_pre]
        for k in names:
            out[k] = pdf[k].iloc[0]
        return out[[*names, *[f.name for f in IMPACT_FIELDS]]]

    clean = series.where(F.col("period").isin("pre", "post")).select(*keys, "day", "period",
                                                                     F.col("value").cast("double"))
    return spread(clean, *keys).groupBy(*keys).applyInPandas(fit, schema)


def impact_summary(impact: DataFrame, keys: tuple[str, ...], alpha: float = 0.05) -> DataFrame:
    """Average and total effect per series, absolute and relative, with a tail probability and verdict."""
    post = impact.where(F.col("period") == "post")
    s = post.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("post_days"), F.avg("actual").alias("actual_avg"),
        F.avg("predicted").alias("predicted_avg"), F.avg("point_effect").alias("avg_effect"),
        F.sum("point_effect").alias("total_effect"),
        F.max_by("cumulative_sd", "day").alias("_sd"),
        F.max_by("cumulative_lower", "day").alias("total_lower"),
        F.max_by("cumulative_upper", "day").alias("total_upper"))
    p = normal_two_sided_p(F.abs(F.col("total_effect")) / F.col("_sd"))
    s = s.withColumn("rel_effect", safe_ratio("avg_effect", "predicted_avg")).withColumn("p_value", p)
    verdict = (F.when(F.col("p_value").isNull(), F.lit("not enough data"))
               .when((F.col("p_value") < alpha) & (F.col("total_effect") > 0),
                     F.format_string("significant increase of %.1f%%", F.col("rel_effect") * 100))
               .when(F.col("p_value") < alpha,
                     F.format_string("significant decrease of %.1f%%", F.col("rel_effect") * 100))
               .otherwise(F.format_string("no significant effect (p = %.3f)", F.col("p_value"))))
    return s.select(*keys, "post_days", "actual_avg", "predicted_avg", "avg_effect", "rel_effect",
                    "total_effect", "total_lower", "total_upper", "p_value", verdict.alias("verdict"))


# --- forecasting --------------------------------------------------------

def candidate_grid(seasons=(7, 24), alphas=(0.1, 0.3, 0.6), betas=(0.0, 0.05, 0.2),
                   phis=(0.8, 0.9, 0.98), gammas=(0.0, 0.1, 0.3)) -> list[dict]:
    """Every combination of smoothing settings, numbered."""
    combos = itertools.product(seasons, alphas, betas, phis, gammas)
    return [dict(cand_id=i, season=m, alpha=a, beta=b, phi=p, gamma=g)
            for i, (m, a, b, p, g) in enumerate(combos)]


CAND_FIELDS = [T.StructField("cand_id", T.IntegerType()), T.StructField("season", T.IntegerType()),
               T.StructField("alpha", T.DoubleType()), T.StructField("beta", T.DoubleType()),
               T.StructField("phi", T.DoubleType()), T.StructField("gamma", T.DoubleType())]


def complete_days(series: DataFrame, keys: tuple[str, ...], fill: float = 0.0, last=None) -> DataFrame:
    """Every date from each series' first day to ``last``, by default the last day of all series, missing values filled.

    A series that fell silent thus goes on with ``fill`` and ends with the others.
    """
    last = last or scalar(series, F.max("day"))
    span = series.groupBy(*keys).agg(F.min("day").alias("_lo"))
    spine = span.select(*keys, F.explode(F.sequence("_lo", F.lit(last).cast("date"))).alias("day"))
    out = join_null_safe(spine, series.select(*keys, "day", "value"), [*keys, "day"], "left")
    return out.withColumn("value", F.coalesce(F.col("value").cast("double"), F.lit(float(fill))))


def _params(row) -> models.Smoothing:
    return models.Smoothing(int(row["season"]), float(row["alpha"]), float(row["beta"]),
                            float(row["phi"]), float(row["gamma"]))


def score_candidates(series: DataFrame, keys: tuple[str, ...], cutoff, candidates: list[dict] | None = None) -> DataFrame:
    """RMSSE on the holdout (days from ``cutoff``) of every candidate setting for every series.

    Each (series, setting) pair is a row of its own, dealt over the tasks, so
    the search of a single series is spread as well. The score is null where
    training days are too few for the setting or never change.
    """
    cands = candidates or candidate_grid()
    points = F.sort_array(F.collect_list(F.struct("day", "value")))
    split = complete_days(series, keys).groupBy(*keys).agg(points.alias("_points"))

    def values(keep):
        return F.transform(F.filter("_points", keep), lambda p: p["value"])

    pairs = split.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(len(cands) - 1))).alias("_at"),
                         values(lambda p: p["day"] < F.lit(as_date(cutoff))).alias("_train"),
                         values(lambda p: p["day"] >= F.lit(as_date(cutoff))).alias("_hold"))
    schema = T.StructType([*_field_types(series, keys), *CAND_FIELDS,
                           T.StructField("train_days", T.LongType()), T.StructField("holdout_days", T.LongType()),
                           T.StructField("rmsse", T.DoubleType())])

    def error(train: np.ndarray, hold: np.ndarray, setting: dict) -> float | None:
        p = _params(setting)
        state = models.fit_damped_seasonal(train, p)
        if state is None or not len(hold):
            return None
        return models.rmsse(hold, models.damped_forecast(state, p, len(hold))[0], train)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            settings = [cands[i] for i in pdf["_at"]]
            out = pdf[list(keys)].assign(**{f.name: [c[f.name] for c in settings] for f in CAND_FIELDS})
            out["train_days"], out["holdout_days"] = pdf["_train"].map(len), pdf["_hold"].map(len)
            out["rmsse"] = pd.Series([error(*x) for x in zip(pdf["_train"], pdf["_hold"], settings)],
                                     index=pdf.index, dtype="float64")
            yield out

    return spread(pairs, *keys, "_at").mapInPandas(score, schema)


def backtest(series: DataFrame, keys: tuple[str, ...], last, first_train: int = 30, horizon: int = 7,
             candidates: list[dict] | None = None) -> DataFrame:
    """Forecast week after week from the days before it, and score each week.

    The first fold starts ``first_train`` days after a series begins, each further one ``horizon`` days later, as long as
    it ends by ``last``. A fold chooses its settings on the latest ``horizon`` of its own training days and is then fitted
    to all of them, so no forecast sees a later day. Each (series, fold) pair is a row of its own, dealt over the tasks.
    """
    cands = [_params(c) for c in candidates or candidate_grid(seasons=(7,))]
    points = F.sort_array(F.collect_list(F.struct("day", "value")))
    whole = complete_days(series, keys, last=as_date(last)).groupBy(*keys).agg(points.alias("_points"))
    folds = F.floor((F.size("_points") - first_train) / horizon).cast("int")
    begin = F.lit(first_train) + (F.col("fold") - 1) * horizon
    pairs = whole.where(folds > 0).select(*keys, "_points", F.explode(F.sequence(F.lit(1), folds)).alias("fold")).select(
        *keys, "fold", begin.alias("train_days"), F.slice("_points.value", F.lit(1), begin).alias("_train"),
        F.slice("_points.day", begin + 1, F.lit(horizon)).alias("_days"), F.slice("_points.value", begin + 1, F.lit(horizon)).alias("_actual"))

    def predicted(train: np.ndarray, steps: int, p: models.Smoothing) -> np.ndarray:
        return models.damped_forecast(models.fit_damped_seasonal(train, p) or models.recent_mean(train, p), p, steps)[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            forecasts, scores = [], []
            for train, actual in zip(pdf["_train"], pdf["_actual"]):
                known, recent = train[:-horizon], train[-horizon:]
                errors = [np.mean((predicted(known, horizon, p) - recent) ** 2) for p in cands]
                forecasts.append(predicted(train, horizon, cands[int(np.argmin(errors))]))
                scores.append(models.rmsse(actual, forecasts[-1], train))
            yield pdf.drop(columns="_train").assign(_forecast=forecasts, rmsse=pd.Series(scores, pdf.index, "float64"))

    schema = T.StructType([f for f in pairs.schema.fields if f.name != "_train"] + [
        T.StructField("_forecast", T.ArrayType(T.DoubleType())), T.StructField("rmsse", T.DoubleType())])
    found = spread(pairs, *keys, "fold").mapInPandas(run, schema)
    rows = F.arrays_zip(F.col("_days").alias("day"), F.col("_actual").alias("actual"), F.col("_forecast").alias("forecast"))
    return found.select(*keys, "fold", "train_days", "rmsse", F.inline(rows)).select(
        *keys, "fold", "day", "train_days", F.col("actual").cast("bigint").alias("actual"), "forecast", "rmsse")


def select_best(scores: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Mark the lowest-RMSSE candidate of each series (ties: lower candidate id).

    A series without any score takes its first candidate, so none is left out.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("rmsse").asc_nulls_last(), "cand_id")
    return scores.withColumn("selected", F.row_number().over(w) == 1)


FORECAST_FIELDS = [T.StructField("h", T.IntegerType()), T.StructField("day", T.DateType()),
                   T.StructField("forecast", T.DoubleType()), T.StructField("lower", T.DoubleType()),
                   T.StructField("upper", T.DoubleType()), T.StructField("trend", T.DoubleType()),
                   T.StructField("season_part", T.DoubleType())]


def forecast(series: DataFrame, settings: DataFrame, keys: tuple[str, ...], horizon: int = 30,
             level: float = 0.9) -> DataFrame:
    """Refit each series on all its days with its chosen settings and forecast ``horizon`` days.

    ``settings`` holds one row per series with the candidate columns (and
    optionally its holdout ``rmsse``). Series and settings meet in a cogroup
    by series, so no join is planned. Returns the forecast, a ``level`` band
    and its split into trend and seasonal parts. A series of less than two seasons
    is forecast by the mean of its latest season.
    """
    filled = spread(complete_days(series, keys), *keys)
    setting_cols = [f.name for f in CAND_FIELDS]
    has_score = "rmsse" in settings.columns
    chosen = settings.select(*keys, *setting_cols,
                             (F.col("rmsse") if has_score else F.lit(None).cast("double")).alias("holdout_rmsse"))
    schema = T.StructType([*_field_types(series, keys), *CAND_FIELDS, *FORECAST_FIELDS,
                           T.StructField("holdout_rmsse", T.DoubleType())])
    names = list(keys)
    columns = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame, setting: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or setting.empty:
            return pd.DataFrame(columns=columns)
        pdf = pdf.sort_values("day")
        chosen_row = setting.iloc[0]
        p = _params(chosen_row)
        values = pdf["value"].to_numpy(float)
        state = models.fit_damped_seasonal(values, p) or models.recent_mean(values, p)
        mean, lo, hi, trend, season = models.damped_forecast(state, p, horizon, level)
        last = pdf["day"].iloc[-1]
        out = pd.DataFrame({"h": np.arange(1, horizon + 1, dtype="int32"),
                            "day": [last + dt.timedelta(days=int(h)) for h in range(1, horizon + 1)],
                            "forecast": mean, "lower": lo, "upper": hi, "trend": trend, "season_part": season})
        for k in names:
            out[k] = pdf[k].iloc[0]
        for c in [*setting_cols, "holdout_rmsse"]:
            out[c] = chosen_row[c]
        return out[columns].astype({"cand_id": "int32", "season": "int32"})

    return (filled.groupBy(*keys).cogroup(chosen.groupBy(*keys))
            .applyInPandas(run, schema))


def future_dates(series: DataFrame, periods: int = 30, keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``periods`` dates after the last day of each series (one series when ``keys`` is empty)."""
    last = series.groupBy(*keys).agg(F.max("day").alias("_last")).where(F.col("_last").isNotNull())
    return last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h"), "_last").select(
        *keys, F.col("h").cast("int").alias("h"), F.date_add("_last", F.col("h")).alias("day"))


def baseline_rmsse(series: DataFrame, cutoff, season: int = 7) -> DataFrame:
    """RMSSE on the holdout of the naive and seasonal-naive forecasts of one daily series.

    'naive' repeats the last training value; 'seasonal_naive' the value of the
    same weekday in the last training week. The scale is the mean squared
    change between consecutive training days. The series has one row per day,
    so its windows are as long as its span of days.
    """
    cut = as_date(cutoff)
    is_train = F.col("day") < F.lit(cut)
    slot = F.pmod(F.datediff("day", F.lit(dt.date(1970, 1, 1))), F.lit(season))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    by_slot = Window.partitionBy("_slot").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.orderBy("day")
    d = (series.select("day", F.col("value").cast("double").alias("value"))
         .withColumn("_slot", slot)
         .withColumn("_naive", F.last(F.when(is_train, F.col("value")), ignorenulls=True).over(upto))
         .withColumn("_seasonal", F.last(F.when(is_train, F.col("value")), ignorenulls=True).over(by_slot))
         .withColumn("_step", F.when(is_train & (F.datediff("day", F.lag("day").over(prev)) == 1),
                                     F.pow(F.col("value") - F.lag("value").over(prev), 2))))
    agg = d.agg(F.count_if(~is_train).alias("holdout_days"),
                F.avg(F.when(~is_train, F.pow(F.col("value") - F.col("_naive"), 2))).alias("_mse_naive"),
                F.avg(F.when(~is_train, F.pow(F.col("value") - F.col("_seasonal"), 2))).alias("_mse_seasonal"),
                F.avg("_step").alias("_scale"))
    rows = F.array(F.struct(F.lit("naive").alias("method"), F.col("_mse_naive").alias("_mse")),
                   F.struct(F.lit("seasonal_naive").alias("method"), F.col("_mse_seasonal").alias("_mse")))
    out = agg.select("holdout_days", "_scale", F.explode(rows).alias("_r"))
    return out.select(F.col("_r.method").alias("method"), "holdout_days",
                      F.when(F.col("_scale") > 0, F.sqrt(F.col("_r._mse") / F.col("_scale"))).alias("rmsse"))


# Pandas functions of this module run in Python workers, which need not have
# this package installed: ship the module's code with each task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
