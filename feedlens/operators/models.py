"""Small numerical kernels for per-series models, run inside Spark tasks.

Each function works on one short daily series (a few hundred points at
most); Spark distributes the series and the candidate settings across tasks.
"""

from __future__ import annotations

import sys

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark import cloudpickle

# Grid of level-noise to observation-noise ratios searched by likelihood.
LEVEL_RATIOS = tuple(float(x) for x in np.logspace(-4, 1, 26))

# Series of fewer days need two whole seasons for a fit.
SHORTEST = 25


@dataclass
class LocalLevel:
    level: float          # filtered level at the end of the fit period
    level_var: float      # its variance, in units of the observation noise
    ratio: float          # level noise / observation noise
    sigma2: float         # observation noise variance
    one_step: np.ndarray  # one-step-ahead predictions over the fit period


def _filter(y: np.ndarray, ratio: float):
    first = int(np.flatnonzero(~np.isnan(y))[0])
    a, p = y[first], 1.0
    preds = np.full(len(y), np.nan)
    preds[first] = a
    log_f, scaled = [], []
    for t in range(first + 1, len(y)):
        p_pred = p + ratio
        preds[t] = a
        if math.isnan(y[t]):
            p = p_pred
            continue
        f = p_pred + 1.0
        v = y[t] - a
        k = p_pred / f
        a = a + k * v
        p = p_pred * (1 - k)
        log_f.append(math.log(f))
        scaled.append(v * v / f)
    return a, p, preds, np.array(log_f), np.array(scaled)


def fit_local_level(y: np.ndarray) -> LocalLevel | None:
    """Fit a local-level model by a Kalman filter; the noise ratio is chosen by likelihood."""
    y = np.asarray(y, dtype=float)
    if np.count_nonzero(~np.isnan(y)) < 3:
        return None
    best = None
    for ratio in LEVEL_RATIOS:
        a, p, preds, log_f, scaled = _filter(y, ratio)
        n = len(scaled)
        sigma2 = float(scaled.mean()) if n else 0.0
        if sigma2 <= 0:
            loglik = math.inf
        else:
            loglik = -0.5 * (log_f.sum() + n * math.log(sigma2) + n)
        if best is None or loglik > best[0]:
            best = (loglik, LocalLevel(float(a), float(p), ratio, max(sigma2, 0.0), preds))
    return best[1]


def level_forecast(model: LocalLevel, horizon: int, level: float = 0.95):
    """Mean, pointwise bounds and cumulative-sum sd for ``horizon`` steps after the fit."""
    z = NormalDist().inv_cdf(0.5 + level / 2)
    h = np.arange(1, horizon + 1, dtype=float)
    var = model.sigma2 * (model.level_var + h * model.ratio + 1.0)
    cum_var = model.sigma2 * (h * h * model.level_var + model.ratio * h * (h + 1) * (2 * h + 1) / 6 + h)
    mean = np.full(horizon, model.level)
    return mean, mean - z * np.sqrt(var), mean + z * np.sqrt(var), np.sqrt(cum_var), z


@dataclass
class Smoothing:
    season: int
    alpha: float
    beta: float
    phi: float
    gamma: float


@dataclass
class SmoothingState:
    level: float
    trend: float
    seasonal: np.ndarray  # indexed by position modulo the season length
    n: int
    sigma2: float


def fit_damped_seasonal(y: np.ndarray, p: Smoothing) -> SmoothingState | None:
    """Additive damped-trend exponential smoothing with additive seasonality.

    Level and seasonal terms start from the first season, the trend from the change between the
    means of the first two. They overlap in a series of less than two seasons, which
    needs ``SHORTEST`` days and more than one season.
    """
    y = np.asarray(y, dtype=float)
    m = p.season
    second = min(m, len(y) - m)
    if second < 1 or len(y) < min(2 * m, SHORTEST) or np.isnan(y).any():
        return None
    level = y[:m].mean()
    trend = (y[second:second + m].mean() - level) / second
    seasonal = (y[:m] - level).copy()
    errors = np.empty(len(y))
    for t in range(len(y)):
        s = seasonal[t % m]
        fit = level + p.phi * trend + s
        e = y[t] - fit
        new_level = level + p.phi * trend + p.alpha * e
        trend = p.phi * trend + p.beta * e
        seasonal[t % m] = s + p.gamma * e
        level = new_level
        errors[t] = e
    return SmoothingState(level, trend, seasonal, len(y), float(np.mean(errors[m:] ** 2)))


def recent_mean(y: np.ndarray, p: Smoothing) -> SmoothingState:
    """The mean of the latest season as a level without trend or season, for a series too short to fit."""
    recent = np.asarray(y, dtype=float)[-p.season:]
    return SmoothingState(float(recent.mean()), 0.0, np.zeros(p.season), len(y), float(recent.var()))


def damped_forecast(state: SmoothingState, p: Smoothing, horizon: int, level: float = 0.9):
    """Forecast, bounds, trend and seasonal parts for ``horizon`` steps ahead."""
    z = NormalDist().inv_cdf(0.5 + level / 2)
    m = p.season
    damp = np.cumsum(p.phi ** np.arange(1, horizon + 1))
    trend = state.level + damp * state.trend
    season = np.array([state.seasonal[(state.n + h) % m] for h in range(horizon)])
    c = np.array([p.alpha + p.beta * damp[j - 1] + (p.gamma if j % m == 0 else 0.0) for j in range(1, horizon)])
    var = state.sigma2 * (1 + np.concatenate([[0.0], np.cumsum(c * c)]))
    mean = trend + season
    return mean, mean - z * np.sqrt(var), mean + z * np.sqrt(var), trend, season


def rmsse(actual: np.ndarray, predicted: np.ndarray, train: np.ndarray) -> float | None:
    """Root mean squared scaled error: holdout MSE over the mean squared one-step change in training."""
    train = np.asarray(train, dtype=float)
    if len(train) < 2 or len(actual) == 0:
        return None
    scale = float(np.mean(np.diff(train) ** 2))
    if scale == 0:
        return None
    return math.sqrt(float(np.mean((np.asarray(actual, float) - np.asarray(predicted, float)) ** 2)) / scale)


# Pandas functions of this module run in Python workers, which need not have
# this package installed: ship the module's code with each task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
