"""Models recover planted effects, trends and seasons; scores match their definitions."""

import datetime as dt
import math

import numpy as np
import pytest

from feedlens.operators import models, timeseries as ts
from feedlens.plans import forecasting
from tests.rows import at, feed


def _series(spark, values, start=dt.date(2025, 1, 1), key="s", periods=None):
    rows = []
    for i, v in enumerate(values):
        day = start + dt.timedelta(days=i)
        row = (key, day, float(v))
        if periods:
            row += ("pre" if i < periods else "post",)
        rows.append(row)
    schema = "series string, day date, value double" + (", period string" if periods else "")
    return spark.createDataFrame(rows, schema)


def test_rmsse_definition():
    assert models.rmsse(np.array([5, 6]), np.array([5, 8]), np.array([1, 2, 3, 4])) == pytest.approx(math.sqrt(2))


def test_damped_seasonal_recovers_trend_and_season():
    rng = np.random.default_rng(1)
    season = np.array([5, -3, 2, 0, -6, 4, -2], dtype=float)
    t = np.arange(84)
    y = 100 + 0.5 * t + season[t % 7] + rng.normal(0, 0.3, len(t))
    p = models.Smoothing(7, 0.3, 0.05, 0.98, 0.1)
    state = models.fit_damped_seasonal(y[:70], p)
    mean, lo, hi, trend, seas = models.damped_forecast(state, p, 14)
    truth = 100 + 0.5 * t[70:] + season[t[70:] % 7]
    assert np.max(np.abs(mean - truth)) < 3.0
    assert np.allclose(trend + seas, mean)
    assert np.all(lo < mean) and np.all(mean < hi) and np.all(np.diff(hi - lo) >= -1e-9)


def test_causal_impact_finds_planted_effect(spark):
    rng = np.random.default_rng(2)
    values = list(100 + rng.normal(0, 2, 41)) + list(120 + rng.normal(0, 2, 7))
    impact = ts.causal_impact(_series(spark, values, periods=41), ("series",))
    summary = ts.impact_summary(impact, ("series",)).first()
    assert summary["post_days"] == 7
    assert summary["avg_effect"] == pytest.approx(20, abs=4)
    assert summary["p_value"] < 0.01 and summary["verdict"].startswith("significant increase")
    post = impact.where("period = 'post'").orderBy("day").collect()
    assert post[-1]["cumulative_effect"] == pytest.approx(sum(r["point_effect"] for r in post))


def test_causal_impact_without_effect(spark):
    rng = np.random.default_rng(3)
    values = list(100 + rng.normal(0, 2, 48))
    summary = ts.impact_summary(ts.causal_impact(_series(spark, values, periods=41), ("series",)), ("series",)).first()
    assert summary["p_value"] > 0.05


def test_selection_and_forecast_pipeline(spark):
    season = np.array([30, -10, 5, 0, -25, 10, -10], dtype=float)
    t = np.arange(70)
    values = 1000 + 2 * t + season[t % 7]
    series = _series(spark, values)
    cutoff = dt.date(2025, 1, 1) + dt.timedelta(days=40)
    scores = ts.select_best(ts.score_candidates(series, ("series",), cutoff), ("series",))
    assert scores.where("selected").count() == 1
    assert scores.where("season = 24").count() == 81 and scores.where("rmsse IS NULL").count() == 0
    best = scores.where("selected")
    fc = ts.forecast(series, best, ("series",), horizon=7).orderBy("h").collect()
    truth = 1000 + 2 * np.arange(70, 77) + season[np.arange(70, 77) % 7]
    assert [r["day"] for r in fc][0] == dt.date(2025, 1, 1) + dt.timedelta(days=70)
    assert max(abs(r["forecast"] - v) for r, v in zip(fc, truth)) < 15


def test_baseline_rmsse_matches_numpy(spark):
    rng = np.random.default_rng(4)
    values = 200 + rng.integers(-10, 10, 40)
    series = _series(spark, values)
    cutoff = dt.date(2025, 1, 1) + dt.timedelta(days=26)
    got = {r["method"]: r for r in ts.baseline_rmsse(series, cutoff).collect()}
    train, hold = values[:26].astype(float), values[26:].astype(float)
    naive = models.rmsse(hold, np.full(len(hold), train[-1]), train)
    last_week = train[-7:]
    seasonal = models.rmsse(hold, np.array([last_week[i % 7] for i in range(len(hold))]), train)
    assert got["naive"]["rmsse"] == pytest.approx(naive)
    assert got["seasonal_naive"]["rmsse"] == pytest.approx(seasonal)
    assert got["naive"]["holdout_days"] == len(hold)


def test_future_dates(spark):
    got = ts.future_dates(_series(spark, [1, 2, 3]), 5).orderBy("h").collect()
    assert [r["h"] for r in got] == [1, 2, 3, 4, 5]
    assert got[0]["day"] == dt.date(2025, 1, 4)


def test_every_series_is_forecast_from_the_same_day(spark):
    first = dt.date(2025, 1, 1)
    spans = {"flat": (0, 60), "new": (55, 60), "ended": (0, 30), "one day": (59, 60), "long": (0, 60)}
    rows = [(name, first + dt.timedelta(days=i), 5.0 if name == "flat" else 10.0 + i % 7)
            for name, (lo, hi) in spans.items() for i in range(lo, hi)]
    series = spark.createDataFrame(rows, "series string, day date, value double")
    got = forecasting.forecast_with_selection(series, ("series",), first + dt.timedelta(days=40)).toPandas()
    assert got.groupby("series").size().to_dict() == dict.fromkeys(spans, 30)
    assert set(got[got.h == 1].day) == {first + dt.timedelta(days=60)}
    assert got[got.series == "flat"].forecast.round(6).eq(5).all()
    assert got.forecast.notna().all()


def test_silent_segments_count_as_zero(spark):
    day = dt.date(2025, 3, 1)
    log = feed(spark, [(user, "view", at(str(day + dt.timedelta(days=i))), 1, 30, os)
                       for i in range(20) for user, os in ((1, "iOS"), (2, "Android")) if os == "iOS" or i < 10])
    plan = spark.createDataFrame([(1, day + dt.timedelta(days=12), day + dt.timedelta(days=19))],
                                 "campaign_id int, start_date date, end_date date")
    series = forecasting.segment_metric_series(log, plan, ("os",)).where("segment_value = 'Android' AND metric = 'views'")
    assert [r.value for r in series.orderBy("day").collect()] == [1.0] * 10 + [0.0] * 10


def test_backtest_folds_see_only_earlier_days(spark):
    first = dt.date(2025, 1, 1)
    values = {n: float(50 + n + 10 * (n % 7 == 3)) for n in range(60) if n != 40}  # day 40 is silent

    def run(series, last=59):
        df = spark.createDataFrame([("a", first + dt.timedelta(days=n), v) for n, v in series.items()], "series string, day date, value double")
        return {(r.fold, (r.day - first).days): r for r in ts.backtest(df, ("series",), first + dt.timedelta(days=last)).collect()}

    whole = run(values)
    # Folds start on days 30, 37, 44 and 51; one from day 58 on would not end in time.
    assert sorted(whole) == [(k + 1, 30 + 7 * k + i) for k in range(4) for i in range(7)]
    for (fold, day), row in whole.items():
        assert row.train_days == 23 + 7 * fold and row.actual == values.get(day, 0) and math.isfinite(row.forecast)
    changed = run({n: v if n < 44 else 999.0 for n, v in values.items()})
    assert all(changed[k].forecast == row.forecast for k, row in whole.items() if k[0] <= 3)
    assert changed[4, 51].forecast != whole[4, 51].forecast
    week = [whole[1, day] for day in range(30, 37)]
    known = [values[n] for n in range(30)]
    scale = sum((b - a) ** 2 for a, b in zip(known, known[1:])) / 29
    assert abs(week[0].rmsse - math.sqrt(sum((r.actual - r.forecast) ** 2 for r in week) / 7 / scale)) < 1e-9
    # The series follows a trend and a season, so forecasts beat repeating the day before.
    assert week[0].rmsse < 1
    # Silent days up to the last one count; a series that is too short has no fold; one that never changes has no score.
    assert run({0: 5.0}, 36)[1, 36].actual == 0 and run(values, 35) == {}
    assert run(dict.fromkeys(range(40), 5.0), 39)[1, 30].rmsse is None


def test_bands_cover_their_level():
    # Made-up series from the model itself: a level that drifts, a weekly season and noise.
    rng = np.random.default_rng(3)
    p = models.Smoothing(7, 0.3, 0.0, 0.9, 0.1)
    inside = {0.5: [], 0.9: []}
    for _ in range(300):
        level, season, y = 100.0, rng.normal(0, 5, 7), []
        for t in range(127):
            e = rng.normal(0, 3)
            y.append(level + season[t % 7] + e)
            level += p.alpha * e
            season[t % 7] += p.gamma * e
        state = models.fit_damped_seasonal(np.array(y[:120]), p)
        for share, found in inside.items():
            _, low, high, _, _ = models.damped_forecast(state, p, 7, share)
            found.extend((low <= y[120:]) & (y[120:] <= high))
    assert all(abs(np.mean(found) - share) < 0.06 for share, found in inside.items())


def test_long_seasons_are_scored_on_a_month_of_days():
    p = models.Smoothing(24, 0.3, 0.0, 0.9, 0.1)
    days = np.arange(56.0)
    y = 100 + 20 * (days % 24 == 3)
    state = models.fit_damped_seasonal(y[:26], p)
    assert np.allclose(models.damped_forecast(state, p, 30)[0], y[26:], atol=3)
    assert models.fit_damped_seasonal(y[:24], p) is None
