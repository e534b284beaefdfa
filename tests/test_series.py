"""Forecast operators on hand-made monthly series, and against closed
forms on random series."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.operators import series as S


def _series(spark, values, start=dt.date(2020, 1, 1), skip=()):
    rows = []
    for i, v in enumerate(values):
        if i in skip:
            continue
        month = dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
        rows.append((month, float(v)))
    return spark.createDataFrame(rows, "year_month date, revenue double")


def _forecast(spark, values, method, skip=(), horizon=3):
    filled = S.fill_month_gaps(_series(spark, values, skip=skip))
    fit = S.trend_fit(filled) if method == "linear" else S.growth_fit(filled)
    out = (S.forecast_linear if method == "linear" else S.forecast_growth)(fit, horizon)
    return [r.forecast for r in out.orderBy("year_month").collect()]


CASES = [
    # monthly revenue, months absent, linear forecast, growth forecast
    ([100, 0, 50, 100, 200], (1,), [180, 210, 240], [240, 288, 345.6]),
    ([300, 200, 100], (), [0, 0, 0], [72.2222, 52.1605, 37.6715]),
    ([100, -300], (), [0, 0, 0], [300, 0, 300]),
    ([100], (), [100, 100, 100], [100, 100, 100]),
]


@pytest.mark.parametrize("values,skip,linear,growth", CASES)
def test_hand_computed_forecasts(spark, values, skip, linear, growth):
    assert _forecast(spark, values, "linear", skip) == pytest.approx(linear, abs=1e-3)
    assert _forecast(spark, values, "growth", skip) == pytest.approx(growth, abs=1e-3)


def test_trend_of_gap_and_zero_division_case(spark):
    fit = S.trend_fit(S.fill_month_gaps(_series(spark, [100, 0, 50, 100, 200], skip=(1,))))
    row = fit.first()
    assert (row.slope, row.intercept, row.n) == (pytest.approx(30), pytest.approx(30), 5)


def test_empty_series_gives_no_rows(spark):
    empty = spark.createDataFrame([], "year_month date, revenue double")
    filled = S.fill_month_gaps(empty)
    assert S.forecast_linear(S.trend_fit(filled), 3).count() == 0
    assert S.forecast_growth(S.growth_fit(filled), 3).count() == 0


@pytest.mark.parametrize("bad", [0, 25, -1, 2.5, True, "12"])
def test_horizon_is_validated(bad):
    with pytest.raises(ValueError):
        S.validate_horizon(bad)


def _closed_form(values, horizon):
    """Both forecasts in exact fractions, from the normal equations of the
    trend line and from the mean of the monthly growth rates."""
    n = len(values)
    mean_at, mean_value = Fraction(n - 1, 2), Fraction(sum(values), n)
    spread = sum((at - mean_at) ** 2 for at in range(n))
    slope = sum((at - mean_at) * v for at, v in enumerate(values)) / spread if n > 1 else 0
    line = [mean_value + slope * (n - 1 + h - mean_at) for h in range(1, horizon + 1)]
    rates = [Fraction(new - old, old) for old, new in zip(values, values[1:]) if old]
    factor = 1 + sum(rates, Fraction(0)) / n
    return ([max(0.0, float(v)) for v in line],
            [max(0.0, float(values[-1] * factor ** h)) for h in range(1, horizon + 1)])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=24))
def test_matches_the_closed_forms(spark, values, horizon):
    linear, growth = _closed_form(values, horizon)
    assert _forecast(spark, values, "linear", horizon=horizon) == pytest.approx(
        linear, rel=1e-6, abs=1e-4)
    assert _forecast(spark, values, "growth", horizon=horizon) == pytest.approx(
        growth, rel=1e-6, abs=1e-4)


def test_many_series_in_one_plan(spark):
    rows = []
    for key, values in {"a": [1, 2, 3], "b": [5], "c": [4, 0, 0, 8]}.items():
        for i, v in enumerate(values):
            rows.append((key, dt.date(2021, i + 1, 1), float(v)))
    monthly = spark.createDataFrame(rows, "k string, year_month date, revenue double")
    out = S.forecast_linear(S.trend_fit(S.fill_month_gaps(monthly, ["k"]), ["k"]), 2, ["k"])
    got = {(r.k, r.year_month): r.forecast for r in out.collect()}
    assert got[("a", dt.date(2021, 4, 1))] == pytest.approx(4.0)
    assert got[("b", dt.date(2021, 3, 1))] == pytest.approx(5.0)
    assert len(got) == 6
