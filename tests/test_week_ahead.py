import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators.requests import build_requests
from tillcast.operators.split import split_cutoff
from tillcast.operators.windows import drop_incomplete
from tillcast.plans import week_ahead
from tillcast.plans.features import build_features, build_windows
from tillcast.plans.forecasting import deployed_state, forecast_requests, next_day_forecast
from tillcast.plans.week_ahead import forecast_days, week_ahead_forecast
from tillcast.schemas import RAW_UNITS_SCHEMA
from tillcast.session import cut_lineage
from tillcast.sources.tables import read_raw_units


def test_each_step_equals_a_next_day_forecast_on_extended_sales(spark, sf0001):
    state = deployed_state(spark, sf0001)
    start, loaded = dt.date(2023, 12, 1), dt.datetime(2024, 2, 1)
    # Store 1 closes every tenth day; store 2 has one feature row too few.
    rows = [(start + dt.timedelta(days=i), 1, 1, 400.0 + 90 * (i % 7), i % 5 == 0 and 1 or 0, loaded)
            for i in range(33) if i % 10]
    few = [(start + dt.timedelta(days=i), 2, 1, 5.0, 0, loaded) for i in range(20)]
    raw = spark.createDataFrame(rows + few, RAW_UNITS_SCHEMA)
    got = sorted(forecast_days(build_windows(raw), state).collect(), key=lambda r: r.step)
    assert [(r.store_id, r.step, (r.date - rows[-1][0]).days) for r in got] == [(1, i, i) for i in range(1, 8)]
    for r in got:
        requests = build_requests(build_features(spark.createDataFrame(rows, RAW_UNITS_SCHEMA)), state.lookback)
        assert r.predicted_units == pytest.approx(forecast_requests(requests, state).first().predicted_units, rel=1e-5)
        rows.append((r.date, 1, 1, r.predicted_units, 0, loaded))


def test_first_step_is_the_next_day_forecast(spark, sf0001):
    week = week_ahead_forecast(spark, sf0001).collect()
    next_day = {(r.store_id, r.forecast_date): r.predicted_units
                for r in next_day_forecast(spark, sf0001).filter(~F.col("short")).collect()}
    assert {(r.store_id, r.date): r.predicted_units for r in week if r.step == 1} == pytest.approx(next_day)
    assert len(week) == 7 * len(next_day)


def test_backtest_equals_forecasts_without_later_sales(spark, sf0001):
    state = deployed_state(spark, sf0001)
    windows = cut_lineage(build_windows(read_raw_units(spark, sf0001)))
    features = drop_incomplete(windows)
    cutoff = split_cutoff(features)
    found = week_ahead.forecasts_from_each_day(windows, state, cutoff)
    for day in (cutoff, cutoff + dt.timedelta(days=33)):
        known = windows.filter(F.col("date") <= F.lit(day))
        want = {(r.store_id, r.date): r.predicted_units for r in forecast_days(known, state).collect()
                if r.date - dt.timedelta(days=r.step) == day}
        got = found.filter(F.col("last_date") == F.lit(day)).collect()
        assert want and {(r.store_id, r.date): r.predicted_units for r in got} == pytest.approx(want, rel=1e-5)

    actual = {(r.store_id, r.date): r for r in features.collect()}
    errors = {}
    for r in found.collect():
        if (r.store_id, r.date) in actual:
            day = actual[r.store_id, r.date]
            errors.setdefault((r.store_id, r.step), []).append((r.predicted_units - day.total_units, abs(day.total_units - day.lag_7)))
    rows = week_ahead.week_ahead_backtest(spark, sf0001).collect()
    assert {(r.store_id, r.step): r.n for r in rows} == {key: len(found) for key, found in errors.items()}
    for r in rows:
        own = np.array(errors[r.store_id, r.step])
        assert (r.mae, r.bias, r.baseline_mae) == pytest.approx((np.abs(own[:, 0]).mean(), *own.mean(0)))
