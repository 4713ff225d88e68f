"""Series windows by hand, and the forecaster on planted signals."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from envpanel.operators import series
from envpanel.plans import forecasting
from tests.builders import reading, write_tables


def monthly(spark, rows, schema="County_Name string, State_Name string, measure string, year_month date, value double"):
    return spark.createDataFrame(rows, schema)


def months(start: dt.date, n: int) -> list[dt.date]:
    return [(pd.Timestamp(start) + pd.DateOffset(months=k)).date() for k in range(n)]


def test_fill_forward_then_backward(spark):
    vals = [None, 5.0, None, 7.0, None]
    df = monthly(spark, [("A", "S", "PRESS", m, v) for m, v in zip(months(dt.date(2015, 1, 1), 5), vals)])
    once = series.fill_gaps(df)
    got = once.orderBy("year_month").collect()
    assert [r.value for r in got] == [5.0, 5.0, 5.0, 7.0, 7.0]
    assert [r.filled for r in got] == [True, False, True, False, True]
    twice = series.fill_gaps(once.drop("filled")).orderBy("year_month").collect()
    assert [r.value for r in twice] == [5.0, 5.0, 5.0, 7.0, 7.0]


def test_bounds(spark):
    df = monthly(spark, [("A", "S", "NO", dt.date(2015, 1, 1), 0.02), ("A", "S", "NO", dt.date(2015, 2, 1), 0.04),
                         ("B", "S", "NO", dt.date(2015, 2, 1), None)])
    got = series.bounds(df).collect()
    assert [(r.County_Name, r.cap, r.floor) for r in got] == [("A", 1.0, 0.02)]


def test_history_threshold(spark):
    rows = [("A", "S", "NO", m, 1.0) for m in months(dt.date(2010, 1, 1), 29)]
    rows += [("B", "S", "NO", m, 1.0) for m in months(dt.date(2010, 1, 1), 30)]
    rows += [("C", "S", "TEMP", m, 1.0) for m in months(dt.date(2010, 1, 1), 3)]
    rows += [("D", "S", "PRESS", m, 1.0 if i == 0 else None) for i, m in enumerate(months(dt.date(2010, 1, 1), 30))]
    got = {r.County_Name: r.eligible for r in series.eligibility(monthly(spark, rows)).collect()}
    assert got == {"A": False, "B": True, "C": True, "D": True}


def test_calendar_starts_after_last_month(spark):
    df = spark.createDataFrame([("A", "S", "NO", dt.date(2019, 6, 1))], "County_Name string, State_Name string, measure string, last_month date")
    got = series.calendar(df).orderBy("step").collect()
    assert len(got) == 139 and got[0].year_month == dt.date(2019, 7, 1) and got[-1].year_month == dt.date(2031, 1, 1)


def test_tail_keeps_latest_months(spark):
    df = monthly(spark, [("A", "S", "NO", m, float(i)) for i, m in enumerate(months(dt.date(2000, 1, 1), 200))])
    got = series.tail(df).agg(F.count("*"), F.min("value")).first()
    assert tuple(got) == (142, 58.0)


def test_first_attribute_breaks_ties_by_name(spark):
    df = monthly(spark, [("A", "T", "NO", dt.date(2011, 1, 1), 1.0), ("A", "S", "NO", dt.date(2011, 1, 1), 1.0),
                         ("A", "R", "NO", dt.date(2012, 1, 1), 1.0)])
    got = series.first_attribute(df, "County_Name", "State_Name").first()
    assert (got.State_Name, got.states, got.rows) == ("S", 3, 3)


def planted(t: np.ndarray) -> np.ndarray:
    return (10 + 0.1 * t) * (1 + 0.2 * np.sin(2 * np.pi * t / 12))


def test_fourier_terms_match_formula(spark):
    df = spark.createDataFrame([(dt.date(2015, 3, 1),)], "year_month date")
    got = series.fourier_terms(df).first()
    t = (dt.date(2015, 3, 1) - dt.date(1970, 1, 1)).days
    assert math.isclose(got.sin_3, math.sin(2 * math.pi * 3 * t / 365.25), abs_tol=1e-9)
    assert math.isclose(got.cos_5, math.cos(2 * math.pi * 5 * t / 365.25), abs_tol=1e-9)


def test_future_features_negatives_option(spark):
    from envpanel.constants import MEASURES
    from envpanel.plans.forecasting import annual_future_features

    rows = [("A", "S", m, dt.date(2021, 1, 1), -2.0 if m == "NO" else 1.0) for m in MEASURES]
    df = spark.createDataFrame(rows, "County_Name string, State_Name string, measure string, year_month date, yhat double")
    assert annual_future_features(df).first().NO == -2.0
    assert annual_future_features(df, negatives="clip").first().NO == 0.0
    assert annual_future_features(df, negatives="abs").first().NO == 2.0


def test_forecast_job_rows_equal_the_calendar(spark, odd):
    got = forecasting.forecast_all_series(spark, odd).select("County_Name", "State_Name", "measure", "year_month")
    want = forecasting.forecast_calendar(spark, odd).select("County_Name", "State_Name", "measure", "year_month")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def panel_tables(spark, series_rows):
    """Raw tables with one reading per (county, state, measure, month, value)."""
    return write_tables(spark, {"daily_readings": [reading(c, s, m, month.isoformat(), str(v)) for c, s, m, month, v in series_rows]})


def seasonal(n: int, level: float) -> list[float]:
    return [level * (1 + 0.01 * k) * (1 + 0.2 * math.sin(2 * math.pi * k / 12)) for k in range(n)]


def planted_rows(county: str, state: str, measure: str, n: int, level: float) -> list[tuple]:
    return [(county, state, measure, m, v) for m, v in zip(months(dt.date(2012, 1, 1), n), seasonal(n, level))]


def test_backtest_error_is_small_on_a_planted_signal(spark):
    data = panel_tables(spark, planted_rows("ALDER", "N", "CO", 84, 5.0) + planted_rows("BIRCH", "N", "CO", 30, 5.0) + planted_rows("CEDAR", "N", "CO", 20, 5.0))
    got = {r.County_Name: r for r in forecasting.forecast_backtest(spark, data).collect()}
    assert set(got) == {"ALDER", "BIRCH"}
    assert (got["ALDER"].train_points, got["ALDER"].test_points, got["BIRCH"].train_points) == (60, 24, 6)
    truth = seasonal(84, 5.0)
    assert got["ALDER"].mae <= 0.05 * np.mean(truth[60:]) and got["ALDER"].rmse >= got["ALDER"].mae
    assert math.isclose(got["ALDER"].baseline_mae, np.mean(np.abs(np.mean(truth[:60]) - np.array(truth[60:]))), rel_tol=1e-6)
    assert math.isclose(got["BIRCH"].measure_mae, (got["ALDER"].mae + got["BIRCH"].mae) / 2)


def test_pooled_forecasts_of_one_state_equal_the_county_forecasts(spark):
    data = panel_tables(spark, planted_rows("ALDER", "N", "CO", 40, 5.0) + planted_rows("BIRCH", "N", "CO", 20, 5.0) + [(c, "S", m, d, v) for c, _, m, d, v in planted_rows("BIRCH", "S", "CO", 36, 7.0)[18:]])
    pooled = {(r.County_Name, r.year_month): r for r in forecasting.forecast_pooled_counties(spark, data).collect()}
    assert {(c, r.State_Name) for (c, _), r in pooled.items()} == {("ALDER", "N"), ("BIRCH", "N")} and len(pooled) == 2 * 139
    single = forecasting.forecast_all_series(spark, data).collect()
    assert len(single) == 139 and all(math.isclose(pooled[r.County_Name, r.year_month].yhat, r.yhat, rel_tol=1e-9) for r in single)


def test_linear_trend_takes_one_aggregation_after_the_monthly_one(spark, odd):
    plan = forecasting.linear_trend_forecast(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2
