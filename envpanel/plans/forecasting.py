"""Forecasting jobs: monthly history to eligible series, forecasts and annual future features.

History is the long monthly panel from 2010 on. Every eligible county and
measure series is forecast 139 months past its own last month in one grouped
job; pressure is gap-filled first and uses a saturating trend between the
series' floor and cap.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.constants import BASE_YEAR, KEYS, LAST_YEAR, MEASURES, SERIES_KEYS
from envpanel.functions.parsing import county_key, round_half_even
from envpanel.operators import forecast as fc
from envpanel.operators import panel
from envpanel.operators import series
from envpanel.plans import inputs
from envpanel.plans.panels import MONTHLY_LONG_PANEL_SQL
from envpanel.session import job_path, path_exists
from envpanel.sources.tables import read_table, write_table

PRESSURE = "PRESS"


def history(spark: SparkSession, data_dir: str, measures: list[str] | None = None, monthly: DataFrame | None = None) -> DataFrame:
    """The long monthly panel, which a caller that has it gives as ``monthly``, from 2010 on, optionally restricted to some measures."""
    long = panel.monthly_long_panel(inputs.panel_rows(spark, data_dir)) if monthly is None else monthly
    if measures is not None:
        long = long.where(F.col("measure").isin(measures))
    return series.since(long).select(*series.SERIES_COLUMNS)


def forecast_input_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history from 2010 on of every county and measure series, written partitioned by measure."""
    return write_table(history(spark, data_dir), job_path(spark, data_dir, "forecast", "input_series"), partition_by=["measure"])


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, non-NULL points, distinct values (missing as one) and first and last month per series."""
    return series.profile(history(spark, data_dir))


def forecastable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each series has enough history: temperature always, pressure after gap filling."""
    return series.eligibility(history(spark, data_dir)).select(*SERIES_KEYS, "eligible")


def pressure_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure series from 2010 filled forward, then backward, adding no rows."""
    press = history(spark, data_dir, [PRESSURE])
    return series.fill_gaps(press).select(*KEYS, "year_month", F.col("value").alias(PRESSURE), "filled")


def _filled_history(spark: SparkSession, data_dir: str, measures: list[str] | None = None) -> DataFrame:
    """History with pressure gap-filled (the other measures unchanged)."""
    h = history(spark, data_dir, measures)
    filled = series.fill_gaps(h.where(F.col("measure") == PRESSURE)).drop("filled")
    return h.where(F.col("measure") != PRESSURE).unionByName(filled)


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap (at least 1) and floor of every series with a value; pressure gap-filled first."""
    return series.bounds(_filled_history(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 139 months after each eligible series' own last month."""
    elig = series.eligibility(history(spark, data_dir)).where("eligible")
    return series.calendar(elig)


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the 142 latest months of every series, over all months."""
    long = panel.monthly_long_panel(inputs.panel_rows(spark, data_dir)).select(*series.SERIES_COLUMNS)
    return series.tail(long)


def pooled_county_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For series keyed by county name alone: the state of each name's earliest month."""
    return series.first_attribute(history(spark, data_dir), KEYS[0], KEYS[1])


def pooled_county_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series keyed by county name alone, pooling same-named counties of different states."""
    h = history(spark, data_dir)
    states = series.first_attribute(h, KEYS[0], KEYS[1]).select(*KEYS)
    pooled = h.groupBy(KEYS[0], "measure", "year_month").agg(F.avg("value").alias("value"))
    return pooled.join(states, KEYS[0], "left").select(KEYS[0], "measure", "year_month", KEYS[1], "value")


def unmatched_focus_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed focus counties with no series to forecast or train on; a NULL state matches any state."""
    focus = read_table(spark, data_dir, "focus_counties").distinct()
    keyed = focus.select("*", county_key("county_name").alias("__c"), county_key("state_name").alias("__s"))
    present = series.since(inputs.panel_rows(spark, data_dir)).select(*KEYS).distinct()
    cond = (keyed["__c"] == present[KEYS[0]]) & (keyed["__s"].isNull() | (keyed["__s"] == present[KEYS[1]]))
    return keyed.join(present, cond, "left_anti").select("list_name", "county_name", "state_name")


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly seasonal regressors (period 365.25 days, order 5) of every month in the history."""
    months = history(spark, data_dir).select("year_month").distinct()
    return series.fourier_terms(months)


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A straight-line forecast per eligible series: an exact baseline for the seasonal model."""
    lines = series.linear_trend(history(spark, data_dir)).where(series.enough_history())
    yhat = F.col("a") + F.col("b") * series.month_index("year_month").cast("double")
    return series.calendar(lines, [*SERIES_KEYS, "a", "b"]).select(*SERIES_KEYS, "year_month", yhat.alias("yhat"))


def run_forecasts(spark: SparkSession, data_dir: str, plan: fc.ForecastPlan | None = None,
                  measures: list[str] | None = None) -> DataFrame:
    """The forecaster's raw output (predictions and status rows) for the eligible series.

    The grouped fitter gets raw monthly history and applies the history rules, gap fill and
    bounds per series, so the plan is one aggregation and one grouping shuffle.
    """
    plan = fc.ForecastPlan() if plan is None else plan
    return fc.forecast(history(spark, data_dir, measures), replace(plan, min_points=series.MIN_POINTS))


JOBS_AT_ONCE = 4
# About fifty series of ten years: by their bytes alone, a measure's series would all be fitted by one task.
ROWS_PER_TASK = 5_000
RESULTS = f"{KEYS[0]} string, {KEYS[1]} string, year_month date, is_forecast boolean, yhat double, status string, measure string"
LOG = "n long, measure string, history long"


def forecast_results(spark: SparkSession, data_dir: str, anew: bool = False, monthly: DataFrame | None = None) -> DataFrame:
    """The written forecasts of all measures, with a row and its ``status`` for each series that was skipped.

    Each measure is fitted and written by a job of its own, some at once, and a log beside the table records
    which history its results came from. Only measures whose history differs from that are
    fitted, so a stopped run goes on where it stopped and rows that arrived since are not
    missed. ``anew`` fits all measures again if the run before was finished.
    """
    base = job_path(spark, data_dir, "forecast")
    results, log = f"{base}/results", f"{base}/log"
    hist = write_table(history(spark, data_dir, monthly=monthly), f"{base}/history", partition_by=["measure"])
    # Means can differ in their last digits from run to run.
    row = F.xxhash64(*SERIES_KEYS, "year_month", F.round("value", 6))
    found = hist.where("measure is not null").groupBy("measure").agg(F.bit_xor(row), F.count("*")).collect()
    histories, sizes = {m: h for m, h, _ in found}, {m: n for m, _, n in found}
    entries = sorted(spark.read.schema(LOG).parquet(log).collect()) if path_exists(spark, log) else []
    done = {e["measure"]: e["history"] for e in entries}
    if anew and None in done:  # the entry without a measure ends a run
        spark.createDataFrame([], LOG).write.mode("overwrite").parquet(log)
        entries, done = [], {}
    n = len(entries)

    def record(measure: str | None) -> None:
        nonlocal n
        n += 1
        entry = [F.lit(n).cast("long").alias("n"), F.lit(measure).cast("string").alias("measure"), F.lit(histories.get(measure)).cast("long").alias("history")]
        spark.range(1, numPartitions=1).select(*entry).write.mode("append").parquet(log)

    plan = fc.ForecastPlan(min_points=series.MIN_POINTS)

    def fit(measure: str) -> str:
        rows = hist.where(F.col("measure") == measure).repartition(-(-sizes[measure] // ROWS_PER_TASK), *SERIES_KEYS)
        fitted = fc.forecast(rows, plan)
        fitted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("measure").parquet(results)
        return measure

    # Side by side: a measure's last series would leave the rest of the cluster waiting.
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        jobs = [pool.submit(inheritable_thread_target(spark)(fit), m) for m in sorted(histories) if done.get(m) != histories[m]]
        for job in as_completed(jobs):
            if job.exception() is None:
                record(job.result())
    for job in jobs:
        job.result()  # a measure that failed ends the run here, with the others recorded
    if None not in done:
        record(None)
    if not histories:
        return spark.createDataFrame([], RESULTS)
    return spark.read.schema(RESULTS).parquet(results).where(F.col("measure").isin(list(histories)))


def forecast_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every eligible series, written partitioned by measure beside the reasons for skipped series.

    A finished run is followed by a new one that replaces its output; a stopped run goes on.
    """
    return fc.predictions(forecast_results(spark, data_dir, anew=True)).select(*SERIES_KEYS, "year_month", "yhat")


def forecast_pooled_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts per county name alone, same-named counties of different states pooled; written by measure."""
    keys = [KEYS[0], "measure"]
    pooled = write_table(pooled_county_series(spark, data_dir), job_path(spark, data_dir, "forecast", "pooled_history"))
    found = fc.predictions(fc.forecast(pooled, fc.ForecastPlan(min_points=series.MIN_POINTS, least_values=2), keys))
    states = pooled.select(*KEYS).distinct()
    return write_table(
        found.join(states, KEYS[0], "left").select(*keys, "year_month", KEYS[1], "yhat"),
        job_path(spark, data_dir, "forecast", "pooled"), partition_by=["measure"],
    )


def forecast_backtest(spark: SparkSession, data_dir: str, held_out: int = 24) -> DataFrame:
    """Forecast error of each eligible series on its last 24 months, and the mean error of its measure.

    The baseline predicts the mean of the earlier months: a series whose error isn't below it
    gains nothing from the model.
    """
    tested = fc.backtest(history(spark, data_dir), fc.ForecastPlan(min_points=series.MIN_POINTS), held_out)
    errors = write_table(tested, job_path(spark, data_dir, "forecast", "backtest"))
    by_measure = errors.groupBy("measure").agg(F.avg("mae").alias("measure_mae"))
    return errors.join(by_measure, "measure").select(*errors.columns, "measure_mae")


def pressure_logistic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure forecasts with a saturating trend between each series' floor and cap."""
    raw = run_forecasts(spark, data_dir, measures=[PRESSURE])
    return fc.predictions(raw).select(*KEYS, "year_month", "yhat")


def fitted_history_and_forecast(spark: SparkSession, data_dir: str, measures: tuple[str, ...] = ("LEAD", "PM10")) -> DataFrame:
    """Fitted history and forecast of lead and PM10, keeping each series' 142 latest months."""
    plan = fc.ForecastPlan(include_history=True)
    raw = fc.predictions(run_forecasts(spark, data_dir, plan, list(measures)))
    return series.tail(raw).select(*SERIES_KEYS, "year_month", "is_forecast", "yhat")


def forecast_literal_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with the literal seasonal setting: period 12 days, Fourier order 20."""
    return fc.predictions(run_forecasts(spark, data_dir, fc.literal_plan())).select(*SERIES_KEYS, "year_month", "yhat")


def forecasts(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """The written forecasts of every eligible series; measures whose history has changed since are fitted first."""
    return fc.predictions(forecast_results(spark, data_dir, monthly=monthly)).select(*SERIES_KEYS, "year_month", "yhat")


def widen_forecasts(long: DataFrame) -> DataFrame:
    wide = panel.widen(long, [*KEYS, "year_month"], MEASURES, value="yhat")
    return wide.select(*KEYS, "year_month", *MEASURES)


def forecast_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with a column per measure, one row per county and month; written as one table."""
    return write_table(widen_forecasts(forecasts(spark, data_dir)), job_path(spark, data_dir, "forecast", "wide"))


def annual_future_features(forecast_rows: DataFrame, first_year: int = BASE_YEAR, last_year: int = LAST_YEAR,
                           negatives: str = "keep") -> DataFrame:
    """Annual means of forecast months per county for the projection years; only complete rows.

    ``negatives`` treats negative annual values: ``keep`` (default), ``clip`` to 0, or ``abs``.
    """
    year = F.year("year_month")
    mean = round_half_even(F.avg("yhat"), 2)
    if negatives == "clip":
        mean = F.greatest(mean, F.lit(0.0))
    elif negatives == "abs":
        mean = F.abs(mean)
    elif negatives != "keep":
        raise ValueError(f"negatives must be keep, clip or abs, not {negatives!r}")
    annual = (
        forecast_rows.where(year.between(first_year, last_year))
        .groupBy(*KEYS, year.alias("year"), "measure")
        .agg(mean.alias("value"))
    )
    wide = panel.widen(annual, [*KEYS, "year"], MEASURES)
    return panel.complete_rows(wide.select(*KEYS, "year", *MEASURES))


def future_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual future features per county for 2020 to 2030 with no gaps, written as a table."""
    return write_table(annual_future_features(forecasts(spark, data_dir)), job_path(spark, data_dir, "forecast", "future_features"))


# ---- SQL checks of the jobs above ----

HISTORY_SQL = f"SELECT County_Name, State_Name, measure, year_month, value FROM ({MONTHLY_LONG_PANEL_SQL}) m WHERE year_month >= DATE '2010-01-01'"

FORECAST_INPUT_SERIES_SQL = HISTORY_SQL

SERIES_PROFILE_SQL = f"""
SELECT County_Name, State_Name, measure, count(*) AS points, count(value) AS non_null,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
  min(year_month) AS first_month, max(year_month) AS last_month
FROM ({HISTORY_SQL}) h GROUP BY ALL
"""

ELIGIBILITY_SQL = f"""
SELECT County_Name, State_Name, measure, last_month,
  CASE WHEN measure = 'TEMP' THEN TRUE
       WHEN measure = 'PRESS' THEN points >= 30 AND non_null > 0
       ELSE non_null >= 30 END AS eligible
FROM ({SERIES_PROFILE_SQL}) p
"""

FORECASTABLE_SERIES_SQL = f"SELECT County_Name, State_Name, measure, eligible FROM ({ELIGIBILITY_SQL}) e"

_FILL = """coalesce(value,
    last_value(value IGNORE NULLS) OVER (PARTITION BY County_Name, State_Name, measure ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(value IGNORE NULLS) OVER (PARTITION BY County_Name, State_Name, measure ORDER BY year_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""

PRESSURE_GAP_FILL_SQL = f"""
SELECT County_Name, State_Name, year_month, "PRESS", value IS NULL AND "PRESS" IS NOT NULL AS filled FROM (
  SELECT *, {_FILL} AS "PRESS" FROM ({HISTORY_SQL}) h WHERE measure = 'PRESS'
)
"""

SERIES_BOUNDS_SQL = f"""
SELECT County_Name, State_Name, measure, greatest(max(v), 1.0) AS cap, min(v) AS floor FROM (
  SELECT County_Name, State_Name, measure, CASE WHEN measure = 'PRESS' THEN {_FILL} ELSE value END AS v FROM ({HISTORY_SQL}) h
) GROUP BY ALL HAVING max(v) IS NOT NULL
"""

FORECAST_CALENDAR_SQL = f"""
SELECT County_Name, State_Name, measure, step::INT AS step, (last_month + to_months(step::INT))::DATE AS year_month
FROM ({ELIGIBILITY_SQL}) e, range(1, 140) r(step) WHERE eligible
"""

SERIES_TAIL_SQL = f"""
SELECT County_Name, State_Name, measure, year_month, value FROM (
  SELECT *, row_number() OVER (PARTITION BY County_Name, State_Name, measure ORDER BY year_month DESC) AS rn
  FROM ({MONTHLY_LONG_PANEL_SQL}) m
) WHERE rn <= 142
"""

POOLED_COUNTY_STATE_SQL = f"""
SELECT County_Name, arg_min(State_Name, (year_month, State_Name)) AS State_Name,
  count(DISTINCT State_Name) AS states, count(*) AS rows
FROM ({HISTORY_SQL}) h GROUP BY County_Name
"""

POOLED_COUNTY_SERIES_SQL = f"""
SELECT p.County_Name, p.measure, p.year_month, s.State_Name, p.value FROM (
  SELECT County_Name, measure, year_month, avg(value) AS value FROM ({HISTORY_SQL}) h GROUP BY ALL
) p JOIN ({POOLED_COUNTY_STATE_SQL}) s USING (County_Name)
"""

UNMATCHED_FOCUS_COUNTIES_SQL = f"""
SELECT DISTINCT list_name, county_name, state_name FROM focus_counties f
WHERE NOT EXISTS (
  SELECT 1 FROM ({HISTORY_SQL}) h
  WHERE h.County_Name = upper(trim(f.county_name)) AND (f.state_name IS NULL OR h.State_Name = upper(trim(f.state_name)))
)
"""

FOURIER_TERMS_SQL = f"""
SELECT year_month, {', '.join(f"sin(2 * pi() * {k} * (year_month - DATE '1970-01-01') / 365.25) AS sin_{k}, cos(2 * pi() * {k} * (year_month - DATE '1970-01-01') / 365.25) AS cos_{k}" for k in range(1, 6))}
FROM (SELECT DISTINCT year_month FROM ({HISTORY_SQL}) h)
"""

LINEAR_TREND_FORECAST_SQL = f"""
WITH h AS (SELECT *, ((year(year_month) - 1970) * 12 + month(year_month) - 1)::DOUBLE AS m FROM ({HISTORY_SQL}) x),
l AS (
  SELECT County_Name, State_Name, measure, regr_intercept(value, m) AS a, regr_slope(value, m) AS b,
    count(DISTINCT CASE WHEN value IS NOT NULL THEN year_month END) AS months
  FROM h GROUP BY ALL
)
SELECT c.County_Name, c.State_Name, c.measure, c.year_month,
  l.a + l.b * ((year(c.year_month) - 1970) * 12 + month(c.year_month) - 1) AS yhat
FROM ({FORECAST_CALENDAR_SQL}) c JOIN l USING (County_Name, State_Name, measure)
WHERE l.months >= 2 AND l.b IS NOT NULL
"""
