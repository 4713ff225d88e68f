"""Panel jobs: daily readings and monthly weather to monthly and annual county tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.constants import KEYS, MEASURES, SERIES_KEYS
from envpanel.operators import panel
from envpanel.operators.trends import robust_trends
from envpanel.plans import inputs
from envpanel.session import job_path
from envpanel.sources import readings as rd
from envpanel.sources import weather as wx
from envpanel.sources.tables import read_table, write_table
from envpanel.functions.parsing import county_key, month_start, round_half_even


def monthly_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical long monthly panel: one row per county, state, measure and month."""
    return panel.monthly_long_panel(inputs.panel_rows(spark, data_dir))


def monthly_readings_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means per county, measure and reported unit, so mixed units (lead in ng/m3 next to
    ug/m3) are visible before the panels average them together. One aggregation with map-side
    combining; the unit is part of the key, so a hot county is still spread over months."""
    typed = inputs.typed_readings(spark, data_dir)
    rows = typed.select(
        county_key("county_name").alias(KEYS[0]), county_key("state_name").alias(KEYS[1]),
        "measure", "unit", month_start("day").alias("year_month"), "value",
    )
    return rows.groupBy(*KEYS, "measure", "unit", "year_month").agg(
        F.avg("value").alias("value"), F.count("value").alias("n_values"), F.count(F.lit(1)).alias("n_rows")
    )


def gas_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ozone, NO, CO and so2 per county, anchored on ozone months; written as a table."""
    rows = panel.reading_rows(inputs.typed_readings(spark, data_dir))
    wide = panel.monthly_wide_panel(rows, ["NO", "CO", "so2", "Ozone"])
    return write_table(panel.gas_monthly_panel(wide), job_path(spark, data_dir, "panels", "gas_monthly"))


def pm10_lead_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PM10 and lead per county, merged so a county-month of either appears; written as a table."""
    rows = panel.reading_rows(inputs.typed_readings(spark, data_dir))
    wide = panel.monthly_wide_panel(rows, ["PM10", "LEAD"])
    return write_table(panel.pm10_lead_monthly_panel(wide), job_path(spark, data_dir, "panels", "pm10_lead_monthly"))


def annual_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual means of monthly means per county and year, anchored on the gas table; written as a table."""
    features = panel.annual_feature_table(inputs.annual(spark, data_dir))
    return write_table(features, job_path(spark, data_dir, "panels", "annual_features"))


def annual_features_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven annual tables joined on the gas table's keys; unmatched rows carry NULL keys."""
    return panel.annual_features_full_join(inputs.annual(spark, data_dir))


def counties_with_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-years present in the six annual tables other than wind."""
    return panel.counties_with_all_measures(inputs.annual(spark, data_dir))


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual feature rows with all eleven measures present."""
    return panel.complete_rows(panel.annual_feature_table(inputs.annual(spark, data_dir)))


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual feature rows with each NULL feature replaced by that feature's mean over the table."""
    return panel.impute_means(annual_feature_table(spark, data_dir))


def hottest_county_years(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` hottest county-years by annual mean temperature, ranked from 1.

    ``orderBy().limit()`` is a per-partition top-k merged in one task; only ``n`` rows reach
    the numbering window.
    """
    weather = wx.typed_weather(read_table(spark, data_dir, "monthly_weather"))
    monthly = panel.monthly_long_panel(panel.weather_rows(weather, ["TEMP"]))
    annual = monthly.groupBy(*KEYS, F.year("year_month").alias("year")).agg(
        round_half_even(F.avg("value"), 2).alias("TEMP")
    ).where(F.col("TEMP").isNotNull())
    order = [F.desc("TEMP"), F.asc(KEYS[0]), F.asc(KEYS[1]), F.asc("year")]
    top = annual.orderBy(*order).limit(n)
    return top.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def county_measure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-term trend of each measure in each county, and whether it is more than chance."""
    annual = monthly_long_panel(spark, data_dir).groupBy(*SERIES_KEYS, F.year("year_month").alias("year")).agg(round_half_even(F.avg("value"), 6).alias("value"))
    return robust_trends(annual, SERIES_KEYS)


# ---- SQL checks of the jobs above, over the raw tables registered under their names ----

def _pivot(measures: list[str], value: str = "value") -> str:
    return ", ".join(f"max(CASE WHEN measure = '{m}' THEN {value} END) AS \"{m}\"" for m in measures)


def _round2(x: str) -> str:
    return f"round_even(round({x} * 100, 7), 0) / 100"


PANEL_ROWS_SQL = f"""
SELECT upper(trim(county_name)) AS County_Name, upper(trim(state_name)) AS State_Name, measure,
  date_trunc('month', day)::DATE AS year_month, value
FROM ({rd.TYPED_READINGS_SQL}) r WHERE day IS NOT NULL AND measure IS NOT NULL
UNION ALL
SELECT upper(trim(county_name)), upper(trim(state_name)), measure, month, value
FROM ({wx.TYPED_WEATHER_SQL}) w WHERE month IS NOT NULL AND measure IN ('AQI', 'PRESS', 'TEMP', 'RH_DP', 'WIND')
"""

MONTHLY_LONG_PANEL_SQL = f"""
SELECT County_Name, State_Name, measure, year_month, avg(value) AS value, count(value) AS n_values
FROM ({PANEL_ROWS_SQL}) p GROUP BY County_Name, State_Name, measure, year_month
"""

MONTHLY_READINGS_BY_UNIT_SQL = f"""
SELECT upper(trim(county_name)) AS County_Name, upper(trim(state_name)) AS State_Name, measure,
  units_of_measure AS unit, date_trunc('month', day)::DATE AS year_month,
  avg(value) AS value, count(value) AS n_values, count(*) AS n_rows
FROM ({rd.TYPED_READINGS_SQL}) r WHERE day IS NOT NULL AND measure IS NOT NULL
GROUP BY ALL
"""

GAS_MONTHLY_PANEL_SQL = f"""
WITH m AS ({MONTHLY_LONG_PANEL_SQL})
SELECT o.County_Name, o.State_Name, o.year_month, n.value AS "NO", c.value AS "CO", s.value AS so2, o.value AS "Ozone"
FROM m o
LEFT JOIN m n ON n.County_Name = o.County_Name AND n.State_Name = o.State_Name AND n.year_month = o.year_month AND n.measure = 'NO'
LEFT JOIN m c ON c.County_Name = o.County_Name AND c.State_Name = o.State_Name AND c.year_month = o.year_month AND c.measure = 'CO'
LEFT JOIN m s ON s.County_Name = o.County_Name AND s.State_Name = o.State_Name AND s.year_month = o.year_month AND s.measure = 'so2'
WHERE o.measure = 'Ozone'
"""

PM10_LEAD_MONTHLY_PANEL_SQL = f"""
WITH m AS ({MONTHLY_LONG_PANEL_SQL}),
p AS (SELECT * FROM m WHERE measure = 'PM10'), l AS (SELECT * FROM m WHERE measure = 'LEAD')
SELECT coalesce(p.County_Name, l.County_Name) AS County_Name, coalesce(p.State_Name, l.State_Name) AS State_Name,
  coalesce(p.year_month, l.year_month) AS year_month, p.value AS particulates_pm10_mass_avg, l.value AS lead_avg
FROM p FULL JOIN l ON p.County_Name = l.County_Name AND p.State_Name = l.State_Name AND p.year_month = l.year_month
"""

COUNTY_MEASURE_TRENDS_SQL = f"""
WITH a AS (
  SELECT County_Name, State_Name, measure, year(year_month) AS year, round_even(round(avg(value) * 1e6, 3), 0) / 1e6 AS value
  FROM ({MONTHLY_LONG_PANEL_SQL}) m GROUP BY ALL HAVING avg(value) IS NOT NULL),
pairs AS (
  SELECT County_Name, State_Name, measure, median((b.value - a.value) / (b.year - a.year)) AS slope, sum(sign(b.value - a.value))::BIGINT AS score
  FROM a JOIN a b USING (County_Name, State_Name, measure) WHERE b.year > a.year GROUP BY ALL),
ties AS (SELECT County_Name, State_Name, measure, value, count(*) AS t FROM a GROUP BY ALL),
sizes AS (SELECT County_Name, State_Name, measure, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM ties GROUP BY ALL),
scored AS (
  SELECT *, CASE WHEN score = 0 THEN 0 ELSE (score - sign(score)) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18) END AS z
  FROM pairs JOIN sizes USING (County_Name, State_Name, measure))
SELECT County_Name, State_Name, measure, n AS years, slope, score, z, CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM scored
"""

# Annual value per county, state, measure and year; gases only over ozone months.
ANNUAL_LONG_SQL = f"""
WITH m AS ({MONTHLY_LONG_PANEL_SQL}),
oz AS (SELECT County_Name, State_Name, year_month FROM m WHERE measure = 'Ozone'),
fed AS (
  SELECT * FROM m WHERE measure NOT IN ('NO', 'CO', 'so2')
  UNION ALL
  SELECT m.* FROM m SEMI JOIN oz USING (County_Name, State_Name, year_month) WHERE m.measure IN ('NO', 'CO', 'so2')
)
SELECT County_Name, State_Name, measure, year(year_month)::INT AS year, {_round2('avg(value)')} AS value
FROM fed GROUP BY County_Name, State_Name, measure, year(year_month)
"""


def _annual_table_sql(measures: list[str], present: list[str]) -> str:
    cond = " OR ".join(f"measure = '{m}'" for m in present)
    return f"""SELECT County_Name, State_Name, year, {_pivot(measures)} FROM a
      GROUP BY County_Name, State_Name, year HAVING bool_or({cond})"""


_ANNUAL_TABLES_SQL = f"""
a AS ({ANNUAL_LONG_SQL}),
gases AS ({_annual_table_sql(['NO', 'CO', 'so2', 'Ozone'], ['Ozone'])}),
pl AS ({_annual_table_sql(['PM10', 'LEAD'], ['PM10', 'LEAD'])}),
aqi AS ({_annual_table_sql(['AQI'], ['AQI'])}),
press AS ({_annual_table_sql(['PRESS'], ['PRESS'])}),
temp AS ({_annual_table_sql(['TEMP'], ['TEMP'])}),
rh AS ({_annual_table_sql(['RH_DP'], ['RH_DP'])}),
wind AS ({_annual_table_sql(['WIND'], ['WIND'])})
"""

_JOIN_ON = "g.County_Name = {t}.County_Name AND g.State_Name = {t}.State_Name AND g.year = {t}.year"

_SELECT_FEATURES = (
    'aqi."AQI", press."PRESS", temp."TEMP", rh."RH_DP", g."NO", g."CO", g.so2, g."Ozone", pl."PM10", wind."WIND", pl."LEAD"'
)

ANNUAL_FEATURE_TABLE_SQL = f"""
WITH {_ANNUAL_TABLES_SQL}
SELECT g.County_Name, g.State_Name, g.year, {_SELECT_FEATURES}
FROM gases g
{' '.join(f'LEFT JOIN {t} ON ' + _JOIN_ON.format(t=t) for t in ['pl', 'aqi', 'press', 'temp', 'rh', 'wind'])}
"""

ANNUAL_FEATURES_FULL_JOIN_SQL = f"""
WITH {_ANNUAL_TABLES_SQL}
SELECT g.County_Name, g.State_Name, g.year, {_SELECT_FEATURES}
FROM gases g
{' '.join(f'FULL JOIN {t} ON ' + _JOIN_ON.format(t=t) for t in ['pl', 'aqi', 'press', 'temp', 'rh', 'wind'])}
"""

COUNTIES_WITH_ALL_MEASURES_SQL = f"""
WITH {_ANNUAL_TABLES_SQL}
SELECT g.County_Name, g.State_Name, g.year, aqi."AQI", press."PRESS", temp."TEMP", rh."RH_DP", g."NO", g."CO", g.so2, g."Ozone", pl."PM10", pl."LEAD"
FROM gases g
{' '.join(f'JOIN {t} ON ' + _JOIN_ON.format(t=t) for t in ['pl', 'aqi', 'press', 'temp', 'rh'])}
"""

_ALL_PRESENT = " AND ".join(f'"{m}" IS NOT NULL' for m in MEASURES)

COMPLETE_FEATURE_ROWS_SQL = f"SELECT * FROM ({ANNUAL_FEATURE_TABLE_SQL}) f WHERE {_ALL_PRESENT}"

IMPUTE_MISSING_FEATURES_SQL = f"""
WITH f AS ({ANNUAL_FEATURE_TABLE_SQL})
SELECT County_Name, State_Name, year,
  {', '.join(f'coalesce("{m}", (SELECT avg("{m}") FROM f)) AS "{m}"' for m in MEASURES)}
FROM f
"""

HOTTEST_COUNTY_YEARS_SQL = f"""
WITH m AS (
  SELECT upper(trim(county_name)) AS County_Name, upper(trim(state_name)) AS State_Name, month, avg(value) AS v
  FROM ({wx.TYPED_WEATHER_SQL}) w WHERE month IS NOT NULL AND measure = 'TEMP' GROUP BY ALL
), y AS (
  SELECT County_Name, State_Name, year(month)::INT AS year, {_round2('avg(v)')} AS "TEMP" FROM m GROUP BY ALL
)
SELECT County_Name, State_Name, year, "TEMP", rank FROM (
  SELECT *, row_number() OVER (ORDER BY "TEMP" DESC, County_Name, State_Name, year)::INT AS rank FROM y WHERE "TEMP" IS NOT NULL
) WHERE rank <= 20 ORDER BY rank
"""
