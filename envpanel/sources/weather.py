"""Monthly weather series: wall-clock months and NaN-free values.

``year_month`` is a local month-start time stamp with a UTC offset. The month is
the date as written; the offset is dropped, never applied, so no month moves
across a month or year boundary whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.functions.parsing import nan_to_null, wall_clock_day

TYPED_COLUMNS = ["county_name", "state_name", "measure", "month", "value"]


def annotate_weather(raw: DataFrame) -> DataFrame:
    return raw.select(
        "county_name", "state_name", "measure",
        wall_clock_day("year_month").alias("month"),
        nan_to_null("value").alias("value"),
        "year_month",
    )


def typed_weather(raw: DataFrame) -> DataFrame:
    """One row per readable input row; repeated keys all stay."""
    return annotate_weather(raw).where(F.col("month").isNotNull()).select(*TYPED_COLUMNS)


def sorted_weather(raw: DataFrame) -> DataFrame:
    """Every input row, typed. One whose month can't be read (such as ``NaT``) has a ``reason`` and its month text as ``delivered``."""
    bad = F.col("month").isNull()
    return annotate_weather(raw).select(*TYPED_COLUMNS, F.when(bad, "bad_month").alias("reason"), F.when(bad, F.col("year_month")).alias("delivered"))


# SQL of the typed weather rows, for checks of the jobs.
TYPED_WEATHER_SQL = """
SELECT county_name, state_name, measure,
  CASE WHEN regexp_full_match(year_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
       THEN try_strptime(substr(year_month, 1, 10), '%Y-%m-%d')::DATE END AS month,
  CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM monthly_weather
"""
