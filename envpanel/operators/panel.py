"""Monthly and annual county panels of the eleven measures.

The canonical monthly form is long: ``(County_Name, State_Name, measure,
year_month, value)``. The wide forms are built straight from the typed rows
with one conditional aggregation per grain, combined on the map side; no
per-measure tables are joined back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.constants import (
    COUNTY,
    KEYS,
    MEASURES,
    OZONE_ANCHORED_GASES,
    SERIES_KEYS,
    STATE,
    WEATHER_MEASURES,
)
from envpanel.functions.parsing import county_key, month_start, round_half_even


def reading_rows(readings: DataFrame) -> DataFrame:
    """Typed readings as panel rows; each reading falls into the first day of its month."""
    return readings.select(
        county_key("county_name").alias(COUNTY), county_key("state_name").alias(STATE),
        "measure", month_start("day").alias("year_month"), "value",
    )


def weather_rows(weather: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Typed weather rows of the weather measures as panel rows; months are taken as written."""
    measures = WEATHER_MEASURES if measures is None else measures
    return weather.where(F.col("measure").isin(measures)).select(
        county_key("county_name").alias(COUNTY), county_key("state_name").alias(STATE),
        "measure", F.col("month").alias("year_month"), "value",
    )


def panel_rows(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Typed readings and weather as ``(County_Name, State_Name, measure, year_month, value)``."""
    return reading_rows(readings).unionByName(weather_rows(weather))


def monthly_long_panel(rows: DataFrame) -> DataFrame:
    """One row per county, state, measure and month with any row: mean and count of non-NULL values."""
    return rows.groupBy(*SERIES_KEYS, "year_month").agg(
        F.avg("value").alias("value"), F.count("value").alias("n_values")
    )


def _value_of(measure: str) -> Column:
    return F.max(F.when(F.col("measure") == measure, F.col("value")))


def _has(measure: str) -> Column:
    return F.max(F.col("measure") == measure)


def monthly_wide_panel(rows: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per county and month with any row of ``measures``.

    For each measure: its monthly mean (NULL when it has no non-NULL value) and ``has_<m>``,
    whether the month has any row of it. The typed rows are summed up by measure first, so that
    each of them is added to one mean and not tried for all.
    """
    measures = MEASURES if measures is None else measures
    aggs = [_value_of(m).alias(m) for m in measures] + [
        F.coalesce(_has(m), F.lit(False)).alias(f"has_{m}") for m in measures
    ]
    return monthly_long_panel(rows.where(F.col("measure").isin(measures))).groupBy(*KEYS, "year_month").agg(*aggs)


def gas_monthly_panel(monthly_wide: DataFrame) -> DataFrame:
    """Monthly gases anchored on ozone: rows with an ozone reading, other gases NULL when absent."""
    return monthly_wide.where("has_Ozone").select(*KEYS, "year_month", "NO", "CO", "so2", "Ozone")


def pm10_lead_monthly_panel(monthly_wide: DataFrame) -> DataFrame:
    """Monthly PM10 and lead merged so that a county-month of either appears (keys from either side)."""
    return monthly_wide.where(F.col("has_PM10") | F.col("has_LEAD")).select(
        *KEYS, "year_month",
        F.col("PM10").alias("particulates_pm10_mass_avg"),
        F.col("LEAD").alias("lead_avg"),
    )


def annual_panel(monthly_wide: DataFrame, scale: int = 2) -> DataFrame:
    """Annual means of monthly means per county and year, rounded half-even.

    NO, CO and so2 average only the year's ozone months; every other measure averages all its
    months. ``has_<m>`` tells whether the measure has any month in the year, ``has_gas`` whether
    the year has an ozone month (the gas table's rows).
    """
    year = F.year("year_month").alias("year")
    aggs = []
    for m in MEASURES:
        v = F.when(F.col("has_Ozone"), F.col(m)) if m in OZONE_ANCHORED_GASES else F.col(m)
        aggs.append(round_half_even(F.avg(v), scale).alias(m))
    aggs += [F.max(f"has_{m}").alias(f"has_{m}") for m in MEASURES]
    annual = monthly_wide.groupBy(*KEYS, year).agg(*aggs)
    return annual.withColumn("has_gas", F.col("has_Ozone"))


def annual_feature_table(annual: DataFrame) -> DataFrame:
    """Annual feature rows anchored on the gas table, eleven measures in model order."""
    return annual.where("has_gas").select(*KEYS, "year", *MEASURES)


# The seven annual tables the project joins: name, the measures it carries, its row condition.
ANNUAL_TABLES: list[tuple[str, list[str], str]] = [
    ("gases", ["NO", "CO", "so2", "Ozone"], "has_gas"),
    ("pm10_lead", ["PM10", "LEAD"], "has_PM10 OR has_LEAD"),
    ("aqi", ["AQI"], "has_AQI"),
    ("press", ["PRESS"], "has_PRESS"),
    ("temp", ["TEMP"], "has_TEMP"),
    ("rh_dp", ["RH_DP"], "has_RH_DP"),
    ("wind", ["WIND"], "has_WIND"),
]


def annual_table(annual: DataFrame, name: str) -> DataFrame:
    """One of :data:`ANNUAL_TABLES`, keyed by county, state and year."""
    for table, measures, condition in ANNUAL_TABLES:
        if table == name:
            return annual.where(condition).select(*KEYS, "year", *measures)
    raise KeyError(name)


def annual_features_full_join(annual: DataFrame) -> DataFrame:
    """The seven annual tables full-joined on the gas table's keys alone.

    Gas rows carry every table's values for their key. A row of another table with no gas
    row appears once per table, with NULL keys and only that table's values. Derived from the
    one annual aggregate, so it needs no join; :func:`envpanel.operators.joins.anchored_full_join`
    gives the same rows from the separate tables.
    """
    gas_rows = annual.where("has_gas").select(*KEYS, "year", *MEASURES)
    orphans = []
    for name, measures, condition in ANNUAL_TABLES[1:]:
        orphans.append(annual.where(f"NOT has_gas AND ({condition})").select(
            *[F.lit(None).cast("string").alias(k) for k in KEYS],
            F.lit(None).cast("int").alias("year"),
            *[(F.col(m) if m in measures else F.lit(None).cast("double")).alias(m) for m in MEASURES],
        ))
    out = gas_rows
    for o in orphans:
        out = out.unionByName(o)
    return out


def counties_with_all_measures(annual: DataFrame) -> DataFrame:
    """County-years present in the gas, PM10-with-lead, AQI, pressure, temperature and dew-point tables."""
    cond = " AND ".join(f"({c})" for name, _, c in ANNUAL_TABLES if name != "wind")
    cols = [m for m in MEASURES if m != "WIND"]
    return annual.where(cond).select(*KEYS, "year", *cols)


def complete_rows(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Rows whose every feature is non-NULL."""
    features = MEASURES if features is None else features
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def feature_means(df: DataFrame, features: list[str] | None = None) -> dict[str, float | None]:
    """Mean of each feature's non-NULL values over all rows: one aggregation, one small row back."""
    features = MEASURES if features is None else features
    row = df.agg(*[F.avg(f).alias(f) for f in features]).first()
    return {f: row[f] for f in features}


def impute_means(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """NULL features replaced by the feature's mean over all rows; a feature with no value stays NULL."""
    features = MEASURES if features is None else features
    means = feature_means(df, features)
    return df.select(*[
        (F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) if c in features and means[c] is not None else F.col(c))
        for c in df.columns
    ])


def widen(long: DataFrame, keys: list[str], measures: list[str], value: str = "value", column: str = "measure") -> DataFrame:
    """Long to wide: one row per key, a column per measure (NULL when absent). One aggregation."""
    return long.groupBy(*keys).agg(*[
        F.max(F.when(F.col(column) == m, F.col(value))).alias(m) for m in measures
    ])


def lengthen(wide: DataFrame, keys: list[str], measures: list[str], value: str = "value", column: str = "measure") -> DataFrame:
    """Wide to long, dropping absent (NULL) cells."""
    return wide.unpivot(keys, measures, column, value).where(F.col(value).isNotNull())
