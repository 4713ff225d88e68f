"""Per-series steps of forecasting, written as windows and aggregations.

A series is one county, state and measure of the long monthly panel. Every
window here is partitioned by the series keys and ordered by month, so a
partition holds at most one row per month of history: its size is bounded by
the calendar, never by the data volume, and the hot counties are split across
their measures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.constants import HISTORY_START, HORIZON_MONTHS, MIN_POINTS, SERIES_KEYS, TAIL_MONTHS

SERIES_COLUMNS = [*SERIES_KEYS, "year_month", "value"]


def since(df: DataFrame, start: str = HISTORY_START, time_col: str = "year_month") -> DataFrame:
    """Rows on or after ``start`` (inclusive); pushed down to the scan where it can be."""
    return df.where(F.col(time_col) >= F.lit(start).cast("date"))


def _series_window(keys: list[str], order: str = "year_month") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def fill_gaps(df: DataFrame, keys: list[str] | None = None, value: str = "value", order: str = "year_month") -> DataFrame:
    """Forward fill, then back fill, within each series; adds no rows. ``filled`` marks changed rows."""
    keys = SERIES_KEYS if keys is None else keys
    w = _series_window(keys, order)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.last(value, True).over(before), F.first(value, True).over(after))
    return df.withColumn("filled", F.col(value).isNull() & filled.isNotNull()).withColumn(value, filled)


def profile(df: DataFrame, keys: list[str] | None = None, value: str = "value", order: str = "year_month") -> DataFrame:
    """Points, non-NULL points, distinct values (missing counts as one) and first and last month."""
    keys = SERIES_KEYS if keys is None else keys
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.count(value).alias("non_null"),
        (F.count_distinct(value) + F.max(F.col(value).isNull().cast("int"))).cast("bigint").alias("distinct_values"),
        F.min(order).alias("first_month"),
        F.max(order).alias("last_month"),
    )


def enough_history(
    min_points: int = MIN_POINTS,
    always: tuple[str, ...] = ("TEMP",),
    filled_first: tuple[str, ...] = ("PRESS",),
) -> Column:
    """Whether a series has enough history to forecast, from its ``measure``, ``points`` and ``non_null``.

    Measures in ``always`` are always eligible; measures in ``filled_first`` are gap-filled
    before counting, so they need ``min_points`` rows and one value; the rest need
    ``min_points`` non-NULL values.
    """
    measure = F.col("measure")
    return (
        F.when(measure.isin(list(always)), F.lit(True))
        .when(measure.isin(list(filled_first)), (F.col("points") >= min_points) & (F.col("non_null") > 0))
        .otherwise(F.col("non_null") >= min_points)
    )


def eligibility(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each series' profile and whether it has enough history to forecast (see :func:`enough_history`)."""
    keys = SERIES_KEYS if keys is None else keys
    return profile(df, keys).select(*keys, enough_history().alias("eligible"), "last_month", "first_month", "points", "non_null")


def bounds(df: DataFrame, keys: list[str] | None = None, value: str = "value", min_cap: float = 1.0) -> DataFrame:
    """``cap = max(max(v), min_cap)`` and ``floor = min(v)`` of each series with a value."""
    keys = SERIES_KEYS if keys is None else keys
    return (
        df.groupBy(*keys)
        .agg(F.max(value).alias("vmax"), F.min(value).alias("floor"))
        .where(F.col("vmax").isNotNull())
        .select(*keys, F.greatest(F.col("vmax"), F.lit(min_cap)).alias("cap"), "floor")
    )


def calendar(last_months: DataFrame, keys: list[str] | None = None, horizon: int = HORIZON_MONTHS, last: str = "last_month") -> DataFrame:
    """The ``horizon`` months after each series' own last month, numbered by ``step`` from 1."""
    keys = SERIES_KEYS if keys is None else keys
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return last_months.select(*keys, last, steps).select(
        *keys, "step", F.add_months(F.col(last), F.col("step")).alias("year_month")
    )


def tail(df: DataFrame, keys: list[str] | None = None, n: int = TAIL_MONTHS, order: str = "year_month") -> DataFrame:
    """The rows of each series' ``n`` latest months."""
    keys = SERIES_KEYS if keys is None else keys
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order)))
    return df.withColumn("__rank", rank).where(F.col("__rank") <= n).drop("__rank")


def first_attribute(df: DataFrame, key: str, attribute: str, order: str = "year_month") -> DataFrame:
    """Per ``key``: the ``attribute`` of its earliest row (ties: smallest attribute), distinct values and rows."""
    return df.groupBy(key).agg(
        F.min(F.struct(F.col(order), F.col(attribute))).getField(attribute).alias(attribute),
        F.count_distinct(attribute).alias("states"),
        F.count(F.lit(1)).alias("rows"),
    )


def month_index(c: Column | str) -> Column:
    """Months since 1970-01: a linear time axis for month starts."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def days_since_epoch(c: Column | str) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return F.unix_date(d)


def fourier_terms(months: DataFrame, period: float = 365.25, order: int = 5, time_col: str = "year_month") -> DataFrame:
    """``sin_k`` and ``cos_k`` of ``2*pi*k*t/period`` for k = 1..order, t in days since 1970-01-01."""
    t = days_since_epoch(time_col).cast("double")
    cols = []
    for k in range(1, order + 1):
        angle = F.lit(2 * math.pi * k / period) * t
        cols += [F.sin(angle).alias(f"sin_{k}"), F.cos(angle).alias(f"cos_{k}")]
    return months.select(time_col, *cols)


def linear_trend(history: DataFrame, keys: list[str] | None = None, value: str = "value") -> DataFrame:
    """Least-squares line ``a + b*m`` per series over its non-NULL rows, m in months since 1970-01.

    A single aggregation, which also gives the series' ``points``, ``non_null`` and ``last_month``;
    series with fewer than two distinct months of values have no line.
    """
    keys = SERIES_KEYS if keys is None else keys
    m = month_index("year_month").cast("double")
    v = F.col(value)
    month_of_value = F.when(v.isNotNull(), F.col("year_month"))
    return (
        history.groupBy(*keys)
        .agg(
            F.regr_intercept(v, m).alias("a"),
            F.regr_slope(v, m).alias("b"),
            F.count(F.lit(1)).alias("points"),
            F.count(v).alias("non_null"),
            F.max("year_month").alias("last_month"),
            (F.min(month_of_value) < F.max(month_of_value)).alias("line"),
        )
        .where(F.col("line") & F.col("b").isNotNull())
        .drop("line")
    )
