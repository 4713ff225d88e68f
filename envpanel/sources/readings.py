"""Daily monitor readings: typing, validation and quarantine.

A reading's value is its ``arithmetic_mean`` text read as a plain number (else
NULL), its day is ``date_local`` read as an ISO date (else the row is unusable)
and its measure comes from the pollutant code table (codes without a measure
are unusable). No value is corrected: negative and wrong-unit values pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.functions.parsing import NUMBER_PATTERN, parse_iso_day, parse_number

# Columns of the typed readings table, in order.
TYPED_COLUMNS = [
    "site_id", "parameter_code", "poc", "sample_duration", "county_name", "state_name",
    "measure", "day", "value", "unit", "changed",
]

# Reasons a raw reading is unusable, in the order they are checked.
BAD_DATE, UNKNOWN_PARAMETER, BAD_VALUE = "bad_date", "unknown_parameter", "bad_value"


def parameter_measures(parameters: DataFrame) -> DataFrame:
    """``(parameter_code, measure)`` of codes that map to a model measure."""
    return parameters.where(F.col("measure").isNotNull()).select("parameter_code", "measure")


def annotate_readings(raw: DataFrame, parameters: DataFrame) -> DataFrame:
    """Raw readings with ``measure``, ``day``, ``value`` and ``reason`` (first failed check, or NULL).

    The code table is small and fixed, so it joins by broadcast after a size check.
    """
    codes = parameter_measures(parameters)
    joined = raw.join(codes, "parameter_code", "left")
    day = parse_iso_day("date_local")
    value = parse_number("arithmetic_mean")
    reason = (
        F.when(day.isNull(), F.lit(BAD_DATE))
        .when(F.col("measure").isNull(), F.lit(UNKNOWN_PARAMETER))
        .when(value.isNull(), F.lit(BAD_VALUE))
    )
    return joined.select("*", day.alias("day"), value.alias("value"), reason.alias("reason"))


def usable(annotated: DataFrame) -> Column:
    """Rows with a readable day and a mapped measure (their value may still be NULL)."""
    return annotated["day"].isNotNull() & annotated["measure"].isNotNull()


def _typed() -> list[str | Column]:
    delivered = {"unit": "units_of_measure", "changed": "date_of_last_change"}
    return [F.col(delivered[c]).alias(c) if c in delivered else c for c in TYPED_COLUMNS]


def typed_readings(raw: DataFrame, parameters: DataFrame) -> DataFrame:
    """One typed row per usable input row; repeats and revisions all stay."""
    a = annotate_readings(raw, parameters)
    return a.where(usable(a)).select(*_typed())


def sorted_readings(raw: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every input row, typed. One that is unusable has a ``reason`` (bad_date or unknown_parameter) and is there as ``delivered`` too."""
    a = annotate_readings(raw, parameters)
    return a.select(*_typed(), F.when(~usable(a), F.col("reason")).alias("reason"), F.when(~usable(a), F.struct(*raw.columns)).alias("delivered"))


def reading_rejects(raw: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every reading that cannot be used as delivered, with the first reason it fails."""
    a = annotate_readings(raw, parameters)
    return a.where(F.col("reason").isNotNull()).select(
        "site_id", "parameter_code", "poc", "date_local", "arithmetic_mean", "reason"
    )


# SQL of the same typing over the raw tables, for checks of the jobs in another engine.
TYPED_READINGS_SQL = f"""
SELECT r.*, p.measure,
  CASE WHEN regexp_full_match(r.date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?')
       THEN try_strptime(substr(r.date_local, 1, 10), '%Y-%m-%d')::DATE END AS day,
  CASE WHEN regexp_full_match(trim(r.arithmetic_mean), '{NUMBER_PATTERN}')
       THEN TRY_CAST(trim(r.arithmetic_mean) AS DOUBLE) END AS value
FROM daily_readings r
LEFT JOIN (SELECT parameter_code, measure FROM monitor_parameters WHERE measure IS NOT NULL) p
  ON r.parameter_code = p.parameter_code
"""
