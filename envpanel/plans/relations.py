"""How readings, weather and disasters move together: readings around disasters, and correlations of the annual table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.constants import LABELS, MEASURES
from envpanel.functions.parsing import county_key, round_half_even
from envpanel.functions.taxonomy import GROUPS
from envpanel.operators.ranks import correlations
from envpanel.plans import inputs
from envpanel.plans.training import TRAINING_TABLES_SQL, training_table
from envpanel.session import job_path
from envpanel.sources.readings import TYPED_READINGS_SQL
from envpanel.sources.storms import TYPED_EVENTS_SQL


def around_events(events: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Mean county-day value per event group, measure and day before or after the events' begin days.

    ``events`` has county, state, day and event_group; ``readings`` has county, state, day, measure
    and value. Events of a county, day and group are counted first, and each count is placed on the
    days around it, so the two sides meet on equal days and no pair of an event and a reading is a
    row of its own.
    """
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days)))
    counts = events.groupBy("county", "state", "day", "event_group").agg(F.count("*").alias("n"))
    near = counts.withColumn("day_offset", offsets).withColumn("day", F.date_add("day", F.col("day_offset")))
    values = readings.groupBy("county", "state", "day", "measure").agg(F.avg("value").alias("value")).where("value is not null")
    return near.join(values, ["county", "state", "day"]).groupBy("event_group", "measure", "day_offset").agg(
        F.sum("n").alias("pairs"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean_value"),
    )


def readings_around_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pollutants move in a county from a week before to a week after a disaster there."""
    events = inputs.readable_events(spark, data_dir).where((F.col("cz_type") == "C") & F.col("event_group").isin(GROUPS))
    readings = inputs.typed_readings(spark, data_dir)
    return around_events(
        events.select(county_key("cz_name").alias("county"), county_key("state").alias("state"), F.col("begin_day").alias("day"), "event_group"),
        readings.select(county_key("county_name").alias("county"), county_key("state_name").alias("state"), "day", "measure", "value"),
    )


def measure_disaster_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each annual measure with disaster counts, damage, deaths and injuries, on values and on ranks."""
    rows = training_table(spark, data_dir)
    rounded = rows.select(*[round_half_even(F.col(c).cast("double"), 2).alias(c) for c in [*MEASURES, *LABELS]])
    return correlations(rounded, MEASURES, LABELS, job_path(spark, data_dir, "relations"))


# ---- SQL checks of the jobs above ----

READINGS_AROUND_DISASTERS_SQL = f"""
WITH days AS (
  SELECT upper(trim(county_name)) AS county, upper(trim(state_name)) AS state, day, measure, avg(value) AS value
  FROM ({TYPED_READINGS_SQL}) r WHERE day IS NOT NULL AND measure IS NOT NULL GROUP BY ALL HAVING avg(value) IS NOT NULL)
SELECT event_group, measure, (day - begin_day)::INT AS day_offset, count(*) AS pairs, avg(value) AS mean_value
FROM ({TYPED_EVENTS_SQL}) e JOIN days ON county = upper(trim(cz_name)) AND days.state = upper(trim(e.state)) AND day BETWEEN begin_day - 7 AND begin_day + 7
WHERE cz_type = 'C' AND event_group IN ({', '.join(f"'{g}'" for g in GROUPS)})
GROUP BY ALL
"""

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, '{label}' AS label, round({f}::DOUBLE, 2) AS x, round({label}::DOUBLE, 2) AS y FROM t WHERE {f} IS NOT NULL" for f in MEASURES for label in LABELS
)
_NAMES_SQL = f"SELECT unnest({MEASURES}) AS feature, l.label FROM (SELECT unnest({LABELS}) AS label) l"

MEASURE_DISASTER_CORRELATIONS_SQL = f"""
WITH t AS ({TRAINING_TABLES_SQL}), pairs AS ({_PAIRS_SQL}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY feature, label ORDER BY x) + (count(*) OVER (PARTITION BY feature, label, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY feature, label ORDER BY y) + (count(*) OVER (PARTITION BY feature, label, y) - 1) / 2 AS ry
  FROM pairs)
SELECT feature, label, count(x) AS rows,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS rank_correlation
FROM ({_NAMES_SQL}) n LEFT JOIN ranked USING (feature, label) GROUP BY feature, label
"""
