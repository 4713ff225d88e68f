"""Storm jobs: deliveries to monthly impact, its wide form, annual labels and a by-type summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.taxonomy import GROUPS
from envpanel.operators import impact, periods
from envpanel.plans import inputs
from envpanel.session import job_path
from envpanel.sources import storms as st
from envpanel.sources.tables import read_table, write_table


def storm_monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly impact per county and event group (None included), written as a table."""
    monthly = impact.monthly_impact(inputs.readable_events(spark, data_dir))
    return write_table(monthly, job_path(spark, data_dir, "storms", "monthly_impact"))


def storm_impact_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly impact pivoted to a column per metric and group; the four metric tables are written.

    The pivot is one aggregation straight from the events, written once; each metric's table is
    a projection of it.
    """
    wide = impact.impact_wide_from_events(inputs.readable_events(spark, data_dir))
    written = write_table(wide, job_path(spark, data_dir, "storms", "impact_wide"))
    for metric, _ in impact.METRICS:
        write_table(impact.wide_metric_table(written, metric), job_path(spark, data_dir, "storms", f"wide_{metric.lower()}"))
    return written


def annual_disaster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly disaster labels per county: counts, damage, deaths and injuries over the four groups."""
    return impact.annual_labels(impact.impact_wide_from_events(inputs.readable_events(spark, data_dir)))


def event_group_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and year: the counted (mapped) events and each group's share of them, which shows
    which groups drive the count label. Shares are NULL when a year counts no events."""
    wide = impact.impact_wide_from_events(inputs.readable_events(spark, data_dir))
    prefix = dict(impact.METRICS)["Count_Storm_Events"]
    counts = wide.groupBy("CZ_Name", "State", F.year("year_month").alias("year")).agg(
        *[F.sum(F.coalesce(F.col(prefix + g), F.lit(0))).alias(g) for g in GROUPS]
    )
    total = sum((F.col(g) for g in GROUPS[1:]), F.col(GROUPS[0]))
    return counts.select(
        "CZ_Name", "State", "year", total.cast("bigint").alias("counted_events"),
        *[F.when(total > 0, F.col(g) / total).alias(f"share_{g}") for g in GROUPS],
    )


def annual_impact_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, state and raw event type: an event count and separate sums of each impact column."""
    return impact.annual_impact_by_type(inputs.readable_events(spark, data_dir))


def disaster_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's storm reports merged into continuous disaster periods with their length and toll."""
    return periods.disaster_periods(st.events_with_ends(read_table(spark, data_dir, "storm_events")))


def disaster_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the annual disaster labels and when it was valid, written as a table.

    A model can be trained again on the labels known at any time t: those with valid_from at or
    before t and valid_to after t or NULL.
    """
    versions = st.delivery_versions(read_table(spark, data_dir, "storm_events"))
    return write_table(periods.label_history(versions), job_path(spark, data_dir, "storms", "label_history"))


# ---- SQL checks of the jobs above ----

MONTHLY_IMPACT_SQL = f"""
SELECT upper(trim(cz_name)) AS CZ_Name, upper(trim(state)) AS State,
  date_trunc('month', begin_day)::DATE AS year_month, event_group AS Event_Type_Group,
  count(event_id) AS Count_Storm_Events,
  (sum(injuries_direct) + sum(injuries_indirect))::BIGINT AS Total_Injuries,
  (sum(deaths_direct) + sum(deaths_indirect))::BIGINT AS Total_Deaths,
  (sum(damage_property) + sum(damage_crops))::DOUBLE AS Total_Damage
FROM ({st.TYPED_EVENTS_SQL}) e
WHERE begin_day IS NOT NULL AND cz_type = 'C'
GROUP BY ALL
"""

_WIDE_CELLS = ", ".join(
    f"max(CASE WHEN Event_Type_Group = '{g}' THEN coalesce({metric}, 0) END) AS {prefix}{g}"
    for metric, prefix in impact.METRICS for g in GROUPS
)

IMPACT_WIDE_SQL = f"""
SELECT CZ_Name, State, year_month, {_WIDE_CELLS}
FROM ({MONTHLY_IMPACT_SQL}) m GROUP BY CZ_Name, State, year_month
"""


def _label_sql(label: str, metric: str) -> str:
    prefix = dict(impact.METRICS)[metric]
    cells = " + ".join(f"coalesce({prefix}{g}, 0)" for g in GROUPS)
    kind = "DOUBLE" if metric == "Total_Damage" else "BIGINT"
    return f"sum({cells})::{kind} AS {label}"


ANNUAL_LABELS_SQL = f"""
SELECT CZ_Name, State, year(year_month)::INT AS year,
  {', '.join(_label_sql(label, metric) for label, metric in impact.LABEL_METRICS)}
FROM ({IMPACT_WIDE_SQL}) w GROUP BY CZ_Name, State, year(year_month)
"""

ANNUAL_IMPACT_BY_TYPE_SQL = f"""
SELECT year(begin_day)::INT AS year, state, event_type, count(event_id) AS events,
  sum(injuries_direct)::BIGINT AS injuries_direct, sum(injuries_indirect)::BIGINT AS injuries_indirect,
  sum(deaths_direct)::BIGINT AS deaths_direct, sum(deaths_indirect)::BIGINT AS deaths_indirect,
  sum(damage_property)::DOUBLE AS damage_property, sum(damage_crops)::DOUBLE AS damage_crops
FROM ({st.TYPED_EVENTS_SQL}) e WHERE begin_day IS NOT NULL
GROUP BY ALL
"""

DISASTER_PERIODS_SQL = f"""
WITH e AS (
  SELECT upper(trim(cz_name)) AS CZ_Name, upper(trim(state)) AS State, begin_day, greatest(begin_day, end_day) AS end_day,
    coalesce(deaths_direct, 0) + coalesce(deaths_indirect, 0) AS deaths, coalesce(damage_property, 0) + coalesce(damage_crops, 0) AS damage
  FROM ({st.TYPED_EVENTS_SQL}) t WHERE begin_day IS NOT NULL AND cz_type = 'C' AND event_group IN ({', '.join(f"'{g}'" for g in GROUPS)})),
days AS (SELECT DISTINCT CZ_Name, State, unnest(generate_series(begin_day, end_day, INTERVAL 1 DAY))::DATE AS day FROM e),
numbered AS (SELECT *, day - (row_number() OVER (PARTITION BY CZ_Name, State ORDER BY day))::INT AS run FROM days),
runs AS (SELECT CZ_Name, State, min(day) AS first_day, max(day) AS last_day FROM numbered GROUP BY CZ_Name, State, run)
SELECT r.CZ_Name, r.State, first_day, last_day, count(*) AS events, sum(deaths)::BIGINT AS deaths, sum(damage)::DOUBLE AS damage
FROM runs r JOIN e ON e.CZ_Name = r.CZ_Name AND e.State = r.State AND begin_day BETWEEN first_day AND last_day
GROUP BY ALL
"""

_MIX_COUNTS = ", ".join(f"sum(coalesce(Count_Event_Type_Group_{g}, 0)) AS {g}" for g in GROUPS)
_MIX_TOTAL = " + ".join(GROUPS)

EVENT_GROUP_MIX_SQL = f"""
SELECT CZ_Name, State, year, ({_MIX_TOTAL})::BIGINT AS counted_events,
  {', '.join(f"CASE WHEN ({_MIX_TOTAL}) > 0 THEN {g} / ({_MIX_TOTAL}) END AS share_{g}" for g in GROUPS)}
FROM (SELECT CZ_Name, State, year(year_month)::INT AS year, {_MIX_COUNTS} FROM ({IMPACT_WIDE_SQL}) w GROUP BY ALL)
"""
