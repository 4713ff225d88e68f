"""Storm impact: monthly impact per county and event group, its wide form and annual labels.

Totals keep the project's arithmetic: ``SUM(a) + SUM(b)``, which is NULL when
either column is NULL throughout a group. ``null_as_zero=True`` counts a NULL
column as 0 instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpanel.constants import IMPACT_KEYS
from envpanel.functions.parsing import county_key, month_start
from envpanel.functions.taxonomy import GROUPS

# Metrics of the monthly impact table and the prefixes of their wide columns.
METRICS = [
    ("Count_Storm_Events", "Count_Event_Type_Group_"),
    ("Total_Injuries", "Total_Injuries_Event_Group_"),
    ("Total_Deaths", "Total_Deaths_Event_Group_"),
    ("Total_Damage", "Total_Damage_Event_Group_"),
]

# Annual labels and the metric each one totals.
LABEL_METRICS = [
    ("Disasters_By_Count", "Count_Storm_Events"),
    ("Disasters_By_Damage", "Total_Damage"),
    ("Disasters_By_Deaths", "Total_Deaths"),
    ("Disasters_By_Injuries", "Total_Injuries"),
]


def _pair_total(a: str, b: str, null_as_zero: bool) -> Column:
    if null_as_zero:
        return F.coalesce(F.sum(a), F.lit(0)) + F.coalesce(F.sum(b), F.lit(0))
    return F.sum(a) + F.sum(b)


def monthly_impact(events: DataFrame, zone_type: str = "C", null_as_zero: bool = False) -> DataFrame:
    """Per county, state, month and event group: events, injuries, deaths and damage.

    ``events`` are typed latest deliveries with readable begin days; only zones of
    ``zone_type`` count, so forecast and marine zones are left out. The ``None`` group stays.
    """
    c = events.where(F.col("cz_type") == zone_type).select(
        county_key("cz_name").alias("CZ_Name"), county_key("state").alias("State"),
        month_start("begin_day").alias("year_month"), F.col("event_group").alias("Event_Type_Group"),
        "event_id", "injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect",
        "damage_property", "damage_crops",
    )
    return c.groupBy(*IMPACT_KEYS, "year_month", "Event_Type_Group").agg(
        F.count("event_id").alias("Count_Storm_Events"),
        _pair_total("injuries_direct", "injuries_indirect", null_as_zero).cast("bigint").alias("Total_Injuries"),
        _pair_total("deaths_direct", "deaths_indirect", null_as_zero).cast("bigint").alias("Total_Deaths"),
        _pair_total("damage_property", "damage_crops", null_as_zero).cast("double").alias("Total_Damage"),
    )


def impact_wide(monthly: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """One row per county and month with any impact row, a column per metric and group.

    A cell is the group's value with NULL as 0, or NULL when the month has no row of the
    group. The ``None`` group has no columns but still gives its month a row.
    """
    groups = GROUPS if groups is None else groups
    aggs = []
    for metric, prefix in METRICS:
        for g in groups:
            cell = F.when(F.col("Event_Type_Group") == g, F.coalesce(F.col(metric), F.lit(0)))
            aggs.append(F.max(cell).cast(monthly.schema[metric].dataType).alias(prefix + g))
    return monthly.groupBy(*IMPACT_KEYS, "year_month").agg(*aggs)


def impact_wide_from_events(events: DataFrame, zone_type: str = "C", groups: list[str] | None = None) -> DataFrame:
    """The same table as ``impact_wide(monthly_impact(events))`` in one aggregation by county and month.

    A group's cell exists when the month has an event of the group; its totals keep the
    ``SUM(a) + SUM(b)`` arithmetic per group before NULL is taken as 0. Saves the shuffle of the
    per-group table.
    """
    groups = GROUPS if groups is None else groups
    c = events.where(F.col("cz_type") == zone_type).select(
        county_key("cz_name").alias("CZ_Name"), county_key("state").alias("State"),
        month_start("begin_day").alias("year_month"), F.col("event_group").alias("g"),
        "event_id", "injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect",
        "damage_property", "damage_crops",
    )
    pairs = {
        "Total_Injuries": ("injuries_direct", "injuries_indirect", "bigint"),
        "Total_Deaths": ("deaths_direct", "deaths_indirect", "bigint"),
        "Total_Damage": ("damage_property", "damage_crops", "double"),
    }
    aggs = []
    for metric, prefix in METRICS:
        for g in groups:
            present = F.max(F.col("g") == g)
            if metric == "Count_Storm_Events":
                value = F.count(F.when(F.col("g") == g, F.col("event_id")))
                kind = "bigint"
            else:
                a, b, kind = pairs[metric]
                value = F.coalesce(
                    F.sum(F.when(F.col("g") == g, F.col(a))) + F.sum(F.when(F.col("g") == g, F.col(b))), F.lit(0)
                )
            aggs.append(F.when(present, value).cast(kind).alias(prefix + g))
    return c.groupBy(*IMPACT_KEYS, "year_month").agg(*aggs)


def wide_metric_table(wide: DataFrame, metric: str, groups: list[str] | None = None) -> DataFrame:
    """The keys and the four group columns of one metric."""
    groups = GROUPS if groups is None else groups
    prefix = dict(METRICS)[metric]
    return wide.select(*IMPACT_KEYS, "year_month", *[prefix + g for g in groups])


def annual_labels(wide: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Yearly totals per county over the four groups; a year with only unmapped events gets 0."""
    groups = GROUPS if groups is None else groups
    prefixes = dict(METRICS)
    aggs = []
    for label, metric in LABEL_METRICS:
        row_total = None
        for g in groups:
            cell = F.coalesce(F.col(prefixes[metric] + g), F.lit(0))
            row_total = cell if row_total is None else row_total + cell
        aggs.append(F.sum(row_total).cast("double" if metric == "Total_Damage" else "bigint").alias(label))
    return wide.groupBy(*IMPACT_KEYS, F.year("year_month").alias("year")).agg(*aggs)


def annual_impact_by_type(events: DataFrame) -> DataFrame:
    """Per begin year, state and raw event type (NULL its own group): events and six separate sums."""
    return events.groupBy(
        F.year("begin_day").alias("year"), "state", "event_type"
    ).agg(
        F.count("event_id").alias("events"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect")],
        *[F.sum(c).cast("double").alias(c) for c in ("damage_property", "damage_crops")],
    )
