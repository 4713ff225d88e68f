"""Events of a county merged into continuous periods, and the versions that its labels went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpanel.constants import IMPACT_KEYS
from envpanel.functions.parsing import county_key, month_start
from envpanel.functions.taxonomy import GROUPS
from envpanel.operators.impact import LABEL_METRICS


def disaster_periods(events: DataFrame, zone_type: str = "C") -> DataFrame:
    """Longest runs of days that a county's mapped events cover: first_day, last_day, events, deaths and damage.

    ``events`` are typed latest deliveries with begin_day and end_day; an event whose end is NULL or
    before its begin covers its begin day. Events are summed by begin day first, so the window that
    finds the runs sees a county's calendar days, however many events it has.
    """
    counted = events.where((F.col("cz_type") == zone_type) & F.col("event_group").isin(GROUPS))
    total = lambda a, b: F.sum(F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0)))
    days = counted.groupBy(county_key("cz_name").alias("CZ_Name"), county_key("state").alias("State"), F.col("begin_day").alias("first_day")).agg(
        F.max(F.greatest("begin_day", "end_day")).alias("last_day"), F.count("*").alias("events"),
        total("deaths_direct", "deaths_indirect").alias("deaths"), total("damage_property", "damage_crops").alias("damage"),
    )
    in_order = Window.partitionBy(*IMPACT_KEYS).orderBy("first_day")
    covered = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("starts", F.when(F.col("first_day") <= F.date_add(covered, 1), 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("starts").over(in_order))
    return runs.groupBy(*IMPACT_KEYS, "run").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("events").alias("events"),
        F.sum("deaths").cast("bigint").alias("deaths"), F.sum("damage").cast("double").alias("damage"),
    ).drop("run")


# Two columns add up to each metric; NULL in all events of a month and group makes the metric 0 there.
_PAIRS = {
    "Total_Injuries": ("injuries_direct", "injuries_indirect"),
    "Total_Deaths": ("deaths_direct", "deaths_indirect"),
    "Total_Damage": ("damage_property", "damage_crops"),
}


def label_history(versions: DataFrame, zone_type: str = "C") -> DataFrame:
    """Every version of the annual labels, with valid_from and valid_to (NULL: still valid).

    ``versions`` are all deliveries of all events, typed, each with ``until``, when the next one replaced
    it. A delivery adds its event at ``loaded_at`` and takes it out at ``until``. Running totals of these changes per
    month and group give the metrics after each change; what changes in them is carried on to the
    year's labels. Money is summed as decimals, so that taking an event out leaves nothing behind;
    10^24 and more in one event counts as NULL.
    """
    cell, year = [*IMPACT_KEYS, "year_month", "event_group"], [*IMPACT_KEYS, "year"]
    money = _PAIRS["Total_Damage"]
    columns = [c for pair in _PAIRS.values() for c in pair]
    counted = versions.where((F.col("cz_type") == zone_type) & F.col("begin_day").isNotNull()).select(
        county_key("cz_name").alias("CZ_Name"), county_key("state").alias("State"), month_start("begin_day").alias("year_month"), "event_group",
        *[F.col(c).try_cast("decimal(30,6)" if c in money else "bigint").alias(c) for c in columns],
        F.explode(F.array(F.struct(F.col("loaded_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))).alias("change"),
    ).where("change.at is not null")
    sign = F.col("change.sign")
    changes = counted.groupBy(*cell, F.col("change.at").alias("at")).agg(
        F.sum(sign).alias("rows"),
        *[F.coalesce(F.sum(F.when(sign > 0, F.col(c)).otherwise(-F.col(c))), F.lit(0)).alias(c) for c in columns],
        *[F.coalesce(F.sum(F.when(F.col(c).isNotNull(), sign)), F.lit(0)).alias(f"n_{c}") for c in columns],
    )
    upto = Window.partitionBy(*cell).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(*cell, "at", *[F.sum(c).over(upto).alias(c) for c in ("rows", *columns, *(f"n_{c}" for c in columns))])
    mapped = F.col("event_group").isin(GROUPS)
    metrics = {"rows": F.col("rows"), "Count_Storm_Events": F.when(mapped, F.col("rows")).otherwise(0)}
    for name, (a, b) in _PAIRS.items():
        metrics[name] = F.when(mapped & (F.col(f"n_{a}") > 0) & (F.col(f"n_{b}") > 0), F.col(a) + F.col(b)).otherwise(0)
    after = totals.select(*cell, "at", *[c.alias(name) for name, c in metrics.items()])
    before = Window.partitionBy(*cell).orderBy("at")
    moved = after.select(*IMPACT_KEYS, F.year("year_month").alias("year"), "at", *[(F.col(m) - F.coalesce(F.lag(m).over(before), F.lit(0))).alias(m) for m in metrics])
    moved = moved.groupBy(*year, "at").agg(*[F.sum(m).alias(m) for m in metrics]).where(" or ".join(f"{m} <> 0" for m in metrics))

    by_time = Window.partitionBy(*year).orderBy("at")
    total = lambda m: F.sum(m).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    labels = [(F.round(total(m), 2).cast("double") if m == "Total_Damage" else total(m).cast("bigint")).alias(label) for label, m in LABEL_METRICS]
    known = moved.select(*year, "at", F.when(total("rows") > 0, F.struct(*labels)).alias("labels"))
    turns = known.withColumn("same", F.col("labels").eqNullSafe(F.lag("labels").over(by_time))).where("not same")
    spans = turns.withColumn("valid_to", F.lead("at").over(by_time)).where("labels is not null")
    return spans.select(*year, F.col("at").alias("valid_from"), "valid_to", "labels.*")
