"""Storm event deliveries: latest delivery per event, typed columns and parse checks.

An event can be delivered again later with changed damage or deaths; the
delivery with the greatest ``loaded_at`` wins (rows tied there are copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.functions.parsing import NUMBER_PATTERN, is_amount, parse_amount, parse_event_day
from envpanel.functions.taxonomy import event_group, is_mapped, taxonomy_sql_case

# Columns of the typed events table, in order.
TYPED_COLUMNS = [
    "event_id", "begin_day", "state", "cz_type", "cz_name", "event_type", "event_group",
    "injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect",
    "damage_property", "damage_crops", "loaded_at",
]

# Raw columns the impact jobs read.
EVENT_COLUMNS = [
    "event_id", "begin_date_time", "state", "cz_type", "cz_name", "event_type",
    "injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect",
    "damage_property", "damage_crops", "loaded_at",
]


def latest_deliveries(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: its delivery with the greatest ``loaded_at``.

    A single aggregation by event id (``max_by`` of the row), combined on the map side
    before the shuffle; only the listed columns travel, never the long narratives.
    """
    columns = EVENT_COLUMNS if columns is None else columns
    rest = [c for c in columns if c not in ("event_id", "loaded_at")]
    latest = raw.groupBy("event_id").agg(
        F.max_by(F.struct(*rest, "loaded_at"), "loaded_at").alias("row")
    )
    return latest.select("event_id", *[F.col(f"row.{c}").alias(c) for c in rest], F.col("row.loaded_at").alias("loaded_at"))


def typed_events(latest: DataFrame, first_year: int = 1950, *more: Column) -> DataFrame:
    """Typed columns of latest deliveries, and ``more``; ``begin_day`` is NULL when the begin time is unreadable."""
    return latest.select(
        "event_id",
        parse_event_day("begin_date_time", first_year).alias("begin_day"),
        "state", "cz_type", "cz_name", "event_type",
        event_group("event_type").alias("event_group"),
        "injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect",
        parse_amount("damage_property").alias("damage_property"),
        parse_amount("damage_crops").alias("damage_crops"),
        "loaded_at", *more,
    )


def readable_events(raw: DataFrame, first_year: int = 1950) -> DataFrame:
    """Typed latest deliveries whose begin day is readable."""
    return typed_events(latest_deliveries(raw), first_year).where(F.col("begin_day").isNotNull())


def sorted_events(raw: DataFrame) -> DataFrame:
    """Every event's latest delivery, typed. One whose begin day can't be read has a ``reason`` and its begin time's text as ``delivered``."""
    typed = typed_events(latest_deliveries(raw), 1950, F.col("begin_date_time").alias("delivered"))
    bad = F.col("begin_day").isNull()
    return typed.withColumns({"reason": F.when(bad, "bad_date"), "delivered": F.when(bad, F.col("delivered"))})


def events_with_ends(raw: DataFrame, first_year: int = 1950) -> DataFrame:
    """The same events with ``end_day``, which is NULL when the end time is unreadable."""
    latest = latest_deliveries(raw, [*EVENT_COLUMNS, "end_date_time"])
    return typed_events(latest, first_year, parse_event_day("end_date_time", first_year).alias("end_day")).where(F.col("begin_day").isNotNull())


def delivery_versions(raw: DataFrame, first_year: int = 1950) -> DataFrame:
    """Every delivery of every event, typed, with ``until``: when the event's next delivery replaced it, NULL if none did."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "loaded_at")]
    once = raw.where("loaded_at is not null").groupBy("event_id", "loaded_at").agg(F.first(F.struct(*rest)).alias("row"))
    until = F.lead("loaded_at").over(Window.partitionBy("event_id").orderBy("loaded_at"))
    return typed_events(once.select("event_id", "loaded_at", "row.*", until.alias("until")), first_year, F.col("until"))


def parse_issues(raw: DataFrame, first_year: int = 1950) -> DataFrame:
    """Events whose begin time, event type or money text the impact jobs would silently lose."""
    latest = latest_deliveries(raw)
    flags = latest.select(
        "event_id", "cz_type", "event_type",
        parse_event_day("begin_date_time", first_year).isNull().alias("bad_date"),
        (~is_mapped("event_type")).alias("unmapped_type"),
        (~is_amount("damage_property")).alias("bad_property"),
        (~is_amount("damage_crops")).alias("bad_crops"),
    )
    return flags.where(F.col("bad_date") | F.col("unmapped_type") | F.col("bad_property") | F.col("bad_crops"))


def amount_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{NUMBER_PATTERN}') THEN TRY_CAST({column} AS DOUBLE) "
        f"WHEN regexp_full_match({column}, '{NUMBER_PATTERN}K') "
        f"THEN TRY_CAST(substr({column}, 1, length({column}) - 1) AS DOUBLE) * 1000.0 "
        f"WHEN regexp_full_match({column}, '{NUMBER_PATTERN}M') "
        f"THEN TRY_CAST(substr({column}, 1, length({column}) - 1) AS DOUBLE) * 1000000.0 END"
    )


def event_day_sql(column: str) -> str:
    time = f"try_strptime({column}, '%d-%b-%y %H:%M:%S')"
    return (
        f"CASE WHEN year({time}) >= 2050 THEN ({time} - INTERVAL 100 YEAR)::DATE "
        f"WHEN year({time}) < 1950 THEN ({time} + INTERVAL 100 YEAR)::DATE ELSE {time}::DATE END"
    )


# SQL of the typed latest deliveries (unreadable begin days included, as NULL), for checks of the jobs.
TYPED_EVENTS_SQL = f"""
SELECT event_id, {event_day_sql('begin_date_time')} AS begin_day, {event_day_sql('end_date_time')} AS end_day, state, cz_type, cz_name, event_type,
  {taxonomy_sql_case('event_type')} AS event_group,
  injuries_direct, injuries_indirect, deaths_direct, deaths_indirect,
  {amount_sql('damage_property')} AS damage_property,
  {amount_sql('damage_crops')} AS damage_crops,
  begin_date_time, loaded_at,
  damage_property AS damage_property_text, damage_crops AS damage_crops_text
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) AS rn FROM storm_events
) WHERE rn = 1
"""
