"""Monthly tables kept current from streams of deliveries.

Readings: a streaming aggregation (mean and count of non-NULL values per county,
state, measure and month) in update mode. No watermark is set, because a late
reading must still update its month; the state holds one small row per
county-month and measure, so it is bounded by geography and calendar, not by
the volume of readings. Each micro-batch's updated groups are upserted into a
:class:`~envpanel.operators.merge.MergeTable`.

Storms: a re-delivered event replaces its earlier version. Each micro-batch
merges the latest delivery per event into an events table, then recomputes the
monthly impact only for the county-month-groups the batch touched (old and new
versions of the events) and upserts those into the impact table.

The tables are rewritten by the years and id ranges that a batch touches. Progress is checkpointed, and every upsert writes absolute values, so a batch
replayed after a restart leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envpanel.constants import SERIES_KEYS
from envpanel.operators import impact, merge, panel
from envpanel.plans.upserts import EVENT_RANGE
from envpanel.sources import readings as rd
from envpanel.sources import storms as st
from envpanel.session import job_path, mark_complete, open_run
from envpanel.sources.tables import DAILY_READINGS, STORM_EVENTS, read_table

MONTHLY_KEYS = [*SERIES_KEYS, "year_month"]
IMPACT_KEYS = ["CZ_Name", "State", "year_month", "Event_Type_Group"]
IMPACT_SCHEMA = "CZ_Name string, State string, year_month date, Event_Type_Group string, Count_Storm_Events long, Total_Injuries long, Total_Deaths long, Total_Damage double"
BATCH_BYTES = 2**30


def read_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with a declared schema.

    With ``files_per_batch`` None a batch takes files up to :data:`BATCH_BYTES`, however many they are.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A raw table as a stream of its part files, or of the one file that it is.

    Every batch merges into the monthly tables, which costs the same for one small file as for many.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), schema, files_per_batch=None)
    return read_stream(spark, data_dir, schema, f"{name}.parquet", None)


def monthly_readings_stream(raw_stream: DataFrame, parameters: DataFrame) -> DataFrame:
    """Streaming monthly means of typed readings (stream-static join with the code table)."""
    typed = rd.typed_readings(raw_stream, parameters)
    rows = panel.reading_rows(typed)
    return rows.groupBy(*MONTHLY_KEYS).agg(F.avg("value").alias("mean_value"), F.count("value").alias("readings"))


def run_monthly_readings(spark: SparkSession, raw_stream: DataFrame, parameters: DataFrame,
                         table_path: str, checkpoint: str) -> DataFrame:
    """Run the readings stream over all available input, then return the upserted table."""
    schema = "County_Name string, State_Name string, measure string, year_month date, mean_value double, readings long"
    table = merge.MergeTable(spark, table_path, schema, "year(year_month)")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(merge.upsert(table.beside(batch), batch, MONTHLY_KEYS))

    query = (
        monthly_readings_stream(raw_stream, parameters).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read().select(*MONTHLY_KEYS, "mean_value", "readings")


def _impact_key_columns() -> dict:
    return {
        "CZ_Name": F.upper(F.trim("cz_name")), "State": F.upper(F.trim("state")),
        "year_month": F.trunc("begin_day", "month"), "Event_Type_Group": F.col("event_group"),
    }


def _impact_keys(typed_events: DataFrame) -> DataFrame:
    """The impact-table keys that county-zone events with readable days contribute to."""
    return typed_events.where(F.col("cz_type") == "C").where(F.col("begin_day").isNotNull()).select(
        *[c.alias(n) for n, c in _impact_key_columns().items()]
    )


def run_storm_impact(spark: SparkSession, raw_stream: DataFrame, events_path: str, impact_path: str,
                     checkpoint: str) -> DataFrame:
    """Run the storm stream over all available input, then return the monthly impact table."""
    cols = [c for c in st.EVENT_COLUMNS if c not in ("event_id", "loaded_at")]
    events = merge.MergeTable(spark, events_path, T.StructType([STORM_EVENTS[c] for c in ("event_id", "loaded_at", *cols)]), EVENT_RANGE)
    impacts = merge.MergeTable(spark, impact_path, IMPACT_SCHEMA, "year(year_month)")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        latest = st.latest_deliveries(batch).persist()
        old = events.beside(latest)
        touched = latest.select("event_id")
        before = old.join(touched, "event_id", "left_semi")
        # Kept, as both the months and the events table are made from them.
        changed = merge.merge_latest(before, latest, "event_id", "loaded_at", cols).persist()
        affected = _impact_keys(st.typed_events(before)).union(_impact_keys(st.typed_events(changed))).distinct().persist()
        # The batch's events in their new form, and all others as they are.
        now = events.read().join(touched, "event_id", "left_anti").unionByName(changed)
        typed = st.typed_events(now).where(F.col("begin_day").isNotNull())
        keyed = typed.select("*", *[c.alias(f"__{n}") for n, c in _impact_key_columns().items()])
        hits = keyed.join(affected.select(*[F.col(k).alias(f"__{k}") for k in IMPACT_KEYS]), [f"__{k}" for k in IMPACT_KEYS], "left_semi")
        # A month that lost its last event keeps a row with the count 0, which takes the old row's place.
        recomputed = affected.join(impact.monthly_impact(hits), IMPACT_KEYS, "left").fillna(0, "Count_Storm_Events")
        impacts.replace(merge.upsert(impacts.beside(affected), recomputed, IMPACT_KEYS))
        # The events are replaced last: after a stop the batch runs again and finds the old ones, and
        # with them every month that it touches.
        events.replace(old.join(touched, "event_id", "left_anti").unionByName(changed))
        for kept in (affected, changed, latest):
            kept.unpersist()

    query = (
        raw_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return impacts.read().where("Count_Storm_Events > 0")


def stream_monthly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean readings per county kept current from the daily readings read as a stream."""
    base = job_path(spark, data_dir, "streams", "monthly_readings")
    run = open_run(spark, base)
    stream = table_stream(spark, data_dir, "daily_readings", DAILY_READINGS)
    result = run_monthly_readings(spark, stream, read_table(spark, data_dir, "monitor_parameters"),
                                  f"{run}/table", f"{run}/checkpoint")
    mark_complete(spark, run)
    return result


def stream_storm_monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly storm impact kept current from storm deliveries read as a stream; re-deliveries replace."""
    base = job_path(spark, data_dir, "streams", "storm_impact")
    run = open_run(spark, base)
    stream = table_stream(spark, data_dir, "storm_events", STORM_EVENTS)
    result = run_storm_impact(spark, stream, f"{run}/events", f"{run}/impact", f"{run}/checkpoint")
    mark_complete(spark, run)
    return result


# SQL check of the readings stream's final table, over the raw tables.
STREAM_MONTHLY_READINGS_SQL = f"""
SELECT upper(trim(county_name)) AS County_Name, upper(trim(state_name)) AS State_Name, measure,
  date_trunc('month', day)::DATE AS year_month, avg(value) AS mean_value, count(value) AS readings
FROM ({rd.TYPED_READINGS_SQL}) t WHERE day IS NOT NULL AND measure IS NOT NULL
GROUP BY ALL
"""
