"""Incremental jobs: merge revised deliveries into current tables and resume a stopped ingest.

Batches are slices of the delivered tables or groups of their files, and a rerun
sees the same batches. Every merge is idempotent and independent of batch
order, and rewrites only the partitions that it touches (see ``MergeTable``).
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.functions.parsing import parse_amount
from envpanel.sources.storms import amount_sql as st_amount
from envpanel.operators import merge
from envpanel.session import job_path, mark_complete, open_run, path_exists
from envpanel.sources import readings as rd
from envpanel.sources.tables import DAILY_READINGS, STORM_EVENTS, read_table

READING_COLUMNS = [*merge.READING_KEY, "measure", "value", "changed"]
EVENT_RANGE = "event_id div 100000"
EVENT_COLUMNS = ["event_id", "loaded_at", "deliveries", "damage_property", "damage_crops", "deaths_direct"]


def hash_batches(df: DataFrame, n: int, columns: list[str] | None = None, name: str = "batch") -> DataFrame:
    """``df`` with a batch ordinal 1..n from a hash of the whole row: balanced whatever the key skew,
    stable across runs, and exact repeats share a batch."""
    columns = df.columns if columns is None else columns
    return df.withColumn(name, F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(n)) + 1)


def readings_table(spark: SparkSession, path: str) -> merge.MergeTable:
    """The latest revision of each reading, by the year of its day."""
    schema = "site_id long, parameter_code int, poc int, sample_duration string, day date, measure string, value double, changed date"
    return merge.MergeTable(spark, path, schema, "year(day)")


def merge_reading_batch(table: merge.MergeTable, batch: DataFrame) -> None:
    table.replace(merge.merge_readings(table.beside(batch), batch))


def upsert_reading_revisions(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge revised readings into the current readings table batch by batch; each key keeps its latest revision.

    The table of an earlier run is merged into, not replaced.
    """
    raw = read_table(spark, data_dir, "daily_readings")
    typed = rd.typed_readings(raw, read_table(spark, data_dir, "monitor_parameters"))
    sliced = hash_batches(typed, batches).select("batch", *READING_COLUMNS).persist()  # every batch reads it twice
    table = readings_table(spark, job_path(spark, data_dir, "readings", "current_by_year"))
    for b in range(1, batches + 1):
        merge_reading_batch(table, sliced.where(F.col("batch") == b))
    sliced.unpersist()
    return table.read().select(*READING_COLUMNS)


def event_deliveries(raw: DataFrame) -> DataFrame:
    """Each distinct delivered row as ``(event_id, loaded_at, row_hash)`` plus the columns the table keeps."""
    cols = [f.name for f in STORM_EVENTS.fields]
    return raw.select(
        "event_id", "loaded_at",
        F.xxhash64(*[F.col(c) for c in cols]).alias("row_hash"),
        parse_amount("damage_property").alias("damage_property"),
        parse_amount("damage_crops").alias("damage_crops"),
        "deaths_direct",
    )


def event_tables(spark: SparkSession, path: str) -> tuple[merge.MergeTable, merge.MergeTable]:
    """The latest delivery of each event, and the distinct deliveries seen; both by ranges of event ids, which rise with time."""
    latest = merge.MergeTable(spark, f"{path}/latest", "event_id long, loaded_at timestamp_ntz, damage_property double, damage_crops double, deaths_direct int", EVENT_RANGE)
    return latest, merge.MergeTable(spark, f"{path}/seen", "event_id long, row_hash long", EVENT_RANGE)


def merge_event_batch(events: merge.MergeTable, seen: merge.MergeTable, batch: DataFrame) -> None:
    """Merge one batch of raw deliveries: the latest delivery per event wins; distinct rows are remembered."""
    d = event_deliveries(batch)
    seen.replace(merge.merge_distinct(seen.beside(d), d, ["event_id", "row_hash"]))
    events.replace(merge.merge_latest(events.beside(d), d, "event_id", "loaded_at", ["damage_property", "damage_crops", "deaths_direct"]))


def events_table(events: merge.MergeTable, seen: merge.MergeTable) -> DataFrame:
    counts = seen.read().groupBy("event_id").agg(F.count(F.lit(1)).alias("deliveries"))
    return events.read().join(counts, "event_id", "left").select(*EVENT_COLUMNS)


def loaded_at_batches(raw: DataFrame, n: int) -> list[DataFrame]:
    """Deliveries cut into ``n`` batches of equal ``loaded_at`` ranges (one small aggregation finds the range)."""
    lo, hi = raw.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is None:
        return [raw]
    t = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    start = F.unix_micros(F.lit(lo).cast("timestamp"))
    width = max((hi - lo).total_seconds() * 1_000_000 / n, 1.0)
    ordinal = F.least(F.floor((t - start) / F.lit(width)), F.lit(n - 1))
    return [raw.where(ordinal == i) for i in range(n)]


def upsert_storm_revisions(spark: SparkSession, data_dir: str, batches: int = 4, order: str = "ascending") -> DataFrame:
    """Merge storm deliveries batch by batch (batches are ``loaded_at`` ranges); a later delivery replaces
    an earlier one. ``order='descending'`` applies the newest batch first; the final table is the same.
    The tables of an earlier run are merged into, not replaced.
    """
    raw = read_table(spark, data_dir, "storm_events")
    parts = loaded_at_batches(raw, batches)
    if order == "descending":
        parts = parts[::-1]
    events, seen = event_tables(spark, job_path(spark, data_dir, "events", "current_by_id"))
    for batch in parts:
        merge_event_batch(events, seen, batch)
    return events_table(events, seen)


# ---------------------------------------------------------------- resumable ingest

class StopRequested(RuntimeError):
    """Raised by :func:`resume_ingest` when told to stop after some batches (used to exercise restarts)."""


def _committed(spark: SparkSession, path: str) -> set[int]:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(f"{path}/_commits")
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hp):
        return set()
    return {int(s.getPath().getName()) for s in fs.listStatus(hp) if s.getPath().getName().isdigit()}


def _commit(spark: SparkSession, path: str, batch: int) -> None:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/{batch}")
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hp, True).close()


def resume_ingest(spark: SparkSession, batches: list[DataFrame], parameters: DataFrame, path: str,
                  stop_after: int | None = None) -> DataFrame:
    """Type and write each raw batch as partition ``batch=i``, then record it as committed.

    Batches already recorded are skipped, so a restarted run resumes where it stopped; a batch
    written but not recorded is written again in full (its partition is overwritten), so no
    row is missing or doubled. The table is read back from committed batches only.
    """
    done = _committed(spark, path)
    written = 0
    for i, raw in enumerate(batches, start=1):
        if i in done:
            continue
        if stop_after is not None and written >= stop_after:
            raise StopRequested(f"stopped before batch {i}")
        typed = rd.typed_readings(raw, parameters)
        typed.write.mode("overwrite").parquet(f"{path}/batch={i}")
        _commit(spark, path, i)
        written += 1
    committed = sorted(_committed(spark, path))
    if not committed:
        return rd.typed_readings(spark.createDataFrame([], DAILY_READINGS), parameters).withColumn("batch", F.lit(0).cast("bigint"))
    table = spark.read.option("basePath", path).parquet(*[f"{path}/batch={i}" for i in committed])
    return table.select(*rd.TYPED_COLUMNS, F.col("batch").cast("bigint").alias("batch"))


def file_batches(spark: SparkSession, raw: DataFrame, path: str, files_per_batch: int) -> list[DataFrame]:
    """The files of the table ``raw`` in numbered batches, as the list at ``path`` has them.

    Files that the list lacks are added to it as new batches, so the batches of an earlier start
    stay as they were. Files must not change once they are delivered.
    """
    listed = "batch long, file string"
    known = spark.read.schema(listed).parquet(path).collect() if path_exists(spark, path) else []
    last = max((r["batch"] for r in known), default=0)
    new = sorted(set(raw.inputFiles()) - {r["file"] for r in known})
    added = [(last + 1 + i // files_per_batch, f) for i, f in enumerate(new)]
    if added:
        spark.createDataFrame(added, listed).coalesce(1).write.mode("append").parquet(path)
    files = defaultdict(list)
    for batch, file in [*known, *added]:
        files[batch].append(unquote(file))
    return [spark.read.schema(raw.schema).parquet(*files[b]) for b in sorted(files)]


def resume_daily_ingest(spark: SparkSession, data_dir: str, files_per_batch: int = 200, stop_after: int | None = None) -> DataFrame:
    """Ingest the files of the daily readings in batches; the table ends as one clean run, whatever stopped it.

    A run that was stopped goes on where it stopped and takes in files that arrived since; after a
    finished run, a new one starts.
    """
    run = open_run(spark, job_path(spark, data_dir, "readings", "resumable"))
    batches = file_batches(spark, read_table(spark, data_dir, "daily_readings"), f"{run}/files", files_per_batch)
    table = resume_ingest(spark, batches, read_table(spark, data_dir, "monitor_parameters"), f"{run}/table", stop_after)
    mark_complete(spark, run)
    return table


# ---- SQL checks of the jobs above ----

UPSERT_READING_REVISIONS_SQL = f"""
SELECT site_id, parameter_code, poc, sample_duration, day, measure, value, changed FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, parameter_code, poc, sample_duration, day
                               ORDER BY changed DESC, value IS NULL, value DESC) AS rn
  FROM (SELECT site_id, parameter_code, poc, sample_duration, day, measure, value, date_of_last_change AS changed
        FROM ({rd.TYPED_READINGS_SQL}) t WHERE day IS NOT NULL AND measure IS NOT NULL) x
) WHERE rn = 1
"""

UPSERT_STORM_REVISIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) AS rn FROM storm_events) WHERE rn = 1
), deliveries AS (
  SELECT event_id, count(*) AS deliveries FROM (SELECT DISTINCT * FROM storm_events) GROUP BY event_id
)
SELECT l.event_id, l.loaded_at, d.deliveries,
  {st_amount('l.damage_property')} AS damage_property,
  {st_amount('l.damage_crops')} AS damage_crops,
  l.deaths_direct
FROM latest l JOIN deliveries d USING (event_id)
"""
