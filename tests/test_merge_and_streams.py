"""Merges that ignore batch order and replays, a resumable ingest, and streams that survive a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from envpanel.operators import merge
from envpanel.plans import upserts
from envpanel.sources import readings as rd
from envpanel.sources.tables import DAILY_READINGS, STORM_EVENTS, read_table
from envpanel.streaming import monthly
from tests.builders import PARAMETERS, reading, storm, write_tables
from tests.compare import assert_same_rows, spark_rows


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_reading_revisions_latest_wins_in_any_order(spark, scratch):
    raw = spark.createDataFrame([
        reading("A", "S", "NO", "2015-01-05", "1.0", changed="2016-01-01"),
        reading("A", "S", "NO", "2015-01-05", "2.0", changed="2017-01-01"),
        reading("A", "S", "NO", "2015-01-05", "5.0", changed="2017-01-01"),
        reading("A", "S", "NO", "2015-01-06", None, changed="2017-01-01"),
        reading("A", "S", "NO", "2015-01-06", "3.0", changed="2017-01-01"),
        reading("A", "S", "NO", "2015-01-07", "4.0", changed="2017-01-01"),
        reading("A", "S", "NO", "2015-01-07", "4.0", changed="2017-01-01"),
    ], DAILY_READINGS)
    params = spark.createDataFrame(PARAMETERS, "parameter_code int, parameter_name string, measure string, standard_unit string")
    typed = rd.typed_readings(raw, params)
    batches = [upserts.hash_batches(typed, 3).where(F.col("batch") == b).drop("batch") for b in (1, 2, 3)]
    tables = {name: upserts.readings_table(spark, os.path.join(scratch, name)) for name in ("forward", "backward")}
    for name, order in (("forward", batches), ("backward", batches[::-1] + [batches[1]])):
        for b in order:
            upserts.merge_reading_batch(tables[name], b)
    assert {r.day.isoformat(): r.value for r in tables["forward"].read().collect()} == {"2015-01-05": 5.0, "2015-01-06": 3.0, "2015-01-07": 4.0}
    assert rows_of(tables["forward"].read()) == rows_of(tables["backward"].read())


def test_merges_leave_the_files_of_other_years_alone(spark, scratch):
    params = spark.createDataFrame(PARAMETERS, "parameter_code int, parameter_name string, measure string, standard_unit string")
    typed = lambda *rows: rd.typed_readings(spark.createDataFrame(rows, DAILY_READINGS), params)
    table = upserts.readings_table(spark, os.path.join(scratch, "current"))

    def files() -> dict[str, set]:
        found = {}
        for folder, _, names in os.walk(table.path):
            found.setdefault(os.path.basename(folder), set()).update(n for n in names if n.startswith("part-"))
        return {k: v for k, v in found.items() if k.startswith("part=")}

    upserts.merge_reading_batch(table, typed(*(reading("A", "S", "NO", f"{y}-01-05", "1.0") for y in (2014, 2015, 2016))))
    before = files()
    upserts.merge_reading_batch(table, typed(reading("A", "S", "NO", "2015-01-05", "7.0", changed="2021-01-01"), reading("A", "S", "NO", "2015-03-01", "2.0")))
    upserts.merge_reading_batch(table, typed(reading("A", "S", "NO", "2017-01-01", "3.0")).limit(0))
    after = files()
    assert set(before) == set(after) == {"part=2014", "part=2015", "part=2016"}
    assert {k for k in before if before[k] == after[k]} == {"part=2014", "part=2016"}
    assert sorted(r.value for r in table.read().collect()) == [1.0, 1.0, 2.0, 7.0]


def test_a_stop_while_files_are_exchanged_loses_nothing(spark, scratch, monkeypatch):
    table = merge.MergeTable(spark, os.path.join(scratch, "t"), "k long, v long", "k div 10")
    table.replace(spark.createDataFrame([(1, 1), (11, 1)], "k long, v long"))
    put = merge.MergeTable._put

    def stop(self, rows):
        put(self, rows.limit(0))
        os.rename(os.path.join(table.path, "part=0"), os.path.join(scratch, "gone"))  # the old files are away, the new ones not there yet
        raise RuntimeError("stopped")

    batch = spark.createDataFrame([(2, 2)], "k long, v long")
    monkeypatch.setattr(merge.MergeTable, "_put", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        table.replace(merge.upsert(table.beside(batch), batch, ["k"]))
    monkeypatch.undo()
    for _ in range(2):
        table.replace(merge.upsert(table.beside(batch), batch, ["k"]))
        assert sorted(tuple(r) for r in table.read().collect()) == [(1, 1), (2, 2), (11, 1)]


def test_storm_revisions_any_batch_order(spark, odd):
    a = rows_of(upserts.upsert_storm_revisions(spark, odd, order="ascending"))
    b = rows_of(upserts.upsert_storm_revisions(spark, odd, order="descending"))
    assert a == b


def test_storm_replayed_batch_changes_nothing(spark, scratch):
    raw = spark.createDataFrame([
        storm(1, "A", "S", "05-MAR-15 10:00:00", "Hail", deaths=(1, 0), damage=("1K", "2K"), loaded="2016-01-01 00:00:00"),
        storm(1, "A", "S", "05-MAR-15 10:00:00", "Hail", deaths=(4, 0), damage=("3K", "2K"), loaded="2017-01-01 00:00:00"),
    ], STORM_EVENTS)
    events, seen = upserts.event_tables(spark, scratch)
    newer, older = raw.where(F.year("loaded_at") == 2017), raw.where(F.year("loaded_at") == 2016)
    for batch in (newer, older, newer):
        upserts.merge_event_batch(events, seen, batch)
    got = upserts.events_table(events, seen).collect()
    assert [(r.deliveries, r.deaths_direct, r.damage_property) for r in got] == [(2, 4, 3000.0)]


def test_resumed_ingest_equals_one_clean_run_with_files_that_arrived_since(spark):
    day = lambda n: reading("ALDER", "N", "CO", f"2015-01-{n:02}", str(n))
    data = write_tables(spark, {"daily_readings": [day(1), day(1)]})
    table = f"{data}/daily_readings.parquet"

    def deliver(*rows):
        spark.createDataFrame(rows, DAILY_READINGS).coalesce(1).write.mode("append").parquet(table)

    deliver(day(2), day(3))
    deliver(day(4), reading("ALDER", "N", "CO", "no day", "1"))
    with pytest.raises(upserts.StopRequested):
        upserts.resume_daily_ingest(spark, data, files_per_batch=1, stop_after=2)
    deliver(day(5))
    got = upserts.resume_daily_ingest(spark, data, files_per_batch=1)
    assert sorted(r.day.day for r in got.collect()) == [1, 1, 2, 3, 4, 5]
    assert {r.batch for r in got.collect()} == {1, 2, 3, 4}
    deliver(day(6))
    assert sorted(r.day.day for r in upserts.resume_daily_ingest(spark, data).collect()) == [1, 1, 2, 3, 4, 5, 6]


def test_upserts_merge_into_the_tables_of_earlier_runs(spark):
    data = write_tables(spark, {
        "daily_readings": [reading("ALDER", "N", "CO", "2015-01-01", "1", changed="2020-01-01")],
        "storm_events": [storm(1, "A", "S", "05-MAR-15 10:00:00", "Hail", deaths=(1, 0))],
    })
    for _ in range(2):  # the second time, new deliveries take the place of the old files
        readings, events = upserts.upsert_reading_revisions(spark, data), upserts.upsert_storm_revisions(spark, data)
        result = sorted(r.value for r in readings.collect()), sorted((r.event_id, r.deliveries, r.deaths_direct) for r in events.collect())
        rows = [reading("ALDER", "N", "CO", "2015-01-01", "9", changed="2021-01-01"), reading("ALDER", "N", "CO", "2015-01-02", "2")]
        spark.createDataFrame(rows, DAILY_READINGS).write.mode("overwrite").parquet(f"{data}/daily_readings.parquet")
        rows = [storm(1, "A", "S", "05-MAR-15 10:00:00", "Hail", deaths=(4, 0), loaded="2021-01-01 00:00:00"), storm(2, "A", "S", "05-MAR-15 10:00:00", "Hail")]
        spark.createDataFrame(rows, STORM_EVENTS).write.mode("overwrite").parquet(f"{data}/storm_events.parquet")
    assert result == ([2.0, 9.0], [(1, 2, 4), (2, 1, 0)])


def _stage_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files that arrive one after another (by a column hash)."""
    cut = upserts.hash_batches(df, parts, name="__part")
    for p in range(1, parts + 1):
        cut.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p}"))


def test_readings_stream_restart_gives_batch_result(spark, odd):
    raw = read_table(spark, odd, "daily_readings")
    params = read_table(spark, odd, "monitor_parameters")
    staging = tempfile.mkdtemp(prefix="envpanel-stage-")
    _stage_files(spark, raw, staging, 3)
    arrivals = tempfile.mkdtemp(prefix="envpanel-arrivals-")
    work = tempfile.mkdtemp(prefix="envpanel-stream-")
    for p in (1, 2):
        os.rename(os.path.join(staging, f"part-{p}"), os.path.join(arrivals, f"part-{p}"))
    stream = monthly.read_stream(spark, arrivals + "/*", DAILY_READINGS)
    monthly.run_monthly_readings(spark, stream, params, f"{work}/table", f"{work}/checkpoint")
    os.rename(os.path.join(staging, "part-3"), os.path.join(arrivals, "part-3"))
    stream = monthly.read_stream(spark, arrivals + "/*", DAILY_READINGS)
    final = monthly.run_monthly_readings(spark, stream, params, f"{work}/table", f"{work}/checkpoint")
    expected = monthly.monthly_readings_stream(raw, params)
    assert_same_rows(spark_rows(final), spark_rows(expected, final.columns), context="stream")


def test_storm_stream_with_redeliveries_equals_batch(spark, odd):
    from envpanel.plans import storms

    raw = read_table(spark, odd, "storm_events")
    staging = tempfile.mkdtemp(prefix="envpanel-stage-")
    parts = upserts.loaded_at_batches(raw, 3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(staging, f"part-{i}"))
    arrivals = tempfile.mkdtemp(prefix="envpanel-arrivals-")
    work = tempfile.mkdtemp(prefix="envpanel-stream-")
    os.rename(os.path.join(staging, "part-0"), os.path.join(arrivals, "part-0"))
    monthly.run_storm_impact(spark, monthly.read_stream(spark, arrivals + "/*", STORM_EVENTS),
                             f"{work}/events", f"{work}/impact", f"{work}/checkpoint")
    for i in (1, 2):
        os.rename(os.path.join(staging, f"part-{i}"), os.path.join(arrivals, f"part-{i}"))
    final = monthly.run_storm_impact(spark, monthly.read_stream(spark, arrivals + "/*", STORM_EVENTS),
                                     f"{work}/events", f"{work}/impact", f"{work}/checkpoint")
    expected = storms.storm_monthly_impact(spark, odd)
    assert_same_rows(spark_rows(final), spark_rows(expected, final.columns), context="stream")


def test_small_files_of_a_table_arrive_together(spark):
    events = [storm(i, "A", "OHIO", "05-JUN-17 10:00:00", "Flood") for i in range(12)]
    folder = write_tables(spark, {"storm_events": events})
    spark.read.parquet(f"{folder}/storm_events.parquet").repartition(6).write.parquet(f"{folder}/parts/storm_events.parquet")
    batches = []
    stream = monthly.table_stream(spark, f"{folder}/parts", "storm_events", STORM_EVENTS)
    query = stream.writeStream.foreachBatch(lambda batch, i: batches.append(batch.count())).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert batches == [12]


def test_the_first_merge_into_a_table_joins_nothing(spark, scratch):
    table = merge.MergeTable(spark, f"{scratch}/table", "k int, v double", "k")
    rows = spark.range(5).selectExpr("cast(id as int) as k", "cast(id as double) as v")
    merged = merge.upsert(table.beside(rows), rows, ["k"])
    assert "Join" not in merged._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(table.replace(merged)) == rows_of(rows)
