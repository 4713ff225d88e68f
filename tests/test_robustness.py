"""Numbers that must not hang on scale or partitions, text that must survive CSV, and jobs stopped half-way."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from envpanel.operators import merge, models
from envpanel.sources.tables import STORM_EVENTS, read_delivered_csv, write_csv
from envpanel.streaming import monthly


def test_least_squares_keeps_features_of_a_small_scale(spark):
    rng = np.random.default_rng(3)
    big, small = rng.normal(0, 1e7, 400), rng.normal(0, 1e-3, 400)
    rows = [(float(a), float(b), 5.0, float(2e-7 * a - 40 * b + 3)) for a, b in zip(big, small, strict=True)]
    fit = models.fit_linear(spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(4), ["a", "b", "c"], "y")
    assert np.allclose(fit.coefficients, [2e-7, -40, 0], rtol=1e-6) and np.isclose(fit.intercept, 3)


def test_collinear_features_get_the_smallest_coefficients(spark):
    rows = [(float(x), 2.0 * x, 10.0 * x) for x in range(20)]
    fit = models.fit_linear(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y")
    assert np.allclose(fit.coefficients, [2, 4])  # of all a + 2b = 10, the shortest


def test_a_constant_column_is_constant_over_any_partitions(spark):
    df = spark.range(98).select(F.lit(7.1).alias("y"), (F.col("id") / 9).alias("p")).repartition(4)
    assert models.regression_metrics(df, "y", "p") == {"r2": 0.0, "explained_variance": 0.0}
    assert models.mean_and_deviation(df, ["y"])["y"][1] == 0.0


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, scratch):
    rows = [(" Alder ", 'said "no",\nthen left'), ("Börk", None)]
    back = write_csv(spark.createDataFrame(rows, "name string, note string"), f"{scratch}/out")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_delivered_csv_with_quotes_encoding_and_null_text(spark, scratch):
    path = f"{scratch}/lists.csv"
    with open(path, "w", encoding="latin-1") as f:  # a made-up delivery
        f.write('list_name,county_name,state_name\nforecast,"Bö ""rk""\nWest",null\n')
    row = read_delivered_csv(spark, path, "focus_counties", encoding="ISO-8859-1", null_value="null").collect()
    assert [tuple(r) for r in row] == [("forecast", 'Bö "rk"\nWest', None)]


def event(spark, day: str, loaded: str):
    """One invented county event as a raw delivery."""
    values = {"event_id": "1", "begin_date_time": f"{day} 10:00:00", "end_date_time": f"{day} 11:00:00", "year": "2015", "state": "NORTHMARK", "cz_type": "C", "cz_name": "ALDER", "event_type": "Tornado", "damage_property": "1K", "loaded_at": loaded}
    return spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in STORM_EVENTS.fields])


def test_a_stop_between_the_two_tables_counts_a_moved_event_once(spark, scratch, monkeypatch):
    folder, paths = f"{scratch}/storm_events.parquet", [f"{scratch}/{x}" for x in ("events", "impact", "progress")]
    event(spark, "10-MAR-15", "2015-04-01 00:00:00").write.parquet(folder)
    run = lambda: monthly.run_storm_impact(spark, monthly.table_stream(spark, scratch, "storm_events", STORM_EVENTS), *paths)
    assert [str(r.year_month) for r in run().collect()] == ["2015-03-01"]
    event(spark, "10-APR-15", "2015-05-01 00:00:00").write.mode("append").parquet(folder)
    replace = merge.MergeTable.replace

    def stop(table, rows):
        if table.path.endswith("events"):
            raise RuntimeError("stopped")
        return replace(table, rows)

    monkeypatch.setattr(merge.MergeTable, "replace", stop)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    assert [str(r.year_month) for r in run().collect()] == ["2015-04-01"]


def test_streams_read_tables_that_are_folders(spark, sf0001, scratch):
    for name in ("daily_readings", "monitor_parameters"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    got = monthly.stream_monthly_readings(spark, scratch)
    assert got.agg(F.sum("readings")).first()[0] == monthly.stream_monthly_readings(spark, sf0001).agg(F.sum("readings")).first()[0]
