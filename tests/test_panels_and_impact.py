"""Hand-computed cases of the panels, storm impact, labels and training tables."""

from __future__ import annotations

import datetime as dt

from envpanel.operators import impact, joins, panel
from envpanel.plans import panels, storms, training
from tests.builders import reading, storm, weather, write_tables


def test_year_is_mean_of_monthly_means(spark):
    # January readings 1, 2, 3 and a February reading 10: months 2 and 10, year 6 (not 4).
    rows = [reading("Alder", "Northland", "Ozone", f"2015-01-0{d}", v) for d, v in [(1, "1"), (2, "2"), (3, "3")]]
    rows.append(reading("Alder", "Northland", "Ozone", "2015-02-01", "10"))
    folder = write_tables(spark, {"daily_readings": rows})
    monthly = {r.year_month: r.value for r in panels.monthly_long_panel(spark, folder).collect()}
    assert monthly == {dt.date(2015, 1, 1): 2.0, dt.date(2015, 2, 1): 10.0}
    annual = panels.annual_feature_table(spark, folder).collect()
    assert [(r.County_Name, r.year, r.Ozone) for r in annual] == [("ALDER", 2015, 6.0)]


def test_gases_average_only_ozone_months(spark):
    rows = [
        reading("Alder", "Northland", "Ozone", "2015-01-05", "0.03"),
        reading("Alder", "Northland", "NO", "2015-01-05", "10"),
        reading("Alder", "Northland", "NO", "2015-02-05", "30"),  # no ozone in February: left out
        reading("Alder", "Northland", "PM10", "2015-02-05", "7"),  # PM10 averages all its months
        reading("Birch ", "northland", "NO", "2015-03-05", "5"),  # no ozone at all: no gas row
    ]
    folder = write_tables(spark, {"daily_readings": rows})
    got = panels.annual_feature_table(spark, folder).collect()
    assert [(r.County_Name, r.NO, r.PM10, r.Ozone) for r in got] == [("ALDER", 10.0, 7.0, 0.03)]
    gas = panels.gas_monthly_panel(spark, folder).collect()
    assert [(r.year_month, r.NO) for r in gas] == [(dt.date(2015, 1, 1), 10.0)]


def test_full_join_keys_come_from_gas_table(spark):
    # A key in temperature and wind, not in gases: two rows with NULL keys; the merged PM10 panel keeps its key.
    rows = [reading("Alder", "Northland", "Ozone", "2015-01-05", "0.03"), reading("Cedar", "Northland", "PM10", "2015-01-05", "9")]
    wx = [weather("Birch", "Northland", "TEMP", "2015-01-01T00:00:00.000-06:00", 50.0),
          weather("Birch", "Northland", "WIND", "2015-01-01T00:00:00.000-06:00", 5.0)]
    folder = write_tables(spark, {"daily_readings": rows, "monthly_weather": wx})
    got = panels.annual_features_full_join(spark, folder).collect()
    keyed = [r for r in got if r.County_Name is not None]
    orphans = [r for r in got if r.County_Name is None]
    assert [r.County_Name for r in keyed] == ["ALDER"]
    assert sorted((str(r.TEMP), str(r.WIND), str(r.PM10)) for r in orphans) == sorted(
        [("50.0", "None", "None"), ("None", "5.0", "None"), ("None", "None", "9.0")]
    )
    pm = panels.pm10_lead_monthly_panel(spark, folder).collect()
    assert [(r.County_Name, r.particulates_pm10_mass_avg) for r in pm] == [("CEDAR", 9.0)]


def test_anchored_full_join_operator_matches_single_aggregate(spark):
    rows = [reading("Alder", "Northland", "Ozone", "2015-01-05", "0.03"), reading("Cedar", "Northland", "PM10", "2015-01-05", "9"),
            reading("Alder", "Northland", "LEAD", "2016-01-05", "0.1")]
    wx = [weather("Birch", "Northland", "TEMP", "2015-01-01", 50.0), weather("Alder", "Northland", "AQI", "2015-03-01", 40.0)]
    folder = write_tables(spark, {"daily_readings": rows, "monthly_weather": wx})
    from envpanel.plans import inputs

    annual = inputs.annual(spark, folder).cache()
    tables = [panel.annual_table(annual, name) for name, _, _ in panel.ANNUAL_TABLES]
    joined = joins.anchored_full_join(tables[0], tables[1:], ["County_Name", "State_Name", "year"])
    direct = panel.annual_features_full_join(annual)
    cols = direct.columns
    assert sorted(map(tuple, joined.select(*cols).collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_impact_totals_keep_null_arithmetic(spark):
    events = [storm(1, "ALDER", "NORTHLAND", "05-MAR-15 10:00:00", "Hail", damage=("5K", None))]
    folder = write_tables(spark, {"storm_events": events})
    got = storms.storm_monthly_impact(spark, folder).first()
    assert got.Total_Damage is None and got.Count_Storm_Events == 1
    from envpanel.plans import inputs

    lenient = impact.monthly_impact(inputs.readable_events(spark, folder), null_as_zero=True).first()
    assert lenient.Total_Damage == 5000.0


def test_month_with_only_unmapped_events_gets_label_zero(spark):
    events = [storm(1, "ALDER", "NORTHLAND", "05-MAR-15 10:00:00", "Blizzard"),
              storm(2, "ALDER", "NORTHLAND", "05-MAR-16 10:00:00", "Tornado", zone="Z")]
    folder = write_tables(spark, {"storm_events": events})
    wide = storms.storm_impact_wide(spark, folder).collect()
    assert len(wide) == 1 and wide[0].Count_Event_Type_Group_Air is None and wide[0].Count_Event_Type_Group_Water is None
    labels = storms.annual_disaster_labels(spark, folder).collect()
    assert [(r.year, r.Disasters_By_Count, r.Disasters_By_Damage) for r in labels] == [(2015, 0, 0.0)]


def test_latest_delivery_counts_once(spark):
    events = [
        storm(1, "ALDER", "NORTHLAND", "05-MAR-15 10:00:00", "Hail", deaths=(1, 0), loaded="2016-01-01 00:00:00"),
        storm(1, "ALDER", "NORTHLAND", "05-MAR-15 10:00:00", "Hail", deaths=(3, 0), loaded="2017-01-01 00:00:00"),
        storm(1, "ALDER", "NORTHLAND", "05-MAR-15 10:00:00", "Hail", deaths=(3, 0), loaded="2017-01-01 00:00:00"),
    ]
    folder = write_tables(spark, {"storm_events": events})
    got = storms.storm_monthly_impact(spark, folder).collect()
    assert [(r.Count_Storm_Events, r.Total_Deaths) for r in got] == [(1, 3)]


def test_training_rows_need_a_county_event(spark):
    rows = [reading("Alder", "Northland", "Ozone", "2015-01-05", "0.03"), reading("Birch", "Northland", "Ozone", "2015-01-05", "0.04")]
    events = [storm(1, "ALDER ", "NORTHLAND", "05-MAR-15 10:00:00", "Flood")]
    folder = write_tables(spark, {"daily_readings": rows, "storm_events": events})
    got = training.county_year_disaster_counts(spark, folder).collect()
    assert [(r.County_Name, r.year, r.Disasters_By_Count) for r in got] == [("ALDER", 2015, 1)]


def test_results_ignore_partitioning(spark, odd):
    a = training.county_year_disaster_counts(spark, odd)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = training.county_year_disaster_counts(spark, odd)
        rows_b = sorted(map(tuple, b.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a.collect()), key=str) == rows_b


def test_labels_sum_to_mapped_county_events(spark, odd):
    from pyspark.sql import functions as F

    from envpanel.plans import inputs

    events = inputs.readable_events(spark, odd)
    mapped = events.where((F.col("cz_type") == "C") & (F.col("event_group") != "None")).count()
    total = storms.annual_disaster_labels(spark, odd).agg(F.sum("Disasters_By_Count")).first()[0]
    assert total == mapped


def test_wide_from_events_equals_wide_of_monthly_impact(spark, odd):
    from envpanel.plans import inputs

    events = inputs.readable_events(spark, odd)
    direct = impact.impact_wide_from_events(events)
    two_step = impact.impact_wide(impact.monthly_impact(events))
    cols = direct.columns
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, two_step.select(*cols).collect()), key=str)


def test_csv_deliveries_bind_by_header_name(spark, scratch):
    from envpanel.sources.tables import read_delivered_csv

    # Two made-up yearly files whose headers come in different orders.
    first = f"{scratch}/y1.csv"
    second = f"{scratch}/y2.csv"
    with open(first, "w") as fh:
        fh.write("list_name,county_name,state_name\nforecast,Alder,Northland\n")
    with open(second, "w") as fh:
        fh.write("state_name,list_name,county_name\nSouthland,training,Birch\n")
    rows = sorted(tuple(r) for r in read_delivered_csv(spark, [first, second], "focus_counties").collect())
    assert rows == [("forecast", "Alder", "Northland"), ("training", "Birch", "Southland")]


def test_csv_delivery_missing_a_column_is_an_error(spark, scratch):
    import pytest

    from envpanel.sources.tables import read_delivered_csv

    # A made-up delivery whose header lost a column.
    path = f"{scratch}/short.csv"
    with open(path, "w") as fh:
        fh.write("list_name,county_name\nforecast,Alder\n")
    with pytest.raises(ValueError, match="state_name"):
        read_delivered_csv(spark, [path], "focus_counties")


def test_flagship_plan_is_native_and_pruned(spark, sf0001):
    import re

    df = training.county_year_disaster_counts(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    readings_scan = next(s for s in scans if "arithmetic_mean" in s)
    assert len(readings_scan.split(",")) <= 6
    assert "local_site_name" not in readings_scan and "event_narrative" not in plan
