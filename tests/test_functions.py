"""Hand-computed cases of the column functions: parsers, keys, rounding, taxonomy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from envpanel.functions import (
    county_key,
    event_group,
    is_amount,
    parse_amount,
    parse_event_day,
    parse_iso_day,
    parse_number,
    round_half_even,
    wall_clock_day,
)
from envpanel.functions.taxonomy import EVENT_GROUPS


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_numbers(spark):
    values = ["1.5", "n/a", "", None, " 2.5 ", "2e-5", "1,5", "-0.3", "+4", ".5", "1e", "abc"]
    got = [r[0] for r in one_column(spark, values).select(parse_number("x")).collect()]
    assert got == [1.5, None, None, None, 2.5, 2e-5, None, -0.3, 4.0, 0.5, None, None]


def test_iso_days(spark):
    values = ["2015-03-07", "2001-01-31 00:00:00", "01/31/2001", "2019-02-30", "NaT", None]
    got = [r[0] for r in one_column(spark, values).select(parse_iso_day("x")).collect()]
    assert got == [dt.date(2015, 3, 7), dt.date(2001, 1, 31), None, None, None, None]


def test_wall_clock_drops_offset(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_column(spark, ["2015-01-01T00:00:00.000+05:30", "2015-01-01T00:00:00.000-10:00"]).select(wall_clock_day("x")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [dt.date(2015, 1, 1), dt.date(2015, 1, 1)]


def test_event_days_two_digit_years(spark):
    values = ["28-APR-85 14:45:00", "01-JAN-18 00:00:00", "junk", "05-dec-49 10:00:00", "31-DEC-50 23:59:59", "30-FEB-90 00:00:00"]
    got = [r[0] for r in one_column(spark, values).select(parse_event_day("x")).collect()]
    assert got == [dt.date(1985, 4, 28), dt.date(2018, 1, 1), None, dt.date(2049, 12, 5), dt.date(1950, 12, 31), None]


def test_money(spark):
    values = ["2.5K", "3M", "40", "K", "2k", "1.5B", None, "", "0.00K", "0K"]
    df = one_column(spark, values).select(parse_amount("x").alias("v"), is_amount("x").alias("ok"))
    rows = df.collect()
    assert [r.v for r in rows] == [2500.0, 3_000_000.0, 40.0, None, None, None, None, None, 0.0, 0.0]
    assert [r.ok for r in rows] == [True, True, True, False, False, False, True, False, True, True]


def test_money_suffix_table_is_a_parameter(spark):
    got = one_column(spark, ["1.5B", "2K"]).select(parse_amount("x", {"K": 1e3, "B": 1e9})).collect()
    assert [r[0] for r in got] == [1.5e9, 2000.0]


def test_event_groups(spark):
    values = ["Drought", "Tornado", "tornado", "Blizzard", None, "THUNDERSTORM WIND/ TREE", "Hail ", "Heat"]
    got = [r[0] for r in one_column(spark, values).select(event_group("x")).collect()]
    assert got == ["Water", "Air", "None", "None", "None", "Earth", "None", "Fire"]


def test_taxonomy_size():
    assert {g: len(t) for g, t in EVENT_GROUPS.items()} == {"Air": 15, "Earth": 3, "Fire": 4, "Water": 23}
    members = [t for ts in EVENT_GROUPS.values() for t in ts]
    assert len(members) == len(set(members)) == 45


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125, 2.5), (0.375, 3.5)], "a double, b double")
    got = df.select(round_half_even("a", 2), round_half_even("b", 0)).collect()
    assert [tuple(r) for r in got] == [(0.12, 2.0), (0.38, 4.0)]


@pytest.mark.parametrize("raw,key", [("Alder ", "ALDER"), ("  los angeles", "LOS ANGELES"), ("Øster Vale", "ØSTER VALE")])
def test_county_key(spark, raw, key):
    assert one_column(spark, [raw]).select(county_key("x")).first()[0] == key


def test_column_functions_stay_native(spark):
    df = one_column(spark, ["2.5K"]).select(parse_amount("x"), parse_event_day("x"), event_group("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_days_are_those_of_the_calendar_and_need_no_parser_with_a_format(spark):
    texts, expected = [], []
    for year in (1, 1582, 1900, 2000, 2015, 9999):
        for month in range(14):
            for day in (0, 1, 5, 28, 29, 30, 31, 32):
                texts.append(f"{year:04d}-{month:02d}-{day:02d}")
                try:
                    expected.append(str(dt.date(year, month, day)))
                except ValueError:
                    expected.append(None)
    days = one_column(spark, texts).select(parse_iso_day("x").cast("string"))
    assert [r[0] for r in days.collect()] == expected
    assert "gettimestamp" not in days._jdf.queryExecution().optimizedPlan().toString()
