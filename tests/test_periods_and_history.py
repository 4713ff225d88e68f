"""Disaster periods, label versions and robust trends against hand-worked values and plain SQL. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from envpanel.operators.trends import robust_trends
from envpanel.plans import storms
from envpanel.sources.tables import RAW_SCHEMAS
from tests.builders import storm, write_tables
from tests.compare import assert_same_rows, duck_rows, spark_rows

RNG = random.Random(21)


def lasting(event: tuple, end: str | None) -> tuple:
    place = RAW_SCHEMAS["storm_events"].fieldNames().index("end_date_time")
    return (*event[:place], end, *event[place + 1:])


def test_reports_merge_into_periods(spark):
    events = [
        lasting(storm(1, "Ash ", "x", "30-DEC-99 10:00:00", "Tornado", deaths=(1, None), damage=("1K", None)), "02-JAN-00 01:00:00"),
        lasting(storm(2, "ASH", "X", "31-DEC-99 10:00:00", "Hail", deaths=(0, 2)), None),  # within the first
        lasting(storm(3, "ASH", "X", "03-JAN-00 00:00:00", "Wildfire"), "01-JAN-00 00:00:00"),  # the day after; ends before it begins
        lasting(storm(4, "ASH", "X", "05-JAN-00 00:00:00", "Flood", damage=("2K", "1M")), "no time"),  # a day's gap
        lasting(storm(5, "ASH", "Y", "04-JAN-00 00:00:00", "Hail"), None),
        lasting(storm(6, "ASH", "X", "04-JAN-00 00:00:00", "Unheard of"), None),
        lasting(storm(7, "ASH", "X", "04-JAN-00 00:00:00", "Hail", zone="Z"), None),
    ]
    got = storms.disaster_periods(spark, write_tables(spark, {"storm_events": events}))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("ASH", "X", dt.date(1999, 12, 30), dt.date(2000, 1, 3), 3, 3, 1000.0),
        ("ASH", "X", dt.date(2000, 1, 5), dt.date(2000, 1, 5), 1, 0, 1_002_000.0),
        ("ASH", "Y", dt.date(2000, 1, 4), dt.date(2000, 1, 4), 1, 0, 0.0),
    ]


def test_versions_are_the_labels_known_at_each_time(spark):
    events = []
    for _ in range(160):  # few events with many deliveries that move them, change their toll or make them unreadable
        begin = RNG.choice(["05-MAR-90 00:00:00", "09-MAR-90 00:00:00", "01-JUL-90 00:00:00", "05-MAR-91 00:00:00", "unreadable"])
        events.append(storm(
            RNG.randrange(25), RNG.choice("AAB"), "X", begin, RNG.choice(["Hail", "Flood", "Hail", None]), zone=RNG.choice("CCCZ"),
            injuries=(RNG.choice([None, 1]), RNG.choice([None, 0, 2])), deaths=(0, RNG.choice([None, 1])), damage=(RNG.choice(["0.1K", "1.2345", None]), RNG.choice(["0K", "3M", None])),
            loaded=f"2020-01-{RNG.randrange(1, 29):02} 00:00:00"))
    events = list({(e[0], e[-1]): e for e in events}.values())  # a time of delivery is one version of an event
    folder = write_tables(spark, {"storm_events": events + events[:40]})
    history = storms.disaster_label_history(spark, folder)
    labels = [c for c in history.columns if not c.startswith("valid")]
    found = history.collect()
    con = duckdb.connect()
    for day in range(0, 30):
        at = dt.datetime(2020, 1, 1) + dt.timedelta(day - 1, 3600)
        con.execute(f"CREATE OR REPLACE VIEW storm_events AS SELECT * FROM read_parquet('{folder}/storm_events.parquet/*.parquet') WHERE loaded_at <= TIMESTAMP '{at}'")
        known = sorted(tuple(r[c] for c in labels) for r in found if r.valid_from <= at and (r.valid_to is None or r.valid_to > at))
        assert_same_rows(known, duck_rows(con, storms.ANNUAL_LABELS_SQL, labels), abs_=0.006, context=str(at))
    spans = sorted(found, key=lambda r: (r.CZ_Name, r.year, r.valid_from))
    for a, b in zip(spans, spans[1:]):
        if (a.CZ_Name, a.year) == (b.CZ_Name, b.year):
            assert a.valid_to <= b.valid_from and (a.valid_to < b.valid_from or a[5:] != b[5:])
    current = history.where("valid_to is null").select(*labels)
    assert_same_rows(spark_rows(current), spark_rows(storms.annual_disaster_labels(spark, folder)), abs_=0.006)


def test_trends_of_hand_worked_series(spark):
    rows = [("up", y, float(y - 2000) if y != 2005 else 900.0) for y in range(2000, 2012)]
    rows += [("flat", y, 4.0) for y in (1990, 1995, 2001)] + [("two", 2000, 3.0), ("two", 2004, 1.0), ("one", 2000, 1.0), ("one", 2001, None)]
    rows += [("tied", 2000, 1.0), ("tied", 2001, 1.0), ("tied", 2002, 3.0)]
    got = {r.series: tuple(r)[1:] for r in robust_trends(spark.createDataFrame(rows, "series string, year int, value double"), ["series"]).collect()}
    assert set(got) == {"up", "flat", "two", "tied"}
    assert got["up"][:3] == (12, 1.0, 66 - 12) and got["up"][4] == "rising"
    assert got["flat"] == (3, 0.0, 0, 0.0, "none") and got["two"] == (2, -0.5, -1, 0.0, "none")
    assert got["tied"][:3] == (3, 1.0, 2) and got["tied"][3] == pytest.approx(1 / ((66 - 18) / 18) ** 0.5)
