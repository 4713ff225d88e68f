"""Feature importance, and predictions of past years from earlier data. All readings, counties and disasters are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from envpanel.constants import COUNT_LABEL, MEASURES, WEATHER_MEASURES
from envpanel.operators import models
from envpanel.operators.importance import exchange_each, feature_importance
from envpanel.plans import modeling
from tests.builders import reading, storm, weather, write_tables

KEYS = ["County_Name", "State_Name", "year"]
SCHEMA = "County_Name string, State_Name string, year int, " + ", ".join(f"{m} double" for m in MEASURES) + f", {COUNT_LABEL} long"
SMALL = models.ForestSettings(trees=20, max_depth=8)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    data = []
    for i in range(200):
        x = {m: rng.random() for m in MEASURES} | {"WIND": 3.0, "LEAD": None if i % 2 else 1.0}
        data.append((f"c{i // 5}", "s", 2000 + i % 5, *[x[m] for m in MEASURES], round(20 * x["NO"] + 3 * x["TEMP"])))
    return spark.createDataFrame(data, SCHEMA)


def test_each_value_moves_once_and_alone(spark, rows, scratch):
    got = exchange_each(rows, KEYS, MEASURES, f"{scratch}/places", repeats=2).collect()
    before = {r[:3]: r for r in rows.collect()}
    assert len(got) == 200 * (1 + 2 * len(MEASURES))
    for m in MEASURES:
        versions = [r for r in got if r.shuffled == m]
        assert sorted(str(r[m]) for r in versions) == sorted(2 * [str(r[m]) for r in before.values()])
        assert all(r[o] == before[(r.County_Name, r.State_Name, r.year)][o] for r in versions for o in MEASURES if o != m)
    moved = [r for r in got if r.shuffled == "NO"]
    assert all(r.NO != before[(r.County_Name, r.State_Name, r.year)].NO for r in moved)


def test_importance_finds_what_the_label_was_made_of(spark, rows, scratch):
    model = models.grow_forest(rows, f"{scratch}/fitting", settings=SMALL)
    run = lambda n: feature_importance(model, rows.repartition(n), KEYS, MEASURES, COUNT_LABEL, f"{scratch}/places{n}").orderBy("rank").collect()
    first, again = run(1), run(7)
    assert first == again and [r["rank"] for r in first] == list(range(1, 12)) and first[0].feature == "NO"
    by_name = {r.feature: r for r in first}
    assert by_name["WIND"].importance == by_name["LEAD"].importance == 0  # one value everywhere, once the gaps are filled
    assert by_name["NO"].importance > 0.5 > by_name["TEMP"].importance
    expected = models.regression_metrics(model.transform(rows), COUNT_LABEL, "prediction")["r2"]
    assert {round(r.r2, 9) for r in first} == {round(expected, 9)}


def test_a_constant_label_and_a_single_row_have_no_importance(spark, rows, scratch):
    flat = rows.withColumn(COUNT_LABEL, F.lit(4).cast("long"))
    model = models.grow_forest(flat, f"{scratch}/fitting", settings=SMALL)
    for i, some in enumerate((flat, flat.where("County_Name = 'c0' and year = 2000"))):
        got = feature_importance(model, some, KEYS, MEASURES, COUNT_LABEL, f"{scratch}/places{i}").orderBy("rank").collect()
        assert [r.feature for r in got] == MEASURES and {(r.r2, r.shuffled_r2, r.importance) for r in got} == {(0, 0, 0)}


def chain_tables(spark, after: float) -> str:
    """Four counties with all measures from 2012 to 2016 and storms until 2018; ``after`` sets all that is dated after 2015."""
    readings, months, storms = [], [], []
    for c in range(4):
        county = f"COUNTY {c}"
        for year in range(2012, 2017):
            for month in range(1, 13):
                value = after if year > 2015 else 10 + c + month / 10
                for m in MEASURES:
                    if m in WEATHER_MEASURES:
                        months.append(weather(county, "OHIO", m, f"{year}-{month:02d}-01 00:00:00+00:00", value))
                    elif not (c == 3 and m == "LEAD"):  # one county never measures lead
                        readings.append(reading(county, "OHIO", m, f"{year}-{month:02d}-05", str(value)))
            storms += [storm(1000 * year + 10 * c + i, county, "OHIO", f"05-JUN-{year % 100} 10:00:00", "Flood") for i in range(c + 1)]
        storms += [storm(10 * c + i, county, "OHIO", "05-JUN-18 10:00:00", "Flood") for i in range(int(after))]
    storms.append(storm(5, "NEW COUNTY", "OHIO", "05-JUN-17 10:00:00", "Flood"))
    return write_tables(spark, {"daily_readings": readings, "monthly_weather": months, "storm_events": storms})


def test_predictions_of_past_years_use_earlier_data_alone(spark, monkeypatch):
    grow = models.grow_forest
    monkeypatch.setattr(models, "grow_forest", lambda rows, path: grow(rows, path, settings=SMALL))
    score, plans = models.score, []
    monkeypatch.setattr(models, "score", lambda model, df, **named: plans.append(df._jdf.queryExecution().toString()) or score(model, df, **named))
    first, second = ({(r.County_Name, r.year): r for r in modeling.backtest_disaster_predictions(spark, chain_tables(spark, after)).collect()} for after in (1.0, 3.0))
    assert len(plans) == 2 and not any("FlatMapGroups" in p for p in plans)  # the forecasts were made before, once
    assert set(first) == set(second) == {(f"COUNTY {c}", y) for c in range(4) for y in (2016, 2018)} | {("NEW COUNTY", 2017)}
    assert all((first[k].predicted, first[k].baseline) == (second[k].predicted, second[k].baseline) for k in first)
    for (county, year), r in second.items():
        if county == "NEW COUNTY":
            assert (r.actual, r.predicted, r.baseline) == (1, None, None)
        else:
            c = int(county[-1])
            assert r.baseline == c + 1 and r.actual == (c + 1 if year == 2016 else 3)
            assert (r.predicted is None) == (c == 3) and (c == 3 or 1 <= r.predicted <= 4)


def test_nothing_known_gives_actual_counts_alone(spark):
    folder = write_tables(spark, {"storm_events": [storm(1, "A", "OHIO", "05-JUN-17 10:00:00", "Flood")]})
    assert [tuple(r) for r in modeling.backtest_disaster_predictions(spark, folder).collect()] == [("A", "OHIO", 2017, 1, None, None)]
    assert modeling.explain_disaster_forest(spark, folder).count() == 0
