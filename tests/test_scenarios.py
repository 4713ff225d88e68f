"""What-if scenarios: the worked ramp, each reject reason, a 0% cut, JSON documents."""

from __future__ import annotations

import json
import math

import pytest

from envpanel.constants import MEASURES
from envpanel.operators import scenarios as sc

# NO values of an invented county, 2020-2030. Halving the 20 of 2025 in five steps takes off 2 a year.
NO_VALUES = [30.0, 28.0, 26.0, 24.0, 22.0, 20.0, 19.0, 18.0, 17.0, 16.0, 15.0]
STEPPED = [26.0, 22.0, 18.0, 14.0, 10.0, 6.0, 3.0, 0.0, -3.0, -6.0, -9.0]
TO_TARGET = [30.0, 26.0, 22.0, 18.0, 14.0, 10.0, 9.0, 8.0, 7.0, 6.0, 5.0]


@pytest.fixture(scope="module")
def projected(spark):
    rows = []
    for i, year in enumerate(range(2020, 2031)):
        feats = {m: 1.0 for m in MEASURES}
        feats["NO"] = NO_VALUES[i]
        feats["so2"] = None if year == 2024 else 2.0
        rows.append(("Alderfen", "Northmark", year, *[feats[m] for m in MEASURES]))
    rows.append(("Brackley", "Southmark", 2021, *[1.0] * 11))
    schema = "County_Name string, State_Name string, year int, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, schema)


def scenarios_table(spark, rows):
    return spark.createDataFrame(rows, "scenario_id bigint, county string, state string, target_year int, measure string, percent double")


def test_worked_ramp(spark, projected):
    s = scenarios_table(spark, [(1, "Alderfen", "Northmark", 2025, "NO", 50.0)])
    v = sc.validate(s, projected)
    assert v.first().reason is None and math.isclose(v.first().target_value, 20.0)
    got = sc.ramp(sc.accepted(v), projected).orderBy("year").collect()
    assert [round(r.stepped, 3) for r in got] == STEPPED
    assert [round(r.to_target, 3) for r in got] == TO_TARGET


def test_every_reject_reason(spark, projected):
    rows = [
        (1, "Alderfen", "Northmark", None, "NO", 50.0),
        (2, "Alderfen", "Northmark", 2025, "NO2", 50.0),
        (3, "Alderfen", "Southmark", 2025, "NO", 50.0),
        (4, "Alderfen", "Northmark", 2020, "NO", 50.0),
        (5, "Alderfen", "Northmark", 2031, "NO", 50.0),
        (6, "Alderfen", "Northmark", 2024, "so2", 50.0),
        (7, "ALDERFEN", "Northmark", 2025, "NO", 50.0),
        (8, "Alderfen", "Northmark", 2025, "Ozone ", 50.0),
        (9, "Alderfen", "Northmark", 2025, "NO", -20.0),
    ]
    got = {r.scenario_id: r.reason for r in sc.validate(scenarios_table(spark, rows), projected).collect()}
    assert got == {1: "missing_field", 2: "unknown_measure", 3: "unknown_county", 4: "base_year", 5: "unknown_year",
                   6: "missing_value", 7: "unknown_county", 8: "unknown_measure", 9: None}


def test_zero_cut_changes_nothing(spark, projected):
    s = scenarios_table(spark, [(1, "Alderfen", "Northmark", 2025, "NO", 0.0)])
    got = sc.ramp(sc.accepted(sc.validate(s, projected)), projected).collect()
    assert all(math.isclose(r.to_target, r.original) for r in got)
    cut = sc.apply_cut(sc.ramp(sc.accepted(sc.validate(s, projected)), projected)).orderBy("year").collect()
    assert [r.NO for r in cut] == NO_VALUES


def test_json_documents_are_indexed_by_year(spark, projected):
    s = scenarios_table(spark, [(1, "Alderfen", "Northmark", 2025, "NO", 50.0)])
    cut = sc.apply_cut(sc.ramp(sc.accepted(sc.validate(s, projected)), projected))
    doc = json.loads(sc.json_documents(cut, MEASURES).first().document)
    assert list(doc) == [str(y) for y in range(2020, 2031)]
    assert doc["2024"]["so2"] is None and math.isclose(doc["2020"]["NO"], 26.0, abs_tol=1e-9)
