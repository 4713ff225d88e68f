"""Readings around disasters, shared ranks and correlations, against plain loops. All data is made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import correlation, mean

import pytest

from envpanel.operators.ranks import correlations, shared_ranks
from envpanel.plans.relations import around_events

RNG = random.Random(9)


def test_readings_around_events_equal_every_pair(spark):
    day = dt.date(2015, 12, 28)
    events = [(RNG.choice("AB"), "S", day + dt.timedelta(RNG.randrange(12)), RNG.choice(["Air", "Fire"])) for _ in range(60)]
    readings = [(RNG.choice("ABC"), "S", day + dt.timedelta(RNG.randrange(-9, 25)), RNG.choice(["CO", "NO"]), RNG.choice([None, 1.0, 2.5, 9.0])) for _ in range(300)]
    values = defaultdict(list)
    for *key, value in readings:
        if value is not None:
            values[tuple(key)].append(value)
    pairs = defaultdict(list)
    for county, state, begin, group in events:
        for (c, s, d, measure), found in values.items():
            if (c, s) == (county, state) and abs((d - begin).days) <= 7:
                pairs[group, measure, (d - begin).days].append(mean(found))
    got = around_events(
        spark.createDataFrame(events, "county string, state string, day date, event_group string"),
        spark.createDataFrame(readings, "county string, state string, day date, measure string, value double"),
    ).collect()
    assert {(r.event_group, r.measure, r.day_offset): (r.pairs, pytest.approx(r.mean_value)) for r in got} == {k: (len(v), mean(v)) for k, v in pairs.items()}


def ranks_of(values: list[float]) -> list[float]:
    return [sum(w < v for w in values) + (values.count(v) + 1) / 2 for v in values]


@pytest.mark.parametrize("ranges", [1, 7])
def test_ranks_share_ties_over_ranges(spark, scratch, ranges):
    rows = [(s, float(RNG.randrange(40)), 1) for s in "xy" for _ in range(150)] + [("y", 3.0, 1)] * 200
    got = shared_ranks(spark.createDataFrame(rows, "s string, v double, n long"), ["s"], "v", f"{scratch}/ranks", ranges).collect()
    want = {(s, v, r) for s in "xy" for own in [[v for t, v, _ in rows if t == s]] for v, r in zip(own, ranks_of(own), strict=True)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_correlations_of_ties_constants_and_gaps(spark, scratch):
    rows = [(RNG.choice([None, *range(6)]), 1.0, None, float(RNG.randrange(4)), i) for i in range(80)]
    rows = [(None if a is None else float(a), b, c, d, 1e9 if i == 7 else float(i * i)) for a, b, c, d, i in rows]
    frame = spark.createDataFrame(rows, "a double, constant double, missing double, l double, m double")
    got = {(r.feature, r.label): r for r in correlations(frame, ["a", "constant", "missing"], ["l", "m"], scratch).collect()}
    assert len(got) == 6
    for k, label in ((3, "l"), (4, "m")):
        x, y = zip(*[(r[0], r[k]) for r in rows if r[0] is not None], strict=True)
        found = got["a", label]
        assert found.rows == len(x) and found.correlation == pytest.approx(correlation(x, y))
        assert found.rank_correlation == pytest.approx(correlation(ranks_of(list(x)), ranks_of(list(y))))
        assert got["constant", label][2:] == (80, None, None) and got["missing", label][2:] == (0, None, None)
