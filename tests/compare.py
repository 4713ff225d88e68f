"""Order-insensitive comparison of a Spark result with rows of another engine."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

RAW_TABLES = [
    "daily_readings", "storm_events", "monthly_weather", "projected_features",
    "scenarios", "monitor_parameters", "focus_counties",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _rows(records):
    return sorted([tuple(_norm(v) for v in r) for r in records], key=_sort_key)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    if columns:
        idx = [next(i for i, n in enumerate(names) if n.lower() == c.lower()) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return _rows(data)


def _same(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(left, right, rel=1e-9, abs_=1e-9, context=""):
    assert len(left) == len(right), f"{context}: {len(left)} rows against {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{context}: row widths differ at {i}"
        for x, y in zip(a, b):
            assert _same(x, y, rel, abs_), f"{context}: row {i} differs: {a} against {b}"


def assert_matches_sql(df, con, sql, context="", rel=1e-9, abs_=1e-9):
    columns = df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(con, sql, columns), rel, abs_, context)
