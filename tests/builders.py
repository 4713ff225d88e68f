"""Small raw tables built by the tests. All county, state and event content here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from envpanel.sources.tables import RAW_SCHEMAS

PARAMETERS = [
    (61401, "Ozone", "Ozone", "ppm"),
    (61402, "Sulfur dioxide", "so2", "ppb"),
    (61403, "Carbon monoxide", "CO", "ppm"),
    (61404, "Nitrogen dioxide", "NO", "ppb"),
    (61405, "PM10", "PM10", "ug/m3"),
    (61406, "Lead", "LEAD", "ug/m3"),
    (61407, "PM2.5", None, "ug/m3"),
]
CODES = {m: code for code, _, m, _ in PARAMETERS if m}


def raw_row(name: str, **values):
    return tuple(values.get(f.name) for f in RAW_SCHEMAS[name].fields)


def reading(county: str, state: str, measure: str, day: str, value: str | None, site: int = 1, changed: str = "2020-01-01", poc: int = 1):
    return raw_row(
        "daily_readings", site_id=site, state_code="01", county_code="001", parameter_code=CODES.get(measure, 61407),
        poc=poc, parameter_name=measure, sample_duration="24 HOUR", units_of_measure="u", date_local=day,
        arithmetic_mean=value, county_name=county, state_name=state, date_of_last_change=dt.date.fromisoformat(changed),
    )


def storm(event_id: int, county: str, state: str, begin: str, event_type: str | None, zone: str = "C",
          injuries=(0, 0), deaths=(0, 0), damage=("0K", "0K"), loaded: str = "2020-01-01 00:00:00"):
    return raw_row(
        "storm_events", event_id=event_id, begin_date_time=begin, state=state, cz_type=zone, cz_name=county,
        event_type=event_type, injuries_direct=injuries[0], injuries_indirect=injuries[1],
        deaths_direct=deaths[0], deaths_indirect=deaths[1], damage_property=damage[0], damage_crops=damage[1],
        loaded_at=dt.datetime.fromisoformat(loaded), year=1990, month_name="January", state_fips=1, cz_fips=1,
    )


def weather(county: str, state: str, measure: str, month: str, value: float | None):
    return raw_row("monthly_weather", county_name=county, state_name=state, measure=measure, year_month=month, value=value)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write the given raw tables (others empty) as Parquet into a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="envpanel-tables-")
    tables = {"monitor_parameters": PARAMETERS, **tables}
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
