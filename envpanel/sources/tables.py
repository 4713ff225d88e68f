"""Declared schemas of the raw tables, and readers and writers of tables.

Raw tables are read with a declared schema, so columns bind by name (a Parquet
scan resolves columns by name) and a scan reads only the columns a job uses.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envpanel.functions.parsing import nan_to_null, wall_clock_day

_S, _I, _L, _D, _DT, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_READINGS = _schema(
    ("site_id", _L), ("state_code", _S), ("county_code", _S), ("parameter_code", _I), ("poc", _I),
    ("parameter_name", _S), ("sample_duration", _S), ("units_of_measure", _S), ("date_local", _S),
    ("arithmetic_mean", _S), ("first_max_value", _D), ("first_max_hour", _I), ("observation_count", _I),
    ("aqi", _I), ("local_site_name", _S), ("county_name", _S), ("state_name", _S), ("city_name", _S),
    ("date_of_last_change", _DT),
)

STORM_EVENTS = _schema(
    ("event_id", _L), ("episode_id", _L), ("begin_date_time", _S), ("end_date_time", _S), ("year", _I),
    ("month_name", _S), ("state", _S), ("state_fips", _I), ("cz_type", _S), ("cz_fips", _I), ("cz_name", _S),
    ("event_type", _S), ("injuries_direct", _I), ("injuries_indirect", _I), ("deaths_direct", _I),
    ("deaths_indirect", _I), ("damage_property", _S), ("damage_crops", _S), ("source", _S), ("magnitude", _D),
    ("begin_lat", _D), ("begin_lon", _D), ("event_narrative", _S), ("loaded_at", _TS),
)

MONTHLY_WEATHER = _schema(
    ("county_name", _S), ("state_name", _S), ("measure", _S), ("year_month", _S), ("value", _D),
)

PROJECTED_FEATURES = _schema(
    ("county_name", _S), ("state_name", _S), ("year", _I), ("aqi", _D), ("press", _D), ("temp", _D),
    ("rh_dp", _D), ("no", _D), ("co", _D), ("so2", _D), ("ozone", _D), ("pm10", _D), ("wind", _D), ("lead", _D),
)

SCENARIOS = _schema(
    ("scenario_id", _L), ("county", _S), ("state", _S), ("target_year", _I), ("measure", _S),
    ("percent", _D), ("submitted_at", _TS),
)

MONITOR_PARAMETERS = _schema(
    ("parameter_code", _I), ("parameter_name", _S), ("measure", _S), ("standard_unit", _S),
)

FOCUS_COUNTIES = _schema(("list_name", _S), ("county_name", _S), ("state_name", _S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "daily_readings": DAILY_READINGS,
    "storm_events": STORM_EVENTS,
    "monthly_weather": MONTHLY_WEATHER,
    "projected_features": PROJECTED_FEATURES,
    "scenarios": SCENARIOS,
    "monitor_parameters": MONITOR_PARAMETERS,
    "focus_counties": FOCUS_COUNTIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table of ``data_dir`` with its declared schema, columns bound by name."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
    **options: str,
) -> DataFrame:
    """Write ``df`` in parallel and return the written table read back.

    ``overwrite`` replaces an earlier output at ``path``, so a rerun never duplicates rows.
    Reading the table back cuts the lineage; the columns keep the order and types of ``df``, also
    where it is empty and partitioned, which leaves no files.
    """
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).options(**options).schema(df.schema).load(path).select(*df.columns)


# Text comes through unchanged: quotes are doubled, line breaks and outer blanks stay.
CSV_TEXT = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as CSV parts with or without a header row, and read it back with its schema."""
    options = {**CSV_TEXT, "header": str(header).lower()}
    df.write.mode(mode).options(**options).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**options).csv(path)


# Stands for a missing value while a file is read: a text that holds it can't come from a CSV file.
_MISSING = "\x00\x00"


def header_layouts(spark: SparkSession, paths: list[str], encoding: str = "UTF-8") -> dict[str, list[str]]:
    """The files below ``paths`` by their first line.

    One scan of text lines: a file's first line is the first that the task reading its first bytes sees.
    """
    lines = spark.read.option("encoding", encoding).option("recursiveFileLookup", "true").text(paths)
    first = lines.where("_metadata.file_block_start = 0").groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first("value").alias("header"))
    return {r.header.removeprefix("\ufeff"): sorted(r.files) for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def rows_by_layout(spark: SparkSession, paths: str | list[str], encoding: str, null_value: str | None = None) -> Iterator[tuple[str, list[str], DataFrame]]:
    """For each header line below ``paths``: one of its files, the header's names, and the files' rows as text columns c0, c1 and so on.

    Text comes through as written, line breaks and outer blanks included; a field with nothing in it is NULL and a quoted empty one is empty text.
    """
    for header, files in sorted(header_layouts(spark, [paths] if isinstance(paths, str) else list(paths), encoding).items()):
        columns = next(csv.reader([header.rstrip("\r")]))
        places = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(columns))])
        yield files[0], columns, spark.read.schema(places).options(**CSV_TEXT, header="true", encoding=encoding, nullValue=null_value or _MISSING).csv(files)


def read_monthly_series(spark: SparkSession, paths: str | list[str], keys: list[str], month: str = "year_month", encoding: str = "UTF-8", measure_names: dict[str, str] | None = None) -> DataFrame:
    """Monthly CSV files, each with the ``keys``, a month and one or more measures, as one long table: keys, measure, month and value.

    Columns bind by header name; every column that is neither a key nor the month is a measure, which
    ``measure_names`` may rename. Months are taken as the date that their text starts with; rows without
    one are left out. A value that isn't a number, such as the text null, is NULL; keys keep such texts.
    """
    out = None
    for file, columns, raw in rows_by_layout(spark, paths, encoding):
        missing = [c for c in [*keys, month] if c not in columns]
        if missing:
            raise ValueError(f"{file} lacks columns {missing}")
        cells = [F.struct(F.lit((measure_names or {}).get(c, c)).alias("measure"), nan_to_null(F.col(f"c{i}").try_cast("double")).alias("value")) for i, c in enumerate(columns) if c not in [*keys, month]]
        part = raw.select(*[F.col(f"c{columns.index(k)}").alias(k) for k in keys], wall_clock_day(f"c{columns.index(month)}").alias(month), F.explode(F.array(*cells)).alias("cell"))
        part = part.where(F.col(month).isNotNull()).select(*keys, "cell.measure", month, "cell.value")
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no CSV files")
    return out


def read_delivered_csv(
    spark: SparkSession,
    paths: str | list[str],
    name: str,
    header_names: dict[str, str] | None = None,
    encoding: str = "UTF-8",
    null_value: str | None = None,
) -> DataFrame:
    """All delivered CSV files below ``paths``, each with a header, typed to a raw table's declared schema.

    Columns bind by header name, never by position, so an archive may mix column orders: files
    with the same header line are read in one scan, however many there are. ``header_names`` maps delivered
    names such as ``Date Local`` to schema names; columns that the schema lacks are left out, and
    a file without one of its columns is an error. Text comes through as written, line breaks and outer
    blanks included; a field with nothing in it is NULL and a quoted empty one is empty text. Other
    values are cast with ``try_cast`` (unreadable text becomes NULL). ``encoding`` reads non-UTF-8
    deliveries and ``null_value`` names a text that means NULL too.
    """
    schema, out = RAW_SCHEMAS[name], None
    for file, delivered, raw in rows_by_layout(spark, paths, encoding, null_value):
        columns = [(header_names or {}).get(c, c) for c in delivered]
        missing = [f.name for f in schema.fields if f.name not in columns]
        if missing:
            raise ValueError(f"{file} lacks columns {missing}")
        typed = raw.select(*[F.col(f"c{columns.index(f.name)}").try_cast(f.dataType).alias(f.name) for f in schema.fields])
        out = typed if out is None else out.unionByName(typed)
    return spark.createDataFrame([], schema) if out is None else out
