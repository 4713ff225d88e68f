"""Lazy typed inputs shared by the jobs: each function reads the raw tables of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envpanel.operators import panel
from envpanel.sources import readings as rd
from envpanel.sources import storms as st
from envpanel.sources import weather as wx
from envpanel.sources.tables import read_table


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.typed_readings(read_table(spark, data_dir, "daily_readings"), read_table(spark, data_dir, "monitor_parameters"))


def typed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.typed_weather(read_table(spark, data_dir, "monthly_weather"))


def readable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.readable_events(read_table(spark, data_dir, "storm_events"))


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_rows(typed_readings(spark, data_dir), typed_weather(spark, data_dir))


def monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.monthly_wide_panel(panel_rows(spark, data_dir))


def annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.annual_panel(monthly_wide(spark, data_dir))
