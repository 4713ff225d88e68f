"""Declared schemas, typed readers of the raw tables, and table writers."""

from envpanel.sources.tables import RAW_SCHEMAS, read_table, write_csv, write_table

__all__ = ["RAW_SCHEMAS", "read_table", "write_csv", "write_table"]
