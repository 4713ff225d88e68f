"""SQL over the corpus tables of a folder."""

from __future__ import annotations

import duckdb


def sql_rows(path: str, query: str) -> set[tuple]:
    con = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return set(con.execute(query).fetchall())
