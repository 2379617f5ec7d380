"""Helpers for comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import duckdb


def duck(tables_dir: str, names: tuple[str, ...]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())
