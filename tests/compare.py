"""Helpers that compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

RAW_TABLES = ["bike_trips", "weather_docs", "trip_csv_lines", "weather_json_lines", "landed_files"]


def normalize(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{places + 3}g}") + 0.0
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, places) for v in value)
    return value


def spark_rows(df, places: int = 6) -> collections.Counter:
    return collections.Counter(tuple(normalize(v, places) for v in row) for row in df.collect())


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duckdb_rows(con, sql: str, places: int = 6) -> tuple[list[str], collections.Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, collections.Counter(tuple(normalize(v, places) for v in row) for row in rel.fetchall())


def diff_report(expected: collections.Counter, actual: collections.Counter, limit: int = 5) -> str:
    missing = expected - actual
    extra = actual - expected
    lines = [f"missing {sum(missing.values())} rows, extra {sum(extra.values())} rows"]
    for row in list(missing)[:limit]:
        lines.append(f"  missing: {row}")
    for row in list(extra)[:limit]:
        lines.append(f"  extra:   {row}")
    return "\n".join(lines)
