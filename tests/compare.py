"""Row-multiset comparison of a Spark DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

VIEWS = ("impression_messages", "click_messages", "joined_click_messages", "ad_window_counts", "offset_commits",
         "landed_joined_clicks")


def duck_connection(folder: str, zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{zone}'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[Counter, Counter]:
    """(rows only Spark returns, rows only DuckDB returns)."""
    s = normalise(spark_df.collect())
    d = normalise(con.execute(sql).fetchall())
    return s - d, d - s
