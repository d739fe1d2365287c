"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb


TABLES = ("statuses", "topic_records", "feed_lines", "receipts", "counter_reads", "open_posts", "geotags", "notices")


def normalise(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def multiset_diff(left: list[tuple], right: list[tuple]) -> tuple[list, list]:
    a, b = Counter(left), Counter(right)
    return list((a - b).elements()), list((b - a).elements())
