"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["listings", "reviews", "calendar", "neighbourhood_labels", "neighbourhoods", "price_history"]


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    return value


def rows_key(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def reference_rows(con, sql):
    return con.execute(sql).fetchall()


def reference_result(con, sql):
    """Rows and column names of one execution of the SQL."""
    cursor = con.execute(sql)
    return cursor.fetchall(), [c[0] for c in cursor.description]


def diff(spark_result, reference_result, limit=5):
    a, b = rows_key(spark_result), rows_key(reference_result)
    if a == b:
        return None
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
