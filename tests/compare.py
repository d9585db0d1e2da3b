"""Helpers that compare a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("yellow_trips", "taxi_zones", "rideshare_trips", "ride_messages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _float_order(row):
    return tuple((0, v) if isinstance(v, float) else (1, 0) for v in row)


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def same_rows(a: Counter, b: Counter) -> bool:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    groups: dict = {}
    for row, n in a.items():
        groups.setdefault(_exact_part(row), [[], []])[0].extend([row] * n)
    for row, n in b.items():
        groups.setdefault(_exact_part(row), [[], []])[1].extend([row] * n)
    for left, right in groups.values():
        if len(left) != len(right):
            return False
        left.sort(key=_float_order)
        right.sort(key=_float_order)
        if not all(_close(x, y) for x, y in zip(left, right)):
            return False
    return True


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
