"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDING = ("landing_customers", "landing_products", "landing_orders", "landing_order_lines", "landing_order_items")


def duck_connection(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the landing tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(landing_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description."""
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    if a == b:
        return None
    if len(a) != len(b):
        msg = f"row counts differ: spark={len(a)} duckdb={len(b)}"
    else:
        msg = "values differ"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{msg}; only in spark: {only_a}; only in duckdb: {only_b}"
