"""Comparing a Spark result with DuckDB rows as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

BRONZE_TABLES = ("bronze_customers", "bronze_products", "bronze_orders", "bronze_payments", "bronze_returns")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, float(v)) if isinstance(v, decimal.Decimal) and v != v.to_integral_value() else (2, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (5, v.isoformat())
    return (6, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} duck={len(b)}\n only spark: {only_a}\n only duck: {only_b}"
