"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import Row

LOGS = ("transactions", "customers", "accounts", "card_replies", "retry_commands", "raw_records",
        "customers_with_accounts")


def duck(log_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        path = os.path.join(log_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() or True else str(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [x for x in map(repr, a) if x not in sb][:limit]
    only_b = [x for x in map(repr, b) if x not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
