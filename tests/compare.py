"""Comparing a Spark DataFrame with a DuckDB statement as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["log_records", "hub_events", "group_commits", "topic_configs", "events", "documents"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


def diff(df, con, sql, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    missing_cols = [c for c in cols if c not in df.columns]
    if missing_cols:
        return f"columns missing from the query: {missing_cols}"
    got = spark_rows(df, cols)
    if got == expected:
        return None
    only_got = list((got - expected).elements())[:limit]
    only_exp = list((expected - got).elements())[:limit]
    return (
        f"rows: query {sum(got.values())}, sql {sum(expected.values())}\n"
        f"only in query: {only_got}\nonly in sql: {only_exp}"
    )
