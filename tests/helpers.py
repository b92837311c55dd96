"""Comparison helpers: run SQL over the Parquet tables in DuckDB and compare
result multisets with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RELATIONS = (
    "call_records",
    "agent_intervals",
    "borrowers",
    "loan_accounts",
    "loan_events",
    "loan_payments",
    "application_forms",
    "payment_returns",
    "agent_logins",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for r in RELATIONS:
        path = os.path.join(tables, f"{r}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {r} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("num", round(f, 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm_value(v) for v in r) for r in rows)


def assert_same_rows(spark_df, tables: str, sql: str) -> int:
    cols, expected = duck_rows(tables, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = normalise(got), normalise(expected)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(expected)} sql rows; "
            f"only in spark: {only_spark}; only in sql: {only_sql}"
        )
    return len(got)
