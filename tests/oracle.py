"""Compare a Spark DataFrame with SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["rooms", "reservations", "requests", "choices", "cancellations", "searches"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (3, round(f, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False):
    expected_cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in rows_of(spark_df)]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
