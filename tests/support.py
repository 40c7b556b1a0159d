"""Comparing a Spark result with SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from pitchline.schema import SCHEMAS, SUPPLEMENTS


def duck(base_dir: str, tables=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or SCHEMAS | SUPPLEMENTS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, base_dir: str, sql: str, ordered: bool = False):
    got = rows_of(df)
    want = sql_rows(base_dir, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
    return got
