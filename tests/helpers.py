"""Comparison helpers: Spark results against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["observations", "areas", "indicator_catalog", "scenarios"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_rows_match(actual, expected, tol: float = 1e-9):
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"{x} != {y}"


def assert_matches_sql(df, data_dir: str, sql: str, tol: float = 1e-9):
    res = duck(data_dir).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert_rows_match([tuple(r) for r in df.collect()], res.fetchall(), tol)
