"""Comparing Spark results with expected rows, order-free and with float tolerance."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

from marketlake.plans import arbitrage, bars, books, checks, cleaning, frames, outliers, streams, upkeep

PLAN_MODULES = (arbitrage, bars, books, checks, cleaning, frames, outliers, streams, upkeep)


def job(name: str):
    """The plan function registered under ``name``."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise KeyError(name)


def norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(_coarse(x))) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual, expected) -> bool:
    a = sorted((tuple(norm(x) for x in r) for r in actual), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in expected), key=_key)
    return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()
