"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("patients", "appointments", "treatments", "run_history", "landing_lines")


def duck(source: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``source`` registered under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, label: str = "") -> None:
    """Multiset equality with a relative tolerance on floating values."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: row {i} differs\n  got      {x}\n  expected {y}")


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9, label: str = "") -> None:
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), rel=rel, label=label)
