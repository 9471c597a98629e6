"""Comparing Spark results with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("support_tickets", "customer_accounts", "sla_policy", "ticket_activity")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ("ts", ts.value // 1000)
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(v):
    if v is None:
        return (0, 0, 0)
    if isinstance(v, (bool, int, float)):
        return (1, 0, round(float(v), 6))
    if isinstance(v, tuple):
        return (1, 2, v[1])
    return (1, 1, str(v))


def _sort_key(row):
    return tuple(_key(v) for v in row)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows, floats within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows(actual), key=_sort_key)
    e = sorted(rows(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_same(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"
