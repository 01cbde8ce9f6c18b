"""Comparing a Spark result with rows computed by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from clickcart.sources.schemas import TABLES


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each shop table registered as a view of its Parquet file."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v)) for v in row)


def same_value(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got_cols, got, want_cols, want, rel: float = 1e-9, ordered: bool = False) -> None:
    assert list(got_cols) == list(want_cols), f"columns {got_cols} != {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(same_value(a, b, rel) for a, b in zip(g, w)), f"row {g} != {w}"


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
