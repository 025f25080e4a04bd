"""Shared test helpers: DuckDB evaluation of stated SQL and order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "companies", "market_data", "projects", "financials", "capital_raises", "directors",
    "shareholders", "start_caps", "event_messages",
]


def data_dir(name: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Rounded twice, so that sums that differ in their last bits do not fall on two sides of a half.
        return float(f"{float(f'{v:.13g}'):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(cols: list[str], rows, order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, base: str) -> None:
    """The frame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base)
    assert sorted(s_cols) == sorted(d_cols), (sorted(set(s_cols) ^ set(d_cols)))
    left = normalized(s_cols, s_rows, s_cols)
    right = normalized(d_cols, d_rows, s_cols)
    assert len(left) == len(right), (len(left), len(right))
    if left != right:
        only_l = [r for r in left if r not in right][:3]
        only_r = [r for r in right if r not in left][:3]
        raise AssertionError(f"rows differ; spark only: {only_l}\nsql only: {only_r}")
