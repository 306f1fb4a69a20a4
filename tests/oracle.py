"""Helpers that run a DuckDB statement over the same Parquet tables
and compare its rows with a Spark result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        table, ending = os.path.splitext(name)
        if ending == ".parquet":
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}{'/*.parquet' * os.path.isdir(path)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, *, digits: int = 4) -> int:
    """Assert the Spark DataFrame and the DuckDB statement give the same multiset of rows.

    Rows are paired after sorting on values with floats rounded to ``digits``;
    paired floats must then agree to a relative 1e-9.
    """
    cols, expected = duck_rows(sql, data_dir)
    got = spark_df.select(*cols).collect()
    exp_n = sorted((tuple(_norm(v, 15) for v in r) for r in expected), key=lambda r: _key(_norm(r, digits)))
    got_n = sorted((tuple(_norm(v, 15) for v in r) for r in got), key=lambda r: _key(_norm(r, digits)))
    assert len(got_n) == len(exp_n), f"row counts differ: spark {len(got_n)} duckdb {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert _close(g, e), f"first differing row:\n spark  {g}\n duckdb {e}"
    return len(got_n)
