"""Helpers that compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from rakbuku.sources.tables import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def rows_equal(a, b, rel=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in cols if c not in got]
    assert not missing, f"reference SQL lacks columns {missing}"
    data = rel.fetchall()
    idx = [got.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def assert_same(df, con, sql):
    cols, left = spark_rows(df)
    right = duck_rows(con, sql, cols)
    left.sort(key=_key)
    right.sort(key=_key)
    assert len(left) == len(right), f"row count {len(left)} != reference {len(right)}"
    bad = [(x, y) for x, y in zip(left, right) if not rows_equal(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]} (columns {cols})"
