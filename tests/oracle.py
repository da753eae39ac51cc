"""Comparing a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from prepaidlens.sources.tables import SCHEMAS


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(v):
    if isinstance(v, float):
        return repr(v) if v.is_integer() else f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return repr(v)


def canon(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(_sort_key(r)))


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, tables_dir: str):
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = canon([tuple(r) for r in df.collect()])
    want = canon(expected)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if not same(g, w)]
    assert not diffs, diffs[:5]
