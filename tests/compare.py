"""Row-set comparison of a Spark result with expected rows (tests only)."""

from __future__ import annotations

import math

import duckdb


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(actual, expected, digits=6):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=repr)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert x == y, (x, y)


def duck(tables: dict):
    """DuckDB connection with pandas frames or parquet paths registered as views."""
    con = duckdb.connect()
    for name, src in tables.items():
        if isinstance(src, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}')")
        else:
            con.register(name, src)
    return con


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]
