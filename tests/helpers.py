"""Comparison helpers: a Spark result against DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("sale_facts", "customer_accounts", "product_catalog", "sales_agents", "role_members")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    """Same columns and the same multiset of rows (doubles to 6 places)."""
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalised(got), normalised(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
