"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_feed", "order_detail", "customer_dim", "product_dim", "category_dim",
          "country_dim", "region_dim", "order_store", "store_footfall"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else round(v, 3))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the DataFrame holds the rows of ``sql``, in any order."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
    return len(got)
