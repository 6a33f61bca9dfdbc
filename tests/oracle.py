"""Compare a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "invoice_lines", "stg_invoice_lines", "dim_date", "dim_country", "dim_product", "dim_customer", "fact_sales",
)


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return [c for c in rel.columns], [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12) if (
            isinstance(a, float) or isinstance(b, float)) else a == b
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff(df, con, sql: str, drop: tuple[str, ...] = ()) -> str | None:
    """None when the DataFrame equals the SQL result as a multiset of rows."""
    cols, got = rows_of(df.drop(*drop) if drop else df)
    ecols, want = sql_rows(con, sql)
    if drop:
        keep = [i for i, c in enumerate(ecols) if c not in drop]
        ecols = [ecols[i] for i in keep]
        want = [tuple(r[i] for i in keep) for r in want]
    if cols != ecols:
        return f"columns differ: {cols} != {ecols}"
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not _close(g, w):
            return f"first differing row:\n  got  {g}\n  want {w}"
    return None
