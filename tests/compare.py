"""Helpers to compare a DataFrame result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np

TABLES = ("bills", "feedback_calls", "outlets", "workbooks")


def canon(v):
    """A hashable, engine-neutral form of one value (doubles to 9 significant digits)."""
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}") if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (dt.datetime, np.datetime64)):
        return str(np.datetime64(v, "us"))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return str(np.datetime64(v.to_pydatetime(), "us"))
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in records)


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def duckdb_rows(base: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def assert_same(df, base: str, sql: str) -> None:
    cols_s, got = spark_rows(df)
    cols_d, want = duckdb_rows(base, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
