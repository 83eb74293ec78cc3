"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

SALES = ("sellers", "customers", "products", "purchases")


def duck(tables_dir: str, names=SALES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm_value(x):
    if isinstance(x, float):
        return float(f"{x:.10g}")
    if isinstance(x, decimal.Decimal):
        return float(f"{float(x):.10g}")
    if isinstance(x, dt.timedelta):
        return x.total_seconds()
    if isinstance(x, list):
        return tuple(norm_value(v) for v in x)
    return x


def norm_rows(rows):
    return [tuple(norm_value(v) for v in row) for row in rows]


def same_rows(got, expected) -> bool:
    return sorted(map(repr, norm_rows(got))) == sorted(map(repr, norm_rows(expected)))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
