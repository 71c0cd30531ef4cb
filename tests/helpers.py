"""Comparing DataFrames with each other and with DuckDB statements."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
from pyspark.sql import Row

TABLES = [
    "datasets",
    "landed_orders",
    "landed_readings",
    "landed_files",
    "stage_requests",
]


def norm(v):
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    columns, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == columns
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
