"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from bazaar import schemas


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table as a view of its name."""
    con = duckdb.connect()
    for name in schemas.ALL_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.isdir(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001")).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=_key)


def assert_same(spark_df, sql: str, source_dir: str):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    con = duck(source_dir)
    expected = rows(con.execute(sql).fetchall())
    got = rows([tuple(r) for r in spark_df.collect()])
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"row differs:\n got      {g}\n expected {e}"
    return got
