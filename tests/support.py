"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["establishments", "listings", "typed_rows", "event_log_lines", "speculation_log_lines", "establishments_next"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6) + 0.0)
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6) + 0.0)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x) for x in v))
    return ("str", str(v))


def rows_of(values) -> list:
    return sorted(tuple(canon(x) for x in r) for r in values)


def spark_rows(df: DataFrame) -> list:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    con = duck(data_dir)
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        missing = [r for r in expected if r not in got][:3]
        extra = [r for r in got if r not in expected][:3]
        raise AssertionError(f"rows differ; expected-not-got {missing}; got-not-expected {extra}")
