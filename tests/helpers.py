"""Shared helpers of the tests: small line tables and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "accesslake", "sql")
TABLES = ("log_lines", "entities", "access_log", "spool_files", "host_reports", "agent_lookups")


def lines_frame(spark, lines, host="web01-test"):
    """A log_lines-shaped DataFrame of the given texts, line_no 1..n."""
    t0 = dt.datetime(2026, 4, 20, 12, 0, 0)
    rows = [(i + 1, host, f"{host}/access-2026042012.log", t0 + dt.timedelta(seconds=i), text)
            for i, text in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_no bigint, host string, source_file string, received_at timestamp_ntz, line string")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def reference(folder: str, name: str) -> pd.DataFrame:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return duck(folder).sql(f.read()).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, ref: pd.DataFrame):
    cols = list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(ref, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
