"""Compare a Spark DataFrame with the rows of a DuckDB statement, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("view_messages", "view_log_lines", "campaigns", "events", "nation")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def normalise(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {extra}; only in SQL: {missing}")
    return len(a)
