"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["topic_records", "event_archive", "alerts", "event_counts", "blocked_ips"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # A zone off UTC by a half hour: statements must not depend on the session zone.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(f"SELECT * FROM ({sql}) q")
    cols = rel.columns
    kinds = [str(t).upper() for t in rel.types]
    exprs = []
    for c, k in zip(cols, kinds):
        q = f'"{c}"'
        if k.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif k == "DATE":
            exprs.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        elif k == "BLOB":
            exprs.append(f"hex({q}) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) q").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(c).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(F.unix_date(c).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            exprs.append(F.hex(c).alias(f.name))
        else:
            exprs.append(c)
    rows = [tuple(r) for r in df.select(*exprs).collect()]
    return df.columns, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
    return len(s)
