"""Comparison of a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ["traffic_raw", "airport_registry", "airport_open_data", "watch_routes"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{round(v, 6):.6f}")
    if isinstance(v, (int, decimal.Decimal)):
        return (2, f"{round(float(v), 6):.6f}") if abs(int(v)) < 2**53 else (2, str(int(v)))
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, data_dir: str, ordered: bool = False) -> tuple[bool, str]:
    """Same columns and the same rows (as a multiset, floats to 6 decimals)."""
    con = duck(data_dir)
    rel = con.sql(sql)
    duck_cols = [c.upper() for c in rel.columns]
    spark_cols = [c.upper() for c in spark_df.columns]
    if duck_cols != spark_cols:
        return False, f"columns differ:\n spark {spark_cols}\n sql   {duck_cols}"
    a = [tuple(r) for r in spark_df.collect()]
    b = rel.fetchall()
    if ordered:
        na, nb = [tuple(_norm(v) for v in r) for r in a], [tuple(_norm(v) for v in r) for r in b]
    else:
        na, nb = normalized(a), normalized(b)
    if na == nb:
        return True, f"{len(a)} rows equal"
    diff_a = [r for r in na if r not in set(nb)][:3]
    diff_b = [r for r in nb if r not in set(na)][:3]
    return False, f"rows differ: spark {len(a)} vs sql {len(b)}\n only spark {diff_a}\n only sql {diff_b}"
