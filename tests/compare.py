"""Helpers to compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["allocation_facts", "request_rows", "capacity_rows", "stock_rows", "renewal_rows",
          "site_aliases", "site_closures", "sector_ref", "sector_rules", "boundary_files"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def rows_of_pandas(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notnull(df), None)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"got {a} want {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    want_df = con.execute(sql).fetchdf()
    if list(want_df.columns) != list(spark_df.columns):
        return [f"columns {spark_df.columns} != {list(want_df.columns)}"]
    return diff(spark_rows(spark_df), rows_of_pandas(want_df))
