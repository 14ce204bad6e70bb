"""Comparing a Spark result with a DuckDB result row for row, with tolerance for doubles."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("web_sessions", "catalog_main", "catalog_partner", "audience", "prior_scores", "booster_nodes")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in df[columns].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6) -> None:
    """The Spark frame equals the SQL result: same columns, same multiset of rows."""
    left = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    right = duckdb_frame(sql, data_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a = rows_of(left, list(left.columns), digits)
    b = rows_of(right, list(right.columns), digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
