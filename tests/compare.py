"""Comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_prices", "tickers", "price_csv_lines", "backtest_specs")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is np.ma.masked:
        return None
    if isinstance(v, np.ma.MaskedArray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9) -> None:
    """Same columns, same number of rows and the same values within ``tol``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = rows_of(got, got.columns)
    b = rows_of(expected, expected.columns)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r[:3])
        a, b = sorted(a, key=key), sorted(b, key=key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
