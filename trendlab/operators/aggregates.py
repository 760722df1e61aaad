"""Per-series aggregates and statistics joined back to rows.

Every aggregate here is a ``groupBy(*keys).agg(...)`` that Spark splits into a
partial (map-side) and a final step, so a symbol with a huge share of the rows
is combined in every task before the shuffle.  ``keys=()`` gives one global
row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_period(col: str, start, end) -> Column:
    """``start <= col < end``: the half-open periods used for training and testing."""
    return (F.col(col) >= _date(start)) & (F.col(col) < _date(end))


def series_summary(df: DataFrame, value: str = "close", keys: Sequence[str] = ("symbol",),
                   order_by: str = "trade_date") -> DataFrame:
    """Number of rows, first and last date, lowest and highest non-null value per series."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min(order_by).alias("first_date"),
        F.max(order_by).alias("last_date"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
    )


def period_mean(df: DataFrame, col: str = "pctlead", start="1986-01-01", end="2016-01-01",
                keys: Sequence[str] = ("symbol",), order_by: str = "trade_date",
                name: str | None = None, count_name: str = "n") -> DataFrame:
    """Mean of the non-null ``col`` over ``[start, end)`` per series.

    Series without rows in the period keep a row with a null mean and ``n = 0``:
    the period is a condition inside the aggregate, not a filter before it.
    """
    name = name or f"mean_{col}"
    v = F.when(in_period(order_by, start, end), F.col(col))
    return df.groupBy(*keys).agg(F.avg(v).alias(name), F.count(v).alias(count_name))


def value_as_of(df: DataFrame, col: str, cutoff, keys: Sequence[str] = ("symbol",),
                order_by: str = "trade_date", date_name: str = "as_of_date") -> DataFrame:
    """Value of ``col`` on each series' latest row strictly before ``cutoff``.

    One pass: the greatest (date, value) pair before the cutoff per key.  Series
    with no such row get nulls.
    """
    before = F.when(F.col(order_by) < _date(cutoff), F.struct(F.col(order_by).alias("d"), F.col(col).alias("v")))
    latest = df.groupBy(*keys).agg(F.max(before).alias("_tl_latest"))
    return latest.select(*keys, F.col("_tl_latest.d").alias(date_name), F.col("_tl_latest.v").alias(col))


def attach_statistic(df: DataFrame, stats: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Give every row its series' statistic: a left join on the series key.

    ``stats`` has one row per key, so no row is added or lost.  Without keys the
    single statistics row meets every row; more than one is an error.
    """
    keys = list(keys)
    if not keys:
        if len(stats.take(2)) > 1:
            raise ValueError("statistics without keys must be a single row")
        return df.crossJoin(F.broadcast(stats))
    return df.join(stats, on=keys, how="left")


def scalar_cutoff_rows(df: DataFrame, order_by: str, cutoff) -> DataFrame:
    """Rows dated on the latest date before ``cutoff`` across the whole table.

    The latest date is an uncorrelated scalar subquery; Spark evaluates it once
    (a global aggregate with partial steps) and filters the scan with it.
    """
    latest = df.where(F.col(order_by) < _date(cutoff)).agg(F.max(order_by).alias("d"))
    return df.where(F.col(order_by) == latest.scalar())


def collect_ordered(df: DataFrame, col: str, start, end, keys: Sequence[str] = ("symbol",),
                    order_by: str = "trade_date", name: str | None = None,
                    count_name: str = "n_days") -> DataFrame:
    """One date-ordered array of ``col`` per series over ``[start, end)``; nulls are kept.

    The array holds one element per row of the period, so its size is bounded
    by the period's length, not by the series.
    """
    name = name or f"{col}s"
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("d"), F.col(col).alias("v"))))
    out = (
        df.where(in_period(order_by, start, end))
        .groupBy(*keys)
        .agg(pairs.alias("_tl_pairs"))
    )
    return out.select(*keys, F.transform("_tl_pairs", lambda p: p["v"]).alias(name),
                      F.size("_tl_pairs").cast("int").alias(count_name))
