"""Up/down labels from next-day returns.

A label is 1.0 when the return is strictly above a boundary and 0.0 otherwise;
a missing return or a missing boundary gives a null label, never class 0.
The boundary is zero, the series' mean return over a training period, or its
long trailing mean as of the day before a cutoff.  With ``float32`` the
return is first rounded to the nearest 32-bit float, as when features and
returns are stored narrowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.operators.aggregates import attach_statistic, period_mean, value_as_of
from trendlab.operators.windows import with_trailing_mean


def label_expr(value: Column, threshold: Column, float32: bool = False) -> Column:
    """1.0 if value > threshold, 0.0 if not, null if either is null."""
    if float32:
        value = value.cast("float").cast("double")
    return (value > threshold).cast("double")


def with_label(df: DataFrame, col: str = "pctlead", threshold: float = 0.0, name: str = "label",
               float32: bool = False) -> DataFrame:
    """Label by a fixed boundary (the sign of the return for 0.0)."""
    return df.withColumn(name, label_expr(F.col(col), F.lit(float(threshold)), float32))


def label_by_period_mean(features: DataFrame, col: str = "pctlead", start="1986-01-01", end="2016-01-01",
                         keys: Sequence[str] = ("symbol",), order_by: str = "trade_date",
                         float32: bool = False, name: str = "label",
                         threshold_col: str = "threshold") -> DataFrame:
    """Label every row of a series against its mean return over ``[start, end)``.

    The mean is one grouped aggregate joined back on the series key; the same
    boundary serves training and test rows.
    """
    stats = period_mean(features, col, start, end, keys, order_by, name=threshold_col).drop("n")
    out = attach_statistic(features, stats, keys)
    return out.withColumn(name, label_expr(F.col(col), F.col(threshold_col), float32))


def trailing_threshold(features: DataFrame, col: str = "pctlead", cutoff="2016-01-01", preceding: int = 6300,
                       keys: Sequence[str] = ("symbol",), order_by: str = "trade_date",
                       block_rows: int | None = None, threshold_col: str = "threshold") -> DataFrame:
    """Per series, the trailing mean of ``col`` over ``preceding + 1`` rows, as of
    the last row before ``cutoff``."""
    trailing = with_trailing_mean(features.select(*keys, order_by, col), col, preceding, "_tl_avg",
                                  keys, order_by, block_rows)
    return value_as_of(trailing, "_tl_avg", cutoff, keys, order_by).select(
        *keys, F.col("_tl_avg").alias(threshold_col))


def label_by_trailing_mean(features: DataFrame, col: str = "pctlead", cutoff="2016-01-01", preceding: int = 6300,
                           keys: Sequence[str] = ("symbol",), order_by: str = "trade_date",
                           float32: bool = False, block_rows: int | None = None,
                           name: str = "label", threshold_col: str = "threshold") -> DataFrame:
    """Label every row against the series' trailing mean return as of the day before ``cutoff``."""
    stats = trailing_threshold(features, col, cutoff, preceding, keys, order_by, block_rows, threshold_col)
    out = attach_statistic(features, stats, keys)
    return out.withColumn(name, label_expr(F.col(col), F.col(threshold_col), float32))
