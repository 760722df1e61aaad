"""A job that applies a user-written Python function to price columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlab.functions.udf import strict_udf
from trendlab.plans.common import curated
from trendlab.sources.prices import CURATED_PRICES_SQL


def intraday_move(open_price: float, close: float) -> float | None:
    """Percent move from the open to the close; no value when the open is zero."""
    if open_price == 0:
        return None
    return 100.0 * (close - open_price) / open_price


def scalar_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated row with the user function of its open and close; a null input gives null."""
    move = strict_udf(intraday_move, "double")
    s = curated(spark, tables_dir)
    return s.select("symbol", "trade_date", "open", "close", move("open", "close").alias("intraday_pct"))


# DuckDB text of the same user function over the curated rows.
SCALAR_UDF_SQL = f"""WITH s AS ({CURATED_PRICES_SQL})
SELECT symbol, trade_date, open, close,
  CASE WHEN open IS NULL OR close IS NULL OR open = 0 THEN NULL ELSE 100.0 * (close - open) / open END AS intraday_pct
FROM s"""
