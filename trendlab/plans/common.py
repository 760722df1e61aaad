"""Shared inputs of the jobs: the curated series and the feature table.

Every job reads the ``daily_prices`` table of a tables folder, merges it into
the curated series S (one row per symbol and trading day, latest fetch
winning) and, where it needs them, derives the next-day return and the
moving-average slopes on whole series before any date filter.

``BLOCK_ROWS`` is the block length of the series windows.  Daily series stay far
below a task's size, so the jobs use one plain window per symbol; a number here
spreads every series over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators.windows import SLOPE_COLUMNS, with_trend_features
from trendlab.sources.prices import CURATED_PRICES_SQL, read_curated_prices

BLOCK_ROWS: int | None = None
TRAIN_PERIOD = ("1986-01-01", "2016-01-01")
TEST_PERIOD = ("2016-01-01", "2017-01-01")
FEATURE_COLUMNS = ("symbol", "trade_date", "close", "pctlead") + SLOPE_COLUMNS


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated series S."""
    return read_curated_prices(spark, tables_dir)


def feature_table(spark: SparkSession, tables_dir: str, anchor: int | None = 3,
                  block_rows: int | None = BLOCK_ROWS, price: str = "close") -> DataFrame:
    """Return and slopes per symbol and day, computed on whole series.

    ``price`` picks the curated price column the features read (``close`` or
    ``adj_close``); it appears as ``close`` in the result.
    """
    s = curated(spark, tables_dir).select("symbol", "trade_date", F.col(price).alias("close"))
    return with_trend_features(s, anchor=anchor, block_rows=block_rows).select(*FEATURE_COLUMNS)


def _mavg_sql(k: int) -> str:
    return (f"avg(close) OVER (PARTITION BY symbol ORDER BY trade_date "
            f"ROWS BETWEEN {k} PRECEDING AND CURRENT ROW) AS mavg{k}")


def _slope_sql(k: int, anchor: int | None) -> str:
    cur = f"mavg{min(k, anchor) if anchor else k}"
    return (f"(({cur} - lag(mavg{k}) OVER (PARTITION BY symbol ORDER BY trade_date)) "
            f"/ NULLIF({cur}, 0)) AS slp{k}")


def features_sql(anchor: int | None, price: str = "close") -> str:
    """DuckDB text of the feature table, as CTEs ``s`` (curated) and ``f`` (features)."""
    mavgs = ",\n    ".join(_mavg_sql(k) for k in range(2, 10))
    slopes = ",\n    ".join(_slope_sql(k, anchor) for k in range(2, 10))
    curated_sql = CURATED_PRICES_SQL if price == "close" else (
        f"SELECT symbol, trade_date, {price} AS close FROM ({CURATED_PRICES_SQL})")
    return f"""s AS ({curated_sql}),
m AS (
  SELECT symbol, trade_date, close,
    100 * (lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) - close) / NULLIF(close, 0) AS pctlead,
    {mavgs}
  FROM s),
f AS (
  SELECT symbol, trade_date, close, pctlead,
    {slopes}
  FROM m)"""


# DuckDB CTEs shared by the SQL statements of the jobs: anchored and conventional features.
ANCHORED_FEATURES_CTES = features_sql(3)
CONVENTIONAL_FEATURES_CTES = features_sql(None)

# DuckDB text of the feature table itself.
TREND_FEATURES_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, close, pctlead, slp2, slp3, slp4, slp5, slp6, slp7, slp8, slp9 FROM f"""


def date_lit(value: str):
    return F.lit(value).cast("date")

# DuckDB text of the feature table on adjusted closes.
ADJUSTED_TREND_FEATURES_SQL = f"""WITH {features_sql(3, "adj_close")}
SELECT symbol, trade_date, close AS adj_close, pctlead, slp2, slp3, slp4, slp5, slp6, slp7, slp8, slp9 FROM f"""
