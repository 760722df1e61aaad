"""Jobs written as SQL text over named views.

The view holds the series in block layout (``trendlab.operators.series.
block_layout``): rows carry the block they are evaluated in and the block
whose result they keep.  The SQL partitions its windows by symbol and block
and keeps each row from its own block, so a very long series is spread over
many tasks while the statements stay plain SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trendlab.operators.series import block_layout
from trendlab.plans.common import BLOCK_ROWS, curated
from trendlab.sources.prices import CURATED_PRICES_SQL
from trendlab.sources.sql import query, sql_stages


def _view(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def sql_lag_lead_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous and next closes per symbol, by SQL text against a named view."""
    view = _view("prices")
    w = "OVER (PARTITION BY symbol, _tl_block ORDER BY trade_date)"
    sql = f"""
        SELECT symbol, trade_date, close, lag1, lead1 FROM (
          SELECT symbol, trade_date, close, _tl_block, _tl_own_block,
                 LAG(close, 1) {w} AS lag1,
                 LEAD(close, 1) {w} AS lead1
          FROM {view})
        WHERE _tl_block = _tl_own_block"""
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    return query(block_layout(s, back=1, ahead=1, block_rows=BLOCK_ROWS), view, sql)


def feature_statements(view: str) -> list[str]:
    """The feature table as statements over one view name: next close, return,
    moving averages, anchored slopes, and finally each row from its own block."""
    w = "OVER (PARTITION BY symbol, _tl_block ORDER BY trade_date"
    keep = "symbol, trade_date, close, _tl_block, _tl_own_block"
    mavgs = ",\n".join(f"AVG(close) {w} ROWS BETWEEN {k} PRECEDING AND CURRENT ROW) AS mavg{k}"
                       for k in range(2, 10))
    slopes = ",\n".join(
        f"TRY_DIVIDE(mavg{min(k, 3)} - LAG(mavg{k}, 1) {w}), mavg{min(k, 3)}) AS slp{k}" for k in range(2, 10))
    columns = ", ".join(["symbol", "trade_date", "close", "pctlead"] + [f"slp{k}" for k in range(2, 10)])
    return [
        f"SELECT {keep}, LEAD(close, 1) {w}) AS leadp FROM {view}",
        f"SELECT {keep}, TRY_DIVIDE(100 * (leadp - close), close) AS pctlead FROM {view}",
        f"SELECT {keep}, pctlead,\n{mavgs}\nFROM {view}",
        f"SELECT {keep}, pctlead,\n{slopes}\nFROM {view}",
        f"SELECT {columns} FROM {view} WHERE _tl_block = _tl_own_block",
    ]


def sql_stage_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed by a chain of SQL statements over one rebound view."""
    view = _view("tab")
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    return sql_stages(block_layout(s, back=11, ahead=1, block_rows=BLOCK_ROWS), feature_statements(view), view)


# DuckDB text of the previous and next closes per symbol.
SQL_LAG_LEAD_VIEW_SQL = f"""WITH s AS ({CURATED_PRICES_SQL})
SELECT symbol, trade_date, close,
  lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS lag1,
  lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS lead1
FROM s"""
