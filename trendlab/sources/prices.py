"""The curated daily price series.

Raw downloads repeat days: an index may be fetched in full again and again,
later files restate adjusted closes and correct closes and volumes.  The
curated series keeps, for every (symbol, trade_date), the row with the
greatest ``fetched_at``.  Rows equal in symbol, trade_date and fetched_at are
copies, so the choice among them does not matter.

The merge is one grouped aggregate of ``max_by`` per column.  Spark plans it
as a partial (map-side) hash aggregate, so the many copies of a heavily
re-downloaded symbol collapse before the shuffle and no key can swamp one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.sources.tables import read_table

PRICE_KEY = ("symbol", "trade_date")
PRICE_VALUES = ("open", "high", "low", "close", "volume", "adj_close", "batch_id")
CURATED_COLUMNS = PRICE_KEY + PRICE_VALUES + ("fetched_at",)
TASK_ROWS = 500_000


def latest_version(
    df: DataFrame,
    keys: Sequence[str] = PRICE_KEY,
    version: str = "fetched_at",
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``version``."""
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys and c != version]
    aggs = [F.max_by(c, version).alias(c) for c in values]
    return df.groupBy(*keys).agg(*aggs, F.max(version).alias(version))


def in_small_parts(raw: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The rows dealt by symbol and day, so that a task merges about ``task_rows`` of them however many there are.

    Otherwise a merge holds the rows of a whole input split in memory.  Up to four such parts stay as they are.
    """
    parts = -(-raw.count() // task_rows)
    least = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(max(parts, least), *PRICE_KEY) if parts > 4 else raw


def curate_prices(raw: DataFrame) -> DataFrame:
    """Merge raw price downloads into the curated series S, newest fetch winning."""
    merged = latest_version(raw, PRICE_KEY, "fetched_at", PRICE_VALUES)
    return merged.select(*CURATED_COLUMNS)


def upsert(current: DataFrame, downloads: DataFrame) -> DataFrame:
    """Merge new raw ``downloads`` into a ``current`` curated table.

    A stored row is replaced only by a row fetched later; merging the same
    downloads twice, or in any order, gives the same table.
    """
    incoming = downloads.select(*CURATED_COLUMNS)
    return curate_prices(current.select(*CURATED_COLUMNS).unionByName(incoming))


def read_raw_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_prices")


def read_curated_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated series S from the ``daily_prices`` table of ``tables_dir``."""
    return curate_prices(read_raw_prices(spark, tables_dir))


# DuckDB text of the same merge, used by the tests as an independent oracle.
CURATED_PRICES_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume, adj_close, batch_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, batch_id) AS rn
  FROM daily_prices
) WHERE rn = 1
"""
