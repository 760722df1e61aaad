"""Jobs on what the downloads delivered over time: price versions and missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators.coverage import missing_stretches
from trendlab.plans.common import curated
from trendlab.plans.ingest import INGEST_PRICE_FILES_SQL, ingest_price_files
from trendlab.session import fresh_dir, materialize
from trendlab.sources.price_history import read_history, record_downloads
from trendlab.sources.prices import CURATED_PRICES_SQL, read_raw_prices
from trendlab.sources.tables import read_table


def price_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every daily price, with the time from which until which it was the newest.

    The history at ``out_dir`` keeps what earlier runs recorded and takes only batches that are new to it.  Without
    ``out_dir`` it is a new one.
    """
    store = out_dir or fresh_dir(spark, "price_history")
    record_downloads(spark, store, read_raw_prices(spark, tables_dir))
    return read_history(spark, store)


_VALUES = "open, high, low, close, volume, adj_close"

# DuckDB text of the price versions.
PRICE_VERSIONS_SQL = f"""WITH fetched AS (
  SELECT DISTINCT ON (symbol, trade_date, fetched_at) symbol, trade_date, fetched_at, {_VALUES} FROM daily_prices),
marked AS (
  SELECT *, lag(fetched_at) OVER w IS NULL OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS opens
  FROM fetched WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY fetched_at))
SELECT symbol, trade_date, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at) AS valid_to, {_VALUES}
FROM marked WHERE opens"""


def plan_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is still to be downloaded: stretches of trading days for which a listed instrument has no usable close.

    Both the downloads and the delivered price files count.  A close that is missing or 0 is not usable.
    """
    stored = [rows.select("symbol", "trade_date", "close") for rows in (curated(spark, tables_dir), ingest_price_files(spark, tables_dir))]
    usable = F.coalesce(F.col("close") != 0, F.lit(False))
    have = materialize(stored[0].union(stored[1]).groupBy("symbol", "trade_date").agg(F.max(usable).alias("usable")))
    return missing_stretches(read_table(spark, tables_dir, "tickers"), have)


# DuckDB text of the missing stretches: one row per expected day, then runs of neighbouring days.
PLAN_DOWNLOADS_SQL = f"""WITH stored AS (
  SELECT symbol, trade_date, close FROM ({CURATED_PRICES_SQL})
  UNION ALL SELECT symbol, trade_date, close FROM ({INGEST_PRICE_FILES_SQL})),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS place FROM (SELECT DISTINCT trade_date FROM stored)),
begins AS (SELECT symbol, min(trade_date) AS first_date FROM stored GROUP BY symbol),
expected AS (
  SELECT DISTINCT t.symbol, d.trade_date, d.place
  FROM tickers t LEFT JOIN begins b ON b.symbol = t.symbol
  JOIN days d ON d.trade_date >= coalesce(t.listed_on, b.first_date) AND (t.delisted_on IS NULL OR d.trade_date < t.delisted_on)),
missing AS (
  SELECT *, place - row_number() OVER (PARTITION BY symbol ORDER BY place) AS run FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = e.symbol AND s.trade_date = e.trade_date AND s.close <> 0))
SELECT symbol, min(trade_date) AS from_date, max(trade_date) AS to_date, count(*) AS n_days FROM missing GROUP BY symbol, run"""
