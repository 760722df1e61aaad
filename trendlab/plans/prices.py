"""Jobs over the curated price series: merge, filters, positions, columns.

Each function takes a session and a tables folder and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions import columns as C
from trendlab.operators import aggregates as A
from trendlab.operators import series as O
from trendlab.operators import windows as W
from trendlab.plans.common import BLOCK_ROWS, TEST_PERIOD, curated, date_lit
from trendlab.session import fresh_dir
from trendlab.sources.price_store import merge_downloads, read_prices
from trendlab.sources.prices import CURATED_PRICES_SQL, read_raw_prices
from trendlab.sources.tables import read_table

S = f"WITH s AS ({CURATED_PRICES_SQL})"


def upsert_daily_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated series: one row per symbol and day, the latest fetched version.

    The downloads are merged into the price store at ``out_dir``, which keeps what earlier runs loaded and
    takes only batches that are new to it.  Without ``out_dir`` the store is a new one.
    """
    store = out_dir or fresh_dir(spark, "curated_prices")
    merge_downloads(spark, store, read_raw_prices(spark, tables_dir))
    return read_prices(spark, store)


UPSERT_DAILY_PRICES_SQL = f"{S} SELECT * FROM s"


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, first and last date, lowest and highest close per symbol."""
    return A.series_summary(curated(spark, tables_dir), "close")


SERIES_SUMMARY_SQL = f"""{S}
SELECT symbol, count(*) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date,
       min(close) AS min_close, max(close) AS max_close
FROM s GROUP BY symbol"""


def close_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close plus a constant, the day's range and the negated close."""
    s = curated(spark, tables_dir)
    return s.select("symbol", "trade_date", "close",
                    (F.col("close") + 1.1).alias("close_plus"),
                    (F.col("high") - F.col("low")).alias("day_range"),
                    (-F.col("close")).alias("neg_close"))


CLOSE_ARITHMETIC_SQL = f"""{S}
SELECT symbol, trade_date, close, close + 1.1 AS close_plus, high - low AS day_range, -close AS neg_close FROM s"""


def constant_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constant 1.1 on rows with a close."""
    s = curated(spark, tables_dir)
    return s.select("symbol", "trade_date", "close", C.constant_where_present("close", 1.1).alias("c"))


CONSTANT_COLUMN_SQL = f"""{S}
SELECT symbol, trade_date, close, CASE WHEN close IS NOT NULL THEN 1.1 END AS c FROM s"""


PRICE_ROW = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "adj_close")


def filter_close_above(spark: SparkSession, tables_dir: str, bound: float = 2000.0) -> DataFrame:
    """Rows whose close is strictly above ``bound``."""
    return curated(spark, tables_dir).where(F.col("close") > bound).select(*PRICE_ROW)


FILTER_CLOSE_ABOVE_SQL = f"""{S}
SELECT symbol, trade_date, open, high, low, close, volume, adj_close FROM s WHERE close > 2000.0"""


def filter_date_from(spark: SparkSession, tables_dir: str, start: str = "2016-09-22") -> DataFrame:
    """Rows on or after ``start``."""
    s = curated(spark, tables_dir)
    return s.where(F.col("trade_date") >= date_lit(start)).select("symbol", "trade_date", "close")


FILTER_DATE_FROM_SQL = f"""{S}
SELECT symbol, trade_date, close FROM s WHERE trade_date >= DATE '2016-09-22'"""


def filter_date_between(spark: SparkSession, tables_dir: str, start: str = "2016-01-01",
                        end: str = "2016-01-09") -> DataFrame:
    """Rows in the closed range ``[start, end]``."""
    s = curated(spark, tables_dir)
    return s.where(F.col("trade_date").between(date_lit(start), date_lit(end))).select(
        "symbol", "trade_date", "close")


FILTER_DATE_BETWEEN_SQL = f"""{S}
SELECT symbol, trade_date, close FROM s WHERE trade_date BETWEEN DATE '2016-01-01' AND DATE '2016-01-09'"""


def filter_date_open(spark: SparkSession, tables_dir: str, start: str = "2015-01-01",
                     end: str = "2016-01-01") -> DataFrame:
    """Rows strictly between ``start`` and ``end``."""
    s = curated(spark, tables_dir)
    s = s.where(F.col("trade_date") > date_lit(start)).where(F.col("trade_date") < date_lit(end))
    return s.select("symbol", "trade_date", "close")


FILTER_DATE_OPEN_SQL = f"""{S}
SELECT symbol, trade_date, close FROM s WHERE trade_date > DATE '2015-01-01' AND trade_date < DATE '2016-01-01'"""


def rows_on_last_day_before(spark: SparkSession, tables_dir: str, cutoff: str = "2016-01-01") -> DataFrame:
    """Rows dated on the latest trading day before ``cutoff`` in the whole table."""
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    return A.scalar_cutoff_rows(s, "trade_date", cutoff)


ROWS_ON_LAST_DAY_BEFORE_SQL = f"""{S}
SELECT symbol, trade_date, close FROM s
WHERE trade_date = (SELECT max(trade_date) FROM s WHERE trade_date < DATE '2016-01-01')"""


def threshold_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``little`` below 100, ``big`` from 100."""
    s = curated(spark, tables_dir)
    return s.select("symbol", "trade_date", "close", C.categorize("close", 100).alias("category"))


THRESHOLD_CATEGORY_SQL = f"""{S}
SELECT symbol, trade_date, close,
       CASE WHEN close < 100 THEN 'little' WHEN close >= 100 THEN 'big' END AS category FROM s"""


def sort_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows in symbol, then date order."""
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    return O.sort_series(s)


SORT_BY_DATE_SQL = f"""{S}
SELECT symbol, trade_date, close FROM s ORDER BY symbol COLLATE "C", trade_date"""


def first_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows of every series, with their 1-based position."""
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    return O.first_rows(s, n, pos_col="pos")


def _numbered(where: str, extra: str = "") -> str:
    return f"""{S}, p AS (
  SELECT symbol, trade_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn,
         count(*) OVER (PARTITION BY symbol) AS size
  FROM s)
SELECT symbol, trade_date, close{extra} FROM p WHERE {where}"""


FIRST_ROWS_SQL = _numbered("rn <= 3", ", CAST(rn AS INTEGER) AS pos")


def last_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest row of every series."""
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    return O.last_rows(s, 1)


LAST_ROWS_SQL = _numbered("rn = size")


def drop_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row but each series' first."""
    return O.drop_first(curated(spark, tables_dir).select("symbol", "trade_date", "close"), 1)


DROP_FIRST_SQL = _numbered("rn > 1")


def drop_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row but each series' last."""
    return O.drop_last(curated(spark, tables_dir).select("symbol", "trade_date", "close"), 1)


DROP_LAST_SQL = _numbered("rn < size")


def trim_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row but each series' first and last."""
    return O.trim_ends(curated(spark, tables_dir).select("symbol", "trade_date", "close"), 1, 1)


TRIM_ENDS_SQL = _numbered("rn > 1 AND rn < size")


def slice_rows(spark: SparkSession, tables_dir: str, start: int = 0, stop: int = 2) -> DataFrame:
    """Rows at zero-based positions ``start`` to ``stop - 1`` of every series."""
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    return O.slice_rows(s, start, stop, idx_col="idx")


SLICE_ROWS_SQL = _numbered("rn - 1 >= 0 AND rn - 1 < 2", ", CAST(rn - 1 AS INTEGER) AS idx")


def column_to_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's closes over the test year as one date-ordered array."""
    s = curated(spark, tables_dir)
    return A.collect_ordered(s, "close", *TEST_PERIOD, name="closes", count_name="n_days")


COLUMN_TO_ARRAY_SQL = f"""{S}
SELECT symbol, list(close ORDER BY trade_date) AS closes, CAST(count(*) AS INTEGER) AS n_days
FROM s WHERE trade_date >= DATE '2016-01-01' AND trade_date < DATE '2017-01-01' GROUP BY symbol"""


def constant_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal array [1, 2, 3] on every row."""
    s = curated(spark, tables_dir)
    return s.select("symbol", "trade_date", "close", C.constant_array([1, 2, 3]).alias("consts"))


CONSTANT_ARRAY_SQL = f"""{S}
SELECT symbol, trade_date, close, [1, 2, 3]::INTEGER[] AS consts FROM s"""


def numeric_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close truncated to a 32-bit integer and volume as a double; null where a cast fails."""
    s = curated(spark, tables_dir)
    return s.select("symbol", "trade_date", C.truncate_to_int("close").alias("close_int"),
                    C.to_double("volume").alias("volume_double"))


NUMERIC_CASTS_SQL = f"""{S}
SELECT symbol, trade_date, TRY_CAST(trunc(close) AS INTEGER) AS close_int, CAST(volume AS DOUBLE) AS volume_double
FROM s"""


def pack_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 1 and 2 of each curated row as a value, a struct and a text array."""
    s = curated(spark, tables_dir)
    first, pair, text = C.pack(s, [1, 2])
    return s.select("symbol", first.alias("first"), pair.alias("pair"), text.alias("pair_text"))


PACK_BY_POSITION_SQL = f"""{S}
SELECT symbol, trade_date AS first, {{'trade_date': trade_date, 'open': open}} AS pair,
  [strftime(trade_date, '%Y-%m-%d'), CAST(open AS VARCHAR)] AS pair_text
FROM s"""


def nested_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A struct of symbol and name beside the ticker id."""
    tickers = read_table(spark, tables_dir, "tickers")
    return C.nest(tickers, "listing", ["symbol", "name"], keep=["ticker_id"])


NESTED_RECORDS_SQL = """
SELECT {'symbol': symbol, 'name': name} AS listing, ticker_id FROM tickers"""


def split_days(spark: SparkSession, tables_dir: str, low: float = 0.45, high: float = 0.55,
               adj_low: float = 0.8, adj_high: float = 1.25) -> DataFrame:
    """Days that look like a 2-for-1 split: the close falls to about half of the
    previous row's close while the adjusted close stays about level.

    Returns on such days are artefacts of the unadjusted close; the list lets a
    user drop them or switch those series to adjusted prices.
    """
    s = curated(spark, tables_dir).select("symbol", "trade_date", "close", "adj_close")
    s = W.with_lag(W.with_lag(s, "close", 1, "prev_close", block_rows=BLOCK_ROWS),
                   "adj_close", 1, "prev_adj_close", block_rows=BLOCK_ROWS)
    close_ratio = F.try_divide(F.col("close"), F.col("prev_close"))
    adj_ratio = F.try_divide(F.col("adj_close"), F.col("prev_adj_close"))
    out = s.withColumns({"close_ratio": close_ratio, "adj_ratio": adj_ratio})
    out = out.where(F.col("close_ratio").between(low, high) & F.col("adj_ratio").between(adj_low, adj_high))
    return out.select("symbol", "trade_date", "prev_close", "close", "close_ratio", "prev_adj_close", "adj_close",
                      "adj_ratio")


SPLIT_DAYS_SQL = f"""{S},
l AS (SELECT symbol, trade_date, close, adj_close,
        lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close,
        lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_adj_close
      FROM s),
r AS (SELECT *, close / NULLIF(prev_close, 0) AS close_ratio, adj_close / NULLIF(prev_adj_close, 0) AS adj_ratio
      FROM l)
SELECT symbol, trade_date, prev_close, close, close_ratio, prev_adj_close, adj_close, adj_ratio FROM r
WHERE close_ratio BETWEEN 0.45 AND 0.55 AND adj_ratio BETWEEN 0.8 AND 1.25"""
