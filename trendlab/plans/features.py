"""Jobs that derive series features, labels and feature vectors.

All windows run on whole series before any date filter, so the first rows of a
period keep their history and the last training return may read the first
close after the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions import columns as C
from trendlab.operators import aggregates as A
from trendlab.operators import features as V
from trendlab.operators import labels as L
from trendlab.operators import windows as W
from trendlab.operators.backtest import slope_rule
from trendlab.plans.common import (
    ANCHORED_FEATURES_CTES,
    BLOCK_ROWS,
    CONVENTIONAL_FEATURES_CTES,
    TEST_PERIOD,
    TRAIN_PERIOD,
    curated,
    feature_table,
)
from trendlab.plans.prices import S
from trendlab.sources.tables import write_table
from trendlab.session import fresh_dir

SLOPES = ", ".join(W.SLOPE_COLUMNS)


def _closes(spark, tables_dir):
    return curated(spark, tables_dir).select("symbol", "trade_date", "close")


def trend_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-day return and the eight anchored slopes for every symbol and day,
    written as a table and read back."""
    path = fresh_dir(spark, "trend_features", out_dir)
    write_table(feature_table(spark, tables_dir), path)
    return spark.read.parquet(path)


def adjusted_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table on adjusted closes, where splits and dividends do not
    show up as jumps in the return and the slopes."""
    f = feature_table(spark, tables_dir, price="adj_close")
    return f.withColumnRenamed("close", "adj_close")


def lag_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous row's close per symbol."""
    return W.with_lag(_closes(spark, tables_dir), "close", 1, "lag1", block_rows=BLOCK_ROWS)


LAG_CLOSE_SQL = f"""{S}
SELECT symbol, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS lag1 FROM s"""


def lead_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next row's close per symbol."""
    return W.with_lead(_closes(spark, tables_dir), "close", 1, "lead1", block_rows=BLOCK_ROWS)


LEAD_CLOSE_SQL = f"""{S}
SELECT symbol, trade_date, close, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS lead1 FROM s"""


def forward_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day percentage return per symbol."""
    return W.with_forward_return(_closes(spark, tables_dir), block_rows=BLOCK_ROWS)


FORWARD_RETURN_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, close, pctlead FROM f"""


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close over each row and the three before it."""
    return W.with_moving_average(_closes(spark, tables_dir), "close", 3, "mvgavg", block_rows=BLOCK_ROWS)


MOVING_AVERAGE_SQL = f"""{S}
SELECT symbol, trade_date, close,
  avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mvgavg
FROM s"""


def moving_average_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mavg2 to mavg9 of close per symbol."""
    return W.with_moving_averages(_closes(spark, tables_dir), block_rows=BLOCK_ROWS)


MOVING_AVERAGE_BANK_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, close, mavg2, mavg3, mavg4, mavg5, mavg6, mavg7, mavg8, mavg9 FROM m"""


def slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional slopes: each average against its own previous value."""
    out = W.with_slopes(_closes(spark, tables_dir), anchor=None, block_rows=BLOCK_ROWS)
    return out.select("symbol", "trade_date", *W.SLOPE_COLUMNS)


SLOPES_SQL = f"""WITH {CONVENTIONAL_FEATURES_CTES}
SELECT symbol, trade_date, {SLOPES} FROM f"""


def anchored_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchored slopes: slopes four to nine take the three-row average as current term."""
    out = W.with_slopes(_closes(spark, tables_dir), anchor=3, block_rows=BLOCK_ROWS)
    return out.select("symbol", "trade_date", *W.SLOPE_COLUMNS)


ANCHORED_SLOPES_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, {SLOPES} FROM f"""


def long_trailing_mean(spark: SparkSession, tables_dir: str, preceding: int = 6300) -> DataFrame:
    """Mean next-day return over each row and the ``preceding`` rows before it."""
    out = W.with_returns_and_trailing_mean(_closes(spark, tables_dir), "close", preceding,
                                           block_rows=BLOCK_ROWS)
    return out.select("symbol", "trade_date", "pctlead", "avgpctlead")


LONG_TRAILING_MEAN_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, pctlead,
  avg(pctlead) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6300 PRECEDING AND CURRENT ROW) AS avgpctlead
FROM f"""


def period_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean next-day return per symbol over the training period."""
    return A.period_mean(feature_table(spark, tables_dir), "pctlead", *TRAIN_PERIOD)


PERIOD_MEAN_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol,
  avg(pctlead) FILTER (WHERE trade_date >= DATE '1986-01-01' AND trade_date < DATE '2016-01-01') AS mean_pctlead,
  count(pctlead) FILTER (WHERE trade_date >= DATE '1986-01-01' AND trade_date < DATE '2016-01-01') AS n
FROM f GROUP BY symbol"""


def value_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2016-01-01",
                preceding: int = 6300) -> DataFrame:
    """Each symbol's trailing mean return on its last trading day before ``cutoff``."""
    trailing = W.with_returns_and_trailing_mean(_closes(spark, tables_dir), "close", preceding,
                                                block_rows=BLOCK_ROWS)
    return A.value_as_of(trailing, "avgpctlead", cutoff)


VALUE_AS_OF_SQL = f"""WITH {ANCHORED_FEATURES_CTES},
t AS (SELECT symbol, trade_date,
  avg(pctlead) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6300 PRECEDING AND CURRENT ROW) AS a
  FROM f),
last AS (SELECT symbol, max(trade_date) FILTER (WHERE trade_date < DATE '2016-01-01') AS d FROM t GROUP BY symbol)
SELECT last.symbol, last.d AS as_of_date, t.a AS avgpctlead
FROM last LEFT JOIN t ON t.symbol = last.symbol AND t.trade_date = last.d"""


def attach_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its symbol's training-period mean return."""
    f = feature_table(spark, tables_dir).select("symbol", "trade_date", "pctlead")
    stats = A.period_mean(f, "pctlead", *TRAIN_PERIOD, name="boundary").drop("n")
    return A.attach_statistic(f, stats)


ATTACH_STATISTIC_SQL = f"""WITH {ANCHORED_FEATURES_CTES},
b AS (SELECT symbol, avg(pctlead) FILTER (WHERE trade_date >= DATE '1986-01-01' AND trade_date < DATE '2016-01-01') AS boundary
      FROM f GROUP BY symbol)
SELECT f.symbol, f.trade_date, f.pctlead, b.boundary FROM f JOIN b USING (symbol)"""


def label_by_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.0 when the next-day return is positive, 0.0 when not, null when unknown."""
    f = feature_table(spark, tables_dir).select("symbol", "trade_date", "pctlead")
    return L.with_label(f, "pctlead", 0.0)


_LABEL_BY_SIGN = "CASE WHEN pctlead > 0 THEN 1.0 WHEN pctlead <= 0 THEN 0.0 END"
LABEL_BY_SIGN_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, pctlead, {_LABEL_BY_SIGN} AS label FROM f"""


def label_by_period_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label against the symbol's training-period mean return, on 32-bit returns."""
    f = feature_table(spark, tables_dir).select("symbol", "trade_date", "pctlead")
    return L.label_by_period_mean(f, "pctlead", *TRAIN_PERIOD, float32=True)


LABEL_BY_PERIOD_MEAN_SQL = f"""WITH {ANCHORED_FEATURES_CTES},
b AS (SELECT symbol, avg(pctlead) FILTER (WHERE trade_date >= DATE '1986-01-01' AND trade_date < DATE '2016-01-01') AS threshold
      FROM f GROUP BY symbol)
SELECT f.symbol, f.trade_date, f.pctlead, b.threshold,
  CASE WHEN CAST(CAST(f.pctlead AS FLOAT) AS DOUBLE) > b.threshold THEN 1.0
       WHEN CAST(CAST(f.pctlead AS FLOAT) AS DOUBLE) <= b.threshold THEN 0.0 END AS label
FROM f JOIN b USING (symbol)"""


def label_by_trailing_mean(spark: SparkSession, tables_dir: str, cutoff: str = "2016-01-01",
                           preceding: int = 6300) -> DataFrame:
    """Label against the symbol's trailing mean return as of the day before ``cutoff``."""
    f = feature_table(spark, tables_dir).select("symbol", "trade_date", "pctlead")
    out = L.label_by_trailing_mean(f, "pctlead", cutoff, preceding, float32=True, block_rows=BLOCK_ROWS)
    return out.select("symbol", "trade_date", "pctlead", "threshold", "label")


LABEL_BY_TRAILING_MEAN_SQL = f"""WITH {ANCHORED_FEATURES_CTES},
t AS (SELECT symbol, trade_date,
  avg(pctlead) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6300 PRECEDING AND CURRENT ROW) AS a
  FROM f),
b AS (SELECT symbol, arg_max(a, trade_date) FILTER (WHERE trade_date < DATE '2016-01-01') AS threshold
      FROM t GROUP BY symbol)
SELECT f.symbol, f.trade_date, f.pctlead, b.threshold,
  CASE WHEN CAST(CAST(f.pctlead AS FLOAT) AS DOUBLE) > b.threshold THEN 1.0
       WHEN CAST(CAST(f.pctlead AS FLOAT) AS DOUBLE) <= b.threshold THEN 0.0 END AS label
FROM f JOIN b USING (symbol)"""


def flip_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign labels with 1 flipped to 0 and anything else to 1."""
    out = label_by_sign(spark, tables_dir)
    return out.select("symbol", "trade_date", "label", C.flip_label("label").alias("flipped"))


FLIP_LABEL_SQL = f"""WITH {ANCHORED_FEATURES_CTES}, l AS (SELECT symbol, trade_date, {_LABEL_BY_SIGN} AS label FROM f)
SELECT symbol, trade_date, label, CASE WHEN label = 1 THEN 0.0 WHEN label IS NOT NULL THEN 1.0 END AS flipped FROM l"""


def label_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign labels named positive or negative."""
    out = label_by_sign(spark, tables_dir)
    return out.select("symbol", "trade_date", "label", C.label_name("label").alias("name"))


LABEL_NAME_SQL = f"""WITH {ANCHORED_FEATURES_CTES}, l AS (SELECT symbol, trade_date, {_LABEL_BY_SIGN} AS label FROM f)
SELECT symbol, trade_date, label,
  CASE WHEN label = 1 THEN 'positive' WHEN label IS NOT NULL THEN 'negative' END AS name FROM l"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight anchored slopes as one dense vector per day."""
    f = feature_table(spark, tables_dir)
    return V.with_features(f, W.SLOPE_COLUMNS).select("symbol", "trade_date", "features")


def vector_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short slopes wrapped as one-element arrays of vectors."""
    f = feature_table(spark, tables_dir)
    f = V.with_vector_array(f, ["slp2"], "wrapped1")
    f = V.with_vector_array(f, ["slp2", "slp3"], "wrapped2")
    return f.select("symbol", "trade_date", "wrapped1", "wrapped2")


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows tagged train or test by date, after the features are computed."""
    f = feature_table(spark, tables_dir)
    return V.split_by_time(f, TRAIN_PERIOD, TEST_PERIOD).select("symbol", "trade_date", "pctlead", "slp2", "split")


TIME_SPLIT_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, pctlead, slp2,
  CASE WHEN trade_date >= DATE '2016-01-01' AND trade_date < DATE '2017-01-01' THEN 'test' ELSE 'train' END AS split
FROM f WHERE trade_date >= DATE '1986-01-01' AND trade_date < DATE '2017-01-01'"""


def labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete sign-label and feature-vector observations."""
    f = V.with_features(L.with_label(feature_table(spark, tables_dir), "pctlead", 0.0))
    return V.labeled_points(f, keep=["symbol", "trade_date"])


def filter_conjunction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the slope rule called up that did rise."""
    f = feature_table(spark, tables_dir).withColumn("prediction", slope_rule("slp2"))
    out = f.where((F.col("prediction") == 1.0) & (F.col("pctlead") > 0))
    return out.select("symbol", "trade_date", "pctlead", "prediction")


FILTER_CONJUNCTION_SQL = f"""WITH {ANCHORED_FEATURES_CTES},
r AS (SELECT symbol, trade_date, pctlead, CASE WHEN slp2 > 0 THEN 1.0 WHEN slp2 <= 0 THEN 0.0 END AS prediction FROM f)
SELECT * FROM r WHERE prediction = 1.0 AND pctlead > 0"""


def regression_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training-period return, two slopes, the return as target and wrapped slope vectors,
    written as a table and read back."""
    f = feature_table(spark, tables_dir)
    f = f.where(A.in_period("trade_date", *TRAIN_PERIOD))
    f = f.withColumn("yval", F.col("pctlead"))
    f = V.with_vector_array(f, ["slp2", "slp3"], "features")
    out = f.select("symbol", "trade_date", "pctlead", "slp2", "slp3", "yval", "features")
    path = fresh_dir(spark, "regression_dataset", out_dir)
    write_table(out, path)
    return spark.read.parquet(path)


REGRESSION_DATASET_SCALARS_SQL = f"""WITH {ANCHORED_FEATURES_CTES}
SELECT symbol, trade_date, pctlead, slp2, slp3, pctlead AS yval FROM f
WHERE trade_date >= DATE '1986-01-01' AND trade_date < DATE '2016-01-01'"""
