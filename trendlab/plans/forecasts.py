"""Jobs around the linear model's forecasts: its training length, its trades, and what it would have said at the time."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators import features as V
from trendlab.operators import models as M
from trendlab.operators.backtest import trades
from trendlab.operators.known_series import newest_as_known
from trendlab.operators.moments import period_products, ridge, squared_error
from trendlab.operators.windows import MAVG_KS, SLOPE_COLUMNS
from trendlab.plans.backtests import linear_backtest_run, linear_fit
from trendlab.plans.common import TEST_PERIOD, feature_table
from trendlab.session import fresh_dir, materialize
from trendlab.sources.prices import read_raw_prices

LEAST_ROWS = 10


def choose_training_years(spark: SparkSession, tables_dir: str, first_year: int = 2001, last_year: int = 2026, longest: int = 30,
                          reg: float = 0.01, model_path: str | None = None) -> DataFrame:
    """Choose how many years the linear model trains on, by its squared error on years that the fits have not seen.

    Every length is tried for every test year; years after one with fewer than ten rows are left out.  All fits and errors come
    from one pass over the features.  The final model is fitted on the chosen number of years up to the newest day and
    saved at ``model_path``, by default a new folder.
    """
    narrow = [F.col(c).cast("float").cast("double").alias(c) for c in SLOPE_COLUMNS]
    rows = materialize(feature_table(spark, tables_dir).select("trade_date", "pctlead", *narrow))
    years = period_products(rows, F.year("trade_date"), SLOPE_COLUMNS, "pctlead")
    tested = [y for y in range(first_year, last_year + 1) if y in years and y - 1 in years and years[y - 1][0, 0] >= LEAST_ROWS]
    n_scored = int(sum(years[y][0, 0] for y in tested))
    errors = {}
    for length in range(1, longest + 1):
        fits = {y: ridge(sum(years[x] for x in range(y - length, y) if x in years), reg) for y in tested}
        errors[length] = sum(squared_error(years[y], fits[y]) for y in tested) / n_scored if n_scored else None
    best = min(errors, key=lambda length: (errors[length], length)) if n_scored else None
    if best:
        newest = rows.agg(F.max("trade_date")).first()[0]
        recent = rows.where(F.col("trade_date") > F.add_months(F.lit(newest), -12 * best)).withColumn("label", F.col("pctlead"))
        model = M.fit_linear(V.labeled_points(V.with_features(recent, float32=True)), reg=reg)
        M.save_model(model, model_path or fresh_dir(spark, "linear_model"))
    return spark.createDataFrame([(length, n_scored, error, length == best) for length, error in errors.items()],
                                 "train_years int, n_scored bigint, mean_sq_error double, chosen boolean")


def trade_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades that following the linear model's daily calls from 2016 on comes to, each with its result."""
    return trades(linear_backtest_run(spark, tables_dir, test=(TEST_PERIOD[0], "9999-12-31")).scored)


def _newest_slope(k: int, anchor: int = 3) -> Column:
    """Slope ``k`` of the newest day, from the closes of the last days, newest first."""

    def mean(first: int, rows: int) -> Column:
        there = F.filter(F.slice("closes", first, rows), lambda c: c.isNotNull())
        return F.try_divide(F.aggregate(there, F.lit(0.0), lambda a, c: a + c), F.size(there))

    now = mean(1, min(k, anchor) + 1)
    return F.try_divide(now - mean(2, k + 1), now)


def _forecast(model: LinearRegressionModel, slopes: list[Column]) -> Column:
    weights = {"intercept": float(model.intercept), "coefficients": [float(b) for b in model.coefficients]}
    return M.logistic_margin(weights, [s.cast("float").cast("double") for s in slopes])


def forecast_ledger(spark: SparkSession, tables_dir: str, model_path: str | None = None, start: str = TEST_PERIOD[0]) -> DataFrame:
    """The next-day forecasts a saved linear model would have made as prices arrived, beside those made in hindsight.

    Whenever a download gives a symbol a newer last day, that day gets a forecast from what was known then; files that arrive
    later never change it.  ``model_path`` is where :func:`linear_fit` saved its model; without a path it is fitted first.
    """
    if model_path is None:
        model_path = fresh_dir(spark, "linear_model")
        linear_fit(spark, tables_dir, model_path)
    model = M.load_linear(model_path)
    known = newest_as_known(read_raw_prices(spark, tables_dir), max(MAVG_KS) + 2).where(F.col("trade_date") >= F.lit(start).cast("date"))
    made = known.select("symbol", "trade_date", "made_at", F.col("closes")[0].alias("close"),
                        _forecast(model, [_newest_slope(k) for k in MAVG_KS]).alias("forecast"))
    today = feature_table(spark, tables_dir).select(
        "symbol", "trade_date", _forecast(model, [F.col(c) for c in SLOPE_COLUMNS]).alias("hindsight"), F.col("pctlead").alias("actual"))
    return made.join(today, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", "made_at", "close", "forecast", "hindsight", "actual")
