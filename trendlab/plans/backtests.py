"""Model backtests: fit on a training period, score a test period, report.

The flow of every backtest:

1. merge the downloads into the curated series and compute the return and
   slopes on whole series;
2. label every row (sign, training-period mean or trailing mean), narrowing
   returns and features to 32-bit floats where the run asks for it;
3. fit one pooled model on the complete training rows of all symbols
   and save it, then load it back for scoring;
4. score the test rows that have features (the newest row of a series has no
   label but is scored), keep the scored table once, and derive from it both
   the per-symbol report and the daily detail.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendlab.operators import backtest as B
from trendlab.operators import features as V
from trendlab.operators import labels as L
from trendlab.operators import models as M
from trendlab.operators.aggregates import in_period, series_summary
from trendlab.operators.windows import SLOPE_COLUMNS, with_trend_features
from trendlab.plans.common import BLOCK_ROWS, TEST_PERIOD, TRAIN_PERIOD, curated, feature_table
from trendlab.plans.ingest import ingest_price_files
from trendlab.session import fresh_dir, materialize
from trendlab.sources.tables import write_table

log = logging.getLogger(__name__)

REPORT = ("symbol",) + B.REPORT_COLUMNS


@dataclass
class Backtest:
    """Outputs of one backtest run, all derived from one scored table."""

    model: object
    n_train: int
    scored: DataFrame | None
    report: DataFrame | None
    daily: DataFrame | None
    model_path: str
    features: DataFrame


def _summary(spark: SparkSession, tables_dir: str, show: bool) -> None:
    if show:
        summary = series_summary(curated(spark, tables_dir), "close").orderBy("symbol")
        print(*summary.columns, sep="\t")
        for row in summary.toLocalIterator():
            print(*row, sep="\t")


def logistic_backtest(spark: SparkSession, tables_dir: str, threshold: str = "period",
                      train=TRAIN_PERIOD, test=TEST_PERIOD, max_iter: int = 1234, reg: float = 0.01,
                      trailing_rows: int = 6300, float32: bool = True, out_dir: str | None = None,
                      show_summary: bool = False, score: bool = True) -> Backtest:
    """Pooled logistic backtest with labels against a per-symbol boundary.

    ``threshold`` is ``"period"`` (mean return over the training period),
    ``"trailing"`` (trailing mean over ``trailing_rows + 1`` rows as of the day
    before the test period) or ``"zero"`` (the sign of the return).  With
    ``score=False`` only the model is fitted and saved; the scored table,
    report and daily detail are left empty.
    """
    _summary(spark, tables_dir, show_summary)
    f = materialize(feature_table(spark, tables_dir))
    if threshold == "period":
        labeled = L.label_by_period_mean(f, "pctlead", *train, float32=float32)
    elif threshold == "trailing":
        labeled = L.label_by_trailing_mean(f, "pctlead", test[0], trailing_rows, float32=float32,
                                           block_rows=BLOCK_ROWS)
    elif threshold == "zero":
        labeled = L.with_label(f, "pctlead", 0.0, float32=float32)
    else:
        raise ValueError(f"unknown threshold {threshold!r}")
    data = V.with_features(labeled, SLOPE_COLUMNS, float32=float32)
    train_rows = V.labeled_points(data.where(in_period("trade_date", *train)))
    model_path = fresh_dir(spark, "logistic_model", out_dir)
    write_table(M.fit_exact_logistic(train_rows, max_iter=max_iter, reg=reg), model_path)
    model = M.load_coefficients(spark, model_path)
    n_train = model["n_train"]
    log.info("logistic backtest: %d training rows, model saved at %s", n_train, model_path)
    if not score:
        return Backtest(model, n_train, None, None, None, model_path, f)
    scored = materialize(M.score_exact_logistic(model, data.where(in_period("trade_date", *test))))
    report = B.backtest_report(scored, "classifier").select(*REPORT)
    daily = B.with_effectiveness(scored, "classifier").select(
        "symbol", "trade_date", "close", "pctlead", "effectiveness", "label", "prediction")
    return Backtest(model, n_train, scored, report, daily, model_path, f)


def linear_backtest_run(spark: SparkSession, tables_dir: str, train=TRAIN_PERIOD, test=TEST_PERIOD,
                        max_iter: int = 1234, reg: float = 0.01, float32: bool = True,
                        out_dir: str | None = None) -> Backtest:
    """Pooled ridge regression of the raw return on the slopes; report as a regressor."""
    f = materialize(feature_table(spark, tables_dir))
    data = V.with_features(f.withColumn("label", F.col("pctlead")), SLOPE_COLUMNS, float32=float32)
    train_rows = V.labeled_points(data.where(in_period("trade_date", *train)))
    n_train = train_rows.count()
    model_path = fresh_dir(spark, "linear_model", out_dir)
    M.save_model(M.fit_linear(train_rows, max_iter=max_iter, reg=reg), model_path)
    model = M.load_linear(model_path)
    scored = materialize(M.score_linear(model, data.where(in_period("trade_date", *test))))
    report = B.backtest_report(scored, "regressor").select(*REPORT)
    daily = B.with_effectiveness(scored, "regressor").select(
        "symbol", "trade_date", "close", "pctlead", "effectiveness", "label", "prediction")
    return Backtest(model, n_train, scored, report, daily, model_path, f)


def period_mean_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: pooled logistic model, labels against each symbol's training mean.

    The series summary is printed before training.
    """
    return logistic_backtest(spark, tables_dir, "period", show_summary=True).report


def period_mean_backtest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily detail of the flagship backtest."""
    return logistic_backtest(spark, tables_dir, "period").daily


def trailing_mean_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled logistic backtest with labels against each symbol's 25-year trailing mean."""
    return logistic_backtest(spark, tables_dir, "trailing").report


def linear_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled ridge backtest report."""
    return linear_backtest_run(spark, tables_dir).report


def linear_backtest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily detail of the ridge backtest."""
    return linear_backtest_run(spark, tables_dir).daily


def logistic_fit(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Pooled logistic model of the sign label on the eight slopes: one coefficient row.

    The row is saved at ``model_path``, by default a new folder, for scoring jobs to load.
    """
    f = L.with_label(feature_table(spark, tables_dir), "pctlead", 0.0)
    train_rows = V.labeled_points(V.with_features(f).where(in_period("trade_date", *TRAIN_PERIOD)))
    path = model_path or fresh_dir(spark, "logistic_model")
    write_table(M.fit_exact_logistic(train_rows), path)
    return spark.read.parquet(path)


def saved_sign_model(spark: SparkSession, tables_dir: str, model_path: str | None) -> Row:
    """The model that an earlier :func:`logistic_fit` saved at ``model_path``; without a path it is fitted first."""
    if model_path is None:
        model_path = fresh_dir(spark, "logistic_model")
        logistic_fit(spark, tables_dir, model_path)
    return M.load_coefficients(spark, model_path)


def logistic_score(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Test-year rows scored by the saved pooled logistic model."""
    model = saved_sign_model(spark, tables_dir, model_path)
    data = V.with_features(feature_table(spark, tables_dir)).where(in_period("trade_date", *TEST_PERIOD))
    scored = M.score_exact_logistic(model, data)
    return scored.select("symbol", "trade_date", "features", "raw_prediction", "probability", "prediction")


def score_price_files(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Up or down calls for every day of the series delivered as price files, by a saved model.

    Nothing is fitted on these series; ``model_path`` is where :func:`logistic_fit` saved its model.
    Days without all eight slopes have no call.
    """
    model = saved_sign_model(spark, tables_dir, model_path)
    closes = ingest_price_files(spark, tables_dir).select("symbol", "trade_date", "close")
    margin = M.logistic_margin(model, [F.col(c) for c in SLOPE_COLUMNS])
    rows = with_trend_features(closes, anchor=3, block_rows=BLOCK_ROWS).withColumn("margin", margin)
    return rows.where("margin is not null").select(
        "symbol", "trade_date", "close", M.probability(F.col("margin")).alias("probability_up"),
        (F.col("margin") > 0).cast("double").alias("prediction"))


def linear_fit(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Pooled ridge model of the return on the 32-bit slopes: one coefficient row.

    The model is saved at ``model_path``, by default a new folder, for scoring jobs to load.
    """
    f = feature_table(spark, tables_dir).withColumn("label", F.col("pctlead"))
    train_rows = materialize(V.labeled_points(
        V.with_features(f, float32=True).where(in_period("trade_date", *TRAIN_PERIOD))))
    model = M.fit_linear(train_rows)
    M.save_model(model, model_path or fresh_dir(spark, "linear_model"))
    return M.coefficients_row(spark, model, train_rows.count())


def linear_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-year rows with the ridge model's predicted return."""
    return linear_backtest_run(spark, tables_dir).scored.select(
        "symbol", "trade_date", "close", "pctlead", "prediction")


def sign_classifier(spark: SparkSession, tables_dir: str, max_iter: int = 10) -> DataFrame:
    """Ten-iteration logistic model on one year of sign labels, scoring the next year's first days."""
    f = L.with_label(feature_table(spark, tables_dir), "pctlead", 0.0)
    data = materialize(V.with_features(f))
    d = F.col("trade_date")
    train_rows = V.labeled_points(data.where((d > F.lit("2015-01-01").cast("date"))
                                             & (d < F.lit("2016-01-01").cast("date"))))
    model = M.fit_logistic(train_rows, max_iter=max_iter, tol=1e-6)
    test_rows = data.where((d > F.lit("2016-01-01").cast("date")) & (d < F.lit("2016-01-09").cast("date")))
    scored = M.score_logistic(model, test_rows)
    return scored.select("symbol", "trade_date", "label", "features", "raw_prediction", "probability",
                         "prediction")


def latest_day_prediction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """An up or down call for the day after each symbol's newest trading day.

    The newest row per symbol is one grouped ``max`` of a (date, values) struct,
    a partial aggregate; its slopes are scored with the flagship model's saved
    coefficients.  A newest row with a missing slope gets a null call.
    """
    run = logistic_backtest(spark, tables_dir, "period", out_dir=out_dir, score=False)
    f = run.features
    newest = f.groupBy("symbol").agg(F.max(F.struct("trade_date", "close", *SLOPE_COLUMNS)).alias("r"))
    newest = newest.select("symbol", "r.*")
    margin = M.logistic_margin(run.model, [F.col(c).cast("float").cast("double") for c in SLOPE_COLUMNS])
    return newest.select("symbol", "trade_date", "close", M.probability(margin).alias("probability_up"),
                         F.when(margin.isNotNull(), (margin > 0).cast("double")).alias("prediction"))
