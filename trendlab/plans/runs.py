"""Jobs that run many backtests at once: stored specifications, walk-forward
years and one model per symbol."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.operators import keyed_models as K
from trendlab.operators import labels as L
from trendlab.operators import runs as R
from trendlab.operators.aggregates import in_period
from trendlab.operators.backtest import REPORT_COLUMNS, backtest_report
from trendlab.operators.luck import luck_of_calls
from trendlab.operators.run_fits import fit_logistic_runs
from trendlab.operators.windows import SLOPE_COLUMNS
from trendlab.plans.common import BLOCK_ROWS, TEST_PERIOD, TRAIN_PERIOD, curated, feature_table
from trendlab.session import fresh_dir, materialize, stored
from trendlab.sources.tables import read_table, write_table


def _base(spark: SparkSession, tables_dir: str, conventional: bool = False) -> DataFrame:
    """The stored feature table of many runs.

    Walk-forward runs take anchored slopes as 32-bit numbers, so without ``conventional`` nothing else is stored.
    """
    closes = curated(spark, tables_dir).select("symbol", "trade_date", "close")
    base = R.feature_base(closes, block_rows=BLOCK_ROWS).drop("close")
    if not conventional:
        slopes = ("slp2", "slp3", *(f"a{k}" for k in range(4, 10)))
        base = base.select("symbol", "trade_date", "pctlead", *[F.col(c).cast("float").alias(c) for c in slopes])
    return stored(base, "run-features")


def backtest_spec_grid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stored backtest specification; one report row per (spec_id, symbol).

    The feature table is computed once for all runs; the report is written as
    a table and read back.
    """
    specs = read_table(spark, tables_dir, "backtest_specs")
    runs = specs.withColumnRenamed("spec_id", "run_id").drop("name")
    _, report = R.backtest_runs(_base(spark, tables_dir, conventional=True), runs, block_rows=BLOCK_ROWS)
    path = fresh_dir(spark, "backtest_spec_grid", out_dir)
    write_table(report.withColumnRenamed("run_id", "spec_id"), path)
    return spark.read.parquet(path)


def walk_forward_runs(spark: SparkSession, first_year: int = 2001, last_year: int = 2026,
                      train_start: str = TRAIN_PERIOD[0]) -> DataFrame:
    """One flagship run per test year: train on all history before the year, test on it."""
    year = F.col("id").cast("int")
    start = F.lit(dt.date.fromisoformat(train_start))
    return spark.range(first_year, last_year + 1).select(
        year.alias("run_id"), F.lit("logistic").alias("model"), F.lit("period_mean").alias("threshold"),
        start.alias("train_start"), F.make_date(year, F.lit(1), F.lit(1)).alias("train_end"),
        F.make_date(year, F.lit(1), F.lit(1)).alias("test_start"),
        F.make_date(year + 1, F.lit(1), F.lit(1)).alias("test_end"),
        F.lit(1234).alias("max_iter"), F.lit(0.01).alias("reg_param"),
        F.lit(None).cast("int").alias("trailing_rows"), F.lit(3).alias("anchor"), F.lit(True).alias("float32"),
        F.lit(None).cast("array<string>").alias("symbols"),
    )


def walk_forward_logistic(spark: SparkSession, tables_dir: str, first_year: int = 2001, last_year: int = 2026,
                          out_dir: str | None = None) -> DataFrame:
    """The flagship backtest repeated per test year, all years in one report table."""
    runs = walk_forward_runs(spark, first_year, last_year)
    _, report = R.backtest_runs(_base(spark, tables_dir), runs, block_rows=BLOCK_ROWS)
    path = fresh_dir(spark, "walk_forward_logistic", out_dir)
    write_table(report.select(F.col("run_id").cast("int").alias("test_year"), *report.columns[1:]), path)
    return spark.read.parquet(path)


def per_symbol_logistic_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship backtest with one exact logistic model per symbol."""
    f = materialize(feature_table(spark, tables_dir))
    labeled = L.label_by_period_mean(f, "pctlead", *TRAIN_PERIOD, float32=True)
    narrow = [F.col(c).cast("float").cast("double").alias(c) for c in SLOPE_COLUMNS]
    data = labeled.select("symbol", "trade_date", "pctlead", "label", *narrow)
    models = materialize(K.fit_logistic_keyed(data.where(in_period("trade_date", *TRAIN_PERIOD)), ["symbol"],
                                              SLOPE_COLUMNS, "label", reg=0.01, max_iter=1234))
    scored = K.score_keyed(data.where(in_period("trade_date", *TEST_PERIOD)), models, ["symbol"], SLOPE_COLUMNS)
    report = backtest_report(scored, "classifier")
    return report.join(models.select("symbol", "n_train"), "symbol").select(
        "symbol", "n_train", *REPORT_COLUMNS)


def portfolio_backtest(spark: SparkSession, tables_dir: str, first_year: int = 2001, last_year: int = 2026) -> DataFrame:
    """Follow the walk-forward calls in all symbols at once, one equal share each, against always holding.

    One row per trading day with the day's mean returns and their sums up to that day, in percent and
    not compounded.  The running sums take one row per calendar day, however many symbols there are.
    """
    _, scored = R.scored_runs(_base(spark, tables_dir), walk_forward_runs(spark, first_year, last_year), BLOCK_ROWS)
    r = F.col("pctlead")
    days = scored.where(r.isNotNull()).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.avg(r).alias("hold_return"),
        F.avg(F.when(F.col("prediction") == 1.0, r).otherwise(-r)).alias("follow_return"))
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("*", F.sum("hold_return").over(so_far).alias("hold_total"),
                       F.sum("follow_return").over(so_far).alias("follow_total"))


def luck_test(spark: SparkSession, tables_dir: str, first_year: int = 2001, last_year: int = 2026) -> DataFrame:
    """Per symbol, how often as many up and down calls placed at random would do as well as the walk-forward calls."""
    _, scored = R.scored_runs(_base(spark, tables_dir), walk_forward_runs(spark, first_year, last_year), BLOCK_ROWS)
    return luck_of_calls(scored)


def tune_penalty(spark: SparkSession, tables_dir: str, first_year: int = 2001, last_year: int = 2026,
                 model_path: str | None = None) -> DataFrame:
    """Choose the classifier's penalty by its log-loss on years that the fits have not seen.

    Candidates are the distinct penalties of the stored logistic runs.  Each one repeats the
    walk-forward backtest, all in the same jobs.  The smallest mean log-loss wins, ties going to the smaller
    penalty.  The final model is then fitted on the whole history with it and saved at
    ``model_path``, by default a new folder.
    """
    specs = read_table(spark, tables_dir, "backtest_specs").where("model = 'logistic'")
    penalties = sorted(r[0] for r in specs.select("reg_param").distinct().collect())
    schema = "reg_param double, n_scored bigint, log_loss double, chosen boolean"
    if not penalties:
        return spark.createDataFrame([], schema)
    years = walk_forward_runs(spark, first_year, last_year).drop("reg_param")
    runs = years.select("*", F.posexplode(F.array(*map(F.lit, penalties))).alias("_place", "reg_param"))
    runs = runs.withColumn("run_id", F.col("_place") * 10_000 + F.col("run_id")).drop("_place")
    base = _base(spark, tables_dir)
    _, scored = R.scored_runs(base, runs, BLOCK_ROWS)
    wrong = (1 - 2 * F.col("label")) * F.col("margin")  # the margin towards the other class
    loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))
    found = {r["reg_param"]: r for r in scored.where("label is not null").groupBy("reg_param").agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss")).collect()}
    best = min(found, key=lambda p: (found[p]["log_loss"], p), default=None)
    if best is not None:
        always = {"train_start": F.to_date(F.lit("1000-01-01")), "train_end": F.to_date(F.lit("9999-12-31")), "reg_param": F.lit(best)}
        model = fit_logistic_runs(*R.with_boundaries(base, walk_forward_runs(spark, last_year, last_year).withColumns(always)))
        write_table(model.select("intercept", "coefficients", "n_train"), model_path or fresh_dir(spark, "tuned_model"))
    rows = [(p, found[p]["n"], found[p]["log_loss"], p == best) if p in found else (p, 0, None, False) for p in penalties]
    return spark.createDataFrame(rows, schema)
