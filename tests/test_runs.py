"""Multi-run backtests agree with the single-run jobs they generalize."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from trendlab.operators import runs as R
from trendlab.plans import backtests, runs
from trendlab.plans.common import curated


@pytest.fixture(scope="module")
def base(spark, tables):
    closes = curated(spark, tables).select("symbol", "trade_date", "close")
    return R.feature_base(closes, block_rows=64).cache()


def test_feature_base_holds_both_slope_variants(spark, tables, base):
    from trendlab.plans.common import feature_table

    anchored = feature_table(spark, tables, anchor=3)
    conventional = feature_table(spark, tables, anchor=None)
    a = base.select("symbol", "trade_date", "pctlead", "slp2", "slp3", *[F.col(f"a{k}").alias(f"slp{k}")
                                                                         for k in range(4, 10)])
    c = base.select("symbol", "trade_date", "pctlead", "slp2", "slp3", *[F.col(f"c{k}").alias(f"slp{k}")
                                                                         for k in range(4, 10)])
    assert a.exceptAll(anchored.drop("close")).count() == 0
    assert c.exceptAll(conventional.drop("close")).count() == 0


def test_walk_forward_year_equals_the_flagship(spark, tables, base):
    run = runs.walk_forward_runs(spark, 2016, 2016)
    models, report = R.backtest_runs(base, run, block_rows=64)
    grid_model = models.collect()[0]
    flagship = backtests.logistic_backtest(spark, tables, "period")
    assert grid_model["n_train"] == flagship.n_train
    assert grid_model["coefficients"] == pytest.approx(flagship.model["coefficients"], rel=1e-8)
    a = {r["symbol"]: tuple(r)[2:] for r in report.collect()}
    b = {r["symbol"]: tuple(r)[1:] for r in flagship.report.collect()}
    assert a.keys() == b.keys()


def test_linear_run_equals_the_linear_backtest(spark, tables, base):
    run = spark.createDataFrame(
        [(1, "linear", None, "1986-01-01", "2016-01-01", "2016-01-01", "2017-01-01", 1234, 0.01, None, 3, True, None)],
        "run_id int, model string, threshold string, train_start string, train_end string, test_start string, "
        "test_end string, max_iter int, reg_param double, trailing_rows int, anchor int, float32 boolean, "
        "symbols array<string>").select(
        "run_id", "model", "threshold", *[F.col(c).cast("date").alias(c) for c in
                                          ("train_start", "train_end", "test_start", "test_end")],
        "max_iter", "reg_param", "trailing_rows", "anchor", "float32", "symbols")
    models, report = R.backtest_runs(base, run)
    single = backtests.linear_backtest_run(spark, tables)
    # The run narrows the target to 32 bits as well as the features; the single
    # backtest keeps a double target, so the two fits differ in the sixth digit.
    assert models.collect()[0]["coefficients"] == pytest.approx(list(single.model.coefficients), rel=1e-4)
    a = {r["symbol"]: tuple(r)[2:] for r in report.collect()}
    b = {r["symbol"]: tuple(r)[1:] for r in single.report.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][3:] == b[k][3:]


def test_portfolio_sums_equal_the_reports(spark, small_tables):
    days = runs.portfolio_backtest(spark, small_tables, 2014, 2016).toPandas().sort_values("trade_date")
    report = runs.walk_forward_logistic(spark, small_tables, 2014, 2016).toPandas()
    assert (days.hold_return * days.n_symbols).sum() == pytest.approx(report.eff_lo.sum())
    assert (days.follow_return * days.n_symbols).sum() == pytest.approx(report.eff_np.sum() + report.eff_pp.sum())
    assert list(days.follow_total) == pytest.approx(list(days.follow_return.cumsum()))
    assert list(days.hold_total) == pytest.approx(list(days.hold_return.cumsum()))


def test_penalty_is_chosen_on_unseen_years(spark, small_tables, tmp_path):
    path = str(tmp_path / "model")
    rows = {r["reg_param"]: r for r in runs.tune_penalty(spark, small_tables, 2016, 2016, model_path=path).collect()}
    assert sum(r["chosen"] for r in rows.values()) == 1 and len({r["n_scored"] for r in rows.values()}) == 1
    assert min(rows.values(), key=lambda r: r["log_loss"])["chosen"]
    flagship = backtests.logistic_backtest(spark, small_tables, "period").scored.where("label is not null").select(
        "label", vector_to_array("probability").alias("p")).toPandas()
    losses = [-math.log(p[int(y)]) for y, p in zip(flagship.label, flagship.p)]
    assert rows[0.01]["n_scored"] == len(losses)
    assert rows[0.01]["log_loss"] == pytest.approx(sum(losses) / len(losses))
    assert spark.read.parquet(path).first()["n_train"] > len(losses)


def test_spec_grid_skips_runs_without_data(spark, tables):
    out = runs.backtest_spec_grid(spark, tables)
    ids = {r["spec_id"] for r in out.select("spec_id").distinct().collect()}
    assert 206 not in ids  # tests on a year beyond the data
    assert out.where(F.col("spec_id") == 125).select("symbol").distinct().count() <= 2


def test_rows_reach_their_runs_without_a_shuffle(spark, base, capsys):
    """However large the tables of boundaries and groups are, a row's copies for its runs stay in their task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        held, years = R.with_boundaries(base, runs.walk_forward_runs(spark, 2014, 2016))
        rows = R.labeled_run_rows(held, years, "train")
        rows.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        _, scored = R.scored_runs(base, runs.walk_forward_runs(spark, 2014, 2016))
        scored.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    labels = {r["run_id"]: r["n"] for r in rows.where("label is not null").groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert labels == {y: base.where(f"pctlead is not null and trade_date < '{y}-01-01'").count() for y in (2014, 2015, 2016)}
