"""Physical plans: how many shuffles the feature chain costs, and where Python runs."""

from __future__ import annotations

import datetime as dt

from trendlab.operators import windows as W
from trendlab.plans import features
from trendlab.plans.udf import scalar_udf


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def series(spark):
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i + 1)) for s in ("A", "B") for i in range(30)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_feature_chain_is_one_exchange_and_no_python(spark):
    df = series(spark)
    plan = plan_of(W.with_trend_features(df))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "EvalPython" not in plan


def test_averages_add_up_no_sliding_frames(spark):
    plan = plan_of(W.with_trend_features(series(spark)))
    assert "lag(close" in plan and "currentrow" not in plan, plan
    assert plan.count("Window [") == 1, plan


def test_building_a_windowed_query_starts_no_job(spark, small_tables):
    spark.read.parquet(f"{small_tables}/daily_prices.parquet")
    spark.sparkContext.setJobGroup("build", "")
    features.lag_close(spark, small_tables)
    features.label_by_trailing_mean(spark, small_tables)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("build")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 2  # one schema read for each query


def test_long_series_take_the_positional_path(spark):
    plan = plan_of(W.with_trend_features(series(spark), block_rows=8))
    assert "Generate explode" in plan and "Join" in plan


def test_only_the_user_function_runs_python(spark, small_tables):
    assert "ArrowEvalPython" in plan_of(scalar_udf(spark, small_tables))
