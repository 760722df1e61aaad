"""Every model job on small made-up series, row by row against NumPy and pandas."""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_models import newton_exact, ridge_exact
from trendlab.plans import backtests, runs
from trendlab.plans.features import regression_dataset
from trendlab.sources.price_store import PRICE_SCHEMA

SLOPES = [f"slp{k}" for k in range(2, 10)]
REPORT = ["eff_lo", "eff_np", "eff_pp", "tpc", "tnc", "fpc", "fnc"]


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    """Made-up closes of four symbols around the start of 2016; one has missing closes and one starts late."""
    draw, parts = np.random.default_rng(4), []
    for i, symbol in enumerate(("AA", "BB", "CC", "NEW")):
        days = pd.bdate_range("2015-12-21" if symbol == "NEW" else "2014-11-03", "2016-04-29")
        days = days[draw.random(len(days)) < 0.97]
        moves = draw.normal(0.0005 * i, 0.02, len(days))
        close = np.round(50 * np.exp(np.cumsum(moves + 0.3 * np.r_[0, moves[:-1]])), 2)
        if symbol == "BB":
            close[draw.random(len(days)) < 0.02] = np.nan
        parts.append(pd.DataFrame({"symbol": symbol, "trade_date": days, "close": close}))
    return pd.concat(parts, ignore_index=True)


@pytest.fixture(scope="module")
def tables_dir(spark, series, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("made-up"))
    rows = spark.createDataFrame(series).select(
        "symbol", F.col("trade_date").cast("date").alias("trade_date"), *(F.nanvl("close", F.lit(None)).alias(c) for c in ("open", "high", "low", "close")),
        F.lit(1).cast("long").alias("volume"), F.nanvl("close", F.lit(None)).alias("adj_close"), F.lit(1).cast("long").alias("batch_id"),
        F.timestamp_seconds(F.lit(1_500_000_000)).alias("fetched_at"))
    assert rows.columns == [c.split()[0] for c in PRICE_SCHEMA.split(", ")]
    rows.write.parquet(f"{folder}/daily_prices.parquet")
    return folder


@pytest.fixture(scope="module")
def features(series) -> pd.DataFrame:
    """Next-day return and the slopes, as the documentation defines them."""
    parts = []
    for _, s in series.groupby("symbol"):
        means = {k: s.close.rolling(k + 1, min_periods=1).mean() for k in range(2, 10)}
        slopes = {f"slp{k}": (means[min(k, 3)] - means[k].shift()) / means[min(k, 3)] for k in means}
        parts.append(s.assign(pctlead=100 * (s.close.shift(-1) - s.close) / s.close, **slopes))
    return pd.concat(parts, ignore_index=True)


def narrow(values):
    return values.astype(np.float32).astype(float)


def period(rows: pd.DataFrame, start: str, end: str) -> pd.DataFrame:
    return rows[(rows.trade_date >= start) & (rows.trade_date < end)]


def predicted(features: pd.DataFrame, label: pd.Series, fit) -> pd.DataFrame:
    """Test rows with ``label`` and ``value``, the margin or return that ``fit`` (features, labels) gives them."""
    rows = features.assign(label=label, **{c: narrow(features[c]) for c in SLOPES}).dropna(subset=SLOPES)
    train = period(rows, "1986-01-01", "2016-01-01").dropna(subset=["label"])
    intercept, coefficients = fit(train[SLOPES].to_numpy(), train.label.to_numpy())
    test = period(rows, "2016-01-01", "2017-01-01")
    return test.assign(value=intercept + test[SLOPES].to_numpy() @ coefficients)


def above(features: pd.DataFrame, boundary: pd.Series) -> pd.Series:
    """1 where the narrowed return is above its symbol's boundary, else 0; missing returns stay missing."""
    return (narrow(features.pctlead) > features.symbol.map(boundary)).astype(float).where(features.pctlead.notna())


def period_means(features: pd.DataFrame) -> pd.Series:
    return period(features, "1986-01-01", "2016-01-01").groupby("symbol").pctlead.mean()


def report(rows: pd.DataFrame) -> pd.DataFrame:
    r, up = rows.pctlead, rows.value > 0
    cells = {"eff_lo": r, "eff_np": -r.where(~up), "eff_pp": r.where(up), "tpc": up & (r > 0), "tnc": ~up & (r < 0), "fpc": up & (r < 0), "fnc": ~up & (r > 0)}
    return pd.DataFrame(cells).groupby(rows.symbol).sum()[REPORT]


def same_report(found, rows: pd.DataFrame) -> None:
    assert rows.value.abs().min() > 1e-6  # no call is a toss-up
    got = found.toPandas().set_index("symbol").sort_index()
    assert np.allclose(got[REPORT].astype(float), report(rows).astype(float), rtol=1e-6, atol=1e-6)
    assert list(got.index) == sorted(rows.symbol.unique())


def joined(found, rows: pd.DataFrame) -> pd.DataFrame:
    got = found.withColumn("trade_date", F.col("trade_date").cast("timestamp")).toPandas()
    both = got.merge(rows, on=["symbol", "trade_date"], suffixes=("", "_expected"))
    assert len(both) == len(got) == len(rows)
    return both


def same(a, b, **kwargs) -> bool:
    return np.allclose(a.astype(float), b.astype(float), equal_nan=True, **kwargs)


def logistic(x, y):
    return newton_exact(x, y, 0.01)


def test_period_mean_backtest(spark, tables_dir, features):
    rows = predicted(features, above(features, period_means(features)), logistic)
    same_report(backtests.period_mean_backtest(spark, tables_dir), rows)
    daily = joined(backtests.period_mean_backtest_daily(spark, tables_dir), rows)
    assert same(daily.prediction, daily.value > 0) and same(daily.label, daily.label_expected)
    assert same(daily.effectiveness, daily.pctlead_expected.where(daily.value > 0, -daily.pctlead_expected), rtol=1e-5)
    assert same(daily.close, daily.close_expected) and same(daily.pctlead, daily.pctlead_expected)


def test_trailing_mean_backtest(spark, tables_dir, features):
    earlier = features[features.trade_date < "2016-01-01"]  # shorter than the trailing window, so all of it counts
    rows = predicted(features, above(features, earlier.groupby("symbol").pctlead.mean()), logistic)
    same_report(backtests.trailing_mean_backtest(spark, tables_dir), rows)


def test_latest_day_prediction(spark, tables_dir, features):
    rows = predicted(features, above(features, period_means(features)), logistic).groupby("symbol").tail(1)
    found = joined(backtests.latest_day_prediction(spark, tables_dir), rows)
    assert same(found.probability_up, 1 / (1 + np.exp(-found.value))) and same(found.prediction, found.value > 0)


def test_per_symbol_backtest(spark, tables_dir, features):
    label = above(features, period_means(features))
    parts = [predicted(part, label[part.index], logistic) for _, part in features.groupby("symbol") if len(part.dropna()) > 200]
    found = runs.per_symbol_logistic_backtest(spark, tables_dir).where("symbol <> 'NEW'")
    same_report(found, pd.concat(parts))
    complete = period(features.assign(label=label).dropna(subset=[*SLOPES, "label"]), "1986-01-01", "2016-01-01").groupby("symbol").size()
    assert {r["symbol"]: r["n_train"] for r in found.collect()} == complete.drop("NEW").to_dict()


def test_linear_backtest_and_scores(spark, tables_dir, features):
    rows = predicted(features, features.pctlead, lambda x, y: ridge_exact(x, y, 0.01))
    same_report(backtests.linear_backtest(spark, tables_dir), rows)
    daily = joined(backtests.linear_backtest_daily(spark, tables_dir), rows)
    assert same(daily.prediction, daily.value) and same(daily.effectiveness, daily.pctlead_expected * np.sign(daily.value), rtol=1e-5)
    scored = joined(backtests.linear_score(spark, tables_dir), rows)
    assert same(scored.prediction, scored.value) and same(scored.pctlead, scored.pctlead_expected) and same(scored.close, scored.close_expected)


def test_sign_classifier(spark, tables_dir, features):
    rows = features.assign(label=(features.pctlead > 0).astype(float).where(features.pctlead.notna())).dropna(subset=SLOPES)
    train = period(rows, "2015-01-02", "2016-01-01").dropna(subset=["label"])
    x, y = train[SLOPES].to_numpy(), train.label.to_numpy()

    def objective(intercept, coefficients):
        wrong = (1 - 2 * y) * (intercept + x @ coefficients)
        return np.logaddexp(0, wrong).mean() + 0.005 * ((x.std(axis=0, ddof=1) * coefficients) ** 2).sum()

    test = period(rows, "2016-01-02", "2016-01-09")
    found = joined(backtests.sign_classifier(spark, tables_dir), test)
    margin = np.array([v[1] for v in found.raw_prediction])
    design = np.c_[np.ones(len(found)), found[SLOPES]]
    fitted = np.linalg.lstsq(design, margin, rcond=None)[0]
    assert np.allclose(design @ fitted, margin)  # one linear model gave all margins; its ten steps come close to the minimum
    least = objective(*logistic(x, y))
    assert least <= objective(fitted[0], fitted[1:]) < least + 0.05 * (np.log(2) - least)
    assert np.allclose([v.toArray() for v in found.features], found[SLOPES]) and same(found.label, found.label_expected)
    assert np.allclose([v[1] for v in found.probability], 1 / (1 + np.exp(-margin))) and same(found.prediction, margin > 0)


def test_regression_dataset(spark, tables_dir, features):
    found = joined(regression_dataset(spark, tables_dir), period(features, "1986-01-01", "2016-01-01"))
    for name, expected in (("pctlead", "pctlead"), ("yval", "pctlead"), ("slp2", "slp2"), ("slp3", "slp3")):
        assert same(found[name], found[f"{expected}_expected"])
    whole = found[["slp2", "slp3"]].notna().all(axis=1)
    assert np.allclose([v[0].toArray() for v in found.features[whole]], found[["slp2", "slp3"]][whole])
