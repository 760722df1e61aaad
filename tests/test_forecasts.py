"""Forecasts, trades, training lengths and luck, each against a plain version on small made-up series."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.test_model_jobs import SLOPES, features, narrow, period, predicted, same, series, tables_dir  # fixtures too
from tests.test_models import ridge_exact
from trendlab.operators import models as M
from trendlab.operators.backtest import trades
from trendlab.operators.luck import luck_of_calls, share_as_good
from trendlab.plans import backtests, forecasts
from trendlab.plans.common import feature_table
from trendlab.sources.price_store import PRICE_SCHEMA


def test_training_length_is_chosen_on_unseen_years(spark, tables_dir, features, tmp_path):
    rows = features.assign(**{c: narrow(features[c]) for c in SLOPES}).dropna(subset=[*SLOPES, "pctlead"])
    errors = {}
    for length in (1, 2, 3):
        parts = []
        for year in (2015, 2016):
            train, test = period(rows, f"{year - length}-01-01", f"{year}-01-01"), period(rows, f"{year}-01-01", f"{year + 1}-01-01")
            intercept, coefficients = ridge_exact(train[SLOPES].to_numpy(), train.pctlead.to_numpy(), 0.01)
            parts.append((intercept + test[SLOPES].to_numpy() @ coefficients - test.pctlead) ** 2)
        errors[length] = pd.concat(parts)
    path = str(tmp_path / "model")
    found = forecasts.choose_training_years(spark, tables_dir, longest=3, model_path=path).toPandas().set_index("train_years")
    assert np.allclose(found.mean_sq_error, [e.mean() for e in errors.values()], rtol=1e-9) and set(found.n_scored) == {len(errors[1])}
    best = min(errors, key=lambda length: (found.mean_sq_error[length], length))
    assert found.index[found.chosen].tolist() == [best]
    recent = rows[rows.trade_date > features.trade_date.max() - pd.DateOffset(years=best)]
    intercept, coefficients = ridge_exact(recent[SLOPES].to_numpy(), recent.pctlead.to_numpy(), 0.01)
    model = M.load_linear(path)
    assert np.allclose([model.intercept, *model.coefficients], [intercept, *coefficients], rtol=1e-6)


def test_no_length_is_chosen_without_rows_to_score(spark, tables_dir):
    found = forecasts.choose_training_years(spark, tables_dir, first_year=2017, longest=2).collect()
    assert [tuple(r) for r in found] == [(1, 0, None, False), (2, 0, None, False)]


def plain_trades(days: pd.DataFrame) -> list[tuple]:
    found = []
    for symbol, rows in days.groupby("symbol"):
        runs = [(up, list(run)) for up, run in itertools.groupby(rows.sort_values("trade_date").itertuples(), lambda r: r.value > 0)]
        for (up, run), after in itertools.zip_longest(runs, runs[1:]):
            exit_ = after[1][0] if after else None
            gain = 100 * (exit_.close - run[0].close) / run[0].close * (1 if up else -1) if after else None
            found.append((symbol, run[0].trade_date.date(), "up" if up else "down", len(run), run[0].close,
                          exit_.trade_date.date() if after else None, exit_.close if after else None, gain))
    return found


def test_trade_list(spark, tables_dir, features):
    rows = predicted(features, features.pctlead, lambda x, y: ridge_exact(x, y, 0.01)).dropna(subset=["close"])
    found, expected = sorted(map(tuple, forecasts.trade_list(spark, tables_dir).collect())), plain_trades(rows)
    assert [r[:7] for r in found] == [r[:7] for r in expected] and len(found) > 20
    assert same(pd.Series([r[7] for r in found]), pd.Series([r[7] for r in expected]))


def test_days_without_price_or_prediction_are_passed_over(spark):
    days = [(1, 1.0, 10.0), (2, None, 11.0), (3, 2.0, 0.0), (4, -1.0, None), (5, 3.0, 12.0), (6, 0.0, 20.0), (7, -1.0, 10.0), (8, 1.0, 15.0)]
    rows = spark.createDataFrame([("A", dt.date(2020, 1, d), p, c) for d, p, c in days], "symbol string, trade_date date, prediction double, close double")
    assert [(r.entry_date.day, r.direction, r.n_days, r.return_pct) for r in trades(rows).orderBy("entry_date").collect()] == [
        (1, "up", 2, 100.0), (6, "down", 2, 25.0), (8, "up", 1, None)]


def test_forecasts_use_only_what_was_known(spark, tmp_path):
    """Made-up downloads: overlapping files in mixed order, with corrected closes, late history and copies."""
    draw, rows, start = np.random.default_rng(3), [], dt.date(2015, 12, 1)
    for batch in range(60):
        symbol, first, fetched = f"S{batch % 3}", int(draw.integers(0, 90)), dt.datetime(2016, 6, 1) + dt.timedelta(hours=int(draw.integers(0, 40)))
        for day in range(first, first + int(draw.integers(1, 30))):
            if day % 7 < 5:
                close = None if draw.random() < 0.05 else 0.0 if draw.random() < 0.02 else float(np.round(20 + draw.normal(), 2))
                rows.append((symbol, start + dt.timedelta(days=day), close, close, close, close, 1, close, batch, fetched))
    once = {(r[0], r[1], r[9]): r for r in rows}  # rows of one fetch and day are copies
    downloads = spark.createDataFrame([*once.values(), *list(once.values())[::5]], PRICE_SCHEMA)
    folder, model_path = str(tmp_path), str(tmp_path / "model")
    downloads.write.parquet(f"{folder}/daily_prices.parquet")
    backtests.linear_fit(spark, folder, model_path)
    model = M.load_linear(model_path)

    def forecast_at(until) -> dict:
        part = str(tmp_path / f"until-{until:%Y%m%d%H%M}")
        downloads.where(F.col("fetched_at") <= F.lit(until)).write.parquet(f"{part}/daily_prices.parquet")
        known = {}
        for r in feature_table(spark, part).collect():
            slopes = [r[c] for c in SLOPES]
            value = None if None in slopes else model.intercept + float(np.float32(slopes).astype(float) @ model.coefficients.toArray())
            known[r["symbol"], r["trade_date"]] = (r["close"], value, r["pctlead"])
        return known

    expected, newest = {}, {}
    for fetched in sorted({r[9] for r in rows}):
        longer = {}
        for symbol in {r[0] for r in rows if r[9] == fetched}:
            last = max(r[1] for r in rows if r[0] == symbol and r[9] <= fetched)
            if last > newest.get(symbol, dt.date.min):
                newest[symbol] = longer[symbol] = last
        known = forecast_at(fetched) if longer else {}
        expected |= {(s, d): (fetched, *known[s, d][:2]) for s, d in longer.items() if d >= dt.date(2016, 1, 1)}
    today = forecast_at(dt.datetime(2030, 1, 1))
    found = {(r["symbol"], r["trade_date"]): tuple(r)[2:] for r in forecasts.forecast_ledger(spark, folder, model_path).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in expected.items()}
    wanted = pd.DataFrame([(expected[k][2], *today[k][1:]) for k in found])
    assert same(pd.DataFrame([v[2:] for v in found.values()]), wanted, atol=1e-9)
    assert any(v[2] is not None and v[2] != v[3] for v in found.values())


def test_luck_equals_counting_all_ways():
    draw = np.random.default_rng(5)
    for n, n_up in ((1, 1), (6, 2), (12, 5), (14, 7), (15, 1)):
        returns = np.round(draw.standard_t(2, n), 1)
        sums = [sum(c) for c in itertools.combinations(returns, n_up)]
        for reached in (min(sums), sums[0], max(sums)):
            share = np.mean([s >= reached - 1e-9 for s in sums])
            assert abs(share_as_good(returns, n_up, reached, seed=n) - share) < 0.02


def test_luck_of_long_series_with_a_few_large_moves():
    draw = np.random.default_rng(6)
    returns = np.r_[draw.normal(0, 1, 900), -50, -50, 100]
    picks = np.array([returns[draw.permutation(len(returns))[:300]].sum() for _ in range(20_000)])
    for reached in np.quantile(picks, [0.05, 0.3, 0.5, 0.8, 0.97]):
        assert abs(share_as_good(returns, 300, reached, seed=1) - (picks >= reached).mean()) < 0.02


def test_luck_of_calls(spark):
    rows = [("A", 1.0, 1.0), ("A", -2.0, 0.0), ("A", 3.0, 1.0), ("A", None, 1.0), ("A", 9.0, None), ("B", -1.0, 1.0), ("C", None, 0.0)]
    found = {r["symbol"]: tuple(r)[1:] for r in luck_of_calls(spark.createDataFrame(rows, "symbol string, pctlead double, prediction double")).collect()}
    assert found["B"] == (1, 1, -1.0, 1.0) and found["A"][:3] == (3, 2, 6.0) and abs(found["A"][3] - 1 / 3) < 0.02 and len(found) == 2


def test_series_of_a_task_share_their_random_deals():
    from trendlab.operators import luck

    luck._deals.cache_clear()
    returns = np.random.default_rng(3).normal(size=400)  # made up
    shares = [luck.share_as_good(returns, 200, 0.0, seed) for seed in range(5)]
    assert luck._deals.cache_info().misses == 1 and max(shares) - min(shares) < 0.03
