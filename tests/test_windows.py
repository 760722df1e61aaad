"""Series windows: golden values, edge cases and the blocked evaluation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlab.operators import series as O
from trendlab.operators import windows as W

# Twenty consecutive daily closes of an index, oldest first.
CLOSES = [2169.040039, 2180.379883, 2176.120117, 2170.949951, 2170.860107, 2179.97998, 2186.47998, 2186.159912,
          2181.300049, 2127.810059, 2159.040039, 2127.02002, 2125.77002, 2147.26001, 2139.159912, 2139.120117,
          2139.76001, 2163.120117, 2177.179932, 2164.689941]
DATES = [dt.date(2016, 8, 26), dt.date(2016, 8, 29), dt.date(2016, 8, 30), dt.date(2016, 8, 31),
         dt.date(2016, 9, 1), dt.date(2016, 9, 2), dt.date(2016, 9, 6), dt.date(2016, 9, 7), dt.date(2016, 9, 8),
         dt.date(2016, 9, 9), dt.date(2016, 9, 12), dt.date(2016, 9, 13), dt.date(2016, 9, 14),
         dt.date(2016, 9, 15), dt.date(2016, 9, 16), dt.date(2016, 9, 19), dt.date(2016, 9, 20),
         dt.date(2016, 9, 21), dt.date(2016, 9, 22), dt.date(2016, 9, 23)]

# Expected (pctlead, slp2, slp3) on the last ten days, rounded to 14 places.
EXPECTED = {
    dt.date(2016, 9, 12): (-1.48306740132669, -0.00419283294043, -0.00317066765726),
    dt.date(2016, 9, 13): (-0.05876766500769, -0.00846291365453, -0.00688059582893),
    dt.date(2016, 9, 14): (1.01092732505467, -0.00031816797620, -0.00650261932618),
    dt.date(2016, 9, 15): (-0.37722949071267, -0.00184061513706, 0.00227243209240),
    dt.date(2016, 9, 16): (None, 0.00189325208857, -0.00232809909681),
    dt.date(2016, 9, 19): (None, 0.00207766147576, 0.00141499921258),
    dt.date(2016, 9, 20): (None, -0.00116858105503, 0.00163333332399),
    dt.date(2016, 9, 21): (0.64997846811667, 0.00371937350085, 0.00184824740614),
    dt.date(2016, 9, 22): (-0.57367748142554, 0.00587337380417, 0.00441109470085),
    dt.date(2016, 9, 23): ("null", 0.00383243187742, 0.00295784424072),
}

# All eight slopes on the last day, anchored and conventional.
LAST_ANCHORED = [0.00383243187742, 0.00295784424072, 0.00440474618699, 0.00474468334346, 0.00640801027874,
                 0.00758320726452, 0.00685103408299, 0.00771033350878]
LAST_CONVENTIONAL = [0.00383243187742, 0.00295784424072, 0.00236742734501, 0.00134874955493, 0.00258255951938,
                     0.00219061348185, 0.00029239137740, 0.00171677105413]


@pytest.fixture(scope="module")
def twenty(spark):
    return spark.createDataFrame([("IDX", d, c) for d, c in zip(DATES, CLOSES)],
                                 "symbol string, trade_date date, close double")


def by_date(df):
    return {r["trade_date"]: r for r in df.collect()}


def test_returns_and_short_slopes_match_golden_values(twenty):
    rows = by_date(W.with_trend_features(twenty))
    for day, (ret, s2, s3) in EXPECTED.items():
        r = rows[day]
        if ret == "null":
            assert r["pctlead"] is None
        elif ret is not None:
            assert r["pctlead"] == pytest.approx(ret, abs=1e-12)
        assert r["slp2"] == pytest.approx(s2, abs=1e-12)
        assert r["slp3"] == pytest.approx(s3, abs=1e-12)


@pytest.mark.parametrize("anchor,expected", [(3, LAST_ANCHORED), (None, LAST_CONVENTIONAL)])
def test_all_eight_slopes_on_last_day(twenty, anchor, expected):
    last = by_date(W.with_trend_features(twenty, anchor=anchor))[DATES[-1]]
    assert [last[c] for c in W.SLOPE_COLUMNS] == pytest.approx(expected, abs=1e-12)


def test_first_row_has_no_slopes_and_second_row_has_eight_equal_ones(twenty):
    rows = by_date(W.with_trend_features(twenty))
    assert all(rows[DATES[0]][c] is None for c in W.SLOPE_COLUMNS)
    second = [rows[DATES[1]][c] for c in W.SLOPE_COLUMNS]
    assert second == pytest.approx([second[0]] * 8, abs=1e-15)


def test_moving_average_averages_k_plus_one_rows(twenty):
    rows = by_date(W.with_moving_averages(twenty))
    assert rows[DATES[0]]["mavg9"] == CLOSES[0]
    assert rows[DATES[-1]]["mavg2"] == pytest.approx(sum(CLOSES[-3:]) / 3, abs=1e-9)
    assert rows[DATES[-1]]["mavg9"] == pytest.approx(sum(CLOSES[-10:]) / 10, abs=1e-9)


def test_lag_and_lead_are_null_at_the_ends(twenty):
    rows = by_date(W.with_lead(W.with_lag(twenty)))
    assert rows[DATES[0]]["lag1"] is None and rows[DATES[1]]["lag1"] == CLOSES[0]
    assert rows[DATES[-1]]["lead1"] is None and rows[DATES[-2]]["lead1"] == CLOSES[-1]


def edge_frame(spark, rows):
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_one_row_series(spark):
    out = W.with_trend_features(edge_frame(spark, [("A", dt.date(2020, 1, 2), 5.0)])).collect()
    assert len(out) == 1
    assert out[0]["pctlead"] is None and all(out[0][c] is None for c in W.SLOPE_COLUMNS)


def test_no_rows(spark):
    assert W.with_trend_features(edge_frame(spark, []), block_rows=4).count() == 0


def test_constant_close_gives_zero_returns_and_slopes(spark):
    rows = [("C", dt.date(2020, 1, 1) + dt.timedelta(days=i), 7.0) for i in range(15)]
    out = W.with_trend_features(edge_frame(spark, rows)).collect()
    for r in out:
        for c in ("pctlead",) + W.SLOPE_COLUMNS:
            assert r[c] in (None, 0.0)


def test_zero_and_null_closes_never_raise(spark):
    closes = [3.0, 0.0, 2.0, None, 4.0, 5.0]
    rows = [("Z", dt.date(2020, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    out = by_date(W.with_trend_features(edge_frame(spark, rows)))
    days = sorted(out)
    assert out[days[1]]["pctlead"] is None  # zero close
    assert out[days[2]]["pctlead"] is None  # next close is null
    assert out[days[3]]["pctlead"] is None  # null close
    assert out[days[0]]["pctlead"] == pytest.approx(-100.0)
    ma = by_date(W.with_moving_averages(edge_frame(spark, rows), ks=[2]))
    assert ma[days[3]]["mavg2"] == pytest.approx(1.0)  # mean of 0.0 and 2.0, the null skipped


def random_series(n_symbols=3, lengths=(1, 2, 57), seed=7):
    rnd = random.Random(seed)
    rows = []
    for s in range(n_symbols):
        day = dt.date(1995, 1, 2)
        for _ in range(lengths[s % len(lengths)]):
            day += dt.timedelta(days=rnd.choice([1, 1, 1, 3, 40]))
            close = None if rnd.random() < 0.05 else round(rnd.uniform(0, 50), 2)
            rows.append((f"S{s}", day, close))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_rows", [1, 3, 4, 16])
def test_blocked_windows_equal_plain_windows(spark, block_rows):
    df = edge_frame(spark, random_series())
    plain = W.with_trend_features(df)
    blocked = W.with_trend_features(df, block_rows=block_rows)
    assert plain.exceptAll(blocked).count() == 0 and blocked.exceptAll(plain).count() == 0
    t_plain = W.with_returns_and_trailing_mean(df, preceding=5)
    t_blocked = W.with_returns_and_trailing_mean(df, preceding=5, block_rows=block_rows)
    a = {(r["symbol"], r["trade_date"]): r["avgpctlead"] for r in t_plain.collect()}
    b = {(r["symbol"], r["trade_date"]): r["avgpctlead"] for r in t_blocked.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], abs=1e-9)


def test_moving_averages_equal_sliding_frames(spark):
    df = edge_frame(spark, random_series())
    w = Window.partitionBy("symbol").orderBy("trade_date")
    frames = df.withColumns({f"mavg{k}": F.avg("close").over(w.rowsBetween(-k, 0)) for k in W.MAVG_KS})
    before = frames.withColumns({f"before{k}": F.lag(f"mavg{k}").over(w) for k in W.MAVG_KS})
    means = W.with_means(df, "close", w, W.MAVG_KS, before=True)
    assert sorted(map(str, means.collect())) == sorted(map(str, before.collect()))


def test_trailing_mean_equals_sliding_frame(spark):
    df = W.with_forward_return(edge_frame(spark, random_series()))
    fast = W.with_trailing_mean(df, "pctlead", 6).collect()
    w = O.series_window(["symbol"], "trade_date").rowsBetween(-6, 0)
    slow = {(r["symbol"], r["trade_date"]): r["m"] for r in df.withColumn("m", F.avg("pctlead").over(w)).collect()}
    for r in fast:
        expected = slow[(r["symbol"], r["trade_date"])]
        assert (expected is None and r["avgpctlead"] is None) or r["avgpctlead"] == pytest.approx(expected, abs=1e-9)


def test_symbols_are_independent_and_input_order_does_not_matter(spark):
    rows = random_series()
    together = {(r["symbol"], r["trade_date"]): r for r in W.with_trend_features(edge_frame(spark, rows)).collect()}
    for sym in {r[0] for r in rows}:
        alone = W.with_trend_features(edge_frame(spark, [r for r in rows if r[0] == sym])).collect()
        for r in alone:
            assert together[(sym, r["trade_date"])] == r


def test_a_later_close_never_changes_an_earlier_slope(spark):
    rows = sorted(r for r in random_series() if r[0] == "S2")
    base = by_date(W.with_trend_features(edge_frame(spark, rows)))
    changed = rows[:-1] + [(rows[-1][0], rows[-1][1], 999.0)]
    after = by_date(W.with_trend_features(edge_frame(spark, changed)))
    for day in sorted(base)[:-1]:
        for c in W.SLOPE_COLUMNS:
            assert base[day][c] == after[day][c]


def test_positions_and_positional_selection(spark):
    rows = random_series()
    df = edge_frame(spark, rows)
    by_symbol = {}
    for s, d, _ in sorted(rows):
        by_symbol.setdefault(s, []).append(d)
    for bucket_days in (30, None):
        positioned = O.with_positions(df, bucket_days=bucket_days, size_col="n").collect()
        pos = {(r["symbol"], r["trade_date"]): (r["pos"], r["n"]) for r in positioned}
        for s, days in by_symbol.items():
            assert [pos[(s, d)] for d in days] == [(i, len(days)) for i in range(len(days))]
    assert {(r["symbol"], r["trade_date"]) for r in O.trim_ends(df).collect()} == {
        (s, d) for s, days in by_symbol.items() for d in days[1:-1]}
    assert {(r["symbol"], r["trade_date"]) for r in O.last_rows(df).collect()} == {
        (s, days[-1]) for s, days in by_symbol.items()}
    firsts = O.first_rows(df, 3, pos_col="pos").collect()
    assert {(r["symbol"], r["trade_date"], r["pos"]) for r in firsts} == {
        (s, d, i + 1) for s, days in by_symbol.items() for i, d in enumerate(days[:3])}


def test_trim_ends_on_words(spark):
    words = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], "pos int, word string")
    out = O.trim_ends(words, keys=(), order_by="pos").orderBy("pos").collect()
    assert [r["word"] for r in out] == ["two", "three"]


def test_one_long_series_in_blocks_equals_the_single_partition_window(spark):
    df = edge_frame(spark, random_series(n_symbols=4, lengths=(30, 45, 12, 60)))
    order = ["trade_date", "symbol"]
    plain = W.with_trend_features(df, keys=(), order_by=order)
    blocked = W.with_trend_features(df, keys=(), order_by=order, block_rows=7)
    assert plain.count() == blocked.count() == df.count()
    assert plain.exceptAll(blocked).count() == 0


@pytest.mark.parametrize("block_rows", [3, 16])
def test_sql_statements_in_block_layout_equal_the_dataframe_features(spark, block_rows):
    from trendlab.plans.sql import feature_statements
    from trendlab.sources.sql import sql_stages

    df = edge_frame(spark, random_series())
    layout = O.block_layout(df, back=11, ahead=1, block_rows=block_rows)
    by_sql = sql_stages(layout, feature_statements("blocked_prices"), "blocked_prices")
    expected = W.with_trend_features(df).select(by_sql.columns)
    assert by_sql.count() == df.count()
    assert by_sql.exceptAll(expected).count() == 0
