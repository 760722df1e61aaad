"""Labels, column functions and the backtest report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlab.functions import columns as C
from trendlab.functions.udf import strict_udf
from trendlab.operators import aggregates as A
from trendlab.operators import backtest as B
from trendlab.operators import features as V
from trendlab.operators import labels as L
from trendlab.operators import windows as W

WEEK = [(dt.date(2016, 1, 4), 2012.660034), (dt.date(2016, 1, 5), 2016.709961), (dt.date(2016, 1, 6), 1990.26001),
        (dt.date(2016, 1, 7), 1943.089966), (dt.date(2016, 1, 8), 1922.030029)]


def test_week_arithmetic_and_sign_labels(spark):
    df = spark.createDataFrame([("IDX", d, c) for d, c in WEEK], "symbol string, trade_date date, close double")
    out = L.with_label(W.with_forward_return(df)).withColumn("plus", F.col("close") + 1.1).orderBy("trade_date")
    rows = out.collect()
    assert [r["label"] for r in rows] == [1.0, 0.0, 0.0, 0.0, None]
    assert [r["plus"] for r in rows] == pytest.approx([2013.760034, 2017.809961, 1991.36001, 1944.189966,
                                                       1923.130029], abs=1e-9)
    assert [r["trade_date"] for r in df.where(F.col("close") > 2000).collect()] == [WEEK[0][0], WEEK[1][0]]


def test_flip_and_name_labels(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (0.0,), (1.0,), (None,), (7.0,)], "label double")
    rows = df.select(C.flip_label("label").alias("f"), C.label_name("label").alias("n")).collect()
    assert [r["f"] for r in rows] == [0.0, 1.0, 1.0, 0.0, None, 1.0]
    assert [r["n"] for r in rows] == ["positive", "negative", "negative", "positive", None, "negative"]


def test_categories_constants_and_casts(spark):
    df = spark.createDataFrame([(99.5, 2, 9.4), (100.0, None, -9.4), (None, 3, 3e10)], "c double, i int, d double")
    rows = df.select(C.categorize("c").alias("cat"), C.constant_where_present("c", 1.1).alias("k"),
                     C.to_double("i").alias("i2"), C.truncate_to_int("d").alias("d2")).collect()
    assert [r["cat"] for r in rows] == ["little", "big", None]
    assert [r["k"] for r in rows] == [1.1, 1.1, None]
    assert [r["i2"] for r in rows] == [2.0, None, 3.0]
    assert [r["d2"] for r in rows] == [9, -9, None]


def test_nested_records(spark):
    df = spark.createDataFrame([("john", 33, 5), ("mike", 30, 6)], "name string, age int, id int")
    out = C.nest(df, "person", ["name", "age"], keep=["id"])
    assert out.schema.simpleString() == "struct<person:struct<name:string,age:int>,id:int>"
    assert out.collect()[0]["person"]["name"] == "john"


def test_labeled_points_and_vectors(spark):
    rows = [(1.0, 0.0, 1.1, 0.1), (0.0, 2.0, 1.0, -1.0), (0.0, 2.0, 1.3, 1.0), (1.0, 0.0, 1.2, -0.5),
            (None, 1.0, 1.0, 1.0), (1.0, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, a double, b double, c double")
    pts = V.labeled_points(V.with_features(df, ["a", "b", "c"]))
    got = [(r["label"], list(r["features"])) for r in pts.collect()]
    assert got == [(1.0, [0.0, 1.1, 0.1]), (0.0, [2.0, 1.0, -1.0]), (0.0, [2.0, 1.3, 1.0]), (1.0, [0.0, 1.2, -0.5])]
    wrapped = V.with_vector_array(df, ["a", "b"], "w").select("w").collect()
    assert wrapped[0]["w"][0].toArray().tolist() == [0.0, 1.1] and wrapped[5]["w"] is None


def test_time_split_puts_the_shared_bound_in_test(spark):
    df = spark.createDataFrame([(dt.date(2015, 12, 31),), (dt.date(2016, 1, 1),), (dt.date(2017, 1, 1),)],
                               "trade_date date")
    out = {r["trade_date"]: r["split"] for r in V.split_by_time(
        df, ("1986-01-01", "2016-01-01"), ("2016-01-01", "2017-01-01")).collect()}
    assert out == {dt.date(2015, 12, 31): "train", dt.date(2016, 1, 1): "test"}


# One row per day: return, classifier call and regressor call, covering a zero
# return, a zero prediction and a null return.
DAYS = [(1, 2.0, 1.0, 0.5), (2, -1.0, 1.0, 0.25), (3, -3.0, 0.0, -0.5), (4, 0.5, 0.0, -0.25),
        (5, 0.0, 1.0, 0.5), (6, 4.0, 0.0, 0.0), (7, None, 1.0, 0.5)]


@pytest.mark.parametrize("kind,expected", [
    ("classifier", (2.5, -1.5, 1.0, 1, 1, 1, 2)),
    ("regressor", (2.5, 2.5, 1.0, 1, 1, 1, 1)),
])
def test_report_and_effectiveness(spark, kind, expected):
    col = 2 if kind == "classifier" else 3
    df = spark.createDataFrame([("X", d[0], d[1], d[col]) for d in DAYS],
                               "symbol string, day int, pctlead double, prediction double")
    report = B.backtest_report(df, kind).collect()[0]
    got = tuple(report[c] for c in B.REPORT_COLUMNS)
    assert got[:3] == pytest.approx(expected[:3]) and got[3:] == expected[3:]
    eff = [r["effectiveness"] for r in B.with_effectiveness(df, kind).orderBy("day").collect()]
    assert eff == [2.0, -1.0, 3.0, -0.5, 0.0, -4.0, None]


def test_report_of_no_rows(spark):
    empty = spark.createDataFrame([], "pctlead double, prediction double")
    row = B.backtest_report(empty, "classifier", keys=()).collect()[0]
    assert row["eff_lo"] is None and row["tpc"] == 0 and row["fnc"] == 0


def test_period_mean_and_as_of_edges(spark):
    rows = [("A", dt.date(2015, 6, 1), 1.0), ("A", dt.date(2015, 6, 2), 3.0), ("A", dt.date(2016, 6, 1), 10.0),
            ("B", dt.date(2016, 6, 1), 5.0)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, pctlead double")
    means = {r["symbol"]: (r["mean_pctlead"], r["n"]) for r in A.period_mean(df, "pctlead").collect()}
    assert means == {"A": (2.0, 2), "B": (None, 0)}
    asof = {r["symbol"]: (r["as_of_date"], r["pctlead"]) for r in A.value_as_of(df, "pctlead", "2016-01-01").collect()}
    assert asof == {"A": (dt.date(2015, 6, 2), 3.0), "B": (None, None)}
    labels = L.label_by_period_mean(df, "pctlead").collect()
    assert {(r["symbol"], r["label"]) for r in labels} == {("A", 0.0), ("A", 1.0), ("B", None)}


def test_strict_udf_turns_null_into_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (3.0, None)], "a double, b double")
    add = strict_udf(lambda a, b: a + b, "double")
    assert [r[0] for r in df.select(add("a", "b")).collect()] == [3.0, None, None]


def test_shortest_text_never_uses_scientific_notation(spark):
    df = spark.createDataFrame([(0.0005,), (1234.04,), (12345678.5,), (100.0,), (None,), (2.5e7,)], "x double")
    out = [r[0] for r in df.select(C.shortest_text("x")).collect()]
    assert out == ["0.0005", "1234.04", "12345678.5", "100.0", None, "25000000.0"]
    assert all(float(v) == x for v, x in zip(out, [0.0005, 1234.04, 12345678.5, 100.0]))
