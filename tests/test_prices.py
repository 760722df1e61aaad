"""Curated price merge and the raw CSV line parser."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trendlab.functions.columns import shortest_text
from trendlab.sources.csv import read_csv, read_csv_by_name, read_lines, read_price_folder, write_csv
from trendlab.sources.prices import CURATED_COLUMNS, curate_prices, upsert

RAW = ("symbol string, trade_date date, open double, high double, low double, close double, volume bigint, "
       "adj_close double, batch_id bigint, fetched_at timestamp")
D1, D2 = dt.date(2020, 3, 2), dt.date(2020, 3, 3)
T1, T2, T3 = (dt.datetime(2020, 3, 4, h) for h in (10, 11, 12))

# Made-up downloads: a first fetch, a repeat of it, a later correction and an older late batch.
FIRST = [("AA", D1, 1.0, 1.2, 0.9, 1.1, 100, 1.1, 1, T2), ("AA", D2, 1.1, 1.3, 1.0, 1.2, 110, 1.2, 1, T2)]
CORRECTION = [("AA", D2, 1.1, 1.3, 1.0, 1.25, 120, 1.25, 2, T3)]
LATE_OLD = [("AA", D1, 9.0, 9.0, 9.0, None, None, None, 3, T1), ("BB", D1, 5.0, 5.0, 5.0, 0.0, 1, 5.0, 3, T1)]


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW)


def as_set(df):
    return {tuple(r) for r in df.select(*CURATED_COLUMNS).collect()}


def test_latest_fetch_wins_and_repeats_collapse(spark):
    out = {(r["symbol"], r["trade_date"]): r for r in
           curate_prices(frame(spark, FIRST + FIRST + CORRECTION + LATE_OLD)).collect()}
    assert len(out) == 3
    assert out[("AA", D2)]["close"] == 1.25 and out[("AA", D2)]["batch_id"] == 2
    assert out[("AA", D1)]["close"] == 1.1
    assert out[("BB", D1)]["close"] == 0.0  # zero close kept, not repaired


def test_upsert_is_order_free_and_idempotent(spark):
    empty = frame(spark, [])
    forward = upsert(upsert(upsert(empty, frame(spark, FIRST)), frame(spark, CORRECTION)), frame(spark, LATE_OLD))
    backward = upsert(upsert(upsert(empty, frame(spark, LATE_OLD)), frame(spark, CORRECTION)), frame(spark, FIRST))
    again = upsert(forward, frame(spark, CORRECTION + FIRST))
    assert as_set(forward) == as_set(backward) == as_set(again)
    assert as_set(forward) == as_set(curate_prices(frame(spark, FIRST + CORRECTION + LATE_OLD)))


LINES = "file_id bigint, file_path string, line_no int, line string"


def test_price_folder_round_trip(spark, tmp_path):
    # Made-up per-ticker files in the classic layout, newest day first.
    files = {
        "abc.csv": ["Date,Open,High,Low,Close,Volume,Adj Close",
                    "2016-09-23,2173.290039,2173.75,2163.969971,2164.689941,3317190000,2164.689941",
                    "2016-08-30,2179.449951,2182.27002,2170.409912,2176.120117,3006800000,2176.120117"],
        "XYZ.csv": ["Date,Open,High,Low,Close,Volume,Adj Close",
                    "2016-01-05,1.5,1.6,1.4,,10,1.45"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    rows = {(r["symbol"], r["trade_date"]): r for r in read_price_folder(spark, str(tmp_path)).collect()}
    assert set(rows) == {("ABC", dt.date(2016, 9, 23)), ("ABC", dt.date(2016, 8, 30)), ("XYZ", dt.date(2016, 1, 5))}
    top = rows[("ABC", dt.date(2016, 9, 23))]
    assert (top["close"], top["volume"], top["adj_close"]) == (2164.689941, 3317190000, 2164.689941)
    assert rows[("XYZ", dt.date(2016, 1, 5))]["close"] is None


def test_csv_write_read_round_trip(spark, tmp_path):
    schema = "symbol string, trade_date date, close double"
    rows = [("A", dt.date(2020, 1, 2), 0.1 + 0.2), ("A", dt.date(2020, 1, 3), None), ("B", dt.date(1999, 12, 31), -0.0),
            ("C", dt.date(2020, 1, 2), 1e-300)]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path)
    write_csv(df.limit(1), path, mode="overwrite")
    write_csv(df, path, mode="overwrite")
    back = read_csv(spark, path, schema=schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_columns_follow_each_files_own_header(spark, tmp_path):
    # made-up files with two header orders and one bad line
    (tmp_path / "aa.csv").write_text("Date,Volume,Adj Close,Name\n2020-01-02,5,1.5,x\n2020-01-03,6,1.6,y\n<html>,a,b,c\n")
    (tmp_path / "bb.csv").write_text("Date,Adj Close,Volume,Name\r\n2020-01-02,2.5,7,\"p, q\"\r\n2020-01-03,null,8,\r\nshort,1\r\n")
    df = read_csv_by_name(spark, str(tmp_path))
    assert dict(df.dtypes) == {"Date": "date", "Volume": "bigint", "Adj Close": "double", "Name": "string", "unread": "string", "source_file": "string"}
    rows = {(r["source_file"][-6:], str(r["Date"])): (r["Volume"], r["Adj Close"], r["Name"]) for r in df.collect()}
    assert rows == {("aa.csv", "2020-01-02"): (5, 1.5, "x"), ("aa.csv", "2020-01-03"): (6, 1.6, "y"), ("aa.csv", "None"): (None, None, "c"),
                    ("bb.csv", "2020-01-02"): (7, 2.5, "p, q"), ("bb.csv", "2020-01-03"): (8, None, None), ("bb.csv", "None"): (None, 1.0, None)}
    assert {r["unread"] for r in df.collect()} == {None, '{"Adj Close":"b","Date":"<html>","Volume":"a"}', '{"Date":"short","line":"short,1"}'}


def test_quotes_and_quoted_line_breaks(spark, tmp_path):
    # made-up lines: far more quotes than fields, a doubled quote and a line break inside quotes
    (tmp_path / "aa.csv").write_text('A,"B"\n1,x\n2,"' + '""' * 50_000 + '"\n3,"say ""hi"""\n4,' + '"' * 99_999 + "\n")
    rows = {r["A"]: r["B"] for r in read_csv_by_name(spark, str(tmp_path)).collect()}
    assert len(rows) == 4 and rows[1] == "x" and rows[2] == '"' * 50_000 and rows[3] == 'say "hi"'
    (tmp_path / "aa.csv").write_text('A,B\n1,"two\nlines"\n2,z\n')
    assert {r["A"]: r["B"] for r in read_csv_by_name(spark, str(tmp_path), multi_line=True).collect()} == {1: "two\nlines", 2: "z"}


def test_headers_with_gaps_and_files_without_rows(spark, tmp_path):
    (tmp_path / "aa.csv").write_text("\nA,,B\n1,2,3\n")
    (tmp_path / "bb.csv").write_text("B\n7\n8,9\n")
    (tmp_path / "cc.csv").write_text("")
    rows = {tuple(r)[:4] for r in read_csv_by_name(spark, str(tmp_path)).collect()}
    assert rows == {(1, 3, 2, None), (None, 7, None, None), (None, 8, None, '{"line":"8,9"}')}


def test_inferred_types_lose_no_value(spark, tmp_path):
    # made-up values: mostly whole prices, mostly digits in codes, mostly midnights
    lines = ["Price,Code,Time", "100,12,2020-01-02", "101,13,2020-01-03", "102,14,2020-01-04", "100.25,15D,2020-01-05 10:30:00", "99.5,A7,2020-01-06"]
    (tmp_path / "aa.csv").write_text("\n".join(lines))
    df = read_csv_by_name(spark, str(tmp_path), unread="unread")
    assert dict(df.dtypes) == {"Price": "double", "Code": "bigint", "Time": "timestamp", "unread": "string", "source_file": "string"}
    rows = df.orderBy("Time").collect()
    assert [r["Price"] for r in rows] == [100, 101, 102, 100.25, 99.5]
    assert [(r["Code"], r["unread"]) for r in rows] == [(12, None), (13, None), (14, None), (None, '{"Code":"15D"}'), (None, '{"Code":"A7"}')]
    assert rows[3]["Time"] == dt.datetime(2020, 1, 5, 10, 30)


def test_large_files_are_split_over_tasks(spark, tmp_path):
    (tmp_path / "aa.csv").write_text("A,B\n" + "".join(f"{i},{i}.5\n" for i in range(3000)))
    (tmp_path / "bb.csv").write_text("B,A\n" + "".join(f"{i}.5,{i}\n" for i in range(3000, 3010)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        parts = read_lines(spark, str(tmp_path)).where("file_path like '%aa.csv'").select(F.spark_partition_id()).distinct()
        df = read_csv_by_name(spark, str(tmp_path))
        assert sorted((r["A"], r["B"]) for r in df.collect()) == [(i, i + 0.5) for i in range(3010)]
        assert parts.count() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_edge_spaces_survive_csv(spark, tmp_path):
    df = spark.createDataFrame([(" AB ", 1)], "name string, n int")
    write_csv(df, str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), "name string, n int").first()["name"] == " AB "


def test_numbers_print_as_plain_decimals(spark):
    values = [1e-20, 1e25, 2.5e7, 100.0, 0.25, -1.25e-5, 12345678.9, 1.7976931348623157e308, 5e-324, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_text("v").alias("t"))
    texts = {r["v"]: r["t"] for r in df.collect()}
    assert all(float(t) == v and "E" not in t and "." in t for v, t in texts.items())
    assert (texts[2.5e7], texts[100.0], texts[1e25]) == ("25000000.0", "100.0", "1" + "0" * 25 + ".0")
