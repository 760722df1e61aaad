"""The price store: loads that stop, resume, repeat and correct end in the table that one merge gives."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from trendlab.sources import price_store
from trendlab.sources.prices import curate_prices, in_small_parts


def made_up_downloads(spark, n: int = 40, seed: int = 1):
    """Batches of one symbol each, fetched in another order than their ids, with copies and missing prices."""
    draw, rows = random.Random(seed), []
    for batch in range(n):
        symbol, first, fetched = f"S{draw.randrange(8)}", draw.randrange(20), dt.datetime(2020, 1, 1) + dt.timedelta(hours=draw.randrange(10**6))
        for day in range(first, first + draw.randrange(1, 9)):
            close = draw.choice([None, 0.0, round(draw.uniform(1, 9), 2)])
            row = (symbol, dt.date(2019, 1, 1) + dt.timedelta(days=day), 1.0, 2.0, 0.5, close, day, close, batch, fetched)
            rows += [row] * draw.choice([1, 1, 2])
    draw.shuffle(rows)
    return spark.createDataFrame(rows, price_store.PRICE_SCHEMA)


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/prices"


def test_a_stopped_load_resumes_after_its_last_commit(spark, store, monkeypatch):
    downloads = made_up_downloads(spark)
    write, commits = price_store.add_entry, []

    def stops(*args):
        if len(commits) == 2:
            raise RuntimeError("stopped")
        commits.append(args)
        write(*args)

    monkeypatch.setattr(price_store, "add_entry", stops)
    with pytest.raises(RuntimeError):
        price_store.merge_downloads(spark, store, downloads, batches_per_commit=10, buckets=4)
    held = {r[0] for r in price_store.merged_batches(spark, store).collect()}
    assert held == set(range(max(held) + 1)) and 15 < len(held) < 25
    assert rows_of(price_store.read_prices(spark, store)) == rows_of(curate_prices(downloads.where(f"batch_id <= {max(held)}")))

    monkeypatch.setattr(price_store, "add_entry", write)
    assert price_store.merge_downloads(spark, store, downloads, batches_per_commit=10) == 2
    assert rows_of(price_store.read_prices(spark, store)) == rows_of(curate_prices(downloads))
    assert price_store.merge_downloads(spark, store, downloads) == 0


def test_only_touched_buckets_are_rewritten(spark, store):
    downloads = made_up_downloads(spark)
    price_store.merge_downloads(spark, store, downloads.where("batch_id > 3"), buckets=16)
    before = price_store._newest(spark, store)
    late = downloads.where("batch_id = 2")
    price_store.merge_downloads(spark, store, downloads.where("batch_id = 2 or batch_id > 30"))
    after = price_store._newest(spark, store)
    assert len(before.keys() & after.keys()) > 2 and sum(before.get(b) != folder for b, folder in after.items()) == 1
    assert rows_of(price_store.read_prices(spark, store)) == rows_of(curate_prices(downloads.where("batch_id > 3").union(late)))


def test_an_empty_store_and_an_empty_load(spark, store):
    assert price_store.read_prices(spark, store).count() == 0
    assert price_store.merge_downloads(spark, store, made_up_downloads(spark).limit(0)) == 0


def test_a_merge_is_dealt_into_more_parts_as_rows_grow(spark):
    downloads = made_up_downloads(spark)
    n = downloads.count()
    parts = in_small_parts(downloads, -(-n // 20))
    assert parts.rdd.getNumPartitions() >= 19
    placed = parts.select("symbol", "trade_date", F.spark_partition_id().alias("part")).distinct()
    assert placed.count() == downloads.select("symbol", "trade_date").distinct().count()
    assert rows_of(curate_prices(parts)) == rows_of(curate_prices(downloads))
    assert in_small_parts(downloads, n) is downloads
