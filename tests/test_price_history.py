"""The price history: extended in any order it equals one run, and it gives back what was known at any moment."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_price_store import made_up_downloads, rows_of
from trendlab.operators.coverage import missing_stretches
from trendlab.sources.price_history import VALUES, as_known_at, read_history, record_downloads, versions
from trendlab.sources.prices import PRICE_KEY, curate_prices


def texts_of(df) -> list[str]:
    """The rows as texts, in which NaN equals NaN."""
    return list(map(repr, rows_of(df)))


@pytest.fixture(scope="module")
def downloads(spark):
    """Made-up downloads in which values often stay the same, so versions have several fetches."""
    few = made_up_downloads(spark, 60, seed=7).withColumn("close", F.when(F.col("close") > 5, 5.0).when(F.col("close") > 0, 1.0).otherwise(F.col("close")))
    return few.withColumn("adj_close", F.when(F.col("close") == 0, float("nan")).otherwise(F.col("close"))).cache()


def test_late_batches_split_versions_and_repeated_ones_change_nothing(spark, downloads):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    assert read_history(spark, store).count() == 0
    whole = versions(downloads)
    assert whole.where("size(fetches) > 1").count() > 5
    for part in ("batch_id % 3 = 1", "batch_id % 3 = 0", "batch_id % 3 < 2", "true", "true"):
        record_downloads(spark, store, downloads.where(part), buckets=4, batches_per_commit=15)
    assert texts_of(read_history(spark, store)) == texts_of(whole.drop("fetches"))


def test_history_gives_the_series_as_known_at_any_moment(spark, downloads):
    history = versions(downloads).cache()
    columns = [*PRICE_KEY, *VALUES]
    times = sorted(r[0] for r in downloads.select("fetched_at").distinct().collect())
    for moment in [times[0] - dt.timedelta(seconds=1), *random.Random(2).sample(times, 4), times[-1]]:
        known = curate_prices(downloads.where(F.col("fetched_at") <= F.lit(moment)))
        assert texts_of(as_known_at(history, moment).select(*columns)) == texts_of(known.select(*columns))


def test_missing_stretches_of_unusual_listings(spark):
    day = lambda n: dt.date(2020, 1, n) if n else None
    have = [("A", 1, True), ("A", 2, False), ("A", 3, True), ("A", 6, False), ("A", 7, False), ("B", 8, True), ("UNLISTED", 9, True)]
    listed = [("A", 1, None), ("A", 2, 7), ("B", None, None), ("NEVER", None, None), ("NEW", 8, None), ("OLD", None, 3), ("OLD", 5, 2),
              ("TWICE", 1, 3), ("TWICE", 7, 9), ("JOINED", 1, 3), ("JOINED", 3, 7), ("FUTURE", 30, None)]
    found = missing_stretches(
        spark.createDataFrame([(s, day(a), day(b)) for s, a, b in listed], "symbol string, listed_on date, delisted_on date"),
        spark.createDataFrame([(s, day(d), u) for s, d, u in have], "symbol string, trade_date date, usable boolean"))
    # market days: 1, 2, 3, 6, 7, 8, 9
    assert sorted((s, a.day, b.day, n) for s, a, b, n in found.collect()) == [
        ("A", 2, 2, 1), ("A", 6, 9, 4), ("B", 9, 9, 1), ("JOINED", 1, 6, 4), ("NEW", 8, 9, 2), ("TWICE", 1, 2, 2), ("TWICE", 7, 8, 2)]
    nothing = spark.createDataFrame([], "symbol string, trade_date date, usable boolean")
    assert missing_stretches(spark.createDataFrame([("A", day(1), None)], "symbol string, listed_on date, delisted_on date"), nothing).count() == 0
