"""Every version of every daily price, so a series can be read as it was known at any past moment.

Downloads repeat days again and again, mostly with unchanged values.  A version is a stretch of fetches of one symbol
and day that agree in all values.  Each version also keeps the times of its fetches: a file that arrives late may have
been fetched between two of them, and then splits the version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.sources.price_store import merge_downloads, read_prices
from trendlab.sources.prices import PRICE_KEY

VALUES = ("open", "high", "low", "close", "volume", "adj_close")
VERSION_COLUMNS = PRICE_KEY + ("valid_from", "valid_to") + VALUES
VERSION_SCHEMA = ("symbol string, trade_date date, valid_from timestamp, valid_to timestamp, open double, high double, "
                  "low double, close double, volume bigint, adj_close double, fetches array<timestamp>")


def versions(fetched: DataFrame) -> DataFrame:
    """One row per version, with ``fetches``, the sorted times at which it was delivered.

    Rows that share symbol, day and fetch time are copies and count once.  A value that comes back after another one
    opens a version again.  Missing values are equal to each other, and so are NaNs.
    """
    once = fetched.dropDuplicates([*PRICE_KEY, "fetched_at"])
    in_time = Window.partitionBy(*PRICE_KEY).orderBy("fetched_at")
    values = F.struct(*VALUES)
    opens = (~values.eqNullSafe(F.lag(values).over(in_time))).cast("long")
    numbered = once.withColumn("_opens", opens).withColumn("_version", F.sum("_opens").over(in_time))
    found = numbered.groupBy(*PRICE_KEY, "_version").agg(
        F.min("fetched_at").alias("valid_from"), *(F.first(c).alias(c) for c in VALUES), F.sort_array(F.collect_list("fetched_at")).alias("fetches"))
    until = F.lead("valid_from").over(Window.partitionBy(*PRICE_KEY).orderBy("valid_from"))
    return found.withColumn("valid_to", until).select(*VERSION_COLUMNS, "fetches")


def extend_versions(held: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The versions of all fetches behind ``held`` and of the new ``rows``, whatever their order of arrival."""
    columns = [*PRICE_KEY, *VALUES, "fetched_at"]
    fetched = rows.select(*columns)
    if held:
        fetched = fetched.union(held.withColumn("fetched_at", F.explode("fetches")).select(*columns))
    return versions(fetched)


def record_downloads(spark: SparkSession, store: str, downloads: DataFrame, **options) -> int:
    """Extend the history at ``store`` by the batches it doesn't hold yet; options as in ``merge_downloads``."""
    return merge_downloads(spark, store, downloads, merge=extend_versions, **options)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All versions that the history holds; ``valid_to`` is null for those that still hold."""
    return read_prices(spark, store, VERSION_SCHEMA).select(*VERSION_COLUMNS)


def as_known_at(history: DataFrame, moment) -> DataFrame:
    """The series as it was known at ``moment``: one row per symbol and day fetched by then."""
    t = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
