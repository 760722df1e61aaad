"""The curated price table as a store that loads merge into.

The table is cut into buckets by symbol.  A commit merges some downloaded batches: it rewrites only the buckets that
their symbols fall into, notes which batches it holds, and then points readers to the new files in one step.  A load
that was stopped therefore goes on after its last commit, and a batch that is delivered again changes nothing.

``<store>/<version>/prices/bucket=<n>`` and ``<store>/<version>/batches`` hold one commit's rows, ``<store>/commits``
the pointers.  Earlier versions stay on disk until someone removes them, so running readers aren't disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.sources.pointers import add_entry, read_entries
from trendlab.sources.prices import CURATED_COLUMNS, PRICE_KEY, curate_prices, in_small_parts

PRICE_SCHEMA = ("symbol string, trade_date date, open double, high double, low double, close double, volume bigint, "
                "adj_close double, batch_id bigint, fetched_at timestamp")
COMMITS = "number long, version string, bucket int, buckets int"


def _commits(spark: SparkSession, store: str) -> DataFrame:
    return read_entries(spark, f"{store}/commits", COMMITS)


def _newest(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder of each bucket that has rows."""
    newest = _commits(spark, store).groupBy("bucket").agg(F.max_by("version", "number").alias("version"))
    return {r["bucket"]: f"{store}/{r['version']}/prices/bucket={r['bucket']}" for r in newest.collect()}


def read_prices(spark: SparkSession, store: str, schema: str = PRICE_SCHEMA) -> DataFrame:
    """The stored table as of the last commit; an empty one of ``schema`` before the first."""
    folders = _newest(spark, store).values()
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], schema)


def merged_batches(spark: SparkSession, store: str) -> DataFrame:
    """(batch_id) of every batch that the store holds."""
    versions = [r["version"] for r in _commits(spark, store).select("version").distinct().collect()]
    folders = [f"{store}/{v}/batches" for v in versions]
    return spark.read.schema("batch_id bigint").parquet(*folders) if folders else spark.createDataFrame([], "batch_id bigint")


def _steps(batches: DataFrame, most: int) -> Iterator[Column]:
    """Conditions that cut the batches, in order of their ids, into runs of about ``most``."""
    batch = F.col("batch_id")
    n = batches.count()
    if not n:
        return
    shares = [F.lit(i * most / n) for i in range(1, -(-n // most))]
    cuts = sorted(set(batches.select(F.percentile_approx("batch_id", F.array(*shares), 10_000)).first()[0])) if shares else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        yield ((F.lit(True) if low is None else batch > low) & (F.lit(True) if high is None else batch <= high))


def newest_prices(held: DataFrame | None, rows: DataFrame) -> DataFrame:
    """One row per symbol and trading day out of the stored and the new rows, the latest fetch winning."""
    return curate_prices(in_small_parts(held.unionByName(rows) if held else rows))


def merge_downloads(spark: SparkSession, store: str, downloads: DataFrame, batches_per_commit: int = 1_000_000, buckets: int = 64,
                    merge: Callable[[DataFrame | None, DataFrame], DataFrame] = newest_prices) -> int:
    """Merge the batches of ``downloads`` that ``store`` doesn't hold yet; returns the number of commits.

    Batches go in order of ``batch_id``, which every row must have.  A stored row is replaced only by a version fetched later.
    ``buckets`` counts when the store is new; choose it so that a bucket of the final table is some hundred MB.
    ``merge`` makes the new content of the touched buckets out of what they hold, None at first, and the new rows.
    """
    last = _commits(spark, store).agg(F.max("number"), F.max("buckets")).first()
    number, buckets = (last[0] + 1, last[1]) if last[0] is not None else (0, buckets)
    fresh = downloads.select(*CURATED_COLUMNS)
    if number:
        fresh = fresh.join(merged_batches(spark, store), "batch_id", "left_anti")
    done = 0
    for wanted in _steps(fresh.select("batch_id").distinct(), batches_per_commit):
        bucket = F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int").alias("bucket")
        rows = fresh.where(wanted).select(*CURATED_COLUMNS)
        touched = [r["bucket"] for r in rows.select(bucket).distinct().collect()]
        stored = _newest(spark, store)
        held = [stored[b] for b in touched if b in stored]
        merged = merge(spark.read.parquet(*held) if held else None, rows)
        version = uuid.uuid4().hex
        (merged.select("*", bucket).hint("rebalance", "bucket").sortWithinPartitions("bucket", *PRICE_KEY)
         .write.partitionBy("bucket").parquet(f"{store}/{version}/prices"))
        rows.select("batch_id").distinct().write.parquet(f"{store}/{version}/batches")
        add_entry(spark, f"{store}/commits", [(number + done, version, b, buckets) for b in touched], COMMITS)
        done += 1
    return done
