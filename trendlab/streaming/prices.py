"""Streaming upsert of raw price downloads into the curated daily table.

Downloads land as Parquet files, one or more per batch, in any order and
with rows years older than rows already seen.  Every micro-batch is merged to
one row per (symbol, trade_date), the greatest ``fetched_at`` winning, and upserted into an
epoch changelog (``trendlab.streaming.changelog``).  The curated table is the row of
the greatest ``fetched_at`` per key over all epochs.  So no row is dropped for being late, a
batch fetched before one already merged changes nothing, and a batch seen twice merges to the same values.

The stream keeps no state but its checkpoint, which says what it has read: a micro-batch costs
what its own rows cost, however long the stored table is, and a restarted query resumes after the last
committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlab.sources.prices import CURATED_COLUMNS, PRICE_KEY, PRICE_VALUES, curate_prices
from trendlab.streaming.changelog import compact_changelog, is_due, merge_latest, read_changelog, stream_tag, write_epoch


def start_price_upsert(spark: SparkSession, landing: str, schema: StructType | str, store: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Start the upsert stream from ``landing`` into the changelog ``store``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running and picks up new files as they arrive.  ``compact_every`` merges
    the changelog after so many micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    tag = stream_tag(checkpoint)

    def process(df: DataFrame, epoch: int) -> None:
        write_epoch(curate_prices(df), store, epoch, tag)
        if is_due(epoch, compact_every):
            compact_prices(df.sparkSession, store)

    writer = (reader.parquet(landing).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def compact_prices(spark: SparkSession, store: str) -> None:
    """Merge the changelog into one version of each symbol and day."""
    compact_changelog(spark, store, PRICE_KEY, "fetched_at")


def current_prices(spark: SparkSession, store: str) -> DataFrame:
    """The curated daily table: the latest merged values per (symbol, trade_date)."""
    log = read_changelog(spark, store)
    return merge_latest(log, PRICE_KEY, "fetched_at", [*PRICE_VALUES, "fetched_at"]).select(*CURATED_COLUMNS)
