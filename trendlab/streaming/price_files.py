"""Streaming ingest of raw price CSV files.

Each landed Parquet file holds the lines of whole CSV files, so a micro-batch
always sees a file together with its header.  Every micro-batch is parsed and
validated by the same rules as the batch ingest
(``trendlab.sources.price_files``): invalid lines go to the quarantine
changelog at once, and the valid rows, with their precedence rank (delivery
folder, file_id, line number), go to the curated changelog.  The curated
table is the highest-ranked row per (symbol, trade_date) over all epochs, so a
file that lands after a newer file of the same symbol never overrides it, and
the result does not depend on arrival order or on how files are grouped into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlab.sources.price_files import (
    CURATED_FILE_COLUMNS,
    QUARANTINE_COLUMNS,
    parse_lines,
    pick_latest,
    quarantine,
    ranked_rows,
)
from trendlab.streaming.changelog import compact_changelog, is_due, read_changelog, stream_tag, write_epoch


def _process(batch: DataFrame, epoch: int, store: str, tag: str) -> None:
    parsed = parse_lines(batch).persist()
    write_epoch(quarantine(parsed), f"{store}/quarantine", epoch, tag)
    write_epoch(pick_latest(ranked_rows(parsed), keep_rank=True), f"{store}/curated", epoch, tag)
    parsed.unpersist()


def start_file_ingest(spark: SparkSession, landing: str, schema: StructType | str, store: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Start ingesting landed line files from ``landing`` into ``store``.

    ``compact_every`` merges both changelogs after so many micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    tag = stream_tag(checkpoint)

    def process(df: DataFrame, epoch: int) -> None:
        _process(df, epoch, store, tag)
        if is_due(epoch, compact_every):
            compact_files(df.sparkSession, store)

    writer = (reader.parquet(landing).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def compact_files(spark: SparkSession, store: str) -> None:
    """Merge the curated rows and the quarantine into one row for each key."""
    compact_changelog(spark, f"{store}/curated", ("symbol", "trade_date"), "rank")
    compact_changelog(spark, f"{store}/quarantine", ("file_id", "line_no"), "epoch")


def current_files(spark: SparkSession, store: str) -> DataFrame:
    """The curated rows: the highest-ranked valid line per (symbol, trade_date)."""
    log = read_changelog(spark, f"{store}/curated").drop("epoch", "stream", "written_at")
    return pick_latest(log).select(*CURATED_FILE_COLUMNS)


def current_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Every quarantined line seen so far, once."""
    log = read_changelog(spark, f"{store}/quarantine")
    return log.select(*QUARANTINE_COLUMNS).dropDuplicates(["file_id", "line_no"])
