"""A filter of fixed size that keeps most rows out of a shuffle for which a join has no use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 18  # 64 bits each: 4 MB with their places, however many keys there are


def with_likely(rows: DataFrame, key: Column, keys: DataFrame, wanted: Column) -> DataFrame:
    """``rows`` with ``_tl_likely``: false only where ``key`` is none of the ``wanted`` values of ``keys``.

    Every wanted value sets one of 16 million bits, which are broadcast.  The more values, the more other rows
    are let through, so an exact join has to follow; it then shuffles the likely rows only.
    Both sides must have the same type, as equal numbers of other types have other hashes.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))
    bits = (keys.select(place(wanted).alias("place"))
            .groupBy(F.expr("place div 64").alias("_tl_word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("_tl_bits")))
    placed = rows.withColumn("_tl_place", place(key)).withColumn("_tl_word", F.expr("_tl_place div 64"))
    likely = F.coalesce(F.getbit("_tl_bits", (F.col("_tl_place") % 64).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(bits), "_tl_word", "left").withColumn("_tl_likely", likely).drop("_tl_word", "_tl_place", "_tl_bits")
