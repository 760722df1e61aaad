"""Which trading days of each series are still missing.

Market days are numbered once.  An instrument then expects a range of numbers, and a stretch of missing days is a
jump between two neighbouring days that it has, so no row is made for an expected day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.session import materialize


def _calendar(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(day, place, is_open) from ``first`` to the day after ``last``; place counts the market days before the day.

    One row per calendar day, so the single window task stays small whatever the number of series.
    """
    span = days.sparkSession.range((last - first).days + 2).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    marked = span.join(days.select(F.col("trade_date").alias("day"), F.lit(True).alias("is_open")), "day", "left")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return marked.select("day", F.coalesce(F.count("is_open").over(earlier), F.lit(0)).alias("place"), F.coalesce("is_open", F.lit(False)).alias("is_open"))


def _expected(listed: DataFrame, have: DataFrame, calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(symbol, low, high): disjoint ranges of places that each symbol expects, ``high`` excluded."""
    begins = have.groupBy("symbol").agg(F.min("trade_date").alias("first_date"))
    end = F.lit(last + dt.timedelta(days=1))
    inside = lambda day: F.greatest(F.lit(first), F.least(end, day))
    ranges = (listed.join(begins, "symbol", "left").withColumn("_from", F.coalesce("listed_on", "first_date")).where("_from is not null")
              .select("symbol", inside(F.col("_from")).alias("_from"), inside(F.coalesce("delisted_on", end)).alias("_until")))
    for day, place in (("_from", "low"), ("_until", "high")):
        ranges = ranges.join(calendar.select(F.col("day").alias(day), F.col("place").alias(place)), day)
    by_low = Window.partitionBy("symbol").orderBy("low", "high")
    reached = F.max("high").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("low") > reached, F.lit(True)).cast("int")
    ranges = ranges.where("low < high").withColumn("_apart", apart).withColumn("_range", F.sum("_apart").over(by_low))
    return ranges.groupBy("symbol", "_range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_range")


def missing_stretches(listed: DataFrame, have: DataFrame) -> DataFrame:
    """(symbol, from_date, to_date, n_days): the longest runs of market days without a usable close.

    ``have`` has a row (symbol, trade_date, usable) for each stored day; its days are the market days.  ``listed`` says
    from when until before when an instrument trades (symbol, listed_on, delisted_on); a missing end is open, a missing start is
    the first stored day.  Rows of one symbol add up.  ``have`` is read several times, so pass a stored table.
    """
    first, last = have.agg(F.min("trade_date"), F.max("trade_date")).first()
    if first is None:
        return have.sparkSession.createDataFrame([], "symbol string, from_date date, to_date date, n_days bigint")
    calendar = materialize(_calendar(have.select("trade_date").distinct(), first, last))
    expected = _expected(listed, have, calendar, first, last)
    covered = have.where("usable").join(calendar, F.col("trade_date") == F.col("day")).select("symbol", "place")
    inside = covered.join(expected, "symbol").where("place >= low and place < high").select("symbol", "low", "place")
    marks = inside.union(expected.select("symbol", "low", "high"))
    before = F.coalesce(F.lag("place").over(Window.partitionBy("symbol", "low").orderBy("place")), F.col("low") - 1)
    gaps = marks.withColumn("_start", before + 1).where("_start < place").select(
        "symbol", "_start", (F.col("place") - 1).alias("_end"), (F.col("place") - F.col("_start")).alias("n_days"))
    for place, name in (("_start", "from_date"), ("_end", "to_date")):
        gaps = gaps.join(calendar.where("is_open").select(F.col("place").alias(place), F.col("day").alias(name)), place)
    return gaps.select("symbol", "from_date", "to_date", "n_days")
