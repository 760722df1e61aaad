"""The newest rows of each series as they were known whenever a download made the series longer.

Only the newest rows of a download can ever be among the newest rows of its series, so all others are dropped before a
series is walked through in order of its fetches.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KNOWN = "symbol string, trade_date date, made_at timestamp, closes array<double>"


def _walk(rows: int):
    def run(fetched: pd.DataFrame) -> pd.DataFrame:
        known, newest, found = {}, None, []
        for made_at, fetch in fetched.sort_values("fetched_at").groupby("fetched_at", sort=False):
            known.update(zip(fetch["trade_date"], zip(fetch["close"], fetch["missing"])))
            known = {day: known[day] for day in heapq.nlargest(rows, known)}
            last = next(iter(known))
            if newest is None or last > newest:
                newest = last
                found.append((fetched["symbol"].iat[0], last, made_at, [None if missing else close for close, missing in known.values()]))
        return pd.DataFrame(found, columns=["symbol", "trade_date", "made_at", "closes"])

    return run


def newest_as_known(downloads: DataFrame, rows: int) -> DataFrame:
    """(symbol, trade_date, made_at, closes): one row whenever a fetch gave a symbol a newer last day.

    ``closes`` are those of the last ``rows`` days known at ``made_at``, newest day first, each in the newest version of that time.
    A task holds at most ``rows`` rows for each fetch of a symbol, however long the fetched files are.
    """
    by_day = Window.partitionBy("symbol", "fetched_at").orderBy(F.desc("trade_date"))
    once = downloads.select("symbol", "trade_date", "fetched_at", "close").dropDuplicates(["symbol", "trade_date", "fetched_at"])
    newest = once.withColumn("_place", F.row_number().over(by_day)).where(F.col("_place") <= rows)
    return newest.select("symbol", "trade_date", "fetched_at", "close", F.col("close").isNull().alias("missing")).groupBy("symbol").applyInPandas(_walk(rows), KNOWN)
