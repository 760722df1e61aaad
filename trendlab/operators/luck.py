"""How often calls placed at random would have done as well as those of a model."""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 10_000
LARGEST = 128


@functools.lru_cache(maxsize=4)
def _deals(size: int, draws: int) -> np.ndarray:
    """For each draw, the turn at which each of ``size`` returns is dealt, in random order; series of a task share them."""
    return np.random.default_rng(size).permuted(np.tile(np.arange(size, dtype="u1"), (draws, 1)), axis=1)


def share_as_good(returns: np.ndarray, n_up: int, up_sum: float, seed: int, draws: int = DRAWS) -> float:
    """The share of all ways to pick ``n_up`` of the returns whose sum reaches ``up_sum``, estimated to about 0.005.

    The returns furthest from the middle are dealt one by one in every draw, as single ones can decide the sum.  The many small
    ones left add up to a normal variable, whose mean and spread depend only on how many of them are picked.
    """
    n = len(returns)
    if n_up in (0, n):
        return 1.0
    draw = np.random.default_rng(seed)
    values = np.sort(returns)
    values = values[np.argsort(-np.abs(values - np.median(values)), kind="stable")]
    large, rest = values[:LARGEST], values[LARGEST:]
    taken = draw.hypergeometric(len(large), len(rest), n_up, draws) if len(rest) else np.full(draws, n_up)
    sums = (_deals(len(large), draws) < taken[:, None].astype("u1")).astype("f8") @ large
    if len(rest):
        left = n_up - taken
        spread = rest.std() * np.sqrt(left * (len(rest) - left) / max(len(rest) - 1, 1))
        sums = sums + left * rest.mean() + spread * draw.standard_normal(draws)
    return float(np.mean(sums >= up_sum - 5e-7))


def _judge(days: pd.DataFrame) -> pd.DataFrame:
    returns, up = days["pctlead"].to_numpy(), days["prediction"].to_numpy() == 1.0
    symbol, up_sum = days["symbol"].iat[0], returns[up].sum()
    luck = share_as_good(returns, int(up.sum()), up_sum, zlib.crc32(str(symbol).encode()))
    return pd.DataFrame({"symbol": [symbol], "n_days": [len(days)], "n_up": [up.sum()], "result": [up_sum - returns[~up].sum()], "luck": [luck]})


def luck_of_calls(scored: DataFrame) -> DataFrame:
    """(symbol, n_days, n_up, result, luck) of daily up (1.0) and down calls; days without a return don't count.

    ``result`` adds the returns of up days and takes off those of the others.  A task holds the days of one symbol, two numbers each.
    """
    rows = scored.where(F.col("pctlead").isNotNull() & F.col("prediction").isNotNull()).select("symbol", "pctlead", "prediction")
    return rows.groupBy("symbol").applyInPandas(_judge, "symbol string, n_days bigint, n_up bigint, result double, luck double")
