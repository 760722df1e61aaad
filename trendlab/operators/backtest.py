"""Backtest reports: how following a model's calls would have done.

``kind`` decides what a call means.  For a ``classifier`` the prediction is a
class: up is 1.0 and down is 0.0.  For a ``regressor`` it is a predicted
return: up is above zero, down below zero, and exactly zero is neither in the
report (but counts as down in the daily effectiveness).

The report judges calls by the sign of the realised return, never by the
label: a zero or missing return falls in no confusion cell.  Returns are
summed, not compounded, and a sum over no rows is null.  All seven metrics
come from one grouped aggregate, so a report costs one pass and one small
shuffle however many metrics it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ("eff_lo", "eff_np", "eff_pp", "tpc", "tnc", "fpc", "fnc")


def calls(prediction: Column, kind: str) -> tuple[Column, Column]:
    """(up, down) conditions for a prediction of the given kind."""
    if kind == "classifier":
        return prediction == 1.0, prediction == 0.0
    if kind == "regressor":
        return prediction > 0, prediction < 0
    raise ValueError(f"unknown kind {kind!r}")


def report_aggs(ret: str = "pctlead", prediction: str = "prediction", kind: str = "classifier") -> list[Column]:
    """The seven report metrics as aggregate expressions."""
    r = F.col(ret)
    up, down = calls(F.col(prediction), kind)
    return [
        F.sum(r).alias("eff_lo"),
        (-F.sum(F.when(down, r))).alias("eff_np"),
        F.sum(F.when(up, r)).alias("eff_pp"),
        F.count_if(up & (r > 0)).cast("bigint").alias("tpc"),
        F.count_if(down & (r < 0)).cast("bigint").alias("tnc"),
        F.count_if(up & (r < 0)).cast("bigint").alias("fpc"),
        F.count_if(down & (r > 0)).cast("bigint").alias("fnc"),
    ]


def backtest_report(scored: DataFrame, kind: str = "classifier", keys: Sequence[str] = ("symbol",),
                    ret: str = "pctlead", prediction: str = "prediction") -> DataFrame:
    """One row per key with eff_lo, eff_np, eff_pp, tpc, tnc, fpc and fnc."""
    return scored.groupBy(*keys).agg(*report_aggs(ret, prediction, kind))


def long_only(scored: DataFrame, keys=("symbol",), ret: str = "pctlead") -> DataFrame:
    """``eff_lo``: the sum of all returns, the result of always holding."""
    return scored.groupBy(*keys).agg(F.sum(ret).alias("eff_lo"))


def down_return(scored: DataFrame, kind: str = "classifier", keys=("symbol",), ret: str = "pctlead",
                prediction: str = "prediction") -> DataFrame:
    """``eff_np``: minus the sum of returns on days called down."""
    _, down = calls(F.col(prediction), kind)
    return scored.groupBy(*keys).agg((-F.sum(F.when(down, F.col(ret)))).alias("eff_np"))


def up_return(scored: DataFrame, kind: str = "classifier", keys=("symbol",), ret: str = "pctlead",
              prediction: str = "prediction") -> DataFrame:
    """``eff_pp``: the sum of returns on days called up."""
    up, _ = calls(F.col(prediction), kind)
    return scored.groupBy(*keys).agg(F.sum(F.when(up, F.col(ret))).alias("eff_pp"))


def confusion(scored: DataFrame, kind: str = "classifier", keys=("symbol",), ret: str = "pctlead",
              prediction: str = "prediction") -> DataFrame:
    """tpc, tnc, fpc and fnc: calls judged by the sign of the return."""
    aggs = report_aggs(ret, prediction, kind)[3:]
    return scored.groupBy(*keys).agg(*aggs)


def effectiveness_expr(ret: Column, prediction: Column, kind: str = "classifier", float32: bool = True) -> Column:
    """The return if the call was up, else its negation; null for a null return.

    For a regressor a prediction of exactly zero counts as down here.
    """
    up, _ = calls(prediction, kind)
    value = ret.cast("float") if float32 else ret
    return F.when(up, value).when(ret.isNotNull() & prediction.isNotNull(), -value)


def with_effectiveness(scored: DataFrame, kind: str = "classifier", ret: str = "pctlead",
                       prediction: str = "prediction", name: str = "effectiveness",
                       float32: bool = True) -> DataFrame:
    """Daily result of following each call."""
    return scored.withColumn(name, effectiveness_expr(F.col(ret), F.col(prediction), kind, float32))


def trades(scored: DataFrame, prediction: str = "prediction", price: str = "close") -> DataFrame:
    """One row per trade: a longest run of equal calls of a symbol, left at the first day with the other call.

    Days without a prediction or with a missing or zero price are passed over.  A symbol's last trade is still open, so
    its exit and return are null.  Returns are percentages of the entry price, negated for trades on a fall.
    """
    in_time = Window.partitionBy("symbol").orderBy("trade_date")
    up = F.col(prediction) > 0
    days = scored.where(F.col(prediction).isNotNull() & (F.col(price) != 0)).select(
        "symbol", "trade_date", F.col(price).alias("entry_close"), up.alias("_up"), F.lag(up).over(in_time).alias("_before"),
        F.row_number().over(in_time).alias("_day"), F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("_days"))
    entries = days.where(~F.col("_up").eqNullSafe(F.col("_before")))
    following = lambda c: F.lead(c).over(in_time)
    found = entries.select("*", following("trade_date").alias("exit_date"), following("entry_close").alias("exit_close"),
                           (F.coalesce(following("_day"), F.col("_days") + 1) - F.col("_day")).alias("n_days"))
    gain = 100 * (F.col("exit_close") - F.col("entry_close")) / F.col("entry_close")
    return found.select("symbol", F.col("trade_date").alias("entry_date"), F.when(F.col("_up"), "up").otherwise("down").alias("direction"),
                        "n_days", "entry_close", "exit_date", "exit_close", F.when(F.col("_up"), gain).otherwise(-gain).alias("return_pct"))


def slope_rule(slope: str = "slp2", kind: str = "classifier") -> Column:
    """A fixed rule that needs no model: up when the short slope is positive.

    As a classifier it gives 1.0 or 0.0 (null for a null slope); as a regressor
    the slope itself is the predicted return.
    """
    s = F.col(slope)
    if kind == "classifier":
        return (s > 0).cast("double")
    return s.cast("double")
