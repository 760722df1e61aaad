"""Row-framed series windows: lag, lead, returns, moving averages, slopes.

Frames count rows, not calendar days.  Every function takes the series
``keys`` and ``order_by`` and an optional ``block_rows``; with it the windows
run in overlapping blocks (``trendlab.operators.series.over_series``), so a
single very long series is spread over many tasks with the same result.

Formulas kept on purpose:

* ``pctlead`` is a percentage: ``100 * (next close - close) / close``.
* ``mavgK`` averages K + 1 rows, the current one and K before it; short frames
  at the start average what there is.
* A slope divides by the current average, not the previous one.
* Anchored slopes: for K above the anchor the current term is ``mavg{anchor}``.

Division never raises: a zero divisor gives null (``try_divide``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from trendlab.operators.series import over_series

MAVG_KS = tuple(range(2, 10))
SLOPE_COLUMNS = tuple(f"slp{k}" for k in MAVG_KS)


def with_lag(df: DataFrame, col: str = "close", n: int = 1, name: str | None = None,
             keys=("symbol",), order_by="trade_date", block_rows: int | None = None) -> DataFrame:
    """Value ``n`` rows earlier in the series; null at the start."""
    name = name or f"lag{n}"
    return over_series(df, lambda d, w: d.withColumn(name, F.lag(col, n).over(w)),
                       keys, order_by, back=n, block_rows=block_rows)


def with_lead(df: DataFrame, col: str = "close", n: int = 1, name: str | None = None,
              keys=("symbol",), order_by="trade_date", block_rows: int | None = None) -> DataFrame:
    """Value ``n`` rows later in the series; null at the end."""
    name = name or f"lead{n}"
    return over_series(df, lambda d, w: d.withColumn(name, F.lead(col, n).over(w)),
                       keys, order_by, ahead=n, block_rows=block_rows)


def forward_return_column(col: str, w: WindowSpec):
    """``100 * (next - current) / current``; null at the end, on nulls and on a zero close."""
    c = F.col(col)
    return F.try_divide(F.lit(100.0) * (F.lead(c, 1).over(w) - c), c)


def with_forward_return(df: DataFrame, col: str = "close", name: str = "pctlead",
                        keys=("symbol",), order_by="trade_date", block_rows: int | None = None) -> DataFrame:
    """Next-day percentage return per series."""
    return over_series(df, lambda d, w: d.withColumn(name, forward_return_column(col, w)),
                       keys, order_by, ahead=1, block_rows=block_rows)


def moving_average_column(col: str, w: WindowSpec, preceding: int):
    """Mean of the non-null values in this row and ``preceding`` rows before it."""
    return F.avg(col).over(w.rowsBetween(-preceding, 0))


def with_moving_average(df: DataFrame, col: str = "close", preceding: int = 3, name: str = "mvgavg",
                        keys=("symbol",), order_by="trade_date", block_rows: int | None = None) -> DataFrame:
    """Moving average over this row and ``preceding`` earlier rows."""
    return over_series(df, lambda d, w: d.withColumn(name, moving_average_column(col, w, preceding)),
                       keys, order_by, back=preceding, block_rows=block_rows)


def with_means(df: DataFrame, col: str, w: WindowSpec, ks: Iterable[int], before: bool = False) -> DataFrame:
    """Add ``mavgK`` for every K in ``ks`` and, with ``before``, its value one row earlier as ``beforeK``.

    A sliding frame adds up all its rows again for each row.  Here every row takes the values of the rows before it
    once, and each mean is a sum of these, oldest first, as a frame adds them.
    """
    ks = list(ks)
    rows = range(max(ks) + 1 + before)
    df = df.withColumns({f"_tl_past{i}": F.lag(col, i).over(w) if i else F.col(col) for i in rows})
    known = [F.col(f"_tl_past{i}").isNotNull().cast("int") for i in rows]
    df = df.withColumns({f"_tl_known{i}": reduce(Column.__add__, known[: i + 1]) for i in rows}
                        | {f"_tl_value{i}": F.coalesce(F.col(f"_tl_past{i}").cast("double"), F.lit(0.0)) for i in rows})

    def mean(first: int, last: int) -> Column:
        total = reduce(Column.__add__, [F.col(f"_tl_value{i}") for i in range(last, first - 1, -1)], F.lit(0.0))
        n = F.col(f"_tl_known{last}")
        return F.try_divide(total, n - F.col(f"_tl_known{first - 1}") if first else n)

    means = {f"mavg{k}": mean(0, k) for k in ks}
    if before:
        means |= {f"before{k}": mean(1, k + 1) for k in ks}
    return df.withColumns(means).drop(*[f"_tl_{name}{i}" for name in ("past", "known", "value") for i in rows])


def with_moving_averages(df: DataFrame, col: str = "close", ks: Sequence[int] = MAVG_KS,
                         keys=("symbol",), order_by="trade_date", block_rows: int | None = None) -> DataFrame:
    """``mavgK`` for every K in ``ks``, in one window pass."""
    ks = list(ks)
    return over_series(df, lambda d, w: with_means(d, col, w, ks),
                       keys, order_by, back=max(ks), block_rows=block_rows)


def slope_columns(ks: Sequence[int], anchor: int | None) -> dict:
    """``slpK = (mavg{cur} - beforeK) / mavg{cur}``, cur = K, or ``min(K, anchor)``, from the columns of :func:`with_means`."""
    out = {}
    for k in ks:
        cur = F.col(f"mavg{min(k, anchor) if anchor else k}")
        out[f"slp{k}"] = F.try_divide(cur - F.col(f"before{k}"), cur)
    return out


def _slopes_build(col: str, ks: Sequence[int], anchor: int | None, keep_mavg: bool):
    mavg_ks = sorted(set(ks) | ({anchor} if anchor else set()))

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        out = with_means(d, col, w, mavg_ks, before=True).withColumns(slope_columns(ks, anchor))
        return out.drop(*[f"before{k}" for k in mavg_ks], *[f"mavg{k}" for k in mavg_ks if not keep_mavg])

    return build, max(mavg_ks) + 1


def with_slopes(df: DataFrame, col: str = "close", ks: Sequence[int] = MAVG_KS, anchor: int | None = None,
                keys=("symbol",), order_by="trade_date", block_rows: int | None = None,
                keep_mavg: bool = False) -> DataFrame:
    """Relative slopes of the moving averages; ``anchor=3`` gives the anchored form."""
    build, back = _slopes_build(col, list(ks), anchor, keep_mavg)
    return over_series(df, build, keys, order_by, back=back, block_rows=block_rows)


def with_trend_features(df: DataFrame, col: str = "close", anchor: int | None = 3, ks: Sequence[int] = MAVG_KS,
                        keys=("symbol",), order_by="trade_date", block_rows: int | None = None,
                        return_col: str = "pctlead") -> DataFrame:
    """Next-day return and the slope bank in one pass over each series.

    All expressions share one window specification, so Spark plans a single
    exchange and sort for the whole feature table.
    """
    slopes, back = _slopes_build(col, list(ks), anchor, keep_mavg=False)

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        return slopes(d.withColumn(return_col, forward_return_column(col, w)), w)

    return over_series(df, build, keys, order_by, back=back, ahead=1, block_rows=block_rows)


def trailing_mean_build(col: str, preceding: int, name: str):
    """Window stage adding the mean of non-null ``col`` over this row and ``preceding`` before it.

    A sliding frame of thousands of rows costs rows x width.  Instead a running
    sum and a running count of non-null values are taken, and their values
    ``preceding + 1`` rows earlier are subtracted: two linear passes.
    """
    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        running = w.rowsBetween(Window.unboundedPreceding, 0)
        v = F.col(col)
        d = d.withColumns({
            "_tl_sum": F.sum(F.coalesce(v, F.lit(0.0))).over(running),
            "_tl_cnt": F.count(v).over(running),
        })
        gone_sum = F.coalesce(F.lag("_tl_sum", preceding + 1).over(w), F.lit(0.0))
        gone_cnt = F.coalesce(F.lag("_tl_cnt", preceding + 1).over(w), F.lit(0))
        n = F.col("_tl_cnt") - gone_cnt
        mean = F.when(n > 0, (F.col("_tl_sum") - gone_sum) / n)
        return d.withColumn(name, mean).drop("_tl_sum", "_tl_cnt")

    return build


def with_trailing_mean(df: DataFrame, col: str = "pctlead", preceding: int = 6300, name: str = "avgpctlead",
                       keys=("symbol",), order_by="trade_date", block_rows: int | None = None) -> DataFrame:
    """Mean of the non-null values over this row and ``preceding`` earlier rows."""
    return over_series(df, trailing_mean_build(col, preceding, name), keys, order_by,
                       back=preceding, block_rows=block_rows)


def with_returns_and_trailing_mean(df: DataFrame, col: str = "close", preceding: int = 6300,
                                   name: str = "avgpctlead", keys=("symbol",), order_by="trade_date",
                                   block_rows: int | None = None) -> DataFrame:
    """``pctlead`` and its trailing mean in one pass per series (or block)."""
    trailing = trailing_mean_build("pctlead", preceding, name)

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        return trailing(d.withColumn("pctlead", forward_return_column(col, w)), w)

    return over_series(df, build, keys, order_by, back=preceding, ahead=1, block_rows=block_rows)
