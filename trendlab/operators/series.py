"""Series positions and windows that do not need one task per series.

A series is the rows of one key (for prices, one symbol) ordered by a date.
``Window.partitionBy(symbol)`` sends each series to a single task, which is
fine for many short series and fails for one series that holds a large share
of all rows.  Two tools avoid that:

``with_positions``
    Zero-based row position and series length, computed without gathering a
    series.  Rows are counted per (key, time bucket); a running sum over that
    small table gives each bucket's first position; a row number inside the
    bucket finishes the job.  Only buckets, never whole series, meet in one task.

``over_series``
    Evaluates row-framed window expressions.  With ``block_rows`` set, each
    series is cut into blocks of that many positions; every row is also copied
    into the neighbouring blocks that reach it through the frame (``back`` rows
    of history, ``ahead`` rows of look-ahead), the windows run per
    (key, block) and each row keeps only the result of its own block.  The
    result equals the plain window exactly, and the copies cost
    ``(back + ahead) / block_rows`` of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

_BUCKET = "_tl_bucket"
_BLOCK = "_tl_block"
_OWN_BLOCK = "_tl_own_block"
_POS = "_tl_pos"

# Days per counting bucket of the positional path: about one year of daily rows.
BUCKET_DAYS = 366


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def series_window(keys: Sequence[str], order_by: str | Sequence[str]) -> WindowSpec:
    """``Window.partitionBy(*keys).orderBy(*order_by)``; no keys means one series."""
    return Window.partitionBy(*keys).orderBy(*_as_list(order_by))


def _time_bucket(df: DataFrame, order_col: str, bucket_days: int) -> Column:
    dtype = df.schema[order_col].dataType
    if isinstance(dtype, T.DateType):
        return F.floor(F.unix_date(F.col(order_col)) / bucket_days)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(F.col(order_col).cast("timestamp")) / (86_400_000_000 * bucket_days))
    return F.floor(F.col(order_col) / bucket_days)


def _bucketed_positions(df: DataFrame, keys: list[str], order: list[str], pos_col: str,
                        size_col: str | None, bucket_days: int) -> DataFrame:
    bucketed = df.withColumn(_BUCKET, _time_bucket(df, order[0], bucket_days))
    counts = bucketed.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_tl_n"))
    running = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_tl_start", F.coalesce(F.sum("_tl_n").over(running), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_tl_n").over(Window.partitionBy(*keys)))
    offsets = offsets.drop("_tl_n")
    joined = bucketed.join(offsets, on=keys + [_BUCKET], how="inner")
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    pos = F.col("_tl_start") + F.row_number().over(in_bucket) - 1
    return joined.withColumn(pos_col, pos).drop(_BUCKET, "_tl_start")


def with_positions(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order_by: str | Sequence[str] = "trade_date",
    pos_col: str = "pos",
    size_col: str | None = None,
    bucket_days: int | None = None,
) -> DataFrame:
    """Add the zero-based position of each row in its series, and optionally its length.

    ``(keys, order_by)`` must be unique.  A plain window per key numbers the rows.  With
    ``bucket_days``, and for a table that is one series, rows are counted per time bucket of
    that many days (from the first ``order_by`` column); a running sum over that small
    table gives each bucket's first position and a row number inside the bucket finishes
    the job, so no long series meets in one task.
    """
    keys, order = list(keys), _as_list(order_by)
    if bucket_days or not keys:
        return _bucketed_positions(df, keys, order, pos_col, size_col, bucket_days or BUCKET_DAYS)
    out = df.withColumn(pos_col, F.row_number().over(series_window(keys, order)) - 1)
    return out.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*keys))) if size_col else out


def _blocks_of(positioned: DataFrame, back: int, ahead: int, block_rows: int) -> DataFrame:
    """Copy each positioned row into every block its frame reaches; tag its own block."""
    pos = F.col(_POS)
    first = F.floor(F.greatest(pos - ahead, F.lit(0)) / block_rows)
    last = F.floor((pos + back) / block_rows)
    return (positioned.withColumn(_OWN_BLOCK, F.floor(pos / block_rows))
            .withColumn(_BLOCK, F.explode(F.sequence(first, last))).drop(_POS))


def block_layout(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order_by: str | Sequence[str] = "trade_date",
    back: int = 0,
    ahead: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """The rows laid out for blocked windows: ``_tl_block`` names the block a copy
    belongs to and ``_tl_own_block`` the block whose result the row keeps.

    Windows partitioned by (keys, ``_tl_block``) whose reach stays within
    ``back`` rows before and ``ahead`` rows after give, on the rows where the
    two columns are equal, exactly the values of the plain series window.
    Without ``block_rows`` every series is one block.
    """
    keys, order = list(keys), _as_list(order_by)
    if block_rows is None:
        return df.withColumn(_OWN_BLOCK, F.lit(0).cast("long")).withColumn(_BLOCK, F.col(_OWN_BLOCK))
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    return _blocks_of(_bucketed_positions(df, keys, order, _POS, None, BUCKET_DAYS), back, ahead, block_rows)


def over_series(
    df: DataFrame,
    build: Callable[[DataFrame, WindowSpec], DataFrame],
    keys: Sequence[str] = ("symbol",),
    order_by: str | Sequence[str] = "trade_date",
    back: int = 0,
    ahead: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """Apply ``build(df, w)``, whose window expressions reach at most ``back`` rows
    before and ``ahead`` rows after the current one, per series.

    ``w`` is the series window.  With ``block_rows`` the series are evaluated in
    overlapping blocks (:func:`block_layout`); otherwise one partition per key.
    ``build`` may add several window stages as long as the total reach stays
    within ``back`` and ``ahead``.
    """
    keys = list(keys)
    order = _as_list(order_by)
    if not block_rows:
        return build(df, series_window(keys, order))
    blocked = block_layout(df, keys, order, back, ahead, block_rows)
    built = build(blocked, Window.partitionBy(*keys, _BLOCK).orderBy(*order))
    return built.where(F.col(_BLOCK) == F.col(_OWN_BLOCK)).drop(_BLOCK, _OWN_BLOCK)


# Positional selection.  Positions are zero-based and come from with_positions,
# so none of these gathers a series into one task; dropping or keeping a single
# end row needs only each series' first and last date.


def first_rows(df: DataFrame, n: int, keys=("symbol",), order_by="trade_date", pos_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of every series; ``pos_col`` keeps the 1-based position."""
    out = with_positions(df, keys, order_by, pos_col=_POS).where(F.col(_POS) < n)
    if pos_col:
        out = out.withColumn(pos_col, (F.col(_POS) + 1).cast("int"))
    return out.drop(_POS)


def _ends(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """First and last ``order_col`` value per series, joined back to its rows."""
    ends = df.groupBy(*keys).agg(F.min(order_col).alias("_tl_first"), F.max(order_col).alias("_tl_last"))
    return df.join(ends, list(keys)) if keys else df.crossJoin(F.broadcast(ends))


def last_rows(df: DataFrame, n: int = 1, keys=("symbol",), order_by="trade_date") -> DataFrame:
    """The last ``n`` rows of every series.

    For one row the newest row per key is a grouped ``max`` of (order, values),
    which Spark combines map-side; more rows need positions.
    """
    keys, order = list(keys), _as_list(order_by)
    if n == 1 and len(order) == 1:
        others = [c for c in df.columns if c not in keys and c != order[0]]
        newest = df.groupBy(*keys).agg(F.max(F.struct(order[0], *others)).alias("_tl_row"))
        return newest.select(*keys, "_tl_row.*").select(*df.columns)
    out = with_positions(df, keys, order, pos_col=_POS, size_col="_tl_size")
    return out.where(F.col(_POS) >= F.col("_tl_size") - n).drop(_POS, "_tl_size")


def drop_first(df: DataFrame, n: int = 1, keys=("symbol",), order_by="trade_date") -> DataFrame:
    """All rows but the first ``n`` of every series."""
    order = _as_list(order_by)
    if n == 1 and len(order) == 1:
        return _ends(df, keys, order[0]).where(F.col(order[0]) > F.col("_tl_first")).select(*df.columns)
    return with_positions(df, keys, order_by, pos_col=_POS).where(F.col(_POS) >= n).drop(_POS)


def drop_last(df: DataFrame, n: int = 1, keys=("symbol",), order_by="trade_date") -> DataFrame:
    """All rows but the last ``n`` of every series."""
    order = _as_list(order_by)
    if n == 1 and len(order) == 1:
        return _ends(df, keys, order[0]).where(F.col(order[0]) < F.col("_tl_last")).select(*df.columns)
    out = with_positions(df, keys, order_by, pos_col=_POS, size_col="_tl_size")
    return out.where(F.col(_POS) < F.col("_tl_size") - n).drop(_POS, "_tl_size")


def trim_ends(df: DataFrame, head: int = 1, tail: int = 1, keys=("symbol",), order_by="trade_date") -> DataFrame:
    """Remove ``head`` rows at the start and ``tail`` rows at the end of every series,
    where lag and lead leave nulls."""
    order = _as_list(order_by)
    if head == 1 and tail == 1 and len(order) == 1:
        c = F.col(order[0])
        return _ends(df, keys, order[0]).where((c > F.col("_tl_first")) & (c < F.col("_tl_last"))).select(
            *df.columns)
    out = with_positions(df, keys, order_by, pos_col=_POS, size_col="_tl_size")
    keep = (F.col(_POS) >= head) & (F.col(_POS) < F.col("_tl_size") - tail)
    return out.where(keep).drop(_POS, "_tl_size")


def slice_rows(df: DataFrame, start: int, stop: int, keys=("symbol",), order_by="trade_date", idx_col: str | None = None) -> DataFrame:
    """Rows at zero-based positions ``start <= i < stop`` of every series."""
    out = with_positions(df, keys, order_by, pos_col=_POS)
    out = out.where((F.col(_POS) >= start) & (F.col(_POS) < stop))
    if idx_col:
        out = out.withColumn(idx_col, F.col(_POS).cast("int"))
    return out.drop(_POS)


def sort_series(df: DataFrame, keys=("symbol",), order_by="trade_date") -> DataFrame:
    """Total order by key, then date: a range-partitioned sort, not one task."""
    return df.orderBy(*list(keys), *_as_list(order_by))
