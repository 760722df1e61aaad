"""Column expressions that stay inside the JVM and whole-stage code generation.

Each function maps one or more columns to a new column.  A null input gives a
null output unless the function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def categorize(col, bound: float = 100, below: str = "little", otherwise: str = "big") -> Column:
    """``below`` when the value is under ``bound``, ``otherwise`` when it is not; null stays null."""
    c = _c(col)
    return F.when(c < bound, F.lit(below)).when(c >= bound, F.lit(otherwise))


def flip_label(col) -> Column:
    """1 becomes 0.0; any other non-null value becomes 1.0."""
    return (_c(col) != 1).cast("double")


def label_name(col, positive: str = "positive", negative: str = "negative") -> Column:
    """1 is ``positive``; any other non-null value is ``negative``."""
    c = _c(col)
    return F.when(c == 1, F.lit(positive)).when(c != 1, F.lit(negative))


def constant_where_present(col, value: float) -> Column:
    """``value`` on rows where ``col`` is present, null where it is missing."""
    return F.when(_c(col).isNotNull(), F.lit(value))


def constant_array(values: Sequence[int], element_type: str = "int") -> Column:
    """The same literal array on every row."""
    return F.array(*[F.lit(v).cast(element_type) for v in values])


def truncate_to_int(col) -> Column:
    """Truncate toward zero into a 32-bit integer; null when out of range or null."""
    return _c(col).try_cast("int")


def to_double(col) -> Column:
    return _c(col).try_cast("double")


def shortest_text(col) -> Column:
    """Text of a value: dates as yyyy-mm-dd, doubles as the shortest decimal that reads back.

    Spark prints doubles with the fewest digits that read back, but switches to
    scientific notation below 0.001 and from 10,000,000; there the decimal point is moved
    instead, so every number has the form of ``100.0`` or ``0.25`` at any size.
    """
    text = _c(col).cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    power = part(4).try_cast("int")
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    whole = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    rest = F.substr(whole, power + 2)
    large = F.concat(F.substr(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))


def nest(df: DataFrame, name: str, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """A struct column of ``cols`` beside the ``keep`` columns."""
    return df.select(F.struct(*[F.col(c) for c in cols]).alias(name), *keep)


def pack(df: DataFrame, positions: Sequence[int]) -> tuple[Column, Column, Column]:
    """Fields picked by position: the first as a value, all as a struct and as a text array."""
    names = [df.columns[i] for i in positions]
    value = F.col(names[0])
    struct = F.struct(*[F.col(n) for n in names])
    text = F.array(*[shortest_text(n) for n in names])
    return value, struct, text
