"""Feature vectors, labeled observations and the date split.

Vectors are MLlib dense vectors built on the JVM (``array_to_vector``), under a
null guard: a row with any missing input gets a null vector instead of an
error, so the first row of every series (which has no slopes) survives until
fitting drops it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.operators.aggregates import in_period
from trendlab.operators.windows import SLOPE_COLUMNS


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def vector_expr(cols: Sequence[str], float32: bool = False) -> Column:
    """Dense vector of ``cols`` in order; null when any of them is null."""
    parts = [F.col(c).cast("float").cast("double") if float32 else F.col(c).cast("double") for c in cols]
    return F.when(_all_present(cols), array_to_vector(F.array(*parts)))


def with_features(df: DataFrame, cols: Sequence[str] = SLOPE_COLUMNS, name: str = "features",
                  float32: bool = False) -> DataFrame:
    """Pack ``cols`` into one dense feature vector per row."""
    return df.withColumn(name, vector_expr(cols, float32))


def with_vector_array(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """A one-element array holding the vector of ``cols``; null when any input is null."""
    return df.withColumn(name, F.when(_all_present(cols), F.array(vector_expr(cols))))


def labeled_points(df: DataFrame, label: str = "label", features: str = "features",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Complete ``(label double, features vector)`` observations; incomplete rows are dropped."""
    out = df.where(F.col(label).isNotNull() & F.col(features).isNotNull())
    return out.select(*keep, F.col(label).cast("double").alias("label"), F.col(features).alias("features"))


def labeled_points_from_arrays(df: DataFrame, label: str, features: str, keep: Sequence[str] = ()) -> DataFrame:
    """Labeled points from a numeric array column, such as a stored embedding."""
    out = df.where(F.col(label).isNotNull() & F.col(features).isNotNull()
                   & ~F.exists(features, lambda x: x.isNull()))
    vec = array_to_vector(F.transform(features, lambda x: x.cast("double")))
    return out.select(*keep, F.col(label).cast("double").alias("label"), vec.alias("features"))


def split_by_time(df: DataFrame, train: tuple, test: tuple, order_by: str = "trade_date",
                  name: str = "split") -> DataFrame:
    """Tag rows ``train`` or ``test`` by half-open date periods; other rows are left out.

    Call it after every window has run, so the first test rows keep their
    history.  A row on the shared bound belongs to the test period only.
    """
    tag = (F.when(in_period(order_by, *test), F.lit("test"))
           .when(in_period(order_by, *train), F.lit("train")))
    return df.withColumn(name, tag).where(F.col(name).isNotNull())


def train_test(df: DataFrame, train: tuple, test: tuple, order_by: str = "trade_date") -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`split_by_time` as separate tables."""
    return df.where(in_period(order_by, *train)), df.where(in_period(order_by, *test))
