"""Named views and chains of SQL statements over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def query(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` under ``view`` and run the SQL text ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def sql_stages(df: DataFrame, statements: Sequence[str], view: str) -> DataFrame:
    """Run ``statements`` in turn; each reads the previous result under the name ``view``.

    The view is rebound after every statement, so one name carries the whole
    chain.  Spark inlines the views, and the chain is planned as one query.
    """
    current = df
    for statement in statements:
        current.createOrReplaceTempView(view)
        current = df.sparkSession.sql(statement)
    return current
