"""Parquet tables in one folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table at ``path``.

    ``mode="overwrite"`` replaces what the path held; the default refuses to
    touch an existing table.
    """
    df.write.mode(mode).parquet(path)
