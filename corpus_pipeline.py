"""Documents to training tokens, stage by stage.

Every stage takes all that the one before kept, and its result is written before the next
one reads it.  Junk goes first, then near copies, leaked benchmark items and secrets;
the last stage encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm import bpe, decontaminate, near_dups, quality, secret_scan
from trendlab.session import stored
from trendlab.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_dups.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_texts(docs, bpe.read_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret masking", without_secrets),
    ("token encoding", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
