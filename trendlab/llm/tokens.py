"""Token counts with a digest cache.

The cache is a Parquet table of (content digest, tokenizer digest, tokens).  A run joins
the digests of its texts to it, encodes only the distinct texts that it lacks, and
appends their counts.  A later run over the same folder encodes nothing twice, and a new
tokenizer file starts its own entries.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm.bpe import read_vocabulary
from trendlab.llm.words import pieces, slices
from trendlab.session import fresh_dir
from trendlab.sources.tables import read_table

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def single_spaced(text: Column) -> Column:
    """Text with ASCII white space as spaces: the same tokens where white space only separates."""
    return F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))


def _encode_counts(vocabulary: str, by_piece: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def lengths(texts: list[str]) -> np.ndarray:
            return np.fromiter((len(e) for start in range(0, len(texts), 20_000) for e in
                                tokenizer.encode_batch_fast(texts[start: start + 20_000], add_special_tokens=False)),
                               np.int64, len(texts))

        known: dict[str, int] = {}
        for batch in slices(batches, "text"):
            if by_piece:
                which, distinct, edges = pieces(batch["text"])
                if len(known) > 1_000_000:
                    known.clear()
                new = [piece for piece in distinct if piece not in known]
                known.update(zip(new, lengths(new).tolist()))
                sums = np.r_[0, np.cumsum(np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[which])]
                counts = np.diff(sums[edges])
            else:
                counts = lengths([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: str, cache_dir: str, text_col: str = "text",
                 normalise=F.col, by_piece: bool = False) -> DataFrame:
    """``docs`` with column ``n_tokens``: the tokens of each whole text; null counts as empty.

    ``vocabulary`` is the text of a ``tokenizers`` file.  ``normalise`` maps the text column to
    content whose token count is the same.  ``by_piece`` counts each distinct white-space piece
    of a task once; right only where white space never joins a token.  Counts that
    ``cache_dir`` lacks are appended to it; repeated rows and equal texts are encoded once.
    A lost executor repeats only its own texts, and duplicates in the cache do no harm.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(vocabulary.encode()).hexdigest()
    content = F.unhex(F.sha2(F.coalesce(normalise(text_col), F.lit("")), 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def cached() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return table.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = (docs.select(content.alias("content"), F.col(text_col).alias("text"))
              .join(cached().select("content"), "content", "left_anti")
              .groupBy("content").agg(F.first("text").alias("text")))
    counts = misses.mapInArrow(_encode_counts(vocabulary, by_piece), "content binary, n_tokens long")
    counts.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_dir)
    rest = docs.drop("n_tokens").withColumn("_tl_content", content)
    table = cached().withColumnRenamed("content", "_tl_content")
    return rest.join(table, "_tl_content", "left").drop("_tl_content")


def document_token_counts(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 2,048-token window."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, read_vocabulary(), cache_dir or fresh_dir(spark, "token-counts"),
                           normalise=single_spaced, by_piece=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
