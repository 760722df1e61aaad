"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a dozen statistics, transformed to even scales.  Every class gets a mean
and a covariance, shrunk towards the covariance of all rows; the score is the logistic of
the difference of the two log densities, computed from Cholesky factors made once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.llm.prefilter import with_likely
from trendlab.llm.words import SpanHashes, flat_bytes, slices, word_spans
from trendlab.session import stored
from trendlab.sources.tables import read_table

STATISTICS = ("length", "word_length", "upper", "digit", "sentence", "symbol", "line", "repeated",
              "repeated_pair", "distinct", "bare_symbol", "other_punctuation")


def _classes(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[np.frombuffer(chars, np.uint8)] = True
    return out


_SPACE = _classes(b" \t\n\r\x0b\x0c")
_UPPER = _classes(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _classes(b"0123456789")
_SENTENCE = _classes(b".,;:?'\"-")
_SYMBOL = _classes(b"#$%&*+/<=>@[]^_`{|}~\\")
_BANG = _classes(b"!()")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a flat buffer; a text without words gives its own finite row."""
    n = len(offsets) - 1
    sums = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])
    size = sums(np.ones(len(data), bool))
    starts, ends, text = word_spans(data, offsets, ~_SPACE)
    count = lambda which, **k: np.bincount(which, minlength=n, **k)
    words = count(text)
    per_word, per_byte = np.maximum(words, 1), np.maximum(size, 1)
    hashes = SpanHashes(data).of(starts, ends)
    same = lambda step: count(text[step:][(hashes[step:] == hashes[:-step]) & (text[step:] == text[:-step])])
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = count(text[order][new])
    bare = count(text[(ends - starts == 1) & _SYMBOL[data[starts]]]) if len(starts) else np.zeros(n)
    # a few virtual bytes or words keep one stray symbol of a very short text from deciding
    share = lambda x, of: np.sqrt(x / (of + (60 if of is per_byte else 10)))
    return np.stack([
        np.log1p(size) / 4, np.log1p((size - sums(_SPACE[data])) / per_word), share(sums(_UPPER[data]), per_byte),
        share(sums(_DIGIT[data]), per_byte), share(sums(_SENTENCE[data]), per_byte), share(sums(_SYMBOL[data]), per_byte),
        share(sums(data == 10), per_byte), share(same(1), per_word), share(same(2), per_word),
        np.log(np.maximum(distinct, 1) / per_word) / np.log1p(per_word), share(bare, per_word), share(sums(_BANG[data]), per_byte),
    ], axis=1)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with array column ``statistics`` in place of the text."""
    others = [c for c in docs.columns if c not in (text_col, "statistics")]
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField("statistics", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            rows = text_statistics(*flat_bytes(batch[text_col]))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), lists], names=[*others, "statistics"])

    return docs.select(*others, text_col).mapInArrow(run, schema)


@dataclass
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log offsets of class 0 and class 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 under equal weight of densities and class shares."""
        logs = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(rows: DataFrame, label_col: str = "label", shrinkage: float = 0.1, floor: float = 1e-4) -> QuadraticDiscriminant:
    """Fit on all rows with label 0 or 1 and ``statistics``: one grouped aggregate of moments.

    ``shrinkage`` is the weight of the covariance of all rows in each class's; ``floor`` is added to the
    variances, so constant statistics and tiny classes still have a factor.  Without rows of both
    classes nothing tells them apart: every text then scores the share of class 1, counted with
    one more row of each class, which is 0.5 without any rows.
    """
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    moments = [F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(f"m{i}") for i, c in enumerate(x)),
               *(F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i, j in upper)]
    fitted = {r[label_col]: r for r in rows.where(F.col(label_col).isin(0, 1)).groupBy(label_col).agg(*moments).collect()}
    counts = np.array([fitted[k]["n"] if k in fitted else 0 for k in (0, 1)], float)
    if not counts.all():
        return QuadraticDiscriminant(np.zeros((2, n)), np.zeros((2, n, n)), np.log((counts + 1) / (counts.sum() + 2)))
    means = np.array([[fitted[k][f"m{i}"] for i in range(n)] for k in (0, 1)])
    covariances = np.zeros((2, n, n))
    for k in (0, 1):
        for i, j in upper:
            covariances[k, i, j] = covariances[k, j, i] = fitted[k][f"c{i}_{j}"]
    share = counts / counts.sum()
    between = means - share @ means
    pooled = np.tensordot(share, covariances + between[:, :, None] * between[:, None, :], 1)
    shrunk = (1 - shrinkage) * covariances + shrinkage * pooled + floor * np.eye(n)
    cholesky = np.linalg.cholesky(shrunk)
    logs = np.log(share) - np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(cholesky), logs)


def with_score(rows: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``rows`` with ``score`` from their ``statistics``."""

    @F.pandas_udf("double")
    def score(statistics):
        import pandas as pd

        return pd.Series(model.score(np.stack(statistics.to_numpy())) if len(statistics) else np.zeros(0))

    return rows.withColumn("score", score("statistics"))


def is_held_out(id_column: Column) -> Column:
    """One third of all ids, by checksum: rows that no fit learns from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _learnt(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Labels (id, label) that a fit may learn from."""
    return labels.select(F.col(id_col), F.col(label_col).alias("label")).where(F.col("label").isNotNull() & ~is_held_out(F.col(id_col)))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", shrinkage: float = 0.1) -> DataFrame:
    """(``id_col``, held_out, score, predicted) for every row of ``docs``, fitted on the labelled rows.

    Only the text enters the score.  Null and empty texts are scored like any other, repeated rows each; unlabelled rows
    and labels other than 0 and 1 are not learnt from.  The statistics are written once and read for
    both the fit and the scores.
    """
    rows = stored(with_statistics(docs.select(id_col, text_col), text_col), "text-statistics")
    model = fit_discriminant(rows.join(_learnt(labels, id_col, label_col), id_col), shrinkage=shrinkage)
    return with_score(rows, model).select(id_col, is_held_out(F.col(id_col)).alias("held_out"), "score",
                                          (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", shrinkage: float = 0.1) -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be good, each judged by its own text.

    The fit reads the labelled texts only; all rows are then judged as they are read, so no other text is shuffled.
    """
    marks = _learnt(labels, id_col, label_col).withColumn(id_col, F.col(id_col).cast(docs.schema[id_col].dataType))
    likely = with_likely(docs.select(id_col, text_col), F.col(id_col), marks, F.col(id_col)).where("_tl_likely")
    model = fit_discriminant(with_statistics(likely.select(id_col, text_col), text_col).join(marks, id_col), shrinkage=shrinkage)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array(model.score(text_statistics(*flat_bytes(batch[text_col]))) >= 0.5))

    return docs.mapInArrow(good, docs.schema)
