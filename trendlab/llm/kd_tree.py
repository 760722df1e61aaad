"""Exact search for the highest inner products, with a KD-tree for each shard of vectors.

A tree splits its rows at medians and keeps the tight bounding box of every node.  The
highest product that a box allows bounds all rows inside, so a query visits nodes from
the best bound down and stops at its k-th best score.  The score reached in a first shard
is handed on to all others, whose searches start from it.  Each tree is built once; the queries
stream past it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.session import stored
from trendlab.sources.tables import read_table

LEAF_ROWS = 128
QUERIES_AT_ONCE = 1024
QUERIES_PER_HOME = 4096
QUERIES_PER_TREE = 1_000_000


class KdTree:
    """Nodes in arrays: box, rows and children; node 0 is the root.

    ``ids`` may repeat; ``numbers`` tell the rows apart.
    """

    def __init__(self, numbers: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        order = np.arange(len(rows))
        self.span: list[tuple[int, int]] = []
        self.child: list[int] = []  # the first of two neighbouring children, 0 for a leaf
        low, high = [], []
        todo = [(0, len(rows))]
        for start, end in todo:
            inside = rows[order[start:end]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            self.span.append((start, end))
            widest = int(np.argmax(high[-1] - low[-1]))
            if end - start <= LEAF_ROWS or high[-1][widest] == low[-1][widest]:
                self.child.append(0)
                continue
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(inside[:, widest], middle)]
            self.child.append(len(todo))
            todo += [(start, start + middle), (start + middle, end)]
        self.low, self.high = np.array(low, float), np.array(high, float)
        self.numbers, self.ids, self.rows = numbers[order], ids[order], rows[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest product of each query with any point of each box, rounded up."""
        q = queries.astype(float)
        most = np.maximum(q, 0) @ self.high.T + np.minimum(q, 0) @ self.low.T
        return most + 1e-9 * np.abs(most)

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows that are not below ``floor``, without row number ``own``; ties to smaller ids."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < floor:
                break
            child = self.child[node]
            if child:
                heapq.heappush(heap, (-bounds[child], child))
                heapq.heappush(heap, (-bounds[child + 1], child + 1))
                continue
            start, end = self.span[node]
            got = self.rows[start:end] @ query
            pick = np.flatnonzero((got >= floor) & (self.numbers[start:end] != own))
            if len(pick):
                ids, scores = np.r_[ids, self.ids[start:end][pick]], np.r_[scores, got[pick]]
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    floor = max(floor, scores[-1])
        return ids, scores


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(number, vec_id, v): components as floor(``scale`` * x), and a number that tells rows with one id apart.

    Rows without an id, null and empty vectors and those with a null or non-finite component are left out.  Numbers
    are stable once the result is stored.
    """
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.coalesce(finite, F.lit(False)))
    return usable.select(F.monotonically_increasing_id().alias("number"), F.col(id_col).cast("long").alias("vec_id"),
                         F.transform(v, lambda x: F.floor(x * scale)).alias("v"))


FOUND = "query long, query_id long, vec_id long, score long"


def _search(k: int):
    """Task code over rows sorted by shard, the vectors of each shard before the queries that it gets."""

    def answers(tree: KdTree, asked: pd.DataFrame) -> pd.DataFrame:
        vectors, found = np.stack(asked["v"].to_numpy()), []
        for number, name, floor, query, bounds in zip(asked["number"], asked["vec_id"], asked["floor"], vectors, tree.bounds(vectors)):
            ids, scores = tree.search(number, query, bounds, k, -np.inf if pd.isna(floor) else floor)
            found.append(pd.DataFrame({"query": number, "query_id": name, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, tree = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(["size", "shard", "block"], sort=False):
                if key != shard:
                    shard, parts, tree = key, [], None
                asks = rows["asks"].to_numpy(bool)
                if not asks.all():
                    parts.append(rows[~asks])
                if asks.any() and (tree or parts):
                    if tree is None:
                        whole = pd.concat(parts)
                        tree, parts = KdTree(whole["number"].to_numpy(), whole["vec_id"].to_numpy(), np.stack(whole["v"].to_numpy())), []
                    asked = rows[asks]
                    for start in range(0, len(asked), QUERIES_AT_ONCE):
                        yield answers(tree, asked.iloc[start:start + QUERIES_AT_ONCE])

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                 shard_rows: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every query row with all other rows.

    ``is_query`` is a condition on column vec_id.  Rows of different lengths do not meet.  Rows that repeat an id count
    each for itself, as queries too.  A task holds one shard of vectors, whatever the number of queries, and a shard
    returns at most ``k`` rows for a query.  Scores are exact while they fit a 64-bit integer.  A table without usable rows
    gives an empty result.
    """
    points = stored(scaled_vectors(vectors, id_col, vector_col).withColumn("size", F.size("v")), "vectors")
    count, asked = points.count(), points.where(is_query).count()
    shard_rows = shard_rows or min(max(int(16 * count**0.5), 2048), 131_072)
    shards, blocks = max(1, -(-count // shard_rows)), max(1, -(-asked // QUERIES_PER_TREE))
    homes = min(shards, max(1, -(-asked // QUERIES_PER_HOME)))  # shards that queries start in
    part = lambda n, seed: F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(n)).cast("int")
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = points.withColumn("shard", part(shards, 1))
    queries = points.where(is_query).withColumn("home", part(homes, 2))

    def meet(rows: DataFrame, questions: DataFrame) -> DataFrame:
        columns = ["size", "shard", "block", "asks", "number", "vec_id", "v", "floor"]
        both = (rows.withColumn("asks", F.lit(False)).withColumn("floor", F.lit(None).cast("double")).select(columns)
                .union(questions.withColumn("asks", F.lit(True)).select(columns)))
        return both.repartition(*columns[:3]).sortWithinPartitions(*columns[:4]).mapInPandas(_search(k), FOUND)

    at_home = queries.withColumn("shard", F.col("home")).withColumn("block", F.lit(0)).withColumn("floor", F.lit(None).cast("double"))
    first = stored(meet(placed.where(F.col("shard") < homes).withColumn("block", F.lit(0)), at_home), "first-shard")
    found = first
    if shards > 1:
        reached = first.groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("floor"))
        informed = queries.join(reached, F.col("number") == F.col("query"), "left").withColumn("block", part(blocks, 3))
        elsewhere = informed.withColumn("shard", upto(shards)).where("shard <> home")
        found = first.union(meet(placed.withColumn("block", upto(blocks)), elsewhere))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
