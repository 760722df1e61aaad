"""Benchmark items inside documents, found by pigeonhole edit matching.

An item that occurs with at most k edits keeps one of its k + 1 pieces unchanged.  Texts are
searched for all pieces at once; only the stretches around a hit are verified, with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.llm.near_dups import plain_words
from trendlab.llm.words import slices
from trendlab.session import stored
from trendlab.sources.tables import read_table


def cut_pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of near-equal length with their places in ``item``."""
    n = min(errors + 1, len(item))
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def least_distance(item: str, text: str) -> int:
    """The fewest edits between ``item`` and any stretch of ``text``."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down = full, 0  # where a column of the edit table rises and falls
    score = best = len(item)
    for c in text:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(across | up)), up & across
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        same |= down
        up, down = fall | (full & ~(same | rise)), rise & same
    return best


class ItemFinder:
    """Finds items in texts; made once in each task."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self._items = [(item_id, text, int(len(text) * error_rate)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, text, errors) in enumerate(self._items):
            for start, piece in cut_pieces(text, errors):
                pieces[piece].append((i, start + len(piece) - 1))
        self._search = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self._search.add_word(piece, owners)
        self._search.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """(item id, edits) of every item in ``text``."""
        near: dict[int, list[int]] = defaultdict(list)
        for end, owners in self._search.iter(text):
            for i, offset in owners:
                near[i].append(end - offset)
        for i, starts in near.items():
            item_id, item, most = self._items[i]
            stretches: list[list[int]] = []
            for start in sorted(starts):  # stretches that overlap are verified as one
                low, high = max(0, start - most), start + len(item) + most
                if stretches and low <= stretches[-1][1]:
                    stretches[-1][1] = max(high, stretches[-1][1])
                else:
                    stretches.append([low, high])
            best = most + 1
            for low, high in stretches:
                part = text[low:high]
                best = min(best, 0 if item in part else least_distance(item, part))
                if not best:
                    break
            if best <= most:
                yield item_id, best


def _matches(items: list[tuple[int, str]], error_rate: float, id_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, error_rate)
        for batch in slices(batches, "words"):
            found = [(row, *hit) for row, text in enumerate(batch["words"].to_pylist()) for hit in finder.find(text)]
            rows, item_ids, edits = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(item_ids, pa.int64()), pa.array(edits, pa.int32())],
                names=[id_name, "item_id", "edits"])

    return run


def _without(items: list[tuple[int, str]], error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, error_rate)
        for batch in slices(batches, "_tl_words"):
            yield batch.filter(pa.array([next(finder.find(text), None) is None for text in batch["_tl_words"].to_pylist()], pa.bool_()))

    return run


def _blocks(items: DataFrame, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= most_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _clean_items(items: DataFrame) -> DataFrame:
    return items.select(F.col("item_id").cast("long"), plain_words(F.col("text")).alias("text")).where("text <> ''").distinct()


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               error_rate: float = 0.05, block_chars: int = 8_000_000) -> DataFrame:
    """(``id_col``, item_id, edits): every document that holds an item of ``items`` (item_id, text).

    Both sides are compared as lower-case words with single spaces.  An item matches with up to
    ``error_rate`` of its characters edited, anywhere in a whole text.  Items are taken in blocks
    of at most ``block_chars`` characters, one pass over the documents each, so no task holds more.
    Null and wordless items match nothing; null texts hold nothing; repeated rows report once.
    """
    clean = _clean_items(items)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("item_id", T.LongType()),
                           T.StructField("edits", T.IntegerType())])
    words = docs.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(clean, block_chars):
        out = out.union(stored(words.mapInArrow(_matches(block, error_rate, id_col), schema), "leaks"))
    return out.groupBy(id_col, "item_id").agg(F.min("edits").alias("edits"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its number of edits."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", error_rate: float = 0.05, block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` without the rows whose text holds an item, as :func:`find_items` finds them.

    Rows are judged as they are read, so no text is shuffled.
    """
    kept = docs.withColumn("_tl_words", plain_words(F.col(text_col)))
    for block in _blocks(_clean_items(items), block_chars):
        kept = kept.mapInArrow(_without(block, error_rate), kept.schema)
    return kept.drop("_tl_words")
