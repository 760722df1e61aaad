"""Near-equal shards by histogram sort.

Rows are ordered by a content key.  Each round counts the exact bytes below candidate
boundaries over all partitions and refines only the cells that hold a wanted boundary,
until every boundary is within the tolerance or falls between two rows.  Only then do the
rows move, once, into ranges of near-equal size.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.session import stored
from trendlab.sources.tables import read_table

KEY_DIGITS = 32  # 16 hexadecimal digits of the text's hash, then 16 of the row id's
STEP = 2  # digits added to a cell's prefix each round: 256 probes inside a cell


def splitters(keyed: DataFrame, parts: int, tolerance: float = 0.01) -> list[str]:
    """``parts - 1`` keys that cut ``keyed`` (key, size) into ranges of near-equal size.

    A range's end is off by at most ``tolerance`` of a range, or by the one row that the ideal
    boundary falls into.  Each round collects at most 256 cells for each boundary.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / parts for i in range(1, parts)]
    slack = tolerance * total / parts
    found: dict[int, str] = {}
    open_cells: dict[str, tuple[int, list[int]]] = {"": (0, list(range(len(goals))))}  # bytes before, goals inside
    depth = 0
    while open_cells:
        depth += STEP
        inside = keyed if depth == STEP else keyed.where(F.substring("key", 1, depth - STEP).isin(list(open_cells)))
        cells = inside.groupBy(F.substring("key", 1, depth).alias("cell")).agg(F.sum("size").alias("size")).collect()
        by_parent: dict[str, list[tuple[str, int]]] = {}
        for cell, size in sorted(map(tuple, cells)):
            by_parent.setdefault(cell[:-STEP], []).append((cell, size))
        deeper: dict[str, tuple[int, list[int]]] = {}
        for parent, (before, wanted) in open_cells.items():
            children = by_parent.get(parent, [])
            ends = [before + end for end in accumulate(size for _, size in children)]
            for i in wanted:
                at = min(bisect_right(ends, goals[i]), len(children) - 1)
                if at < 0:
                    found[i] = parent
                    continue
                cell, size = children[at]
                start, end = ends[at] - size, ends[at]
                if min(goals[i] - start, end - goals[i]) <= slack or depth >= KEY_DIGITS:
                    found[i] = cell if goals[i] - start <= end - goals[i] else cell + "g"  # "g" sorts after every digit
                else:
                    deeper.setdefault(cell, (start, []))[1].append(i)
        open_cells = deeper
    return [found[i] for i in range(len(goals))]


def shard_by_bytes(docs: DataFrame, shards: int, ranges_per_shard: int = 16, id_col: str = "doc_id",
                   text_col: str = "text", overhead: int = 8) -> DataFrame:
    """``docs`` rows (``id_col``, size, text_crc32) with ``shard`` and a gapless ``slot`` in it.

    A row's size is the UTF-8 length of its text (null: none) plus ``overhead``.  Shards hold near-equal
    bytes; equal texts lie next to each other, so they share a shard unless a boundary must
    cut them.  Each shard is written by ``ranges_per_shard`` tasks of near-equal bytes, so
    neither a shard nor a much copied text meets in one task.  Equal rows take slots in any
    order; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    number = lambda c: F.lpad(F.hex(c), 16, "0")
    keyed = stored(docs.select(
        F.col(id_col),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat(number(F.xxhash64(text)), number(F.xxhash64(F.col(id_col)))).alias("key"),
    ), "shard-keys")
    cuts = splitters(keyed, shards * ranges_per_shard)
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<string>")
    ranged = keyed.withColumn("_tl_range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))
    sizes = ranged.groupBy("_tl_range").agg(F.count(F.lit(1)).alias("n"))
    shard = F.floor(F.col("_tl_range") / ranges_per_shard).cast("int")
    before = Window.partitionBy(shard).orderBy("_tl_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_tl_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_tl_start"))
    in_range = Window.partitionBy("_tl_range").orderBy("key")
    placed = ranged.withColumn("_tl_row", F.row_number().over(in_range) - 1).join(F.broadcast(starts), "_tl_range")
    return placed.select(id_col, "size", "text_crc32", shard.alias("shard"),
                         (F.col("_tl_start") + F.col("_tl_row")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, shards near equal in bytes."""
    placed = shard_by_bytes(read_table(spark, tables_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
