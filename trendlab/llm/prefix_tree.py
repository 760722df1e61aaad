"""Prefix tree of conversations: which openings are shared, by how many, and what sharing saves.

A conversation is a path of turn digests.  Equal paths collapse first; the distinct ones are sorted
over the whole cluster and cut into blocks.  Within a block, the number of turns that neighbours share
stands in a sparse table of range minima.  Every prefix finds its members there by two binary searches,
one to each side, so prefixes are independent of each other and no stack is kept.  All figures of a node
are sums over its interval, so prefixes that reach over block borders are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.session import stored

DIGEST_BYTES = 16
IDS_IN_CHUNK = 1024
BLOCK_ROWS, BLOCK_BYTES = 65_536, 4 << 20
_BLOCK = ("part long, block long, head binary, tail binary, before long, after long, paths array<binary>, "
          "sizes array<array<long>>, counts array<long>, firsts array<long>, ends array<string>")
_NODE = ("block long, slot long, key binary, parent_key binary, parent_slot long, conv_id long, depth long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_UNKNOWN = -2  # neighbour in another part


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's turns in order, joined, and the bytes of each text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST_BYTES)
    step = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.unhex(digest).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["step"].dataType)))
    steps = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    path = F.unhex(F.array_join(F.transform("steps", lambda s: F.hex(s["digest"])), ""))
    return steps.select("conv_id", path.alias("path"), F.col("steps.bytes").alias("sizes"))


def _digests(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.uint64).reshape(-1, DIGEST_BYTES // 8)


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths share."""
    n = min(len(a), len(b)) // DIGEST_BYTES
    differ = (_digests(a)[:n] != _digests(b)[:n]).any(axis=1)
    return int(differ.argmax()) if differ.any() else n


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Path, sizes, number of conversations, smallest id and digest of all ids, from sorted chunks of ids."""
    path = None
    for batch in batches:
        for p, ids, sizes in zip(*(batch[c].to_pylist() for c in ("path", "ids", "sizes"))):
            if p != path:
                if path is not None:
                    yield path, held, count, first, ends.hexdigest()
                path, held, count, first, ends = p, sizes, 0, ids[0], hashlib.sha256()
            ends.update(("," * (count > 0) + ",".join(map(str, ids))).encode())
            count += len(ids)
    if path is not None:
        yield path, held, count, first, ends.hexdigest()


def _cut_blocks(block_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, schema = TaskContext.get().partitionId(), None
        number, before, rows, held = 0, _UNKNOWN, [], 0

        def block(after: int, last: bool) -> pa.RecordBatch:
            paths, sizes, counts, firsts, ends = zip(*rows)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": (part << 32) + number, "head": paths[0] if not number else None, "tail": paths[-1] if last else None,
                "before": before, "after": after, "paths": paths, "sizes": sizes, "counts": counts, "firsts": firsts, "ends": ends}], schema=_BLOCK_ARROW)

        for row in _distinct_paths(batches):
            if len(rows) == block_rows or held > BLOCK_BYTES:
                shared = shared_turns(rows[-1][0], row[0])
                yield block(shared, False)
                number, before, rows, held = number + 1, shared, [], 0
            rows.append(row)
            held += len(row[0])
        if rows:
            yield block(_UNKNOWN, True)

    return run


_BLOCK_ARROW = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("head", pa.binary()), ("tail", pa.binary()), ("before", pa.int64()), ("after", pa.int64()),
                          ("paths", pa.list_(pa.binary())), ("sizes", pa.list_(pa.list_(pa.int64()))), ("counts", pa.list_(pa.int64())),
                          ("firsts", pa.list_(pa.int64())), ("ends", pa.list_(pa.string()))])


class RangeMinima:
    """Sparse table: the minimum of every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self._levels, width = [values], 1
        while 2 * width <= len(values):
            last = self._levels[-1]
            self._levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minima of the ranges [low, high], none of them empty."""
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        out = np.empty(len(low), self._levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._levels[k][low[at]], self._levels[k][high[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, to the right (1) or left (-1), are all at least ``least``: a binary search."""
        run = np.zeros(len(start), np.int64)
        for k in range(len(self._levels) - 1, -1, -1):
            level = self._levels[k]
            low = start + run if step > 0 else start - run - (1 << k) + 1
            inside = (low >= 0) & (low < len(level))
            run += (inside & (level[np.where(inside, low, 0)] >= least) if len(level) else inside) * (1 << k)
        return run


def _neighbours(digests: np.ndarray, edges: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Turns shared by each path and the next one."""
    most = np.minimum(depth[:-1], depth[1:])
    owner = np.repeat(np.arange(len(most)), most)
    at = np.arange(len(owner)) - (np.cumsum(most) - most)[owner]
    differ = (digests[edges[:-2][owner] + at] != digests[edges[1:-1][owner] + at]).any(axis=1)
    rows, first = np.unique(owner[differ], return_index=True)
    shared = most.copy()
    shared[rows] = at[differ][first]
    return shared


def _chain(path: bytes, depth: int) -> list[bytes]:
    """Names of the path's prefixes of 0 to ``depth`` turns."""
    running = hashlib.sha256()
    names = [running.digest()]
    for k in range(depth):
        running.update(path[k * DIGEST_BYTES: (k + 1) * DIGEST_BYTES])
        names.append(running.digest())
    return names


def block_nodes(block: dict, before: int, after: int) -> pa.Table:
    """The nodes of one block of sorted distinct paths, or this block's share of them.

    ``before`` and ``after`` are the turns that the first and last path share with their neighbours in other
    blocks, -1 at the ends of the table.  Nodes that go on there have a ``key``.
    """
    paths = block["paths"]
    n, depth = len(paths), np.array([len(p) // DIGEST_BYTES for p in paths], np.int64)
    edges = np.r_[0, np.cumsum(depth)]
    shared = _neighbours(_digests(b"".join(paths)), edges, depth)
    sums = np.r_[0, np.cumsum(np.fromiter((s for row in block["sizes"] for s in row), np.int64, edges[-1]))]

    def size_of_first(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return sums[edges[row] + turns] - sums[edges[row]]

    whole, every = size_of_first(np.arange(n), depth), np.arange(n)
    count, smallest = np.array(block["counts"], np.int64), np.array(block["firsts"], np.int64)
    fresh = whole - size_of_first(every, np.maximum(np.r_[before, shared], 0))
    counts, weights, news, leaves = (np.r_[0, np.cumsum(x)] for x in (count, count * whole, fresh, np.r_[shared, after] < depth))
    minima, ids = RangeMinima(shared), RangeMinima(smallest)

    known = np.r_[-1, shared]  # every path brings the prefixes that the one before lacks
    row = np.repeat(every, depth - known)
    at = np.arange(len(row)) - (np.cumsum(depth - known) - (depth - known))[row] + known[row] + 1

    def extent(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        low, high = row - minima.reach(row - 1, depths, -1), row + minima.reach(row, depths, 1)
        left, right = (low == 0) & (before >= depths), (high == n - 1) & (after >= depths)
        return low, high, left, left | right

    low, high, left, is_open = extent(at)
    above = np.maximum(at - 1, 0)
    parent_low, parent_high, parent_left, parent_open = extent(above)
    members = counts[high + 1] - counts[low]
    prior = size_of_first(row, above)
    texts = news[high + 1] - news[low + 1] + np.where(left, fresh[low], whole[low] - prior)
    branch = np.sort(shared * n + np.arange(n - 1))
    children = np.searchsorted(branch, at * n + high) - np.searchsorted(branch, at * n + low) + np.where(left, before == at, depth[low] > at)

    names = [_chain(paths[0], max(before, 0)), _chain(paths[-1], max(after, 0))]
    right = np.where(left, 0, 1)
    keys = [names[s][d] if o else None for s, d, o in zip(right.tolist(), at.tolist(), is_open.tolist())]
    parent_keys = [names[s][d - 1] if o and d else None for s, d, o in zip(right.tolist(), at.tolist(), is_open.tolist())]
    ends = [block["ends"][r] if e else None for r, e in zip(low.tolist(), ((depth[low] == at) & ~left).tolist())]
    root = at == 0
    return pa.table({
        "block": pa.array(np.full(len(row), block["block"], np.int64)),
        "slot": pa.array(2 * at + right, mask=~is_open),
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array(parent_keys, pa.binary()),
        "parent_slot": pa.array(2 * above + np.where(parent_left, 0, 1), mask=root | is_open | ~parent_open),
        "conv_id": ids.of(low, high),
        "depth": at,
        "parent_conv_id": pa.array(ids.of(parent_low, parent_high), mask=root | parent_open),
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves[high + 1] - leaves[low],
        "saved_tokens": weights[high + 1] - weights[low] - members * prior - texts,
        "ends_sha256": pa.array(ends, pa.string()),
    })


def _nodes(borders: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                before, after = (b if known == _UNKNOWN else known for known, b in zip((block["before"], block["after"]), borders[block["part"]]))
                yield from block_nodes(block, before, after).to_batches(max_chunksize=65_536)

    return run


def _part_borders(blocks: DataFrame) -> dict[int, tuple[int, int]]:
    """For each sorted part, the turns shared with the part before and the part after: two numbers a part."""
    ends = blocks.where("head is not null or tail is not null").groupBy("part").agg(F.max("head").alias("head"), F.max("tail").alias("tail"))
    beside = Window.orderBy("part")
    pairs = ends.select("part", "head", F.lag("tail").over(beside).alias("last"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [-1 if a is None else shared_turns(a, b) for a, b in zip(batch["last"].to_pylist(), batch["head"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["part"], pa.array(found, pa.int64())], names=["part", "shared"])

    rows = sorted(pairs.mapInArrow(shared, "part long, shared long").collect())
    return {part: (before, rows[i + 1][1] if i + 1 < len(rows) else -1) for i, (part, before) in enumerate(rows)}


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d is a sequence of d turns (role and text) that some conversation starts with; depth 0 is
    the root.  ``conv_id`` is its smallest member, ``parent_conv_id`` its parent's (null for the root),
    ``n_convs`` its members, ``n_children`` its children, ``n_leaves`` the childless nodes at or below it.
    ``saved_tokens`` is what storing each shared text once saves at or below it, in bytes: the sum of
    (members - 1) x bytes of the node's last text.  ``ends_sha256`` digests the ids of the members that end here,
    ascending and joined by commas.

    Turns are ordered by ``turn``, nulls first; rows that share a turn by role, then by a digest of the text.
    Null roles and texts are empty.  Rows without a ``conv_id`` are left out.  ``conversations`` may
    list more ids: those without any turn end at the root.  No conversation, no row.  Texts never leave
    the scan; a task holds one conversation's digests, 24 bytes a turn.
    """
    paths = conversation_paths(turns, conversations)
    chunks = stored(paths.groupBy("path", F.expr(f"conv_id div {IDS_IN_CHUNK}").alias("chunk"))
                    .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("sizes").alias("sizes")), "conversation-paths")
    blocks = stored(chunks.repartitionByRange("path").sortWithinPartitions("path", "chunk").mapInArrow(_cut_blocks(block_rows), _BLOCK), "path-blocks")
    nodes = stored(blocks.drop("head", "tail").mapInArrow(_nodes(_part_borders(blocks)), _NODE), "tree-nodes")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shares = nodes.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = stored(shares.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *sums,
                                                      F.max("ends_sha256").alias("ends_sha256")), "wide-nodes")
    smallest = whole.select("key", F.col("conv_id").alias("parent_conv_id"))
    wide = whole.join(smallest.withColumnRenamed("key", "parent_key"), "parent_key", "left")
    closed = nodes.where("key is null")
    places = shares.select("block", F.col("slot").alias("parent_slot"), "key").join(smallest, "key").drop("key")
    below_wide = closed.where("parent_slot is not null").drop("parent_conv_id").join(places, ["block", "parent_slot"])
    found = closed.where("parent_slot is null").select(result).union(below_wide.select(result)).union(wide.select(result))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
