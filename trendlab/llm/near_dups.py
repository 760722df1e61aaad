"""Near-duplicate documents by BagMinHash.

A text is the multiset of its runs of five words.  Every run, at every level of its count,
owns a Poisson process of points in time; a signature keeps the earliest point of each
register.  Two signatures agree in a register with a probability equal to the weighted
Jaccard similarity.  Signatures are cut into bands, texts that share a band are
candidates, and the overlap of their multisets is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm.components import connected_components
from trendlab.llm.prefilter import with_likely
from trendlab.llm.words import SpanHashes, flat_bytes, mixed, slices, word_spans
from trendlab.session import stored
from trendlab.sources.tables import read_table

RUN_WORDS = 5
BANDS, BAND_REGISTERS = 32, 5  # at similarity 0.8 a pair misses every band once in 300,000
BUCKET_PAIRS = 16
BLOCK_TEXTS, BLOCK_RUNS = 512, 1 << 20
_NOT_SPACE = np.arange(256) != 32


def _steps(n: int, start: int) -> np.ndarray:
    """Odd 64-bit multipliers."""
    return mixed(np.arange(start, start + n, dtype=np.uint64)) | np.uint64(1)


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits, words separated by one space; null is empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text: text number, hash and count, by text.

    A text of one to four words is one run.
    """
    starts, ends, text = word_spans(data, offsets, _NOT_SPACE)
    hashes = SpanHashes(data).of(starts, ends)
    counts = np.bincount(text, minlength=len(offsets) - 1)
    padded = np.where(counts > 0, np.maximum(counts, RUN_WORDS), 0)
    first = np.cumsum(padded) - padded
    words = np.zeros(padded.sum() + RUN_WORDS, np.uint64)
    words[first[text] + np.arange(len(text)) - (np.cumsum(counts) - counts)[text]] = hashes
    runs = np.maximum(padded - RUN_WORDS + 1, 0)
    owner = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(len(owner)) - (np.cumsum(runs) - runs)[owner] + first[owner]
    key = np.zeros(len(owner), np.uint64)
    for k, step in enumerate(_steps(RUN_WORDS, 1)):
        key += words[at + k] * step
    key = mixed(key)
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])] if len(key) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return owner[at], key[at], np.diff(np.r_[at, len(key)])


def signatures(owner: np.ndarray, key: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """Earliest point of each register for ``n`` bags of weighted keys; infinite for an empty bag.

    The levels of a weight are cut into the bands [0, 1), [1, 2), [2, 4), [4, 8), ...; a band's points
    come at a rate of its width, each at a random level and register, and count only below the
    key's weight.  Points are drawn in order of time up to a limit that fills nearly every bag;
    the few bags left with an empty register are drawn again with a later limit.
    """
    out = np.full((n, registers), np.inf)
    total = np.bincount(owner, weights=weight, minlength=n)
    todo = total > 0
    slack = 6.0
    a, *bc = _steps(3, 100)
    b, c = (np.arange(64 * registers, dtype=np.uint64) * x for x in bc)
    while todo.any():
        limit = registers * (np.log(registers) + slack) / np.maximum(total, 1)
        rows = np.flatnonzero(todo[owner])
        low, level = 0, 0
        out[todo] = np.inf
        while len(rows):
            width = max(low, 1)
            text, seed, most = owner[rows], key[rows] * a + b[level], weight[rows]
            time, step = np.zeros(len(rows)), 0
            while len(text):
                draw = mixed(seed + c[step % len(c)])
                time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
                live = time <= limit[text]
                text, seed, most, time, draw = (x[live] for x in (text, seed, most, time, draw))
                pick = mixed(draw)
                counted = low + (pick >> np.uint64(32)) % np.uint64(width) < most if width > 1 else np.ones(len(text), bool)
                register = (pick & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
                np.minimum.at(out.reshape(-1), (text * registers + register.astype(np.int64))[counted], time[counted])
                step += 1
            low, level = low * 2 or 1, level + 1
            rows = rows[weight[rows] > low]
        todo &= np.isinf(out).any(axis=1)
        slack *= 2
    return out


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with ``bands`` in place of ``words``; a text without words has none."""
    for batch in slices(batches, "words"):
        data, offsets = flat_bytes(batch["words"])
        signs = signatures(*word_runs(data, offsets), len(offsets) - 1, BANDS * BAND_REGISTERS)
        full = np.diff(offsets) > 0
        bits = signs[full].view(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
        keys = mixed((bits * _steps(BAND_REGISTERS, 200)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(full)] * BANDS, pa.int32()), pa.array(keys.view(np.int64).ravel()))
        yield batch.drop_columns(["words"]).append_column("bands", lists)


def _run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset of runs as a set: the k-th copy of a run is an element of its own."""
    for batch in slices(batches, "words"):
        data, offsets = flat_bytes(batch["words"])
        owner, key, count = word_runs(data, offsets)
        copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        items = mixed(np.repeat(key, count) + copy.astype(np.uint64) * _steps(1, 300)[0])
        sizes = np.bincount(np.repeat(owner, count), minlength=len(offsets) - 1)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(items.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sizes, pa.int64()), lists], names=["node", "size", "runs"])


def _similar(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose multisets of runs overlap enough."""
    left, right = runs.select(F.col("node").alias("b"), F.col("runs").alias("runs_b")), runs.select(F.col("node").alias("a"), F.col("runs").alias("runs_a"))
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return (pairs.join(left, "b").join(right, "a")
            .where(shared >= similarity * (F.size("runs_a") + F.size("runs_b") - shared)).select("a", "b"))


def _closures(similarity: float, columns: int = 16_384):
    """Links that join the texts of one block pair: each text to the first of its group.

    Overlaps come from products of 0/1 matrices over the runs that two texts or more hold, so
    nothing is emitted for the pairs compared.
    """
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        lists = block["runs"].combine_chunks()
        sizes = np.asarray(pa.compute.list_value_length(lists), np.int64)
        n, owner = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
        _, run_number, count = np.unique(np.asarray(lists.flatten(), np.int64), return_inverse=True, return_counts=True)
        shared = count > 1
        column, owner = (np.cumsum(shared) - 1)[run_number], owner[shared[run_number]]
        column = column[shared[run_number]]
        overlap = np.zeros((n, n), np.float32)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for low in range(0, int(shared.sum()), columns):
            part = slice(*np.searchsorted(column, (low, low + columns)))
            held = np.zeros((n, columns), np.float32)
            held[owner[part], column[part] - low] = 1
            overlap += held @ held.T
        near = overlap >= similarity * (sizes[:, None] + sizes[None, :] - overlap)
        label = np.arange(n)
        while True:
            lower = np.where(near, label[None, :], n).min(axis=1)
            lower = np.minimum(label, lower)[np.minimum(label, lower)]
            if (lower == label).all():
                break
            label = lower
        nodes = np.asarray(block["node"])
        moved = np.flatnonzero(label != np.arange(n))
        return pa.table({"a": nodes[label[moved]], "b": nodes[moved]})

    return run


def _buckets(signed: DataFrame) -> DataFrame:
    """(band, node, hub) of the buckets with several texts; of buckets that hold the same texts only one.

    ``hub`` is the bucket's smallest node.
    """
    bands = signed.select("node", F.explode("bands").alias("band"))
    found = (bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n"),
                                       F.expr("bit_xor(xxhash64(node))").alias("nodes")).where("hub < last"))
    kept = stored(found.groupBy("hub", "last", "n", "nodes").agg(F.min("band").alias("band")).select("band", "hub"), "bands")
    return with_likely(bands, F.col("band"), kept, F.col("band")).where("_tl_likely").drop("_tl_likely").join(kept, "band")


def _links_left(members: DataFrame, stars: DataFrame, links: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The links that still join texts of one bucket where ``links`` to its hub leave several classes."""
    joined = connected_components(links).toDF("node", "component")
    placed = stored(members.select("band", "node").join(joined, "node", "left").join(runs.select("node", "size"), "node")
                    .select("band", "node", "size", F.coalesce("component", "node").alias("component")), "placed")
    split = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count(F.lit(1)).alias("n"), F.sum("size").alias("n_runs")).where("low < high"))
    apart = stored(placed.drop("size").join(split.select("band", "n", "n_runs"), "band"), "apart")
    few = apart.where(F.col("n") <= BUCKET_PAIRS).select("band", "node", "component")
    others = few.toDF("band", "other", "other_component")
    pairs = (few.join(others, "band").where("node < other and component <> other_component")
             .select(F.col("node").alias("a"), F.col("other").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("n_runs") / BLOCK_RUNS)).cast("int")
    blocked = (apart.where(F.col("n") > BUCKET_PAIRS).withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("node", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    joins = blocked.join(runs, "node").groupBy("band", "i", "j").applyInArrow(_closures(similarity), "a long, b long")
    return _similar(pairs, runs, similarity).union(joins)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """(``id_col``, text_hash, class_id, class_text) for every row of ``docs``.

    ``text_hash`` is the ``xxhash64`` of the row's text.  A class is named by the id and text hash of one of its
    rows, the one with the smallest id, then the smallest hash.  Rows are judged by their own text, so missing and
    repeated ids join nothing; ``class_id`` is null only if no row of the class has an id.  Ids are integers.

    Classes join documents over links of at least ``similarity``.  Texts with the same words are one
    text from the start, so copies cost nothing more.  In each band's bucket every text is
    first compared with the hub; only in buckets that these links leave in several
    classes are all texts then compared, so no link between candidates is lost.  Buckets of up to
    ``BUCKET_PAIRS`` texts give pairs, larger ones meet in blocks that return only what joins.
    A null text or one without words is a class of its own.

    Texts are read twice, for signatures and for the runs of those that share a bucket; only the latter move.
    """
    words = plain_words(F.col(text_col))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text"), words.alias("words"))
    texts = texts.select("id", "text", F.unhex(F.md5("words")).alias("digest"), "words")
    rows = stored(texts.mapInArrow(_band_keys, "id long, text long, digest binary, bands array<long>")
                  .withColumn("node", F.monotonically_increasing_id()), "signatures")
    name = F.struct(F.col("id").isNull().alias("no_id"), "id", "text")
    distinct = stored(rows.where(F.size("bands") > 0).groupBy("digest")
                      .agg(F.min("node").alias("node"), F.min(name).alias("name"), F.count(F.lit(1)).alias("n")), "distinct-texts")

    signed = stored(rows.select("node", "bands").join(distinct.select("node"), "node", "left_semi"), "distinct-signatures")
    members = stored(_buckets(signed), "buckets")
    stars = stored(members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "stars")
    involved = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(distinct.select("node", "digest").join(involved, "node"), "texts-in-buckets")
    likely = with_likely(texts.select("digest", "words"), F.col("digest"), wanted, F.col("digest")).where("_tl_likely")
    runs = stored(likely.groupBy("digest").agg(F.first("words").alias("words")).join(wanted, "digest")
                  .select("node", "words").mapInArrow(_run_sets, "node long, size long, runs array<long>"), "runs")
    links = stored(_similar(stars, runs, similarity), "links")
    links = stored(links.union(_links_left(members, stars, links, runs, similarity)).distinct(), "all-links")

    joined = stored(distinct.join(connected_components(links).toDF("node", "component"), "node"), "joined-texts")
    names = stored(joined.groupBy("component").agg(F.min("name").alias("class")), "class-names")
    copied = distinct.where("n > 1").join(joined, "node", "left_anti")
    classes = stored(joined.join(names, "component").select("digest", "class").union(copied.select("digest", "name")), "classes")
    found = F.coalesce("class", name)
    return (rows.join(classes, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("text").alias("text_hash"), found["id"].alias("class_id"), found["text"].alias("class_text")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one that names it.

    Rows with the same id and text, both missing included, are one row.  Only rows that may have to go are shuffled.
    """
    name = lambda text: F.struct(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    leads = F.col(id_col).eqNullSafe(F.col("class_id")) & (F.col("text_hash") == F.col("class_text"))
    rows = near_duplicate_classes(docs, id_col, text_col, **options).select(name(F.col("text_hash")).alias("_tl_name"), leads.alias("leads"))
    judged = stored(rows.groupBy("_tl_name").agg(F.max("leads").alias("leads"), F.count(F.lit(1)).alias("n")).where("n > 1 or not leads"), "copies")
    named = with_likely(docs.withColumn("_tl_name", name(F.xxhash64(text_col))), F.col("_tl_name"), judged, F.col("_tl_name"))
    once = named.where("_tl_likely").dropDuplicates(["_tl_name"]).join(judged.where("not leads"), "_tl_name", "left_anti")
    return named.where("not _tl_likely").select(*docs.columns).union(once.select(*docs.columns))
