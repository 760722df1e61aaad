"""Removal of passages that occur anywhere else, with a sampled suffix array.

Every window of the wanted length holds an anchor, a place chosen by content alone, so equal
windows have equal anchors.  Only the suffixes at anchors are kept, with the text around them:

1. Texts are cut into spans of windows with a common anchor.  Spans with equal bytes become one
   suffix with a count, so copies move their text once.
2. Sampled splitters range-partition the suffixes whose anchor leads more than one span by their leading
   bytes, so equal suffixes share a bucket and none crosses a boundary.  Where very many different
   spans have one anchor, they are first cut into pieces of few windows, and only pieces that
   share the bytes common to all their windows still meet.
3. A bucket sorts the windows of its suffixes by multikey quicksort, all of one depth at
   once, dropping a window as soon as no other shares its prefix and its suffix counts once.
4. The repeated windows of every span are cut from all texts that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm.prefilter import with_likely
from trendlab.llm.words import SpanHashes, flat_bytes, slices
from trendlab.session import stored
from trendlab.sources.tables import read_table

ANCHOR = 64  # bytes of a suffix's leading part
GROUP = 5000  # different spans of one anchor that a bucket compares at once; more are cut into pieces
STRETCH = 1 << 20  # bytes of text that are cut into spans at once
PIECES = (20, 1)  # windows of a piece, and of the pieces of those that still crowd; single windows differ or are equal


def anchored_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut all windows of ``length`` bytes into spans that share their anchor.

    A window's anchor is the place inside it whose leading ``ANCHOR`` bytes hash lowest, the first of
    equals, so equal windows have equal anchors.  Returns, for each maximal span of windows with
    one anchor: text number, first window, number of windows, distance from the first window to
    the anchor, hash of the leading bytes, and hash of all bytes of the span.
    """
    reach = length - ANCHOR + 1
    spans = SpanHashes(data)
    lead = spans.fixed(ANCHOR)
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    # the lowest of every ``reach`` neighbours: running minima from both sides of fixed blocks
    place_bits = np.uint64(32)  # always the same, so equal windows rank alike in every buffer
    ranked = (lead >> place_bits << place_bits) | np.arange(len(lead), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, reach)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = np.minimum(before[:n], after[reach - 1: reach - 1 + n]) & ((np.uint64(1) << place_bits) - np.uint64(1))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.arange(n) + length <= offsets[1:][text]
    first = np.flatnonzero(whole & np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    last = np.flatnonzero(whole & np.r_[(anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[1:], True])
    at = anchor[first].astype(np.int64)
    return text[first], first - offsets[text[first]], last - first + 1, at - first, lead[at], spans.of(first, last + length)


def long_text_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """:func:`anchored_spans` of a buffer of any size, taken in stretches that share ``length`` - 1 bytes."""
    for low in range(0, len(data), STRETCH):
        part = data[low: low + STRETCH + length - 1]
        inside = np.clip(offsets - low, 0, len(part))
        text, first, *rest = anchored_spans(part, inside, length)
        yield text, first + inside[text] + low - offsets[text], *rest


def cut_spans(data: np.ndarray, offsets: np.ndarray, length: int, text: np.ndarray, first: np.ndarray, windows: np.ndarray,
              anchor: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Pieces of the given spans, in the form of :func:`anchored_spans`.

    A piece holds the windows whose distance to the anchor falls in one stretch of ``width``.  In place of
    the anchor's hash it has that of the bytes which every window of its stretch covers, so equal
    windows still agree in it.
    """
    spans = SpanHashes(data)
    lowest = (anchor - windows + 1) // width
    count = anchor // width - lowest + 1
    of = np.repeat(np.arange(len(text)), count)
    stretch = lowest[of] + np.arange(len(of)) - (np.cumsum(count) - count)[of]
    far, near = np.minimum(anchor[of], (stretch + 1) * width - 1), np.maximum((anchor - windows + 1)[of], stretch * width)
    text, at = text[of], (offsets[text] + first + anchor)[of]
    return (text, at - far - offsets[text], far - near + 1, far, spans.of(at - stretch * width, at - (stretch + 1) * width + 1 + length),
            spans.of(at - far, at - near + length))


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int, copies: np.ndarray) -> np.ndarray:
    """The places in ``starts`` whose window of ``length`` bytes occurs more than once; each place counts ``copies`` times.

    Multikey quicksort: windows are split by their first eight bytes, only those with equals
    by the next eight, and the last ones by a hash of all that is left.  The bytes behind equal hashes are then compared.
    """
    spans = SpanHashes(data)
    words = np.ndarray(len(data) + 1, ">u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))  # the eight bytes from each place on
    live, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in (0, 8, 16):
        at = starts[live] + depth
        token = words[at].astype(np.uint64) if depth < 16 else spans.of(at, starts[live] + length)
        order = np.lexsort((token, group))
        live, group, token = live[order], group[order], token[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (token[1:] != token[:-1])][: len(live)]
        alone = new & np.r_[new[1:], True][: len(live)] & (copies[live] == 1)
        group = np.cumsum(new)[~alone]
        live = live[~alone]
    leader = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]][: len(live)], np.arange(len(live)), 0))
    differ = np.zeros(len(live), bool)
    for low in range(0, len(live), 1 << 18):  # few at a time, for the memory
        part = slice(low, low + (1 << 18))
        own, first = starts[live[part]], starts[live[leader[part]]]
        for depth in [*range(16, length - 8, 8), length - 8]:
            differ[part] |= words[own + depth] != words[first + depth]
    if differ.any():  # different windows with one hash
        mixed = np.isin(group, group[differ])
        held: dict[bytes, list[int]] = {}
        for i in live[mixed].tolist():
            held.setdefault(data[starts[i]: starts[i] + length].tobytes(), []).append(i)
        same = [i for places in held.values() if len(places) > 1 or copies[places[0]] > 1 for i in places]
        live = np.r_[live[~mixed], np.array(same, np.int64)]
    return live


_SPAN = "row long, first int, windows int, anchor int, lead long, content long"


def _span_rows(rows: pa.Array, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    text, first, windows, anchor, lead, content = found
    return pa.RecordBatch.from_arrays(
        [rows.take(pa.array(text)), pa.array(first, pa.int32()), pa.array(windows, pa.int32()), pa.array(anchor, pa.int32()),
         pa.array(lead.view(np.int64)), pa.array(content.view(np.int64))],
        names=["row", "first", "windows", "anchor", "lead", "content"])


def _spans(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for found in long_text_spans(*flat_bytes(batch["text"]), length):
                yield _span_rows(batch["row"], found)

    return run


def _pieces(length: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = batch["spans"]
            text = np.repeat(np.arange(len(batch)), np.asarray(pa.compute.list_value_length(spans), np.int64))
            first, windows, anchor = (np.asarray(field, np.int64) for field in spans.flatten().flatten())
            yield _span_rows(batch["row"], cut_spans(*flat_bytes(batch["text"]), length, text, first, windows, anchor, width))

    return run


def _suffixes(length: int):
    """The suffixes to compare: leading bytes, key of the span, and the span's bytes around them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out: dict[str, list] = {k: [] for k in ("suffix", "lead", "content", "copies", "around")}
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                seen = set()
                for span in spans:
                    if not span["sent"] or span["content"] in seen:
                        continue
                    seen.add(span["content"])
                    first, anchor = span["first"], span["first"] + span["anchor"]
                    out["suffix"].append(text[anchor: anchor + ANCHOR])
                    out["lead"].append(span["lead"])
                    out["content"].append(span["content"])
                    out["copies"].append(span["copies"])
                    out["around"].append(text[first: first + span["windows"] - 1 + length])
            types = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))

    return run


def _compare(length: int, most_bytes: int = 2 << 20):
    """First and last repeated window of each span, from suffixes sorted by leading bytes and key."""
    def found(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        data, offsets = flat_bytes(table["around"].combine_chunks())
        windows = np.diff(offsets) - length + 1
        span = np.repeat(np.arange(len(windows)), windows)
        index = np.arange(len(span)) - (np.cumsum(windows) - windows)[span]
        same = repeated_windows(data, offsets[:-1][span] + index, length, np.asarray(table["copies"])[span])
        low, high = np.full(len(windows), length), np.full(len(windows), -1)
        np.minimum.at(low, span[same], index[same])
        np.maximum.at(high, span[same], index[same])
        hit = np.flatnonzero(high >= 0)
        return pa.RecordBatch.from_arrays(
            [table["content"].combine_chunks().take(pa.array(hit)), pa.array(low[hit], pa.int32()), pa.array(high[hit], pa.int32())],
            names=["content", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, "around", most_bytes):
            if held and sum(b.nbytes for b in held) > most_bytes:
                # equal suffixes are neighbours: hold back the group that may go on
                keys = list(zip(batch["suffix"].to_pylist(), batch["lead"].to_pylist()))
                last = (held[-1]["suffix"][-1].as_py(), held[-1]["lead"][-1].as_py())
                more = next((i for i, key in enumerate(keys) if key != last), len(keys))
                if more < len(keys):
                    yield found([*held, batch.slice(0, more)])
                    held, batch = [], batch.slice(more)
            held.append(batch)
        if held:
            yield found(held)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        removed, runs, kept = [], [], []
        for text, ranges in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["ranges"].to_pylist()):
            parts, at, count = [], 0, 0
            end = -1
            for r in sorted((r["start"], r["end"]) for r in ranges):
                if r[0] > end:
                    parts.append(text[at: r[0]])
                    count += 1
                at = end = max(end, r[1])
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(len(text) - len(kept[-1]))
            runs.append(count)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["row", "n_removed", "n_spans", "kept"])


def row_key(id_col: str, text_col: str):
    """Names a row by its id and text, so rows that repeat an id keep their own result."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _shared_spans(spans: DataFrame) -> DataFrame:
    """Each different span that is repeated or whose key leads others: its ``copies``, one row that holds it, and
    the number ``m`` of different spans of its key."""
    contents = spans.groupBy("lead", "content").agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("holder"))
    contested = contents.groupBy("lead").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    return stored(contents.join(contested, "lead", "left").where("copies > 1 or m is not null").select(
        "lead", "content", "holder", "copies", F.coalesce("m", F.lit(1)).alias("m")), "shared-spans")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """(row, n_removed, n_spans, kept) for every text that loses bytes; ``row`` is its :func:`row_key`.

    A byte goes when a string of ``length`` bytes that covers it also starts anywhere else, in the same
    text or another; all strings are judged on the input.  ``n_spans`` counts the maximal removed
    runs and ``kept`` holds the remaining bytes.  Texts shorter than ``length``, null texts
    included, lose nothing.  Repeated rows count as elsewhere, and give one result row.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    spans = stored(rows.mapInArrow(_spans(length), _SPAN), "spans")
    shared = _shared_spans(spans)
    for width in PIECES:
        crowded = stored(shared.where(F.col("m") > GROUP).select("lead").distinct(), "crowded-anchors")
        if crowded.isEmpty():
            break
        held = stored(spans.join(crowded, "lead", "left_semi").groupBy("row").agg(F.collect_list(F.struct("first", "windows", "anchor")).alias("spans")), "crowded-spans")
        likely = with_likely(rows, F.col("row"), held, F.col("row")).where("_tl_likely").select("row", "text").dropDuplicates(["row"])
        pieces = stored(likely.join(held, "row").mapInArrow(_pieces(length, width), _SPAN), "spans")
        spans = spans.join(crowded, "lead", "left_anti").select(*pieces.columns).union(pieces)
        shared = shared.where(F.col("m") <= GROUP).union(_shared_spans(pieces))
    hits = spans.join(shared.select("content", "holder", "copies"), "content").groupBy("row").agg(F.collect_list(F.struct(
        "first", "windows", "anchor", "lead", "content", "copies", (F.col("holder") == F.col("row")).alias("sent"))).alias("spans"))
    texts = stored(rows.join(hits, "row").dropDuplicates(["row"]), "shared-texts")

    suffixes = (texts.where(F.exists("spans", lambda s: s["sent"]))
                .mapInArrow(_suffixes(length), "suffix binary, lead long, content long, copies long, around binary"))
    found = (suffixes.repartitionByRange("suffix", "lead").sortWithinPartitions("suffix", "lead")
             .mapInArrow(_compare(length), "content long, low int, high int"))
    single = texts.select("row", F.explode("spans").alias("s")).select("row", "s.first", "s.content")
    # windows of one span overlap, so all from the first to the last repeated one are covered
    ranges = single.join(found, "content").groupBy("row").agg(F.collect_list(
        F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end"))).alias("ranges"))
    whole = texts.select("row", "text").join(ranges, "row")
    return whole.mapInArrow(_cut, "row long, n_removed long, n_spans long, kept binary")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document and a digest of what remains, for repeats of 400 bytes."""
    docs = read_table(spark, tables_dir, "documents")
    cut = cut_repeats(docs).select("row", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    whole = docs.select("doc_id", row_key("doc_id", "text").alias("row"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("whole_sha256"))
    zero = F.lit(0).cast("long")
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))
