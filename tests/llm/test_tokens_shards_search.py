"""Tokens, shards, vector search and web records against the libraries and plain versions."""

import base64
import hashlib
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlab.llm import bpe, kd_tree, shards, tokens, warc
from trendlab.llm.components import connected_components

ODD = [None, "", "  \n", "Hello  world's <|endoftext|>x<|startoftext|> <|EndOfText|>", "a" * 3000, "ab " * 2000, "\x1c a\x1db \x00 ½² Σας ΑΣ",
       "x y z　q\u0085r", "don't I'LL we've 12345", "😀👩‍👩‍👧 é ́", "Hello  world's", "Hello  world's"]


@pytest.fixture(scope="module")
def texts() -> list:
    draw = random.Random(1)
    return ODD + ["".join(draw.choice("ab '́\x1cİſKΣ1<|>endoftext😀\nAé") for _ in range(draw.randrange(50))) for _ in range(300)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(bpe.read_vocabulary())


def test_ids_and_decoded_text_match_the_library(spark, texts, library):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("other"))
    got = bpe.decode_ids(bpe.encode_texts(docs, bpe.read_vocabulary()), bpe.read_vocabulary()).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_counts_match_and_are_encoded_once(spark, texts, library, tmp_path):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    options = {"normalise": tokens.single_spaced, "by_piece": True}
    for n, some in enumerate([docs.where("doc_id < 100"), docs, docs]):
        counted = tokens.count_tokens(some, bpe.read_vocabulary(), str(tmp_path / "cache"), **(options if n else {}))
        assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == {i: expected[i] for i in expected if n or i < 100}
        stored = spark.read.parquet(str(tmp_path / "cache"))
        sizes = stored.count() if n < 2 else sizes
    assert stored.count() == sizes


def shard_rows(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("size", F.lit("x"))
    return shards.shard_by_bytes(docs, **options).toPandas()


def test_shards_are_near_equal_and_gapless(spark):
    draw = random.Random(2)
    texts = [None, "", *("copy" * 50 for _ in range(700)), *("é" * draw.randrange(300) for _ in range(1400))]
    rows = shard_rows(spark, texts, shards=6, ranges_per_shard=3)
    assert len(rows) == len(texts)
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 0.05 * sizes.mean() + 2 * rows["size"].max()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))
    for row in rows.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size if not callable(row.size) else row[2], row.text_crc32) == (len(data) + 8, zlib.crc32(data))


def test_few_and_no_rows_shard(spark):
    assert sorted(shard_rows(spark, ["a", None], shards=4).doc_id) == [0, 1]
    assert shard_rows(spark, ["a"], shards=1).slot.tolist() == [0]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shards.shard_by_bytes(none, 3).count() == 0


def test_search_matches_all_products(spark):
    draw = np.random.default_rng(4)
    vectors = [v.tolist() for v in np.round(draw.normal(size=(700, 6)), 1)]
    vectors += [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [2.0, 1.0], *([vectors[0]] * 30)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("shard", F.lit(0)).withColumn("v", F.lit(0))
    got = {tuple(r) for r in kd_tree.top_products(table, F.col("vec_id") % 7 == 0, k=5, shard_rows=150).collect()}
    usable = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in usable if i % 7 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected
    assert kd_tree.top_products(table.limit(0), F.lit(True)).count() == 0


def test_rows_that_repeat_an_id_count_each_for_itself(spark):
    """Small batches, so shards and their queries spread over several."""
    draw = np.random.default_rng(8)
    rows = [(int(draw.integers(0, 120)), draw.integers(-3, 4, 3).tolist()) for _ in range(400)]
    table = spark.createDataFrame([(i, [x / 1024 for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        got = Counter(map(tuple, kd_tree.top_products(table, F.col("vec_id") % 10 == 0, k=4, shard_rows=90).collect()))
    finally:
        spark.conf.set(batch, before)
    expected = Counter()
    for n, (query, q) in enumerate(rows):
        if query % 10 == 0:
            best = sorted((-int(np.dot(q, v)), i) for m, (i, v) in enumerate(rows) if m != n)[:4]
            expected.update((query, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert got == expected


def test_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One <b>two</b></p><!-- <a href='/no'> --><a class=x href='/c?d=1&amp;e'>go</a><script>x('<p>')</script></body></html>"
    pages = spark.createDataFrame([(1, "http://x.example/a/", page), (2, None, None), (3, "http://[bad", "<a href='//[x'>"), (4, "u", "")], "page_id long, url string, html string")
    responses = warc.responses_from_pages(pages, "2026-01-01T00:00:00Z")
    sources = {r["page_id"]: r for r in responses.collect()}
    records = warc.derive_records(responses).collect()
    assert len(records) == 8 and len({r["record_id"] for r in records}) == 8
    own = {r["warc_type"]: r for r in records if r["refers_to"] == sources[1]["record_id"]}
    assert own["conversion"]["block"] == "A & B\nOne two\ngo"
    assert "outlink: http://x.example/c?d=1&e a/@href\r\n" in own["metadata"]["block"] and "/no" not in own["metadata"]["block"]
    for r in records:
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        block = r["block"].encode()
        assert rest == block + b"\r\n\r\n" and f"Content-Length: {len(block)}".encode() in head
        assert r["block_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert r["source_headers"].startswith("Content-Type: text/html")
    assert own["metadata"]["source_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()


def test_records_of_empty_tables_repeated_rows_and_missing_ids(spark):
    schema = "record_id string, target_uri string, warc_date string, headers string, payload_digest string, payload string, title string, record int"
    rows = [("<urn:uuid:1>", "u", None, None, None, "<p>x", "own", 1)] * 2 + [(None, None, None, None, None, "y", None, None)]
    found = warc.derive_records(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 6 and len({r["record_id"] for r in found}) == 4
    assert {(r["refers_to"], r["block"]) for r in found if r["warc_type"] == "conversion"} == {("<urn:uuid:1>", "x"), ("", "y")}
    assert warc.derive_records(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("piece", ["<!--", "<!-- >", "<", "<script>", "<title>", "<a href='>", '<a href=">', "<a ", "</script ", "<a href=x ", "&lt", "<?", "<p><!"])
def test_malformed_pages_take_linear_time(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.perf_counter()
    read = warc.Page(page)
    read.plain_text(), read.facts("http://x.example/")
    assert time.perf_counter() - start < 5  # a second on an idle machine; a search from each piece takes minutes


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (200, 200), (100, 101)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100, 200: 200}
