"""Repeats, near copies, leaks, secrets and quality against plain versions on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlab.llm import decontaminate, near_dups, quality, repeats, secret_scan
from trendlab.llm.prefilter import with_likely

SCHEMA = "doc_id long, text string, source string, words string, row string"


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgéü") for _ in range(draw.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    """Texts with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", "w", "r") for i, t in enumerate(texts)], SCHEMA)


def removed_plainly(texts: list[str], length: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(t[s: s + length] for t in data for s in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - length + 1):
            if count[t[s: s + length]] > 1:
                gone[s: s + length] = True
        out.append((int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def repeated_texts() -> list[str]:
    base, other = prose(300, 1), prose(300, 2)
    return [base, base, None, "", "short", other, other[:700] + prose(20, 3) + other[900:1400], prose(50, 4) + base[200:900],
            "ab " * 400, "x" + "ab " * 300, "é" * 500, prose(400, 5), prose(90, 6) + other[100:505] + prose(90, 7)]


def test_repeats_match_a_plain_count(spark):
    texts = repeated_texts()
    docs = table(spark, texts)
    cut = {r["row"]: r for r in repeats.cut_repeats(docs).collect()}
    keys = {r["doc_id"]: r["key"] for r in docs.select("doc_id", repeats.row_key("doc_id", "text").alias("key")).collect()}
    for i, (gone, runs, kept) in enumerate(removed_plainly(texts, 400)):
        row = cut.get(keys[i])
        assert (gone, runs) == ((row["n_removed"], row["n_spans"]) if row else (0, 0)), i
        if row:
            assert bytes(row["kept"]) == kept


def test_repeats_split_groups_give_the_same(spark, monkeypatch):
    texts = [prose(30, 100 + i) + repeated_texts()[0][50 + i: 700 - 3 * i] + prose(30, 200 + i) for i in range(12)]
    whole = {r["row"]: (r["n_removed"], bytes(r["kept"])) for r in repeats.cut_repeats(table(spark, texts)).collect()}
    monkeypatch.setattr(repeats, "GROUP", 2)
    parts = {r["row"]: (r["n_removed"], bytes(r["kept"])) for r in repeats.cut_repeats(table(spark, texts)).collect()}
    assert whole and whole == parts


def test_copies_are_found_by_the_sorted_suffixes():
    data = np.frombuffer(prose(200, 8).encode(), np.uint8)
    starts = np.array([0, 10, 20])
    assert repeats.repeated_windows(data, starts, 400, np.array([1, 2, 1])).tolist() == [1]
    assert repeats.repeated_windows(np.r_[data, data], np.r_[starts, len(data)], 400, np.ones(4, int)).tolist() == [0, 3]


def test_windows_with_one_hash_are_told_apart_by_their_bytes(monkeypatch):
    base = prose(200, 8).encode()
    data = np.frombuffer(base + base + base[:300] + b"#" + base[301:], np.uint8)
    starts = np.array([0, len(base), 2 * len(base)])
    assert sorted(repeats.repeated_windows(data, starts, 400, np.ones(3, int))) == [0, 1]
    monkeypatch.setattr(repeats.SpanHashes, "of", lambda self, starts, ends: np.zeros(len(starts), np.uint64))
    assert sorted(repeats.repeated_windows(data, starts, 400, np.ones(3, int))) == [0, 1]
    assert sorted(repeats.repeated_windows(data, starts, 400, np.array([1, 1, 2]))) == [0, 1, 2]


def test_stretches_of_long_texts_have_the_same_anchors(monkeypatch):
    texts = [t.encode() for t in (prose(300, 1), "", prose(900, 2), "short", prose(200, 3))]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]

    def windows() -> dict:
        return {(text, first + k): (first + anchor, lead) for found in repeats.long_text_spans(data, offsets, 400)
                for text, first, n, anchor, lead, _ in zip(*(x.tolist() for x in found)) for k in range(n)}

    whole = windows()
    assert len(whole) == sum(max(len(t) - 399, 0) for t in texts)
    monkeypatch.setattr(repeats, "STRETCH", 1000)
    assert windows() == whole


def test_crowded_anchors_are_compared_in_small_groups(spark, monkeypatch):
    # one passage in many made-up texts, each with its own surroundings
    texts = [prose(60, 300 + i) + prose(150, 1) + prose(60, 400 + i) for i in range(40)]
    monkeypatch.setattr(repeats, "GROUP", 5)
    sent = []
    make = repeats.stored

    def watched(df, name):
        out = make(df, name)
        if name == "shared-texts":
            sent.append(out.select(F.explode("spans").alias("s")).where("s.sent").select("s.lead", "s.content").distinct().groupBy("lead").count())
        return out

    monkeypatch.setattr(repeats, "stored", watched)
    docs = table(spark, texts)
    cut = {r["row"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.cut_repeats(docs).collect()}
    keys = [r["key"] for r in docs.orderBy("doc_id").select(repeats.row_key("doc_id", "text").alias("key")).collect()]
    assert [cut[key] for key in keys] == removed_plainly(texts, 400)
    assert all(r["count"] <= 5 for r in sent[0].collect())


def runs_of(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes_plainly(texts: list[str]) -> dict[int, int]:
    bags, parent = [runs_of(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = (bags[a] & bags[b]).total()
            if shared and shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = [new if p == old else p for p in parent]
    return dict(enumerate(parent))


@pytest.mark.parametrize("most_pairs", [16, 2])
def test_near_copies_match_all_pairs(spark, monkeypatch, most_pairs):
    monkeypatch.setattr(near_dups, "BUCKET_PAIRS", most_pairs)
    monkeypatch.setattr(near_dups, "BLOCK_TEXTS", 4)
    base, draw = prose(200, 1).split(), random.Random(5)
    texts = [None, "", "...", "one two", "One,  two!", prose(200, 2), prose(200, 2).upper()]
    for i in range(25):
        words = list(base)
        for _ in range(i % 9):
            words[draw.randrange(len(words))] = f"new{i}{draw.random():.6f}".replace(".", "")
        texts.append(" ".join(words))
    got = {r["doc_id"]: r["class_id"] for r in near_dups.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == classes_plainly(texts)


def test_signatures_estimate_weighted_jaccard():
    keys = np.arange(1, 401, dtype=np.uint64)
    owner = np.repeat([0, 1], 400)
    weights = np.r_[np.tile([1, 2, 3, 7], 100), np.tile([1, 3, 3, 4], 100)]
    signs = near_dups.signatures(owner, np.r_[keys, keys], weights, 2, 4096)
    true = np.minimum(weights[:400], weights[400:]).sum() / np.maximum(weights[:400], weights[400:]).sum()
    assert abs((signs[0] == signs[1]).mean() - true) < 0.04


def test_one_of_each_class_stays(spark):
    kept = near_dups.keep_one_of_each(table(spark, [prose(60, 1), prose(60, 1) + " end", prose(60, 2), None, ""]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4] and kept.columns[0] == "doc_id"


def test_missing_and_repeated_ids_join_nothing(spark):
    texts = {name: prose(60, seed) for seed, name in enumerate("abcd")}
    rows = [(1, texts["a"]), (1, texts["b"]), (1, texts["b"]), (None, texts["c"]), (None, texts["c"] + " end"), (None, texts["a"]), (7, texts["d"]), (None, None), (9, None)]
    docs = spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, likely boolean")
    kept = [(r["doc_id"], r["text"]) for r in near_dups.keep_one_of_each(docs).collect()]
    assert len(kept) == 6 and set(kept) - {(None, texts["c"]), (None, texts["c"] + " end")} == {(1, texts["a"]), (1, texts["b"]), (7, texts["d"]), (None, None), (9, None)}
    found = near_dups.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows) and len({(r["class_id"], r["class_text"]) for r in found}) == 6


def test_prefilter_loses_no_wanted_row(spark):
    rows = spark.range(5000).withColumn("likely", F.lit("own"))
    found = with_likely(rows, F.col("id"), spark.range(0, 5000, 50), F.col("id")).where("_tl_likely")
    assert found.where("id % 50 = 0 and likely = 'own'").count() == 100 and found.count() < 110


def distance_plainly(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    draw = random.Random(3)
    word = lambda n: "".join(draw.choice("abc") for _ in range(n))
    for _ in range(300):
        item, text = word(draw.randint(1, 90)), word(draw.randint(0, 60))
        assert decontaminate.least_distance(item, text) == distance_plainly(item, text)


def test_edited_items_are_found_and_clean_texts_left(spark):
    item = prose(40, 9)
    edited = item[:50] + "zz" + item[53:120] + item[121:]
    far = " ".join(w if i % 3 else "other" for i, w in enumerate(item.split()))
    docs = table(spark, [prose(50, 1) + " " + item.upper().replace(" ", "\n") + " " + prose(50, 2), "x " + edited, far, None, "", prose(300, 3)])
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.find_items(docs, items, block_chars=10).collect()}
    assert set(found) == {(0, 7), (1, 7)} and found[0, 7] == 0 < found[1, 7] <= 6
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0
    assert decontaminate.drop_leaks(docs, items).count() == 4


# All credentials below are made up for these tests.
KEY = "AKIA" + "Q7" * 9
SECRETS = [None, "", f'token = "{"ab12" * 8}" and {KEY}', f"é😀 password: hunter22 Secret=abc token:longer_value {KEY}",
           "deadbeef" * 4 + " plain", "api_key=secret: valuevalue", "ghp_" + "a1B2" * 9, f"{KEY}{KEY}", "apikey:'x' passwd:\"123456\""]


def spans_plainly(text: str) -> list[str]:
    found = []
    for order, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


def test_secret_places_match_a_plain_scan(spark):
    found = secret_scan.scan_secrets(table(spark, SECRETS)).collect()
    base = {r["doc_id"]: [f"{s.kind}:{s.start}:{s.end}" for s in r["spans"] if s.kind != "issued"] for r in found}
    assert base == {i: spans_plainly(t) for i, t in enumerate(SECRETS)}
    assert [s.live for s in next(r for r in found if r["doc_id"] == 6)["spans"]] == [True]


def test_widely_held_values_are_examples(spark):
    held = spark.createDataFrame([(i, f"key {KEY}", f"owner{i}") for i in range(5)] + [(9, "hex " + "ab12" * 8, None)], "doc_id long, text string, source string")
    live = {r["doc_id"]: [s.live for s in r["spans"]] for r in secret_scan.scan_secrets(held).collect()}
    assert live == {**{i: [False] for i in range(5)}, 9: [True]}


def test_widely_held_issued_keys_are_reported_and_masked(spark):
    # The key is made up for this test.
    held = spark.createDataFrame([(i, "see ghp_" + "xY7z" * 9, f"owner{i}") for i in range(4)], "doc_id long, text string, source string")
    assert [[(s.kind, s.owners, s.live) for s in r["spans"]] for r in secret_scan.scan_secrets(held).collect()] == [[("issued", 4, False)]] * 4
    assert {r["text"] for r in secret_scan.mask_secrets(held, mask="*").collect()} == {"see *"}


def test_masked_texts_hold_no_secret(spark):
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(table(spark, SECRETS), mask="*").collect()}
    assert masked[0] is None and masked[1] == "" and masked[4] == "* plain" and masked[3].startswith("é😀 * Secret=abc *")
    assert not any(spans_plainly(t) for t in masked.values())


def test_quality_on_held_out_labels(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "!" * 50_000)], "doc_id long, text string")
    scored = quality.score_documents(docs.select("doc_id", "text").union(odd), labels)
    rows = scored.join(labels, "doc_id").where("held_out").select("score", "quality").toPandas()
    good, bad = (rows.score[rows.quality == k].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.97
    assert scored.where("doc_id < 0 and score between 0 and 1").count() == 3
    assert scored.where(F.col("score").isNull()).count() == 0


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert repeats.cut_repeats(none).count() == near_dups.near_duplicate_classes(none).count() == secret_scan.scan_secrets(none).count() == 0
    assert hashlib.sha256(b"").hexdigest() == none.select(F.coalesce(F.max(F.sha2("text", 256)), F.sha2(F.lit(""), 256))).first()[0]
