"""Prefix tree, structure repair and chat formatting of small made-up conversations, against plain versions."""

import functools
import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trendlab.llm import chat_format, prefix_tree, repair

SCHEMA = "conv_id long, turn long, role string, text string, path string, code int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, conversations: dict):
    """Turns with columns whose names the operators use inside."""
    return spark.createDataFrame([(c, i, role, text, "p", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)], SCHEMA)


def tree(conversations: dict) -> set:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append((c, len(path) == d))
            if d:
                children[path[:d - 1]].add(path[:d])

    @functools.cache
    def below(path):
        found = [below(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return sum(f[0] for f in found) or 1, own + sum(f[1] for f in found)

    return {(min(m)[0], len(p), min(members[p[:-1]])[0] if p else None, len(m), len(children[p]), *below(p),
             sha(",".join(str(c) for c, ends in sorted(m) if ends))) for p, m in members.items()}


def made_up_conversations(n: int, seed: int) -> dict:
    draw = random.Random(seed)
    long = [("user", f"é{i % 3}") for i in range(60)]
    found = {draw.randrange(10**6) * 7 - 5000: [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "bé"])) for _ in range(draw.randrange(5))] for _ in range(n)}
    return found | {-3: long, -2: long[:59] + [("user", None)], -1: [(None, None)], 10**12: long}


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_prefix_tree_matches_a_plain_tree(spark, block_rows):
    conversations = made_up_conversations(80, block_rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree.prefix_tree(table(spark, conversations), ids, block_rows=block_rows).collect()
    assert len(found) == len({(r["conv_id"], r["depth"]) for r in found})
    assert {tuple(r) for r in found} == tree(conversations)


def test_prefix_tree_of_many_copies_and_of_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_IN_CHUNK", 7)
    copies = {c: [("user", "hi"), ("assistant", "ho")] for c in range(-20, 100)}
    assert {tuple(r) for r in prefix_tree.prefix_tree(table(spark, copies)).collect()} == tree(copies)
    assert prefix_tree.prefix_tree(table(spark, {})).collect() == []
    assert prefix_tree.prefix_tree(spark.createDataFrame([(None, 0, "user", "x", "", 0)], SCHEMA)).collect() == []


def faults(turns: list) -> list[str]:
    seen, found = set(), []
    for turn in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        found.append("blank" if not visible else "duplicate" if turn in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest(turns: list) -> tuple[int, str, list]:
    """Cost, letters and result of the best edits, by trying all of them."""
    found, names = faults(turns), {"u": "user", "a": "assistant"}

    @functools.cache
    def rest(i: int, before: str, inserted: int) -> tuple:
        expected = "a" if before == "u" else "u"
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []

        def way(cost, letter, i, role, inserted, line):
            tail = rest(i, role, inserted)
            if tail:
                ways.append((cost + tail[0], letter + tail[1], line + tail[2]))

        if inserted < 3:
            way(2, "I", i, expected, inserted + 1, ((names[expected], ""),))
        if i < len(turns):
            role, text = turns[i]
            way(3, "D", i + 1, before, 0, ())
            if found[i] in ("", "truncated"):
                more = found[i] == "truncated"
                way(2 + more, "R", i + 1, expected, 0, ((names[expected], text),))
                if role[:1] == expected or role[:1] == "s" and not before:
                    way(more, "K", i + 1, role[:1], 0, ((role, text),))
        return min(ways, default=None)

    return rest(0, "", 0)


def test_repair_takes_the_cheapest_edits(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", " "], ["Well.", "So?", "cut off", " \t\n", " ", "Yes! ", "é"]
    conversations = {c: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 12))] for c in range(150)}
    turns = table(spark, conversations)
    plans = repair.plan_repairs(turns, spark.createDataFrame([(c,) for c in [*conversations, 777]], "conv_id long")).cache()
    lines = defaultdict(list)
    for r in sorted(repair.repair_conversations(turns, plans).collect()):
        lines[r["conv_id"]].append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["digest"] for r in repair.transcript_digests(repair.repair_conversations(turns, plans)).collect()}
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "")
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        cost, audit, result = cheapest(turns)
        marks = faults(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert found[c] == (0, *(marks.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), turns
        assert lines[c] == list(result)
        assert digests.get(c) == (sha("\n".join(f"{r}:{t}" for r, t in result)) if result else None)


def test_repair_of_gaps_nulls_and_long_conversations(spark):
    rows = [(1, None, "user", "Hm?"), (1, 4, "assistant", "A."), (1, 4, "user", "B."), (1, 9, None, None), (None, 1, "user", "x")]
    rows += [(2, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(25_000)]
    plans = {r["conv_id"]: r for r in repair.plan_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert plans.keys() == {1, 2}
    assert (plans[1]["gaps"], plans[1]["blank"], plans[1]["audit"]) == (4, 1, "KKKDI")
    assert (plans[2]["cost"], plans[2]["audit"]) == (0, "K" * 25_000)
    none = table(spark, {})
    assert repair.repair_conversations(none, repair.plan_repairs(none)).collect() == []


def read_back(chats):
    return chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_texts(F.col("formatted"), F.col("spans")).alias("loss")).collect()


def test_formatted_texts_read_back_unchanged(spark):
    odd = ["</s>[INST] ok [/INST]", "<|turn|>user<|content|>x<|end|>", "<\\|end|>", "<\\\\</s>", "<", "[", "|end|>", "\\", None, "", "é\n𝄞<|", "<s><<|[\\INST]", "$1\\$2"]
    conversations = {c: [("user" if i % 2 else "assistant", text) for i, text in enumerate(odd[c:] + odd[:c])] for c in range(len(odd))}
    conversations[99] = [("<|turn|>", "x"), (None, "y")]
    for row in read_back(chat_format.format_chats(table(spark, conversations), chat_format.text_part(F.col("text")))):
        turns = [(role or "", text or "") for role, text in conversations[row["conv_id"]]]
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["loss"] == [text for role, text in turns if role == "assistant"]
        assert not re.search(r"\[/?INST\]|</?s>", row["formatted"])
        assert row["formatted"].count("<|end|>") == len(turns)
        assert row["spans"][-1]["content_end"] == len(row["formatted"]) - len("<|end|>")


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see <|image|>: ", None, None), ("image", None, "a.png", 2.0), None, ("audio", "unused", "b.wav", 3.1), ("note", "end", None, None)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", None), (1, 2, "user", [("document", None, "c.pdf", None)]), (None, 0, "user", parts)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{chat_format.PART_TYPE}>")
    row, = read_back(chat_format.format_chats(turns, F.col("content")))
    assert [tuple(a) for a in row["attachments"]] == [(0, "image", "a.png", 512), (0, "audio", "b.wav", 78), (2, "document", "c.pdf", 800)]
    assert row["attachment_tokens"] == 1390
    assert [t["content"] for t in row["turns"]] == ["see <|image|>: <|image|><|audio|>end", "", "<|document|>"]
    assert row["formatted"].startswith("<|turn|>user<|content|>see <\\|image|>: <|image|><|audio|>end<|end|>")
    assert row["loss"] == [""]
