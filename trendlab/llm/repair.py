"""Structure repair of conversations: the cheapest edits that make every one alternate properly.

A sound conversation is empty, or one optional system turn and then pairs of a user's and an assistant's
turn.  Blank and repeated turns must go.  Edits have costs, and dynamic programming from the last turn
back gives the least cost from every turn and role state on.  These cost vectors are kept only at about
sqrt(n) checkpoints; the walk forward computes the vectors between two checkpoints again and takes, of the
edits that stay on a cheapest way, the one whose letter comes first.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
_ROLES = "sua "  # initials; the last one stands for all others
_NO_ROW = 255
# States: start, after the system turn, after a user's turn, after an assistant's turn.
_EXPECTED = "uuau"
_AFTER = {"s": 1, "u": 2, "a": 3}
_AT_END = (0, 4, 2, 0)
_NAMES = {"u": "user", "a": "assistant"}


def _edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that deal with a turn: letter, cost and next state."""
    fault, role = code >> 2, _ROLES[code & 3]
    yield DELETE, COST[DELETE], state
    if fault in (BLANK, DUPLICATE):
        return
    more = TRUNCATED_COST * (fault == TRUNCATED)
    expected = _EXPECTED[state]
    if role == expected or role == "s" and state == 0:
        yield KEEP, COST[KEEP] + more, _AFTER[role]
    yield REROLE, COST[REROLE] + more, _AFTER[expected]


@functools.cache
def _costs_before(later: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Least costs from each state on before a turn, given those after it."""
    costs = [min(cost + later[after] for _, cost, after in _edits(code, state)) for state in range(4)]
    for _ in range(3):  # insertions lead from state to state before the same turn
        costs = [min(costs[s], COST[INSERT] + costs[_AFTER[_EXPECTED[s]]]) for s in range(4)]
    return tuple(costs)


@functools.cache
def _levelled(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same vector with least cost 0; few such vectors exist, so steps are looked up, not computed."""
    return tuple(c - min(costs) for c in costs)


@functools.cache
def _cheapest(later: tuple[int, ...], code: int, state: int) -> tuple[str, int, int]:
    """Edits up to and including the one that deals with the turn, their cost and the state after."""
    costs = _costs_before(later, code)
    letters, spent = "", 0
    while True:
        expected = _AFTER[_EXPECTED[state]]
        tight = [edit for edit in _edits(code, state) if edit[1] + later[edit[2]] == costs[state]]
        if COST[INSERT] + costs[expected] == costs[state]:
            tight.append((INSERT, COST[INSERT], expected))
        letter, cost, state = min(tight)
        letters, spent = letters + letter, spent + cost
        if letter != INSERT:
            return letters, spent, state


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for one conversation; of equally cheap ones the ASCII-least.

    A code is the turn's fault times 4 plus the place of its role's initial in "sua ".
    """
    n = len(codes)
    block = isqrt(n) + 1
    vector = _AT_END
    checkpoints = {n: vector}
    for i in range(n - 1, -1, -1):
        vector = _levelled(_costs_before(vector, codes[i]))
        if i % block == 0:
            checkpoints[i] = vector
    cost, state, letters = 0, 0, []
    for low in range(0, n, block):
        high = min(low + block, n)
        later = [checkpoints[high]]
        for i in range(high - 1, low, -1):
            later.append(_levelled(_costs_before(later[-1], codes[i])))
        for i in range(low, high):
            edits, spent, state = _cheapest(later.pop(), codes[i], state)
            letters.append(edits)
            cost += spent
    return cost + _AT_END[state], "".join(letters) + INSERT * (_AT_END[state] // COST[INSERT])


def _named(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one space, and a digest that stands for the text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")).where("conv_id is not null")


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from rows in order; a byte a turn is kept of the one being read."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [pa.int64()] * 7 + [pa.string()]
    last, codes, gaps = None, bytearray(), 0

    def plan() -> tuple:
        found = bytes(codes).replace(bytes([_NO_ROW]), b"")
        faults = [sum(found.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        initials = found.translate(bytes(ord(_ROLES[c & 3]) for c in range(256)))
        illegal = max(len(found) - 1, 0) - sum(initials.count(pair) for pair in (b"su", b"ua", b"au"))
        return last, gaps, *faults, illegal, *cheapest_edits(found)

    for batch in batches:
        ids = np.asarray(batch["conv_id"], np.int64)
        code = np.asarray(batch["code"], np.int64).astype(np.uint8).tobytes()
        skipped = np.r_[0, np.cumsum(np.asarray(batch["skipped"], np.int64))]
        edges = np.r_[0, np.flatnonzero(np.diff(ids)) + 1, len(ids)].tolist() if len(ids) else [0]
        done = []
        for low, high in zip(edges, edges[1:]):
            if ids[low] != last:
                if last is not None:
                    done.append(plan())
                last, codes, gaps = int(ids[low]), bytearray(), 0
            codes += code[low:high]
            gaps += int(skipped[high] - skipped[low])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(plan(), types)], names=names)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest edits.

    ``gaps`` counts the turn numbers missing between the lowest and the highest; ``illegal`` the neighbours whose roles may
    not follow each other.  Of each turn the first fault counts: ``blank`` (nothing but white space),
    ``duplicate`` (same role and text earlier), ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    ``audit`` holds a letter for each edit in order: K keeps a turn (costs 0), R gives it the expected role (2),
    D deletes it (3; blank and duplicate ones must go), I inserts an empty turn of the expected role (2).  A
    truncated turn that stays adds 1.

    Turns are ordered by ``turn``, nulls first; rows that share a turn by role, then by a digest of the text.  Null
    roles and texts count as one space.  Rows without a ``conv_id`` are left out.
    ``conversations`` may list more ids; those without turns have no faults and need no edits.
    """
    rows = _named(turns)
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+$", ""), -1, 1)
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    compact = rows.select("conv_id", "turn", "role", "digest", initial.alias("initial"), last.alias("last"))
    if conversations is not None:
        compact = compact.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null"), allowMissingColumns=True)
    fault = (F.when(F.col("last") == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(F.col("last").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    coded = compact.repartition("conv_id").withColumn("code", F.coalesce(fault * 4 + F.col("initial"), F.lit(_NO_ROW)).cast("long"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("digest"), "code")
    skipped = F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0))
    # by code, the first of equal rows comes before its repetitions
    ordered = coded.withColumn("skipped", F.coalesce(skipped, F.lit(0)).cast("long")).sortWithinPartitions("conv_id", "turn", "role", "digest", "code")
    return ordered.select("conv_id", "code", "skipped").mapInArrow(
        _plans, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carries out the edits; a conversation's letters come before its turns."""
    conv, letters, at, place, state, out = None, "", 0, 0, 0, []

    def put(role: str, text: str, edit: str) -> None:
        nonlocal place, state
        out.append((conv, place, role, text, edit))
        place, state = place + 1, _AFTER[role[0]]

    def insert() -> None:
        nonlocal at
        while at < len(letters) and letters[at] == INSERT:
            put(_NAMES[_EXPECTED[state]], "", INSERT)
            at += 1

    def batch_of_rows() -> Iterator[pa.RecordBatch]:
        if out:
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["conv_id", "place", "role", "text", "edit"])
            out.clear()

    for batch in batches:
        for row_conv, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                insert()
                conv, letters, at, place, state = row_conv, audit, 0, 0, 0
                continue
            insert()
            edit = letters[at]
            at += 1
            if edit == KEEP:
                put(role, text, edit)
            elif edit == REROLE:
                put(_NAMES[_EXPECTED[state]], text, edit)
        yield from batch_of_rows()
    insert()
    yield from batch_of_rows()


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text, edit) after the edits of :func:`plan_repairs`.

    ``place`` counts from 0.  Each task yields whole conversations with their turns in order.  Texts
    stream through: no conversation is held in memory.
    """
    marked = plans.select("conv_id", F.lit(0).alias("kind"), "audit")
    rows = _named(turns).withColumn("kind", F.lit(1)).unionByName(marked, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, "conv_id long, place long, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, running = None, None

    def rows(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], names=["conv_id", "digest"])

    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if conv != last:
                if last is not None:
                    done.append((last, running.hexdigest()))
                last, running = conv, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
        yield rows(done)
    if last is not None:
        yield rows([(last, running.hexdigest())])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of a conversation's ``role:text`` lines.

    Takes the rows of :func:`repair_conversations` as they come, before any step that deals them out anew.
    """
    return repaired.mapInArrow(_digests, "conv_id long, digest string")
