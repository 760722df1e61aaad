"""Conversations as single training strings, with attachments, a loss mask and the way back.

A turn's content is a list of typed parts.  A visitor turns each part into text: text as it is, with control
strings escaped, and images, audio and documents into placeholders whose references and token counts are
recorded in order.  Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
PART_TYPE = "struct<kind:string,text:string,reference:string,amount:double>"
#: Tokens that an attachment stands for: an image by tile, audio by second, a document by page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
# What may follow the first character of a control string: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, one more where some stand there already."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL_REST, "$1$2")


def text_part(text: Column) -> Column:
    """A content that is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("double").alias("amount")))


class PartVisitor:
    """Says what each kind of part becomes; subclass it, or pass other rates, to format further kinds.

    Attachments without an amount count as one unit.  Parts of an unknown kind are read as text.
    """

    def __init__(self, tokens_per_unit: dict[str, float] | None = None):
        self.rates = TOKENS_PER_UNIT if tokens_per_unit is None else tokens_per_unit

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def attachment(self, part: Column, kind: str) -> Column:
        return F.lit(f"<|{kind}|>")

    def tokens(self, part: Column) -> Column:
        units = F.coalesce(part["amount"], F.lit(1.0))
        return self._by_kind(part, lambda kind: F.ceil(units * self.rates[kind]).cast("long"), F.lit(None).cast("long"))

    def shown(self, part: Column) -> Column:
        return self._by_kind(part, lambda kind: self.attachment(part, kind), self.text(part))

    def _by_kind(self, part: Column, result: Callable[[str], Column], otherwise: Column) -> Column:
        for kind in self.rates:
            otherwise = F.when(part["kind"] == kind, result(kind)).otherwise(otherwise)
        return otherwise


def format_chats(turns: DataFrame, content: Column, visitor: PartVisitor | None = None, loss_role: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role and what ``content`` reads).

    ``content`` is an array of parts (``PART_TYPE``); for plain texts pass ``text_part(F.col("text"))``.

    ``formatted``: all turns as ``<|turn|>role<|content|>...<|end|>``.  ``spans``: for each turn its ``start``, the
    ``content_start`` and ``content_end`` (code points in ``formatted``, end exclusive) and ``loss``, whether a model trains on
    that content.  ``attachments``: turn number from 0, kind, reference and token count of each placeholder
    in order.  ``attachment_tokens``: their sum.

    Turns are ordered by ``turn``, nulls first; rows that share a turn by role, then by content.  Null roles,
    texts and contents are empty, null parts are skipped.  Rows without a ``conv_id`` are left out.
    """
    visitor = visitor or PartVisitor()
    parts = F.filter(F.coalesce(content, F.array().cast(f"array<{PART_TYPE}>")), lambda p: p.isNotNull())
    attached = F.filter(F.transform(parts, lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), visitor.tokens(p).alias("tokens"))),
                        lambda a: a["tokens"].isNotNull())
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), role.alias("role"),
        F.concat(F.lit(TURN), escape(role), F.lit(CONTENT)).alias("head"),
        F.array_join(F.transform(parts, visitor.shown), "").alias("body"), attached.alias("attached"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    end = F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("place", F.row_number().over(order) - 1).withColumn("end", end)
    span = F.struct((F.col("end") - size).alias("start"), (F.col("end") - F.length("body") - len(END)).alias("content_start"),
                    (F.col("end") - len(END)).alias("content_end"), (F.col("role") == loss_role).alias("loss"))
    turn = F.struct("place", span.alias("span"), F.concat("head", "body", F.lit(END)).alias("shown"),
                    F.transform("attached", lambda a: F.struct(F.col("place").alias("turn"), a["kind"].alias("kind"), a["reference"].alias("reference"), a["tokens"].alias("tokens"))).alias("attached"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    listed = whole.select("conv_id", F.array_join("turns.shown", "").alias("formatted"), F.col("turns.span").alias("spans"), F.flatten("turns.attached").alias("attachments"))
    return listed.withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, content), with placeholders for attachments."""
    pieces = _pieces(formatted)
    return F.transform(pieces, lambda p: F.struct(unescape(F.substring_index(p, CONTENT, 1)).alias("role"),
                                                  unescape(F.substring_index(F.substring_index(p, CONTENT, -1), END, 1)).alias("content")))


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The contents under the loss mask, cut out by their offsets."""
    skipped = len(TURN)
    cut = F.zip_with(_pieces(formatted), spans, lambda p, s: F.when(s["loss"], F.substring(
        p, (s["content_start"] - s["start"] - skipped + 1).cast("int"), (s["content_end"] - s["content_start"]).cast("int"))))
    return F.transform(F.filter(cut, lambda t: t.isNotNull()), unescape)


def _pieces(formatted: Column) -> Column:
    """What follows each turn marker; offsets within a piece stay small however long the conversation is."""
    split = F.split(formatted, r"<\|turn\|>")
    return F.slice(split, F.lit(2), F.size(split))
