"""Secret scan with corpus-wide ownership of every candidate.

Candidates are found by pattern, with their places.  A candidate's value is hashed and
counted over distinct repositories and owners: a value that many owners hold is a copied
example, one that a single owner holds looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm.prefilter import with_likely
from trendlab.llm.words import row_name
from trendlab.session import stored
from trendlab.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Key shapes that issuers document: code hosts, payment and chat services, web tokens.
ISSUED = r"gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{24,}|xox[abprs]-[A-Za-z0-9-]{20,}|eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}"
# (kind, pattern, group with the value, least characters of that group)
KINDS = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24), ("issued", ISSUED, 0, 24))
BASE_KINDS = ("assign", "access", "hex")


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, order, end, kind, value): leftmost matches with places in code points.

    The text between matches comes from splitting at the pattern, so its lengths and those
    of the matches add up to the places.
    """
    order = [k[0] for k in KINDS].index(kind)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))
    span = "struct<start:int,order:int,end:int,kind:string,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["gap"])
        last = first + F.length(pair["match"])
        one = F.struct(first.alias("start"), F.lit(order).alias("order"), last.alias("end"),
                       F.lit(kind).alias("kind"), pair["value"].alias("value"))
        keep = F.length(pair["value"]) >= least
        return F.struct(F.coalesce(last, first).alias("at"),
                        F.when(keep, F.concat(state["spans"], F.array(one))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{span}>")
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step)["spans"]).otherwise(none)


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``candidates``: array of (start, order, end, kind, value) by start, then kind.

    Places count code points, ends excluded.  A null text has no candidates."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*(_found(text, *kind) for kind in KINDS))
    return docs.withColumn("candidates", F.array_sort(found))


def value_owners(found: DataFrame, repo_col: str, owner_col: str) -> DataFrame:
    """(value_hash, repositories, owners) of every candidate value over the whole corpus.

    Equal (value, repository, owner) rows merge before they are shuffled, so a value in a third of
    all documents is a few rows.  A null repository or owner counts as one of its own.
    """
    distinct = (found.where(F.size("candidates") > 0)
                .select(F.explode(F.array_distinct(F.transform("candidates", lambda c: F.xxhash64(c["value"])))).alias("value_hash"),
                        F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo"),
                        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
                .distinct())
    by_owner = distinct.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("value_hash").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                 owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """(``id_col``, spans) for every row: all spans with their ``owners`` and whether they look ``live``.

    A value held by fewer than ``example_owners`` owners looks live.  Spans of every kind stay
    whatever their owners.  Rows that repeat an id give a result row each.
    """
    own = docs.select(F.col(id_col), F.col(text_col), F.col(repo_col).alias("_tl_repo"), F.col(owner_col).alias("_tl_owner"))
    found = stored(find_candidates(own, text_col).drop(text_col)
                   .withColumn("_tl_row", F.monotonically_increasing_id()), "secret-candidates")
    hits = (found.where(F.size("candidates") > 0).select("_tl_row", F.explode("candidates").alias("c"))
            .withColumn("value_hash", F.xxhash64("c.value")))
    judged = hits.join(value_owners(found, "_tl_repo", "_tl_owner"), "value_hash").withColumn(
        "live", F.col("owners") < example_owners)
    spans = judged.groupBy("_tl_row").agg(F.array_sort(F.collect_list(F.struct(
        "c.start", "c.order", "c.end", "c.kind", "owners", "repositories", "live"))).alias("spans"))
    kind = "array<struct<start:int,order:int,end:int,kind:string,owners:bigint,repositories:bigint,live:boolean>>"
    return (found.select("_tl_row", id_col).join(spans, "_tl_row", "left")
            .select(id_col, F.coalesce("spans", F.array().cast(kind)).alias("spans")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of every document, with counts by kind and how many look live."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]", **columns) -> DataFrame:
    """``docs`` with every secret span of its texts replaced by ``mask``; overlapping spans as one.

    Rows without spans keep their text, null included, and are not shuffled.
    """
    named = docs.withColumn("_tl_name", row_name(id_col, text_col))
    spans = stored(scan_secrets(named, "_tl_name", text_col, **columns).where(F.size("spans") > 0).dropDuplicates(["_tl_name"])
                   .select("_tl_name", F.col("spans").alias("_tl_spans")), "secret-spans")
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["parts"]).otherwise(F.concat(state["parts"], F.array(gap, F.lit(mask)))).alias("parts"))

    cut = F.aggregate("_tl_spans", start, step,
                      lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    found = with_likely(named, F.col("_tl_name"), spans, F.col("_tl_name"))
    joined = found.where("_tl_likely").join(spans, "_tl_name", "left")
    masked = joined.withColumn(text_col, F.when(F.col("_tl_spans").isNull(), text).otherwise(cut))
    return found.where("not _tl_likely").select(*docs.columns).union(masked.select(*docs.columns))
