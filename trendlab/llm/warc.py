"""Metadata and plain-text records derived from web responses, in WARC form.

Each response gives two records that name it as their source: a ``metadata`` record with its
links and the digest of its payload, and a ``conversion`` record with its plain text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm.words import slices
from trendlab.sources.tables import read_table

SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
          "source_headers string, source_digest string, block_digest string, block string, record binary")

_BREAKS = frozenset("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 title head body nav header footer section article pre blockquote hr dd dt".split())
_LINKS = frozenset("a area link img script iframe".split())
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")}
_COMMENT_END = re.compile("-->")
_TITLE_END = re.compile("</title", re.I)
_NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)")
_TARGET = re.compile(r"\s(href|src)\s*=\s*(?:([\"'])|([^\s>\"']+))", re.I)


class Page:
    """Title, links and visible text of a page, from one scan forward.

    What has no end, such as a comment that is never closed, is looked for once and then counts as text or as a
    single tag, so the time grows with the length of any page, however malformed.
    """

    def __init__(self, page: str):
        self.title: str | None = None
        self.links: list[tuple[str, str, str]] = []
        self._text: list[str] = []
        self._page, self._endless = page, set()
        self._scan()

    def _end(self, kind: str, pattern: re.Pattern, start: int) -> re.Match | None:
        """The next match, unless an earlier search found that none is left."""
        found = None if kind in self._endless else pattern.search(self._page, start)
        if not found:
            self._endless.add(kind)
        return found

    def _scan(self) -> None:
        page, at, close = self._page, 0, -1
        while (start := page.find("<", at)) >= 0:
            if close < start:
                close = page.find(">", start)
                if close < 0:
                    break
            self._text.append(page[at:start])
            name = _NAME.match(page, start)
            if page.startswith("<!--", start) and (end := self._end("comment", _COMMENT_END, start + 4)):
                at = end.end()
            elif page.startswith(("<!", "<?"), start):
                at = close + 1
            elif not name:
                self._text.append("<")
                at = start + 1
            else:
                at = self._tag(name, start, close)
        self._text.append(page[at:])

    def _tag(self, match: re.Match, start: int, close: int) -> int:
        """Takes in a tag; returns where the text goes on."""
        name, opens = match[1].lower(), self._page[start + 1] != "/"
        if opens and name in _LINKS:
            self._link(name, match.end(), close)
        if opens and name == "title" and self.title is None and (end := self._end(name, _TITLE_END, close)):
            self.title = self._page[close + 1: end.start()]
        if opens and name in _ENDS and (end := self._end(name, _ENDS[name], match.end())):
            return end.end()
        if name in _BREAKS:
            self._text.append("\n")
        return close + 1

    def _link(self, name: str, start: int, close: int) -> None:
        found = _TARGET.search(self._page, start, close + 1)
        if found and found[2]:  # a quoted target may hold a closing bracket
            end = self._page.find(found[2], found.end())
            if end >= 0:
                self.links.append((self._page[found.end(): end], name, found[1].lower()))
        elif found:
            self.links.append((found[3], name, found[1].lower()))

    def plain_text(self) -> str:
        """The visible text, one line for each block."""
        text = "".join(part if part == "\n" else part.replace("\n", " ") for part in self._text)
        lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
        return "\n".join(line for line in lines if line)

    def facts(self, address: str) -> list[tuple[str, str]]:
        """Title and links as named fields; a link names its tag and attribute."""
        title = [] if self.title is None else [("title", " ".join(html.unescape(self.title).split()))]
        links = dict.fromkeys((_link(address, target), tag, name) for target, tag, name in self.links)
        return title + [("outlink", " ".join([*to.split(), f"{tag}/@{name}"])) for to, tag, name in links]


def _link(base: str, target: str) -> str:
    try:
        return urljoin(base, html.unescape(target.strip()))
    except ValueError:  # not an address; kept as written
        return target.strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, source: dict, content_type: str, block: str) -> dict:
    data = block.encode("utf-8", "replace")
    refers_to = source["record_id"] or ""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    one_line = lambda value: " ".join((value or "").split())
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to), ("WARC-Target-URI", one_line(source["target_uri"])),
            ("WARC-Date", source["warc_date"]), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head if value)
    return {"record_id": record_id, "warc_type": kind, "refers_to": refers_to, "target_uri": source["target_uri"], "warc_date": source["warc_date"],
            "content_type": content_type, "source_headers": source["headers"], "source_digest": source["payload_digest"],
            "block_digest": digest(data), "block": block, "record": b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + data + b"\r\n\r\n"}


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [part.split() for part in SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.string()) for name, kind in fields])
    for batch in slices(batches, "payload"):
        out = []
        for source in batch.to_pylist():
            page = source["payload"] or ""
            source["payload_digest"] = source["payload_digest"] or digest(page.encode())
            read = Page(page)
            facts = [("source-digest", source["payload_digest"]), *read.facts(source["target_uri"] or "")]
            facts += [("source-header", line) for line in (source["headers"] or "").splitlines() if line.strip()]
            out.append(_record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts)))
            out.append(_record("conversion", source, "text/plain; charset=utf-8", read.plain_text()))
        yield from pa.Table.from_pylist(out, schema).combine_chunks().to_batches()


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every row of ``responses``.

    ``responses`` has record_id, target_uri, warc_date, headers, payload_digest and payload, all strings; other
    columns are ignored.  ``refers_to`` is the response's record_id, and its headers and digest are
    carried over; a null digest is computed.  Null and empty payloads give records without links and
    text.  New ids follow from the response's id, so a repeated task, and a repeated row, write the same records; a null id
    counts as an empty one.  ``record``
    holds the record as WARC/1.1 bytes.
    """
    wanted = ("record_id", "target_uri", "warc_date", "headers", "payload_digest", "payload")
    return responses.select(*wanted).mapInArrow(_derive, SCHEMA)


def responses_from_pages(pages: DataFrame, captured: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Stored pages as responses.  ``captured`` is the capture time to state, as the pages carry none."""
    name = F.md5(F.concat_ws(" ", F.col(id_col).cast("string"), F.coalesce(url_col, F.lit(""))).cast("binary"))
    parts = F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    size = F.coalesce(F.octet_length(html_col), F.lit(0)).cast("string")
    return pages.select(
        F.col(id_col), F.concat(F.lit("<urn:uuid:"), parts, F.lit(">")).alias("record_id"), F.col(url_col).alias("target_uri"),
        F.lit(captured).alias("warc_date"), F.concat(F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "), size).alias("headers"),
        F.lit(None).cast("string").alias("payload_digest"), F.col(html_col).alias("payload"))


def page_derivatives(spark: SparkSession, tables_dir: str, captured: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Metadata and plain-text records of every stored page."""
    return derive_records(responses_from_pages(read_table(spark, tables_dir, "pages"), captured))
