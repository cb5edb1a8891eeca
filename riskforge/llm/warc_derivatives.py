"""Metadata and plain-text records derived from archived web responses.

Each response gives a ``metadata`` record (its headers, title and links as JSON)
and a ``conversion`` record (its text).  Both refer to the response by its record
id and keep its address, date and digest, so a derived archive can be traced back;
the conversion record also names the metadata record, which has the headers.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)")
_TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)</title\s*>")
_LINK = re.compile(r"""(?is)<(a|link|img|script|iframe)\b[^>]*?\b(?:href|src)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""")
_BREAK = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul|title|head|body)\b[^>]*>")
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")

SCHEMA = "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, refers_to_digest string, block_digest string, header string, content string"


def digest(content: bytes) -> str:
    """A block's SHA-1 as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def page_text(page: str) -> str:
    """The visible text of a page, a line for each block of it."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", re.sub(r"\s+", " ", _HIDDEN.sub(" ", page)))))
    return _LINES.sub("\n", _SPACES.sub(" ", text)).strip()


def page_links(page: str, address: str) -> list[dict[str, str]]:
    """Tag and full address of every link, in order."""
    found = []
    for tag, target in _LINK.findall(page):
        target = html.unescape(target.strip("\"'")).strip()
        try:
            found.append({"tag": tag.lower(), "url": urljoin(address, target)})
        except ValueError:  # not an address: kept as it stands
            found.append({"tag": tag.lower(), "url": target})
    return found


def _records(record_id: str, address: str, date: str, headers: str, page: str, source_digest: str | None):
    source_digest = source_digest or digest(page.encode("utf-8", "replace"))
    title = _TITLE.search(page)
    fields = [line.partition(":") for line in headers.splitlines() if ":" in line]
    metadata = {
        "headers": [{"name": name.strip(), "value": value.strip()} for name, _, value in fields],
        "title": html.unescape(re.sub(r"\s+", " ", title[1])).strip() if title else None,
        "links": page_links(_HIDDEN.sub(lambda m: m[0].partition(">")[0] + ">" if m[1] else " ", page), address),
    }
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>" for kind in ("metadata", "conversion")}
    for kind, mime, content in (
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False)),
        ("conversion", "text/plain; charset=utf-8", page_text(page)),
    ):
        block = content.encode("utf-8", "replace")
        header = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Digest": source_digest,
            "WARC-Refers-To-Metadata": ids["metadata"] if kind == "conversion" else None,
            "WARC-Target-URI": address,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(block),
            "Content-Type": mime,
            "Content-Length": str(len(block)),
        }
        lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v)
        yield ids[kind], kind, record_id, address, date, source_digest, header["WARC-Block-Digest"], f"WARC/1.1\r\n{lines}\r\n", content


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion``.

    ``responses`` has record_id, target_uri, warc_date, http_headers and payload
    as text, and may have payload_digest; other columns are left out.  ``header``
    and ``content`` are the derived record as it stands in an archive, and
    ``refers_to_digest`` is the response's own digest, computed where it is
    missing.  Null values count as empty: a response without a payload gives
    records without links and text.  Repeated responses give repeated records;
    the same response always gets the same derived ids.
    """
    names = ["record_id", "target_uri", "warc_date", "http_headers", "payload", "payload_digest"]
    present = [responses[c].cast("string").alias(c) for c in names if c in responses.columns]

    def run(batches):
        columns = [part.partition(" ")[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256).to_pylist()
                made = [r for x in part for r in _records(*(x.get(c) or "" for c in names))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*made)], names=columns)

    return responses.select(*present).mapInArrow(run, SCHEMA)
