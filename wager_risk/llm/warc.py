"""Derive metadata and plain-text records from archived web responses.

Each response record gives a ``metadata`` record with its HTTP status and
headers, and, if it is a web page, a ``conversion`` record with its plain text.
Both point to the response (WARC-Refers-To) and keep its address, date and
payload digest; the conversion also names the metadata record.  Record ids
follow from the response's id, so a repeated task writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "source_id string, record_type string, record_id string, refers_to string, concurrent_to string, target_uri string, "
    "record_date string, source_payload_digest string, content_type string, block_digest string, content_length long, block string"
)

_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
_ENDS = {None: re.compile("-->")} | {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "head")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|blockquote|pre|title)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def _visible(page: str) -> str:
    """The page without comments, scripts and the like; those that never end stay."""
    parts, at, look, endless = [], 0, 0, set()
    while found := _HIDDEN.search(page, look):
        kind = found[1] and found[1].lower()
        end = None if kind in endless else _ENDS[kind].search(page, found.end())
        if end:
            parts.append(page[at : found.start()])
            at = look = end.end()
        else:
            endless.add(kind)
            look = found.end()
    return " ".join([*parts, page[at:]])


def _until_last_tag(page: str) -> int:
    """Where the last tag ends; looking for tags behind it would search to the end of the page each time."""
    return page.rfind(">") + 1


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block element."""
    page = _visible(page)
    end = _until_last_tag(page)
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:end])) + page[end:])
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def _title(page: str) -> str | None:
    begin = _TITLE.search(page, 0, _until_last_tag(page))
    end = begin and _TITLE_END.search(page, begin.end())
    return " ".join(html.unescape(page[begin.end() : end.start()]).split()) if end else None


def parse_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; lines that aren't headers are skipped."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(name.strip(), value.strip()) for name, colon, value in pairs if colon], body


def _joined_chunks(body: bytes) -> bytes:
    """The body of a chunked transfer; one that was stored without chunk sizes stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts and at >= len(body) else body


def _inflated(body: bytes) -> bytes:
    """Unpack deflate, which some servers send without its zlib header."""
    try:
        return zlib.decompress(body)
    except zlib.error:
        return zlib.decompress(body, -zlib.MAX_WBITS)


_UNPACK = {"gzip": gzip.decompress, "x-gzip": gzip.decompress, "deflate": _inflated, "chunked": _joined_chunks}


def _decoded(headers: dict[str, str], body: bytes) -> str | None:
    """The page as text, or nothing if it isn't a page or its body can't be unpacked."""
    kind = headers.get("content-type", "text/html").lower()
    if not kind.startswith(("text/", "application/xhtml")):
        return None
    packed = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().split(",")
    for coding in reversed([c.strip() for c in packed]):
        if coding in ("", "identity"):
            continue
        if coding not in _UNPACK:
            return None
        try:
            body = _UNPACK[coding](body)
        except (OSError, EOFError, zlib.error):
            return None
    charset = _CHARSET.search(kind)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derived_id(source_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"


def derive(response: dict) -> Iterator[dict]:
    """Metadata record and, for a page, conversion record of one response."""
    status, headers, body = parse_response(bytes(response["block"] or b""))
    source = response["record_id"] or _derived_id(digest(bytes(response["block"] or b"")), "response")
    page = _decoded({name.lower(): value for name, value in headers}, body)
    shared = {
        "source_id": response["record_id"],
        "refers_to": source,
        "target_uri": response["target_uri"],
        "record_date": response["record_date"],
        "source_payload_digest": response["payload_digest"] or digest(body),
    }

    def record(kind: str, content_type: str, block: str, concurrent_to: str | None) -> dict:
        data = block.encode("utf-8", "replace")
        return shared | {
            "record_type": kind, "record_id": _derived_id(source, kind), "concurrent_to": concurrent_to,
            "content_type": content_type, "block": data.decode(), "block_digest": digest(data), "content_length": len(data),
        }

    title = _title(page) if page else None
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers)]
    if title is not None:
        fields.append(("title", title))
    yield record("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields), None)
    if page is not None:
        yield record("conversion", "text/plain; charset=utf-8", plain_text(page), _derived_id(source, "metadata"))


def derive_records(responses: DataFrame, batch_rows: int = 256) -> DataFrame:
    """Derived records of all ``responses``, without a shuffle.

    Needs ``record_id``, ``target_uri``, ``record_date``, ``payload_digest``
    (all text) and ``block`` (the HTTP message); other columns are ignored.  A
    missing digest is computed; a missing record id is derived from the block.
    An empty or NULL block gives empty records.  Bodies that aren't text, or are
    packed in an unknown way, only give metadata.  Repeated responses give
    repeated records with the same ids.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), batch_rows):
                rows = [r for response in batch.slice(first, batch_rows).to_pylist() for r in derive(response)]
                columns = [name.split()[0] for name in SCHEMA.split(", ")]
                types = [pa.int64() if name.endswith(" long") else pa.string() for name in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], t) for c, t in zip(columns, types)], columns
                )

    names = ("record_id", "target_uri", "record_date", "payload_digest")
    return responses.select(*(F.col(n).cast("string").alias(n) for n in names), F.col("block").cast("binary").alias("block")).mapInArrow(
        build, SCHEMA
    )


def archive_text() -> Column:
    """A derived record as it stands in a WARC file, without the blank lines that end it."""

    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Concurrent-To", F.col("concurrent_to")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-Date", F.col("record_date")),
        field("WARC-Source-Payload-Digest", F.col("source_payload_digest")),
        field("WARC-Block-Digest", F.col("block_digest")),
        field("Content-Type", F.col("content_type")),
        field("Content-Length", F.col("content_length")),
        F.lit("\r\n"),
        F.col("block"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition.

    They hold text only, so Spark's text writer can end each record with the
    two blank lines that the format asks for.
    """
    records.select(archive_text().alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
