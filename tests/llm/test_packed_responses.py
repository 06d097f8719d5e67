"""Packed web pages are unpacked, or give no text."""

from __future__ import annotations

import gzip
import zlib

import pytest

from wager_risk.llm import warc

PAGE = b"<p>some text</p><p>more</p>"
CHUNKED = lambda body: b"5\r\n" + body[:5] + b"\r\n%x;a=b\r\n" % (len(body) - 5) + body[5:] + b"\r\n0\r\n\r\n"


@pytest.mark.parametrize(
    "headers,body,readable",
    [
        ("Content-Encoding: x-gzip", gzip.compress(PAGE), True),
        ("Content-Encoding: deflate", zlib.compress(PAGE), True),
        ("Content-Encoding: deflate", zlib.compress(PAGE)[2:-4], True),
        ("Transfer-Encoding: chunked", CHUNKED(PAGE), True),
        ("Transfer-Encoding: chunked", PAGE, True),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", CHUNKED(gzip.compress(PAGE)), True),
        ("Content-Encoding: br", b"\x0b\x02\x80text\x03", False),
        ("Content-Encoding: zstd", b"(\xb5/\xfd text", False),
    ],
)
def test_packed_bodies(headers, body, readable):
    # invented response
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + body
    response = {"record_id": "<urn:1>", "target_uri": None, "record_date": None, "payload_digest": None, "block": block}
    texts = [r["block"] for r in warc.derive(response) if r["record_type"] == "conversion"]
    assert texts == (["some text\nmore"] if readable else [])
