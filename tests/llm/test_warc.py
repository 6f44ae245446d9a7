"""Derivatives of odd responses: charsets, unclosed tags, packed bodies, repeated headers."""

import gzip
import time
import zlib

import pytest

from ledgerlake.llm.warc import derivative_records, derive, digest, read_page, warc_bytes


def response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


@pytest.mark.parametrize("charset", ["undefined", "idna", "hex", "no-such", "utf-8"])
def test_odd_charsets_count_as_utf8(charset):
    _, fields, text, _ = derive(response("<p>né".encode(), f"Content-Type: text/html; charset={charset}"))
    assert text == "né" and "charset: utf-8" in fields


def test_pages():
    page = ("<!DOCTYPE html><head><title>A &lt; B</title><script>if (a<b) '</head>'</script></head><body>one<br>two <b>bold</b>"
            "<!-- <p>no --><svg><text>no</text></svg><a class=x href='/l?a=1&amp;b'>go</a> 1 < 2 <3 <template>no</template>end")
    assert read_page(page) == ("one\ntwo bold go 1 < 2 <3 end", "A < B".replace("<", "&lt;"), ["/l?a=1&amp;b"])
    assert read_page("<head><title>t</title><p>open head")[0] == "t\nopen head"
    assert read_page("a<script>never closed <p>b") == ("a", None, [])
    assert read_page("") == ("", None, []) and read_page("a <b")[0] == "a <b"


@pytest.mark.parametrize("piece", ["<script>", "<svg>", "<head>", "<!--", "<", "<a ", "<a href=", "<title>", "</svg><svg>", "<p>x"])
def test_time_grows_with_the_page(piece):
    start = time.process_time()
    read_page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_chunked_and_packed_bodies():
    page = b"<title>T</title><p>hello world</p>" * 3
    chunked = lambda data: b"%x;ext=1\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (10, data[:10], len(data) - 10, data[10:])
    bare = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(page), "deflate": bare.compress(page) + bare.flush(), "br": page}
    plain = derive(response(page))[2]
    assert plain.endswith("hello world")
    assert derive(response(chunked(page), "Transfer-Encoding: chunked"))[::2] == (digest(page), plain)
    for coding, data in packed.items():
        assert derive(response(chunked(data), "Transfer-Encoding: chunked", f"Content-Encoding: {coding}"))[::2] == (digest(data), plain)
    # Cut short, or not packed at all.
    assert derive(response(packed["gzip"][:-9], "Content-Encoding: gzip"))[2].startswith("T")
    assert derive(response(page, "Content-Encoding: gzip", "Transfer-Encoding: chunked"))[2] == plain


def test_records_keep_all_source_headers(spark):
    block = response(b"hi", "Set-Cookie: a=1", "Set-Cookie: b=2", "X-Long: one", "\ttwo", "Content-Type: text/plain")
    schema = "record_id string, target_uri string, warc_date string, block binary, plain int"
    rows = derivative_records(spark.createDataFrame([("<r>", "u", "2024", block, 1)] * 2, schema)).collect()
    assert len(rows) == 4 and len({r.record_id for r in rows}) == 2
    for row in rows:
        assert [tuple(h) for h in row.source_headers] == [("Set-Cookie", "a=1"), ("Set-Cookie", "b=2"), ("X-Long", "one two"),
                                                          ("Content-Type", "text/plain")]
        head = warc_bytes(row).split(b"\r\n\r\n")[0].decode().split("\r\n")
        assert "WARC-Source-Header: Set-Cookie: a=1" in head and "WARC-Source-Header: Set-Cookie: b=2" in head
        assert f"WARC-Refers-To-Payload-Digest: {digest(b'hi')}" in head
    assert derivative_records(spark.createDataFrame([], schema)).collect() == []
