"""WARC derivatives: metadata and plain-text conversion records of responses.

Each response record gives a metadata record (title, links, charset and what
the server said) and, where its payload is text, a conversion record with the
plain text. Both refer to the response by its record id and keep its address,
date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_texts

# Elements whose content is no markup, and others that pages do not show.
RAW = {name: re.compile(f"</{name}", re.I) for name in ("script", "style")}
HIDDEN = {name: re.compile(f"</{name}", re.I) for name in ("head", "noscript", "template", "svg")}
BLOCKS = set("p div br h1 h2 h3 h4 h5 h6 li ul ol tr table article section header footer nav main aside blockquote pre dl dt dd "
             "figure figcaption form hr body html".split())
NAME = re.compile(r"<(?:/?([a-z][a-z0-9:-]*)|[!?])", re.I)
TITLE_END = re.compile("</title", re.I)
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_page(html: str) -> tuple[str, str | None, list[str]]:
    """Visible text (one line per block element, white space collapsed), title
    and link targets. One pass: what an unclosed element or comment reaches is
    never searched again."""
    parts, links, title, at = [], [], None, 0
    hidden, unclosed = "", set()
    while (start := html.find("<", at)) >= 0:
        if not hidden:
            parts.append(html[at:start])
        name = NAME.match(html, start)
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        if not name:
            parts.append("" if hidden else "<")
            at = start + 1
            continue
        end = html.find(">", name.end())
        if end < 0:
            at = start
            break
        at, tag, opens = end + 1, (name[1] or "").lower(), html[start + 1] != "/"
        if hidden:
            hidden = "" if tag == hidden and not opens else hidden
        elif tag in BLOCKS:
            parts.append("\n")
        if opens and tag == "a" and (link := HREF.search(html, name.end(), end)):
            links.append(link[1] or link[2] or link[3] or "")
        if opens and tag == "title" and title is None:
            close = TITLE_END.search(html, at)
            title = html[at:close.start()] if close else ""
        if opens and tag in RAW:
            close = RAW[tag].search(html, at)
            at = close.start() if close else len(html)
        elif opens and tag in HIDDEN and not hidden and tag not in unclosed:
            if HIDDEN[tag].search(html, at):
                hidden = tag
                parts.append(" ")
            else:
                unclosed.add(tag)
    parts.append("" if hidden else html[at:])
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line), title, links


def read_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order and body of an HTTP response.

    A block that does not start with a status line is all body.
    """
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t") and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif colon:
            headers.append((name.strip(), value.strip()))
    return status, headers, body


def joined_chunks(body: bytes) -> bytes:
    """A chunked body's payload, up to where the chunks break off."""
    parts, at = [], 0
    while (size := CHUNK_SIZE.match(body, at)) and (length := int(size[1], 16)):
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts or size else body


def unpacked(payload: bytes, coding: str) -> bytes:
    """A gzip or deflate payload as it was before, as far as it is whole. Other
    codings, and data that is not packed as said, stay as they are."""
    if coding not in ("gzip", "x-gzip", "deflate"):
        return payload
    for bits in (47, -15):  # with a header, then bare
        reader = zlib.decompressobj(bits)
        try:
            parts = [reader.decompress(payload[at:at + 65536]) for at in range(0, len(payload), 65536)]
        except zlib.error:
            continue
        return b"".join(parts)
    return payload


def derive(block: bytes | None) -> tuple[str, str, str | None, list[tuple[str, str]]]:
    """Payload digest, metadata fields, plain text (null if the payload is not
    text) and source headers of a response block. The digest is that of the
    payload as sent, its chunks joined."""
    status, headers, body = read_response(block or b"")
    said = {name.lower(): value for name, value in headers}
    payload = joined_chunks(body) if "chunked" in said.get("transfer-encoding", "").lower() else body
    content = unpacked(payload, said.get("content-encoding", "").lower())
    kind = said.get("content-type", "text/html")
    named = CHARSET.search(kind) or CHARSET.search(content[:1024].decode("latin-1"))
    charset = named[1] if named else "utf-8"
    try:
        text = content.decode(charset, "replace")
    except (LookupError, UnicodeError):  # no charset, or one that is not for pages
        charset = "utf-8"
        text = content.decode(charset, "replace")
    one_line = lambda s: " ".join(unescape(s).split())
    fields = [("status", status), ("charset", charset)]
    if "html" in kind.lower():
        text, title, links = read_page(text)
        fields += [("title", one_line(title))] if title is not None else []
        fields += [("outlink", one_line(link)) for link in links]
    elif not kind.lower().startswith("text/"):
        text = None
    return digest(payload), "".join(f"{k}: {v}\r\n" for k, v in fields), text, headers


def derivative_records(responses: DataFrame) -> DataFrame:
    """responses: record_id, target_uri, warc_date and block (the HTTP
    response). Returns the metadata and conversion records.

    A null block gives the records of an empty payload. Record ids follow
    from the source's id, so a repeated run, or row, names the same records.
    Further columns are not read.
    """
    def make():
        def build(blocks):
            made = [derive(b) for b in blocks]
            return [[m[0] for m in made], [m[1] for m in made], [m[2] for m in made],
                    [[{"name": n, "value": v} for n, v in m[3]] for m in made],
                    [digest(m[1].encode()) for m in made],
                    [None if m[2] is None else digest(m[2].encode()) for m in made]]
        return build
    keep = ["record_id", "target_uri", "warc_date"]
    made = map_texts(responses, "block", keep, "payload_digest string, fields string, plain string, "
                     "source_headers array<struct<name:string,value:string>>, fields_digest string, plain_digest string", make)

    def record(kind: str, content_type: str, block: str, block_digest: str):
        name = F.sha1(F.concat(F.coalesce("record_id", F.lit("")), F.lit("/" + kind)))
        new_id = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
            name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-a$4-$5"), F.lit(">"))
        return F.struct(F.lit(kind).alias("warc_type"), new_id.alias("record_id"),
                        F.col("record_id").alias("refers_to"), F.col("target_uri"), F.col("warc_date"),
                        F.lit(content_type).alias("content_type"),
                        F.octet_length(block).cast("long").alias("content_length"),
                        F.col(block_digest).alias("block_digest"),
                        F.col("payload_digest").alias("refers_to_payload_digest"),
                        F.col("source_headers"), F.col(block).alias("block"))
    records = F.array(record("metadata", "application/warc-fields", "fields", "fields_digest"),
                      record("conversion", "text/plain; charset=utf-8", "plain", "plain_digest"))
    return made.select(F.inline(records)).where("block is not null")


def warc_bytes(record) -> bytes:
    """A derived record in WARC/1.1 form, ready for an archive file. The source's
    digest and headers follow as fields of their own."""
    block = record["block"].encode()
    headers = {"WARC-Type": record["warc_type"], "WARC-Record-ID": record["record_id"],
               "WARC-Refers-To": record["refers_to"], "WARC-Target-URI": record["target_uri"],
               "WARC-Date": record["warc_date"], "WARC-Block-Digest": record["block_digest"],
               "Content-Type": record["content_type"], "Content-Length": len(block)}
    headers["WARC-Refers-To-Payload-Digest"] = record["refers_to_payload_digest"]
    source = [("WARC-Source-Header", f"{h['name']}: {h['value']}") for h in record["source_headers"]]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*headers.items(), *source] if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
