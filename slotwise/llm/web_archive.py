"""WARC derivatives: metadata and plain-text conversion records of responses.

Each response record gives a ``metadata`` record, which keeps the source's HTTP
headers and digests, and a ``conversion`` record with the page's visible text.
Both refer to the response by its record id. Record ids are derived from that
id, so a repeated run writes the same records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from slotwise.llm.html_text import visible_blocks

RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "source_digest string, block_digest string, headers string, block binary"
)
_META_CHARSET = re.compile(rb"""<meta[^>]{0,200}?charset\s*=\s*["']?([\w.:-]+)""", re.I)


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _fields(lines: bytes) -> dict[str, str]:
    """Header lines by lower-case name; folded lines are joined and the first of a repeated name counts."""
    found: dict[str, str] = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", lines).splitlines():
        name, colon, value = line.partition(b":")
        if colon:
            found.setdefault(name.strip().decode("latin-1").lower(), value.strip().decode("utf-8", "replace"))
    return found


def _dechunked(body: bytes) -> bytes:
    """A chunked body joined; a cut-off or malformed rest is kept as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join([*parts, body[at:]])


def _inflated(body: bytes, window_bits: int) -> bytes:
    """What can be read of a compressed body, which may be cut off, damaged or in several members."""
    parts = []
    while body:
        member = zlib.decompressobj(window_bits)
        try:
            for at in range(0, len(body), 1 << 14):
                parts.append(member.decompress(body[at : at + (1 << 14)]))
                if member.eof:
                    break
        except zlib.error:
            if window_bits < 0:  # Without a header, any bytes may look compressed for a while.
                return b""
            break
        body = member.unused_data + body[at + (1 << 14) :] if member.eof else b""
    return b"".join(parts)


def _decoded(body: bytes, http: dict[str, str]) -> bytes:
    """The body without transfer and content encoding; empty if its encoding can't be read.

    Some archives store bodies decoded but keep the header, so a body that begins with a tag is taken as it is.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _dechunked(body)
    coding = http.get("content-encoding", "").strip().lower()
    if coding in ("", "identity", "none") or body.lstrip()[:1] == b"<":
        return body
    if coding in ("gzip", "x-gzip"):
        return _inflated(body, zlib.MAX_WBITS | 16)
    if coding == "deflate":
        return _inflated(body, zlib.MAX_WBITS) or _inflated(body, -zlib.MAX_WBITS)
    return b""


def _text(body: bytes, content_type: str) -> str:
    """Visible text of an HTML or text body; nothing for other types."""
    kind = content_type.partition(";")[0].strip().lower()
    if kind and "html" not in kind and not kind.startswith("text/"):
        return ""
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", content_type, re.I)
    meta = None if named else _META_CHARSET.search(body[:4096])
    charset = named[1] if named else meta[1].decode() if meta else "utf-8"
    try:
        text = body.decode(charset, "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return text if kind == "text/plain" else "\n".join(visible_blocks(text))


def _record(source: dict[str, str], kind: str, content_type: str, block: bytes, payload: str) -> tuple:
    refers_to, uri, date = (source.get(f"warc-{name}", "") for name in ("record-id", "target-uri", "date"))
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    digest = _digest(block)
    headers = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Refers-To: {refers_to}\r\nWARC-Target-URI: {uri}\r\n"
        f"WARC-Date: {date}\r\nWARC-Block-Digest: {digest}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return record_id, kind, refers_to, uri, date, payload, digest, headers, block


def derived_records(headers: str, block: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response record, or nothing for other record types."""
    source = _fields(headers.encode())
    if source.get("warc-type", "").lower() != "response":
        return []
    end = re.search(rb"\r?\n\r?\n", block)
    http_lines, body = (block[: end.start()], block[end.end() :]) if end else (block, b"")
    http = _fields(http_lines)
    payload = source.get("warc-payload-digest") or _digest(body)
    status, _, rest = http_lines.partition(b"\n")
    kept = [("source-status", status.decode("latin-1").strip()), ("source-payload-digest", payload),
            ("source-block-digest", source.get("warc-block-digest") or _digest(block))]
    kept += [(f"source-header-{name}", value) for name, value in http.items()]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in kept).encode()
    text = _text(_decoded(body, http), http.get("content-type", ""))
    return [
        _record(source, "metadata", "application/warc-fields", metadata, payload),
        _record(source, "conversion", "text/plain; charset=utf-8", text.encode(), payload),
    ]


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * (len(names) - 1) + [pa.binary()]
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            rows = [
                row
                for headers, block in zip(part.column("headers"), part.column("block"))
                for row in derived_records(headers.as_py() or "", block.as_py() or b"")
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records (``RECORD_SCHEMA``) for every response among ``records``.

    ``headers`` holds a record's WARC header lines and ``block`` its content, an
    HTTP message. ``headers`` followed by ``block`` and two line breaks is a
    complete WARC record. Records of other types, and null headers, give
    nothing; a null or empty block gives an empty text. A missing digest is
    computed. Repeated responses give repeated records.
    """
    return records.select("headers", "block").mapInArrow(_derive, RECORD_SCHEMA)
