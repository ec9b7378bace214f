"""Encode and parse WARC 1.1 records. Each is a separate gzip member, which allows random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL = "about:blank"

RECORD_COLUMNS = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, refers_to_record string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 64 * 1024


def digest(data: bytes) -> str:
    """Return the SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else MISSING_URL


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    headers = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in headers}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def encode_record(page: Mapping, date: str) -> bytes:
    """Encode a page as a gzipped response record, or as a revisit with no payload if its ``original`` is set."""
    payload, original = page["text"], page["original"]
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_headers("WARC/1.1", headers) + block + _HEADER_TERMINATOR,
        compresslevel=3,
        mtime=0,
    )


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed record into :data:`RECORD_COLUMNS`, raising ``ValueError`` if it is malformed.

    A revisit has no payload, so the original's payload length and digest are taken from its headers. For other
    records, both are computed from the payload bytes.
    """
    headers, body = _split_headers(record)
    length = _parse_int(headers.get("content-length"))
    if (
        not record.startswith(b"WARC/")
        or length is None
        or body[length:] != _HEADER_TERMINATOR
    ):
        raise ValueError("not a complete WARC record")
    http_headers, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
    is_revisit = headers.get("warc-type") == REVISIT
    return {
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": (
            headers.get("warc-payload-digest", "").partition(":")[2]
            if is_revisit
            else digest(payload)
        ),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip file."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length
