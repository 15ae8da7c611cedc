"""Encode and decode WARC 1.1 files (ISO 28500) with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def target_uri(url: str | None) -> str:
    """Return a header-safe URL by percent-encoding characters that are not allowed in a URI."""
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def http_head(content_type: str, payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response."""
    normalized_type = " ".join(content_type.split())
    return (
        f"HTTP/1.1 200 OK\r\nContent-Type: {normalized_type}\r\nContent-Length: {payload_bytes}".encode()
        + _BLANK_LINE
    )


def http_payload(block: bytes) -> bytes:
    """Extract the body of an HTTP message."""
    return block.partition(_BLANK_LINE)[2]


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip one record, computing its length and block digest and omitting null headers."""
    derived_headers = {
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **derived_headers}.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def decode_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with lowercased header names. Raise if the archive is corrupt."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"Expected the start of a WARC record, found {line[:40]!r}"
                )
            headers = {}
            while field := stream.readline().strip():
                name, _, value = field.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip()
            length = int(headers["content-length"])
            if len(block := stream.read(length)) < length:
                raise ValueError(
                    f"The archive ends inside record {headers.get('warc-record-id')}"
                )
            yield headers, block
