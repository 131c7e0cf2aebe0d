"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import uuid
import zlib
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
INFO = "warcinfo"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Punctuation left unescaped when percent-encoding a URI.
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from ``key_parts``, so that reruns write identical bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(key_parts)).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, escaping spaces, line breaks and non-ASCII characters."""
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP response header for a page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body from a record's content block."""
    return block.partition(_BLANK_LINE)[2]


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding block digest and length headers. Headers set to ``None`` are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        wbits=31,
    )


def read_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block. Raises on a truncated record or a digest mismatch."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if version != _VERSION:
                raise ValueError(
                    f"expected the start of a WARC record, found {version[:40]!r}"
                )
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = stream.read(int(headers["Content-Length"]))
            digest_matches = (
                headers["WARC-Block-Digest"] == f"sha256:{sha256(block).hexdigest()}"
            )
            if not digest_matches or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(
                    f"WARC record {headers.get('WARC-Record-ID')} is damaged"
                )
            yield headers, block
