"""Serialise and parse WARC 1.1 records (ISO 28500): a version line, header fields, a content block and two CRLFs."""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

PAGE_ID_HEADER = "Page-ID"

_LINE_END = b"\r\n"
_RECORD_END = 2 * _LINE_END
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 64 << 20


class MalformedArchiveError(ValueError):
    """Raised when a stream is not a sequence of complete, valid WARC records."""


def _build_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _RECORD_END


def _encode_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url, safe=punctuation) if url else _UNKNOWN_URI


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {_encode_uri(url)}').urn}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None,
) -> bytes:
    """Build a response record or, given ``original`` (page_id and url), a revisit with HTTP headers but no payload."""
    digest = hashlib.sha256(payload).hexdigest()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            f"Refers-To-{PAGE_ID_HEADER}": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + _RECORD_END


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, keyed by lower-case name. Indented lines continue the previous value."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


@dataclass(frozen=True)
class StreamedRecord:
    """A record's header fields and raw bytes in bounded chunks. Consume the chunks before reading the next record."""

    fields: dict[str, str]
    chunks: Iterator[bytes]


def stream_records(stream: BinaryIO) -> Iterator[StreamedRecord]:
    """Yield records from an uncompressed stream, framed by Content-Length so no payload is mistaken for a record."""

    def iter_chunks(header: bytes, remaining: int) -> Iterator[bytes]:
        yield header
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise MalformedArchiveError("The last record is cut off.")
            remaining -= len(chunk)
            yield chunk
        yield _RECORD_END

    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"A record begins with {line[:20]!r}.")
        header = bytearray(line)
        while line not in (_LINE_END, b"\n"):
            if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
                raise MalformedArchiveError("A record's fields do not end.")
            header += line
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchiveError("A record has no length.")
        yield StreamedRecord(
            fields, iter_chunks(bytes(header), int(fields["content-length"]))
        )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def described(record: StreamedRecord) -> dict[str, object]:
    """Extract a record's page metadata and payload. For revisits, size and digest describe the omitted payload."""
    fields = record.fields
    payload = b"".join(list(record.chunks)[1:-1])
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_RECORD_END)
        http_fields = _parse_header_fields(http_header)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    expected_digest = (
        expected_digest
        if algorithm == "sha256" and len(expected_digest) == 64
        else None
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_fields.get("content-length"))
        digest = expected_digest
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise MalformedArchiveError(
                f"The payload of {fields.get('warc-record-id')} does not match its digest."
            )
    return {
        "page_id": _parse_int(fields.get(PAGE_ID_HEADER.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get(f"refers-to-{PAGE_ID_HEADER.lower()}")),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
    }
