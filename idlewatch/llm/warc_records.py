"""The subset of the WARC 1.1 record format (ISO 28500) needed for responses and revisits."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field that links a record to its source row.
PAGE_FIELD = "WARC-Page-ID"
_RECORD_END = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return the value of a header field, or None if it is missing."""
        return self.fields.get(name.lower())

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        if (self.field("Content-Type") or "").startswith("application/http"):
            return self.block.partition(b"\r\n\r\n")[2]
        return self.block


def digest(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: idlewatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
    number: int | None = None,
) -> bytes:
    """Build a response record or, given an ``original`` page, a revisit with only the HTTP header.

    Record ids are derived from the page id, URL, payload, date and duplicate row ``number``, so a
    revisit can compute its original's id without waiting for the task that writes it.
    """
    payload_digest = digest(payload)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest, date, number or 1),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        PAGE_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], payload_digest, date, 1
        ),
        "WARC-Refers-To-Target-URI": _target_uri(**original),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` on a malformed record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                raw_name, _, value = line.partition(":")
                name = raw_name.lower()
                fields[name] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"record {fields.get('warc-record-id')} has the wrong length"
            )
        yield Record(fields, block)


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to it."""
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END
    return gzip.compress(record, compresslevel=3, mtime=0)


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts))}>"


def _target_uri(page_id: int, url: str | None) -> str:
    """Return the URL, percent-encoded to prevent CRLF header injection, or a URN if it is empty."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
