"""Serialize and parse WARC records (ISO 28500), stored as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import BinaryIO

READ_BYTES = 1 << 16
# Minimum buffer size for a record's headers, regardless of the record size limit.
MIN_HEADER_BYTES = 1 << 20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class WarcRecord:
    """A record parsed from the ``length`` bytes at ``offset`` in a file.

    ``headers`` is keyed by lowercase name. A valid record has a ``payload`` with its size and
    SHA-256 digest; an invalid record has an ``error`` and none of the three payload fields.
    """

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def format_digest_header(data: bytes) -> str:
    """Return the SHA-256 digest of ``data`` as a WARC digest header value."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def compress_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting None headers and adding the content length and block digest."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_digest_header(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WINDOW,
    )


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file in order, holding one at a time in memory.

    A record over ``max_record_bytes`` is validated while streaming and returned without its ``payload``.
    A byte range that fails to decompress yields one error record, and reading resumes at the next member.
    """
    offset, pending = 0, b""
    while pending := pending or file.read(READ_BYTES):
        member = _GzipMember(file, pending)
        try:
            fields = _parse_record(member, max_record_bytes)
            pending = member.finish()
        except (zlib.error, EOFError):
            end, pending = _seek_next_member(file, offset + 1), b""
            yield WarcRecord(offset, end - offset, error="damaged gzip member")
        else:
            end = file.tell() - len(pending)
            yield WarcRecord(offset, end - offset, **fields)
        offset = end


class _GzipMember:
    """Streaming decompressor for the gzip member that starts with ``pending``. Iteration yields unread chunks."""

    def __init__(self, file: BinaryIO, pending: bytes):
        self._file, self._pending = file, pending
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def __iter__(self) -> Iterator[bytes]:
        while not self._inflater.eof:
            compressed = self._pending or self._file.read(READ_BYTES)
            chunk = self._inflater.decompress(compressed, READ_BYTES)
            if not (compressed or chunk):
                raise EOFError
            self._pending = self._inflater.unconsumed_tail
            yield chunk

    def take(self, limit: int) -> bytes:
        """Read the remaining content, stopping after the first chunk that brings the total over ``limit``."""
        buffer = bytearray()
        for chunk in self:
            buffer += chunk
            if len(buffer) > limit:
                break
        return bytes(buffer)

    def finish(self) -> bytes:
        """Skip to the end of the member and return any bytes read past it."""
        for _ in self:
            pass
        return self._inflater.unused_data


class _MultiHasher:
    """Incrementally hashes data with the algorithm named in ``digest_header`` and any others in ``also``."""

    def __init__(self, digest_header: str, *also: str):
        label, _, self._value = digest_header.lower().partition(":")
        self._algorithm = label.replace("-", "")
        self.hashes = {
            name: hashlib.new(name)
            for name in {self._algorithm, *also}
            if name in _DIGEST_ALGORITHMS
        }

    def update(self, chunk: bytes) -> None:
        for hasher in self.hashes.values():
            hasher.update(chunk)

    def fit(self) -> bool:
        """Check the data against the header's hex or Base32 digest. A missing digest or unknown algorithm passes."""
        if self._algorithm not in self.hashes:
            return True
        actual = self.hashes[self._algorithm].digest()
        header = self._value
        return header == actual.hex() or header.rstrip("=") == base64.b32encode(
            actual
        ).decode().lower().rstrip("=")


def _seek_next_member(file: BinaryIO, start: int) -> int:
    """Seek to the first gzip header at or after ``start``, or to EOF if there is none, and return the offset."""
    file.seek(start)
    window = b""
    while chunk := file.read(READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            file.seek(file.tell() - len(window) + magic_index)
            break
    return file.tell()


def _parse_record(member: _GzipMember, limit: int) -> dict:
    prefix = member.take(max(limit, MIN_HEADER_BYTES))
    within_limit = len(prefix) <= limit
    raw_headers, blank_line, body = prefix.partition(_BLANK_LINE)
    if not (blank_line or within_limit):
        return {"error": "record too large"}
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        return {"error": "not a WARC record"}
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}

    content_length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return {"headers": headers, "error": "content length mismatch"}
    block_size = int(content_length)

    http_headers, payload_offset = None, 0
    if headers.get("content-type", "").lower().startswith("application/http"):
        separator = _END_OF_HTTP_HEADERS.search(body, 0, block_size)
        if not (separator or within_limit or block_size <= len(body)):
            return {"headers": headers, "error": "record too large"}
        headers_end, payload_offset = (
            separator.span() if separator else (block_size, block_size)
        )
        http_headers = body[:headers_end].decode("latin-1")

    # Revisit and truncated records declare the digest of a payload they do not fully contain, so skip that check.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    block_hasher = _MultiHasher(headers.get("warc-block-digest", ""))
    payload_hasher = _MultiHasher(
        headers.get("warc-payload-digest", "") if has_full_payload else "", "sha256"
    )
    bytes_read, trailer = 0, b""
    for chunk in chain([body], member):
        block_chunk = chunk[: block_size - bytes_read]
        block_hasher.update(block_chunk)
        payload_hasher.update(block_chunk[max(payload_offset - bytes_read, 0) :])
        bytes_read += len(block_chunk)
        trailer += chunk[len(block_chunk) :]
        if len(trailer) > len(_BLANK_LINE):
            break

    if trailer != _BLANK_LINE:
        return {"headers": headers, "error": "content length mismatch"}
    if not block_hasher.fit():
        return {"headers": headers, "error": "block digest mismatch"}
    if not payload_hasher.fit():
        return {"headers": headers, "error": "payload digest mismatch"}
    return {
        "headers": headers,
        "http_headers": http_headers,
        "payload": body[payload_offset:block_size] if within_limit else None,
        "payload_bytes": block_size - payload_offset,
        "payload_digest": payload_hasher.hashes["sha256"].hexdigest(),
    }
