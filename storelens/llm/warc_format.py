"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

Chunks = Iterator[bytes]


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


class Record(NamedTuple):
    """A WARC record and the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    payload_bytes: int


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def pack_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member.

    The block length and digest are added to the headers, and headers set to None are omitted.
    """
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([raw_header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    lines = _HEADER_CONTINUATION.sub(" ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


class _GzipMemberReader:
    """Read gzip members from a stream. ``position`` counts the compressed bytes consumed."""

    def __init__(self, stream: BinaryIO, read_size: int) -> None:
        self._stream = stream
        self._read_bytes = read_size
        self._pending = b""
        self.position = 0

    def has_more(self) -> bool:
        self._pending = self._pending or self._stream.read(self._read_bytes)
        return bool(self._pending)

    def inflate_next(self) -> Chunks:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise ValueError("the archive ends within the record")
            chunk = decompressor.decompress(self._pending, _CHUNK_BYTES)
            unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self.position += len(self._pending) - len(unread)
            self._pending = unread
            yield chunk


def _split_header(chunks: Chunks) -> tuple[bytes, Chunks]:
    """Split at the first blank line and return the header bytes and the remaining chunks."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if _BLANK_LINE in buffer:
            break
        if len(buffer) > _MAX_HEADER_BYTES:
            raise ValueError(
                f"a header runs on for more than {_MAX_HEADER_BYTES} bytes"
            )
    raw_header, _, rest = buffer.partition(_BLANK_LINE)
    return raw_header, chain([rest], chunks)


def _read_block(chunks: Chunks, length: int) -> Chunks:
    """Yield the first ``length`` bytes and verify that only a blank line follows them."""
    trailer = b""
    for chunk in chunks:
        block = chunk[:length]
        trailer = trailer + chunk[length:]
        if len(trailer) > len(_BLANK_LINE):
            break
        length -= len(block)
        yield block
    if trailer != _BLANK_LINE:
        raise ValueError("the block does not end where its Content-Length says")


def _verify_digest(
    chunks: Chunks, expected_digest: str | None, section_name: str
) -> Chunks:
    """Yield the chunks unchanged and verify their digest once all have been consumed."""
    if expected_digest is None:
        yield from chunks
        return
    algorithm, _, expected = expected_digest.partition(":")
    hasher = hashlib.new(algorithm.lower().replace("-", ""))
    for chunk in chunks:
        hasher.update(chunk)
        yield chunk
    actual = hasher.digest()
    encoded_digests = (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )
    if expected.upper().rstrip("=") not in encoded_digests:
        raise ValueError(f"the {section_name} does not match its digest")


def _unpack_record(member: Chunks, offset: int, keep_payload: bool) -> Record:
    raw_header, rest = _split_header(member)
    headers = _parse_headers(raw_header)
    http_headers = {}
    if (
        not raw_header.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no record header with a Content-Length")
    block = _read_block(rest, int(headers["content-length"]))
    chunks = _verify_digest(block, headers.get("warc-block-digest"), "block")
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, chunks = _split_header(chunks)
        http_headers = _parse_headers(raw_http_header)
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        chunks = _verify_digest(chunks, headers.get("warc-payload-digest"), "payload")
    payload = b"".join(chunks) if keep_payload else None
    payload_bytes = len(payload) if keep_payload else sum(map(len, chunks))
    return Record(offset, headers, http_headers, payload, payload_bytes)


def read_records(
    stream: BinaryIO, read_size: int = _CHUNK_BYTES, payloads: bool = True
) -> Iterator[Record]:
    """Yield an archive's verified records in order, holding one in memory at a time.

    Each member is decompressed in chunks and only up to its Content-Length. With
    ``payloads=False`` the chunks are discarded, so records of any size are verified in constant
    memory.
    """
    reader = _GzipMemberReader(stream, read_size)
    while reader.has_more():
        offset = reader.position
        try:
            record = _unpack_record(reader.inflate_next(), offset, payloads)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error
        yield record
