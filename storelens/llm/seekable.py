"""Token files in the Zstandard seekable format, which any zstd tool can also decompress in full.

    frame per document | skippable frame of document ids | skippable frame with the seek table

The seek table stores each frame's compressed size, uncompressed size and checksum (the low 32 bits
of the XXH64 of its uncompressed bytes). The id frame stores the bytes per token, the ids as 64-bit
integers and a checksum of both. Documents with a null id come first and have no entry in the id
frame. All numbers are little-endian.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers of the format, and its flag for seek tables with checksums.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_FRAME_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


class TokenFileWriter:
    """Writes documents to a token file. They must be added in id order, nulls first."""

    def __init__(self, stream: BinaryIO, token_bytes: int, level: int) -> None:
        self._stream = stream
        self._token_bytes = token_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self._ids = bytearray([token_bytes])
        self.documents = self.tokens = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        raw = tokens.astype(f"<u{self._token_bytes}").tobytes()
        self._put(self._compressor.compress(raw), raw)
        if doc_id is not None:
            self._ids += struct.pack("<q", doc_id)
        self.documents += 1
        self.tokens += len(tokens)

    def finish(self) -> None:
        self._put(
            _pack_skippable_frame(
                _SKIPPABLE_MAGIC, self._ids + struct.pack("<I", _checksum(self._ids))
            )
        )
        footer = _FOOTER.pack(self.documents + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _put(self, frame: bytes, raw: bytes = b"") -> None:
        self._stream.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(len(frame), len(raw), _checksum(raw))


class TokenFileReader:
    """Loads the seek table and document ids up front, then reads document frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER.size
        num_frames, *flag_and_magic = _FOOTER.unpack(
            self._read(table_end, _FOOTER.size)
        )
        if flag_and_magic != [_CHECKSUM_FLAG, _FOOTER_MAGIC] or not num_frames:
            raise CorruptTokenFileError("no seek table at the end")
        table_start = table_end - num_frames * _SEEK_TABLE_ENTRY.size
        table = np.frombuffer(
            self._read(table_start, num_frames * _SEEK_TABLE_ENTRY.size), "<u4"
        )
        self._sizes, self._plain_sizes, self._checksums = table.reshape(-1, 3).T.astype(
            np.int64
        )
        self._offsets = self._sizes.cumsum() - self._sizes
        if self._sizes.sum() + _FRAME_HEADER.size != table_start:
            raise CorruptTokenFileError("the seek table does not fit the file")

        id_payload = self._frame(num_frames - 1)[_FRAME_HEADER.size :]
        if struct.pack("<I", _checksum(id_payload[:-4])) != id_payload[-4:]:
            raise CorruptTokenFileError("the document ids do not match their checksum")
        self._token_bytes = id_payload[0]
        self._ids = np.frombuffer(id_payload[1:-4], "<i8")
        self._nameless = num_frames - 1 - len(self._ids)

    def documents(
        self, doc_ids: np.ndarray | None = None
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield ``(doc_id, token offset in the file, tokens)`` for ``doc_ids`` (default: all)."""
        starts = (self._plain_sizes.cumsum() - self._plain_sizes) // self._token_bytes
        frame_indices = range(self._nameless + len(self._ids))
        if doc_ids is not None:
            frame_indices = np.flatnonzero(np.isin(self._ids, doc_ids)) + self._nameless
        for index in frame_indices:
            doc_id = (
                int(self._ids[index - self._nameless])
                if index >= self._nameless
                else None
            )
            yield doc_id, int(starts[index]), self._tokens(index)

    def _tokens(self, index: int) -> np.ndarray:
        try:
            raw = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(f"frame {index}: {error}") from error
        if (len(raw), _checksum(raw)) != (
            self._plain_sizes[index],
            self._checksums[index],
        ):
            raise CorruptTokenFileError(f"frame {index} does not match its checksum")
        return np.frombuffer(raw, f"<u{self._token_bytes}")

    def _frame(self, index: int) -> bytes:
        return self._read(int(self._offsets[index]), int(self._sizes[index]))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)
