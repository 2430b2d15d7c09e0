"""Find records in a ``.warc.gz`` file from any byte offset. Each record is one gzip member.

The gzip magic bytes can occur by chance, so a candidate is valid only if it decompresses to a record
with a WARC header, exactly the declared length and a correct checksum. False positives are still
possible: a payload that is itself an archive is incompressible and is stored verbatim. However,
deflate limits such stored blocks to 65,535 bytes. An offset is therefore a *sync point* if
consecutive valid members extend from it beyond that limit, or to the end of the file. In an intact
file, every top-level member starts at a sync point.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 64 << 20
_VERSION_PREFIX = b"WARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_MAX_STORED_BYTES = 65_535
_CHUNK_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 21


class GzipMember(NamedTuple):
    """A file's byte range from ``start`` to ``end``. ``header`` is None if it is not a valid record."""

    start: int
    end: int
    header: bytes | None = None
    block: bytes | None = None


class ArchiveReader:
    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield members from the first sync point in the split up to the first one after the split.

        A split owns the records that start in it, so splits that cover a file return each byte
        exactly once, regardless of their boundaries. Corrupt bytes and the records just before them
        belong to the split that contains the preceding sync point.
        """
        offset = start and next(
            filter(self._is_sure, self._candidates(start, end)), self._size
        )
        while offset < self._size and not (offset >= end and self._is_sure(offset)):
            next_valid_offsets = filter(
                self._member_at, self._candidates(offset + 1, self._size)
            )
            member = self._member_at(offset) or GzipMember(
                offset, next(next_valid_offsets, self._size)
            )
            yield member
            offset = member.end

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, min(end, self._size), _CHUNK_BYTES):
            data = self._read(
                offset, min(_CHUNK_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, data)
            )

    def _is_sure(self, start: int) -> bool:
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BYTES:
            if not (member := self._member_at(offset)):
                return False
            offset = member.end
        return True

    def _member_at(self, start: int) -> GzipMember | None:
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        offset = start
        header_size = record_size = None
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK_BYTES)
            offset += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                data[: len(_VERSION_PREFIX)]
            ):
                return None
            if record_size is None and BLANK_LINE in data:
                header_size = data.index(BLANK_LINE) + len(BLANK_LINE)
                if not (
                    length_match := _CONTENT_LENGTH_PATTERN.search(data[:header_size])
                ):
                    return None
                record_size = header_size + int(length_match[1]) + len(BLANK_LINE)
            if len(data) > (record_size or MAX_HEADER_BYTES):
                return None
        if len(data) != record_size or not data.endswith(BLANK_LINE):
            return None
        header = memoryview(data)[:header_size]
        block = memoryview(data)[header_size:-4]
        return GzipMember(
            start, offset - len(decompressor.unused_data), bytes(header), bytes(block)
        )

    def _read(self, start: int, n_bytes: int) -> bytes:
        end = min(start + n_bytes, self._size)
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_BUFFER_BYTES, start),
                start,
            )
        return self._buffer[start - self._buffer_start : end - self._buffer_start]
