"""Encode WARC 1.1 records as gzip members, and read them starting from any byte offset."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 5

_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
# Deflate copies at most this many bytes verbatim before it inserts a block header.
_MAX_STORED_BLOCK_BYTES = 65_535


@dataclass(frozen=True)
class Record:
    """A WARC record at bytes ``offset:end`` of its file, with fields keyed by lowercase name."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a standalone gzip member."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def extract_payload(record: Record) -> bytes:
    """Return the record's content block, stripping the headers if it is an HTTP message."""
    if record.fields.get("content-type", "").startswith("application/http"):
        return record.block.partition(_BLANK_LINE)[2]
    return record.block


class RangeReader:
    """Reads the records that start in a byte range of an archive, even if they end beyond it."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in ``start:end``.

        A corrupt record raises ``ValueError`` in the range where the preceding record starts.
        """
        offset = self._next_start(start, end) if start else 0
        if offset >= end:
            return
        while offset < self._size:
            record = self._decode(offset)
            if record is None:
                raise ValueError(f"no valid WARC record at byte {offset}")
            if offset >= end:
                return
            yield record
            offset = record.end

    def _next_start(self, offset: int, end: int) -> int:
        """Return the first record boundary from ``offset``, or an offset >= ``end`` if none."""
        while offset < end:
            magic_idx = self._read(offset, _STEP_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if magic_idx < 0:
                offset += _STEP_BYTES
            elif self._is_start(offset + magic_idx):
                return offset + magic_idx
            else:
                offset += magic_idx + 1
        return offset

    def _is_start(self, offset: int) -> bool:
        """Check that valid records run from ``offset`` to EOF or past the stored block size limit.

        This rejects false positives from a nested archive, whose valid members deflate may copy
        verbatim. Such a copy is interrupted by the next block header and never ends at EOF.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            record = self._decode(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _decode(self, offset: int) -> Record | None:
        """Return the record at ``offset``, or None on a bad gzip/WARC header or checksum."""
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        content, position = bytearray(), offset
        while not decompressor.eof:
            compressed = self._read(position, _STEP_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        header, _, body = bytes(content).partition(_BLANK_LINE)
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        length = fields.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
            return None
        return Record(
            offset,
            position - len(decompressor.unused_data),
            fields,
            body[: int(length)],
        )

    def _read(self, offset: int, length: int) -> bytes:
        start = offset - self._buffer_start
        if start < 0 or min(offset + length, self._size) > self._buffer_start + len(
            self._buffer
        ):
            self._file.seek(offset)
            self._buffer, self._buffer_start, start = (
                self._file.read(_BUFFER_BYTES),
                offset,
                0,
            )
        return self._buffer[start : start + length]
