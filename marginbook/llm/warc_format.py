"""Encode WARC records as gzip members (ISO 28500), and locate them from any byte offset."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_BUFFER_BYTES = 2**20
_DECOMPRESS_CHUNK_BYTES = 2**13
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when a record boundary is not followed by a gzip member holding exactly one record."""


class WarcRecord(NamedTuple):
    """A record's byte range in its archive, header fields by lowercase name, and content block."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a message in the format shared by WARC and HTTP, omitting ``None`` fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.lower(): value.strip() for name, colon, value in field_parts if colon
    }, body


def member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = build_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


class ArchiveReader:
    """Random-access reader for the records of one WARC file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start within a byte range. The last may extend well past its end.

        Reading all ranges of a file therefore yields each record exactly once. Raises
        ``CorruptArchiveError`` on corrupt data.
        """
        offset = 0 if start == 0 else self._first_record(start, end)
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record(offset)
            yield record
            offset = record.end
        # The next range would silently skip a record that fails this check, so raise the error here.
        self._follow_chain(offset)

    def _first_record(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _DECOMPRESS_CHUNK_BYTES):
            chunk = self._read(
                chunk_start,
                min(_DECOMPRESS_CHUNK_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            magic_pos = chunk.find(_GZIP_MAGIC)
            while magic_pos >= 0:
                try:
                    self._follow_chain(chunk_start + magic_pos)
                    return chunk_start + magic_pos
                except CorruptArchiveError:
                    magic_pos = chunk.find(_GZIP_MAGIC, magic_pos + 1)
        return None

    def _follow_chain(self, offset: int) -> None:
        """Validate a record boundary by decoding enough consecutive records to rule out nesting.

        A payload that is itself an archive can expose valid gzip members, but never for longer
        than one deflate stored block.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._record(offset).end

    def _record(self, offset: int) -> WarcRecord:
        """Decode one gzip member, failing fast if it cannot contain exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        fields = None
        expected_size = _MAX_HEADER_BYTES
        try:
            while (
                not decompressor.eof
                and position < self._size
                and len(content) <= expected_size
            ):
                chunk = self._read(position, _DECOMPRESS_CHUNK_BYTES)
                content += decompressor.decompress(chunk)
                position += len(chunk)
                if not b"WARC/".startswith(content[:5]):
                    break
                if fields is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                    fields, _ = parse_message(content[:header_end])
                    expected_size = (
                        header_end
                        + int(fields["content-length"])
                        + 2 * len(_BLANK_LINE)
                    )
        except (zlib.error, KeyError, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._name}: unreadable record at byte {offset}"
            ) from error
        if fields is None or not decompressor.eof or len(content) != expected_size:
            raise CorruptArchiveError(
                f"{self._name}: no single whole record at byte {offset}"
            )
        block = bytes(content[header_end + len(_BLANK_LINE) : -len(_BLANK_LINE)])
        return WarcRecord(
            offset, position - len(decompressor.unused_data), fields, block
        )

    def _read(self, offset: int, size: int) -> bytes:
        start = offset - self._buffer_start
        if start < 0 or start + min(size, self._size - offset) > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffer_start, start = offset, 0
        return self._buffer[start : start + size]
