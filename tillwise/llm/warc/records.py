"""Parse a WARC record at a given offset, in an uncompressed file or a file with one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_PATTERN = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_SCAN_BYTES, _INFLATE_BYTES = 2**22, 2**13


class WarcRecord(NamedTuple):
    """A parsed record, with ``fields`` keyed by lowercase name. An empty gzip member has no fields and is skipped."""

    fields: dict[str, str]
    block: bytes
    successor: int


class WarcArchive:
    """Random-access reader for an open WARC file of ``size`` bytes."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream, self._size = stream, size
        self._magic = (
            GZIP_MAGIC if stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC
        )

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Yield the offsets in ``[start, end)`` where magic bytes indicate a possible record start."""
        for chunk_start in range(start, end, _SCAN_BYTES):
            self._stream.seek(chunk_start)
            chunk = self._stream.read(
                min(_SCAN_BYTES, end - chunk_start) + len(self._magic) - 1
            )
            yield from (
                chunk_start + match.start()
                for match in re.finditer(re.escape(self._magic), chunk)
            )

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Return the record at ``offset``, or ``None`` if no well-formed record starts there."""
        self._stream.seek(offset)
        if self._magic == PLAIN_MAGIC:
            parsed = _parse_record(self._stream, with_block, self._size - offset)
            return parsed and WarcRecord(*parsed, self._stream.tell())
        member = _GzipMemberReader(self._stream)
        decompressed = io.BufferedReader(member, 2**16)
        try:
            parsed = (
                _parse_record(decompressed, with_block, 2**63)
                if decompressed.peek(1)
                else ({}, b"")
            )
            return (
                WarcRecord(*parsed, member.end())
                if parsed and not decompressed.read(1)
                else None
            )
        except (zlib.error, EOFError):
            return None


class _GzipMemberReader(io.RawIOBase):
    """Raw stream that decompresses the single gzip member at the underlying stream's current position."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _INFLATE_BYTES
            )
            if not compressed:
                raise EOFError
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def end(self) -> int:
        return self._stream.tell() - len(self._inflater.unused_data)


def _parse_record(
    stream: BinaryIO, with_block: bool, max_length: int
) -> tuple[dict[str, str], bytes] | None:
    fields = (
        _parse_fields(stream) if _VERSION_PATTERN.fullmatch(stream.read(10)) else None
    )
    content_length = fields.get("content-length", "") if fields else ""
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or int(content_length) > max_length
    ):
        return None
    block = b""
    if with_block:
        block = stream.read(int(content_length))
    else:
        _skip_bytes(stream, int(content_length))
    return (fields, block) if stream.read(len(RECORD_END)) == RECORD_END else None


def _parse_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse header fields up to the blank line. Repeated fields are joined with commas, folded lines with a space."""
    fields: dict[str, str] = {}
    name = None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            value = match[2].strip().decode(errors="replace")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    return fields


def _skip_bytes(stream: BinaryIO, length: int) -> None:
    if stream.seekable():
        stream.seek(length, io.SEEK_CUR)
        return
    while chunk := stream.read(min(length, _SCAN_BYTES)):
        length -= len(chunk)
