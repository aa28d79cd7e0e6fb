"""Encode ``.warc.gz`` records as one gzip member each, and read them from any byte offset.

Gzip members have no index, so a task that starts mid-file scans for the gzip magic bytes. These
can also occur by chance, so a candidate is accepted only if it decompresses to WARC headers, the
declared content length and a valid checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_INITIAL_READ_BYTES = 1 << 12
_MAX_READ_BYTES = 1 << 20
# Deflate stores incompressible input verbatim, in blocks of at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 0xFFFF


@dataclass(frozen=True)
class Record:
    """A WARC record: ``headers`` keyed by lowercase name, and the content ``block``."""

    headers: Mapping[str, str]
    block: bytes


@dataclass(frozen=True)
class Member:
    """A gzip member in the byte range ``[start, end)``. A corrupt range has no ``records``."""

    start: int
    end: int
    records: tuple[Record, ...] = ()


def pack_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialise a record as a standalone gzip member."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_FORMAT
    )


def split_headers(message: bytes, start: int = 0) -> tuple[dict[str, str], int] | None:
    """Return the headers and body offset of a WARC or HTTP message, skipping its start line."""
    end = message.find(_BLANK_LINE, start)
    if end < 0:
        return None
    unfolded = message[start:end].decode(errors="replace").replace("\r\n\t", " ")
    fields = (
        line.partition(":") for line in unfolded.replace("\r\n ", " ").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + len(
        _BLANK_LINE
    )


def members_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Member]:
    """Yield each complete member starting in ``[start, end)`` and any corrupt range after it.

    Reading a file as contiguous, non-overlapping ranges gives the same result as a single pass.
    Corrupt bytes before the first member are reported by the range that starts at 0.
    """
    prev_end = 0 if start == 0 else None
    for member in _scan_members(
        file, _find_sync_offset(file, file_size, start, end), end
    ):
        if member.start >= start:
            if prev_end is not None and prev_end < member.start:
                yield Member(prev_end, member.start)
            yield member
            prev_end = member.end
    if prev_end is not None:
        next_start = next(
            (member.start for member in _scan_members(file, prev_end, file_size)),
            file_size,
        )
        if prev_end < next_start:
            yield Member(prev_end, next_start)


def _find_sync_offset(file: BinaryIO, file_size: int, start: int, end: int) -> int:
    """Find an offset from which a scan reaches the range's members without false positives.

    A crawled file may itself be an archive. Its members are then stored verbatim in the outer
    member and pass validation, but are contiguous only within one stored block. A candidate is
    therefore accepted only if its run of contiguous members is longer than a stored block or
    reaches the end of the file. Otherwise the scan restarts from an earlier offset.
    """
    lookback_bytes = 2 * _MAX_STORED_BLOCK_BYTES
    while start > 0:
        candidate = next(_scan_members(file, start, end), None)
        if candidate is None:
            return end
        member = candidate
        while (
            member
            and member.end < file_size
            and member.end - candidate.start <= _MAX_STORED_BLOCK_BYTES
        ):
            member = _read_member_at(file, member.end)
        if member:
            return candidate.start
        start = max(start - lookback_bytes, 0)
        lookback_bytes = 2 * lookback_bytes
    return 0


def _scan_members(file: BinaryIO, offset: int, end: int) -> Iterator[Member]:
    """Yield valid members that start before ``end``, skipping invalid bytes."""
    while offset < end:
        member = _read_member_at(file, offset)
        if member:
            yield member
        offset = member.end if member else _find_next_magic(file, offset + 1, end)


def _find_next_magic(file: BinaryIO, offset: int, end: int) -> int:
    while offset < end:
        file.seek(offset)
        index = file.read(_INITIAL_READ_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        if index >= 0:
            return offset + index
        offset += _INITIAL_READ_BYTES
    return end


def _read_member_at(file: BinaryIO, start: int) -> Member | None:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    file.seek(start)
    end, read_size = start, _INITIAL_READ_BYTES
    while not decompressor.eof:
        chunk = file.read(read_size)
        end = end + len(chunk)
        read_size = min(2 * read_size, _MAX_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
            return None
    records = _records(bytes(content))
    return (
        Member(start, end - len(decompressor.unused_data), records) if records else None
    )


def _records(content: bytes) -> tuple[Record, ...]:
    """Parse a decompressed member's records (usually one). Return ``()`` if any is malformed."""
    records, offset = [], 0
    while content.startswith(_VERSION_PREFIX, offset):
        headers, body_offset = split_headers(content, offset) or ({}, 0)
        length = parse_long(headers.get("content-length"))
        if (
            "warc-type" not in headers
            or length is None
            or body_offset + length > len(content)
        ):
            return ()
        records.append(Record(headers, content[body_offset : body_offset + length]))
        offset = body_offset + length + len(_BLANK_LINE)
    return () if content[offset:].strip() else tuple(records)


def parse_long(value: str | None) -> int | None:
    """Parse a header value of up to 18 digits, which always fits in a long, or return None."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None
