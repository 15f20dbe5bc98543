"""Recover all valid records from a possibly corrupt WARC file (ISO 28500).

A record is valid if its gzip member, if any, passes its checksum, its header parses, its block has
the declared length and trailing blank lines, and its block digest matches. After a failed check, the
reader resynchronizes at the next gzip member or version line that starts a valid record. If a member
is truncated before its checksum, as in a partial copy of a file gzipped as a single member, the records
before the truncation are recovered if they pass the other checks. The member is still reported as corrupt.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 30
BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_CANDIDATE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_CANDIDATE_BYTES = 11
_CUT_OFF = "gzip member is cut off"
_MAX_HEADER_BYTES = 1 << 20
_WINDOW_BYTES = 4 << 20
_STEP_BYTES = 8 << 10


class WarcRecord(NamedTuple):
    """A valid record with lowercase header names. `offset` and `length` locate it, or its gzip member, in the file."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range that failed validation. `problem` describes the first failed check."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """A validation failure. If the record's extent is known, `end` lets resynchronization skip its content."""

    def __init__(self, problem: str, end: int | None = None):
        super().__init__(problem)
        self.end = end


class TolerantWarcReader:
    """Iterate over a file's records and corrupt ranges, keeping only one record and a read buffer in memory.

    A record or gzip member larger than `max_record_bytes` when decompressed is reported as a corrupt range.
    """

    def __init__(
        self,
        file: pa.NativeFile,
        max_record_bytes: int = MAX_RECORD_BYTES,
        in_member: bool = False,
    ):
        self._file, self._size = file, file.size()
        self._max_record_bytes = max_record_bytes
        self._in_member = in_member
        self._window, self._window_start = b"", 0

    def __iter__(self) -> Iterator[WarcRecord | CorruptRange]:
        offset, last_valid_end, problem = 0, 0, None
        while offset < self._size:
            try:
                is_member = (
                    not self._in_member
                    and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                )
                items, end = self._member(offset) if is_member else self._record(offset)
            except _CorruptRecordError as error:
                problem = problem or str(error)
                offset = self._next_candidate(error.end or offset + 1)
                continue
            if problem:
                yield from self._gap(last_valid_end, offset, problem)
            yield from items
            offset, last_valid_end, problem = end, end, None
        if problem:
            yield from self._gap(last_valid_end, self._size, problem)

    def _gap(
        self, offset: int, end: int, problem: str
    ) -> Iterator[WarcRecord | CorruptRange]:
        if problem == _CUT_OFF:
            content = zlib.decompressobj(wbits=31).decompress(
                self._read(offset, end - offset)
            )
            yield from (
                item
                for item in self._inside(content, offset, end)
                if isinstance(item, WarcRecord)
            )
        yield CorruptRange(offset, end - offset, problem)

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if end <= offset:
            return b""
        if offset < self._window_start or end > self._window_start + len(self._window):
            self._window_start = offset
            self._window = self._file.read_at(
                min(max(length, _WINDOW_BYTES), self._size - offset), offset
            )
        return self._window[offset - self._window_start : end - self._window_start]

    def _next_candidate(self, offset: int) -> int:
        for start in range(offset, self._size, _STEP_BYTES):
            if match := _CANDIDATE.search(
                self._read(start, _STEP_BYTES + _CANDIDATE_BYTES)
            ):
                return start + match.start()
        return self._size

    def _member(self, offset: int) -> tuple[Iterator[WarcRecord | CorruptRange], int]:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            if not (compressed := self._read(end, _STEP_BYTES)):
                raise _CorruptRecordError(_CUT_OFF)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                raise _CorruptRecordError("gzip member is corrupt") from None
            if len(content) > self._max_record_bytes:
                raise _CorruptRecordError("gzip member is too large")
            end += len(compressed) - len(decompressor.unused_data)
        return self._inside(content, offset, end), end

    def _inside(
        self, content: bytes, offset: int, end: int
    ) -> Iterator[WarcRecord | CorruptRange]:
        member_reader = TolerantWarcReader(
            pa.BufferReader(content), self._max_record_bytes, in_member=True
        )
        return (
            item._replace(offset=offset, length=end - offset) for item in member_reader
        )

    def _record(self, offset: int) -> tuple[list[WarcRecord], int]:
        header = self._header(offset)
        headers = _parse_header_fields(header)
        if (
            not re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
            or "warc-type" not in headers
        ):
            raise _CorruptRecordError("type or length is missing")
        start = offset + len(header) + len(BLANK_LINE)
        length = int(headers["content-length"])
        end = start + length + len(BLANK_LINE)
        if self._read(start + length, len(BLANK_LINE)) != BLANK_LINE:
            raise _CorruptRecordError(
                "record is cut off" if end > self._size else "length is wrong"
            )
        if length > self._max_record_bytes:
            raise _CorruptRecordError("record is too large", end)
        block = self._read(start, length)
        if not digest_matches(headers.get("warc-block-digest", ""), block):
            ends_at_boundary = end == self._size or _CANDIDATE.match(
                self._read(end, _CANDIDATE_BYTES)
            )
            raise _CorruptRecordError(
                "block digest differs", end if ends_at_boundary else None
            )
        return [WarcRecord(offset, end - offset, headers, block)], end

    def _header(self, offset: int) -> bytes:
        if not _VERSION_LINE.match(self._read(offset, _CANDIDATE_BYTES)):
            raise _CorruptRecordError("no record starts here")
        for length in (_STEP_BYTES, _MAX_HEADER_BYTES):
            header, terminator, _ = self._read(offset, length).partition(BLANK_LINE)
            if terminator:
                return header
        raise _CorruptRecordError("header does not end")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the version line, unfolding continuation lines and joining repeated fields' values."""
    fields = {}
    for line in re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        # A truncated header runs into the next record's header, which shows up as a duplicate mandatory field.
        if not colon or (
            name in ("warc-type", "warc-record-id", "content-length") and name in fields
        ):
            raise _CorruptRecordError("header is malformed")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def digest_matches(expected_digest: str, content: bytes) -> bool:
    """Verify a base32 or hex digest such as `sha1:...`. An empty digest or an unknown algorithm always passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
