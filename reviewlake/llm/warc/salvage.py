"""Scan a single archive, recovering from corruption.

When validation fails, the scanner skips to the next gzip member or version line and retries until a read
succeeds. The skipped bytes are reported as a gap, so every byte of the archive is accounted for.

An archive gzipped as a whole is a single member containing many records. If it is corrupt, its checksum cannot
validate them, so only records that have their own block digest and end before the corruption are recovered.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from reviewlake.llm.warc.members import GZIP_MAGIC, GzipMember
from reviewlake.llm.warc.records import (
    VERSION_LINE,
    CorruptDataError,
    Record,
    Source,
    parse,
)

_START_MARKER_PATTERN = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_READ_BYTES = 2**14


class ArchiveSegment(NamedTuple):
    """A byte range of an archive: either a `record`, or a gap with the `problem` found at its start.

    Segments from the same gzip member all share that member's range. A corrupt member is reported as a gap,
    and records recovered from it have an empty range at its start.
    """

    start: int
    end: int
    record: Record | None = None
    problem: str | None = None


class _ReadResult(NamedTuple):
    """The segments read at one position, the end offset of the read, and the validation error, if any."""

    pieces: Iterable[ArchiveSegment]
    end: int
    problem: str | None = None


def scan_archive(source: Source, max_record_bytes: int) -> Iterator[ArchiveSegment]:
    """Yield an archive's records and gaps in order. The archive may be uncompressed, gzipped, or a mix of both."""
    position, gap = 0, None
    # Gzip may store blocks uncompressed, so scanning a corrupt member can find duplicates of recovered records.
    recovered_member_ends: dict[str, int] = {}
    while position < source.size():
        if (
            isinstance(source, GzipMember)
            or source.read_at(len(GZIP_MAGIC), position) != GZIP_MAGIC
        ):
            segments, end, problem = _read_record(
                source, position, max_record_bytes, recovered_member_ends
            )
        else:
            segments, end, problem = _read_member(source, position, max_record_bytes)
        for segment in segments:
            if gap:
                yield gap._replace(end=position)
                gap = None
            if problem:
                recovered_member_ends[segment.record.id] = end
            yield segment
        if problem:
            gap = gap or ArchiveSegment(position, position, problem=problem)
        position = _find_next_marker(source, position + 1) if problem else end
    if gap:
        yield gap._replace(end=position)


def _read_record(
    source: Source,
    start: int,
    max_record_bytes: int,
    recovered_member_ends: dict[str, int],
) -> _ReadResult:
    try:
        record, end = parse(source, start, max_record_bytes)
    except CorruptDataError as error:
        return _ReadResult([], start, str(error))
    return _ReadResult(
        (
            []
            if end <= recovered_member_ends.get(record.id, 0)
            else [ArchiveSegment(start, end, record)]
        ),
        end,
    )


def _read_member(
    source: pa.NativeFile, start: int, max_record_bytes: int
) -> _ReadResult:
    member = GzipMember(source, start)

    def is_recoverable(segment: ArchiveSegment) -> bool:
        is_verified = segment.record is not None and segment.record.is_verified
        return (
            is_verified
            and re.match(VERSION_LINE, member.read_at(_MAX_MARKER_BYTES, segment.end))
            is not None
        )

    segments = scan_archive(member, max_record_bytes)
    segments, end = (
        (filter(is_recoverable, segments), start)
        if member.problem
        else (segments, member.end)
    )
    return _ReadResult(
        (segment._replace(start=start, end=end) for segment in segments),
        member.end,
        member.problem,
    )


def _find_next_marker(source: Source, start: int) -> int:
    for position in range(start, source.size(), _READ_BYTES):
        if match := _START_MARKER_PATTERN.search(
            source.read_at(_READ_BYTES + _MAX_MARKER_BYTES, position)
        ):
            return position + match.start()
    return source.size()
