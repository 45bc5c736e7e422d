"""Tests for writing WARC archives and recovering records from corrupt ones. All pages and corruption are synthetic."""

import gzip
import random
import re
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewlake.llm import queries, sql
from reviewlake.llm.warc import members
from reviewlake.llm.warc.reading import read_archives
from reviewlake.llm.warc.records import serialise_record
from reviewlake.llm.warc.salvage import ArchiveSegment, scan_archive
from reviewlake.llm.warc.writing import write_archives
from tests.llm.corpus import assert_equals_sql, generate_prose
from tests.support import records, collect_sorted_tuples


def make_resource_record(index: int, block: bytes) -> bytes:
    return serialise_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:x:{index}>",
            "WARC-Date": "2025-01-01",
        },
        block,
    )


BLOCKS = [generate_prose(index, 40 * 3**index).encode() for index in range(6)]
RECORDS = [make_resource_record(index, block) for index, block in enumerate(BLOCKS)]
MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]


def pieces_of(archive: bytes, max_record_bytes: int = 2**30) -> list[ArchiveSegment]:
    return list(scan_archive(pa.BufferReader(archive), max_record_bytes))


def test_warc_round_trip_matches_reference_sql(spark, corpus_dir):
    assert_equals_sql(
        queries.warc_round_trip(spark, corpus_dir), corpus_dir, sql.WARC_ROUND_TRIP
    )


@pytest.mark.parametrize("units", [RECORDS, MEMBERS], ids=["plain", "gzip"])
def test_scan_skips_only_corrupt_records(units):
    rng = random.Random(1)
    for _ in range(400):
        corrupt_index = rng.randrange(len(units))
        offset = rng.randrange(10, len(units[corrupt_index]) - 10)
        prefix = units[corrupt_index][:offset]
        suffix = units[corrupt_index][offset:]
        noise = rng.choice([b"\x1f\x8b\x08", b"WARC/1.0\r\n", b"\0" * 40_000])
        corrupt_bytes = rng.choice(
            [
                prefix,
                suffix,
                prefix + bytes([suffix[0] ^ 0x80]) + suffix[1:],
                prefix + noise + suffix,
            ]
        )
        archive = b"".join(
            [*units[:corrupt_index], corrupt_bytes, *units[corrupt_index + 1 :]]
        )

        segments = pieces_of(archive)
        assert [0, *(segment.end for segment in segments)] == [
            *(segment.start for segment in segments),
            len(archive),
        ]
        gaps = [(segment.start, segment.end) for segment in segments if segment.problem]
        start = sum(map(len, units[:corrupt_index]))
        # Uncompressed header values have no integrity check, so corruption there may still yield a record with an intact block.
        assert gaps == [(start, start + len(corrupt_bytes))] or (
            units is RECORDS and not gaps
        )
        blocks = [segment.record.block for segment in segments if segment.record]
        assert blocks == (
            BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :] if gaps else BLOCKS
        )


@pytest.mark.parametrize(
    ("archive", "problem"),
    [
        (b"junk", "no version line"),
        (RECORDS[0][:40], "unterminated header"),
        (RECORDS[0][:-9], "truncated record"),
        (RECORDS[0].replace(b"WARC-Type:", b"WARC Type"), "malformed header"),
        (
            RECORDS[0].replace(b"WARC-Type:", b"WARC-Date:"),
            "missing or repeated header field",
        ),
        (RECORDS[0].replace(b"Length: ", b"Length: -"), "malformed length"),
        (RECORDS[0].replace(BLOCKS[0], BLOCKS[0] + b"!"), "wrong length"),
        (RECORDS[0].replace(BLOCKS[0], BLOCKS[0].upper()), "wrong block digest"),
        (MEMBERS[0][:-1], "truncated gzip member"),
        (MEMBERS[0][:-8] + bytes(8), "corrupt gzip member"),
        (MEMBERS[5], "oversized record"),
        (RECORDS[5], "oversized record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_validation_check(archive, problem):
    assert pieces_of(archive, max_record_bytes=10_000) == [
        ArchiveSegment(0, len(archive), problem=problem)
    ]


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
def test_truncated_member_yields_each_preceding_record_once(level):
    member = gzip.compress(b"".join(RECORDS), level, mtime=0)
    for length in range(20, len(member), len(member) // 100):
        truncated = member[:length]
        started_count = (
            zlib.decompressobj(wbits=31).decompress(truncated).count(b"WARC/1.1\r\n")
        )
        *recovered, gap = pieces_of(truncated)
        assert [segment.record.block for segment in recovered] == BLOCKS[
            : max(started_count - 1, 0)
        ]
        assert gap == ArchiveSegment(0, length, problem="truncated gzip member")


def test_corrupt_member_yields_only_digest_verified_records_and_scan_continues():
    record_without_digest = re.sub(rb"WARC-Block-Digest: \S+\r\n", b"", RECORDS[1])
    corrupt_member = gzip.compress(
        RECORDS[0] + record_without_digest + RECORDS[2] + RECORDS[5]
    )[:-8] + bytes(8)
    archive = b"junk" + corrupt_member + MEMBERS[3]
    segments = pieces_of(archive)
    actual = [segment.problem or segment.record.block for segment in segments]
    assert actual == [
        "no version line",
        BLOCKS[0],
        BLOCKS[2],
        "corrupt gzip member",
        BLOCKS[3],
    ]
    assert [0, *(segment.end for segment in segments)] == [
        *(segment.start for segment in segments),
        len(archive),
    ]


@pytest.mark.parametrize("window", [100, 2**17])
def test_large_member_is_read_in_bounded_memory(window, monkeypatch):
    monkeypatch.setattr(members, "WINDOW_BYTES", window)
    content = b"".join(RECORDS) * 30
    source = pa.BufferReader(gzip.compress(content, 1))
    tracemalloc.start()
    try:
        block_indices = [
            BLOCKS.index(segment.record.block)
            for segment in scan_archive(source, len(RECORDS[5]))
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert block_indices == list(range(6)) * 30 and peak_bytes < len(content) / 3


def test_record_nested_in_intact_block_is_treated_as_content():
    outer = serialise_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:x:y>",
            "WARC-Date": "a\r\n folded",
        },
        RECORDS[0],
    )
    (segment,) = pieces_of(outer)
    assert (
        segment.record.block == RECORDS[0]
        and segment.record.fields["warc-date"] == "a folded"
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (b"Server: old\n\none\r\n\r\ntwo", b"one\r\n\r\ntwo"),
        (b"Server: new\r\n\r\n\n\none", b"\n\none"),
        (b"Server: cut off", b""),
        (
            b"transfer-encoding: Chunked\r\n\r\n3;x=y\r\none\r\nA\r\n\r\n0\r\nthree\r\n0\r\n\r\n",
            b"one\r\n0\r\nthree",
        ),
        (
            b"Transfer-Encoding: chunked\r\nServer: new\r\n\r\n0\r\nTrailer: x\r\n\r\n",
            b"",
        ),
        (
            b"Transfer-Encoding: chunked\r\n\r\nface\r\nalready joined",
            b"face\r\nalready joined",
        ),
        (b"X-Was-Transfer-Encoding: chunked\r\n\r\n0\r\n", b"0\r\n"),
        (
            b"\r\n0\r\nTransfer-Encoding: chunked\r\n",
            b"0\r\nTransfer-Encoding: chunked\r\n",
        ),
    ],
)
def test_payload_is_decoded_http_body(message, payload):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2025-01-01",
    }
    (segment,) = pieces_of(
        serialise_record(
            fields | {"Content-Type": "application/http"},
            b"HTTP/1.1 200 OK\r\n" + message,
        )
    )
    assert segment.record.payload == payload


def test_in_memory_and_streamed_reads_return_same_records_and_gaps(spark, tmp_path):
    (tmp_path / "a b.warc.gz").write_bytes(MEMBERS[0] + MEMBERS[1][:50] + MEMBERS[2])
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(RECORDS[3] + RECORDS[4]))
    (tmp_path / "plain.warc").write_bytes(RECORDS[5])
    (tmp_path / "empty.warc").touch()
    loaded = read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path), max_loaded_bytes=0)
    ) == collect_sorted_tuples(loaded)
    assert {row["payload"] for row in records(loaded)} == {None, BLOCKS[0], *BLOCKS[2:]}
    assert collect_sorted_tuples(
        loaded.filter("problem IS NOT NULL").select("offset", "length")
    ) == [(len(MEMBERS[0]), 50)]


def test_write_archives_produces_standard_gzip_and_deduplicates_payloads(
    spark, tmp_path
):
    shared_html = generate_prose(1, 400)
    large_html = "é" * 9_000_000
    rows = [
        (1, "u", shared_html),
        (1, "u", shared_html),
        (None, None, shared_html),
        (2, "v", shared_html),
        (3, "w", large_html),
        (4, "x", None),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    pages = pages.withColumns(
        {name: lit("mine") for name in ("page", "payload", "content", "original")}
    )
    write_archives(pages, str(tmp_path / "out"), records_per_file=4)

    contents = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    ]
    assert len(contents) == 2 and b"".join(contents).count(shared_html.encode()) == 1
    archive_rows = records(read_archives(spark, str(tmp_path / "out")))
    assert Counter(row["record_type"] for row in archive_rows) == {
        "revisit": 3,
        "response": 3,
    }
    responses = {
        row["payload"].decode(): row["record_id"]
        for row in archive_rows
        if row["record_type"] == "response"
    }
    assert responses.keys() == {shared_html, large_html, ""}
    assert {row["refers_to"] for row in archive_rows} == {None, responses[shared_html]}
