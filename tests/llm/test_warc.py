"""All pages and corrupted archives in this file are synthetic test data."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, run_reference_sql
from tests.support import assert_same_table, frame, rows
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.statements import ARCHIVED_PAGES
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.llm.warc_members import Member, members_in_range, pack_record

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(block: bytes, level: int = 6) -> bytes:
    return pack_record({"WARC-Type": "resource"}, block, level)


def read_members_in_splits(archive: bytes, split_bytes: int) -> list[Member]:
    file, size = io.BytesIO(archive), len(archive)
    splits = [
        (start, min(start + split_bytes, size)) for start in range(0, size, split_bytes)
    ]
    return [
        member for split in splits for member in members_in_range(file, size, *split)
    ]


def blocks(members: list[Member]) -> list[bytes | None]:
    return [member.records[0].block if member.records else None for member in members]


@pytest.mark.parametrize("step", [1, 2, 61, 1000, 10**6])
def test_each_record_is_read_once_regardless_of_split_boundaries(step):
    false_headers = [
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"not a record"),
        resource(b"an inner record"),
    ]
    payloads = [b"", b"WARC/1.1\r\n\r\n", *false_headers, b"last"]
    archive = b"".join(resource(payload, level=0) for payload in payloads)
    assert blocks(read_members_in_splits(archive, step)) == payloads


@pytest.mark.parametrize("step", [9_973, 65_536, 150_001])
def test_nested_archive_is_not_parsed_as_records(step):
    rng = random.Random(1)
    nested_archive = b"".join(resource(rng.randbytes(700)) for _ in range(500))
    payloads = [rng.randbytes(3000) for _ in range(60)]
    payloads.insert(30, nested_archive)
    assert (
        blocks(
            read_members_in_splits(
                b"".join(resource(payload, level=0) for payload in payloads), step
            )
        )
        == payloads
    )


@pytest.mark.parametrize("step", [1, 50, 10**6])
def test_corruption_is_reported_once_and_reading_resumes(step):
    bad_checksum = bytearray(resource(b"second"))
    bad_checksum[-6] ^= 1
    wrong_length = gzip.compress(
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 99\r\n\r\nx"
    )
    parts = [
        b"junk",
        resource(b"first"),
        bad_checksum + wrong_length,
        resource(b"third"),
    ]
    archive = b"".join(parts) + resource(b"cut off")[:-5]
    members = read_members_in_splits(archive, step)
    assert blocks(members) == [None, b"first", None, b"third", None]
    assert sum(member.end - member.start for member in members) == len(archive)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_large_duplicate_payloads_become_revisit_records_of_max_id(
    spark, tmp_path, broadcast_bytes
):
    large, small = "é" * 500, "x" * 999
    data = [
        (9, "a", large),
        (10, "b", large),
        (2, "c", large),
        (3, "d", small),
        (4, "e", small),
    ]
    write_warc(
        frame(spark, data, PAGE_SCHEMA), str(tmp_path), broadcast_bytes=broadcast_bytes
    )
    records = read_warc(spark, str(tmp_path)).toArrow()
    assert rows(records, "url", "record_type", "refers_to", "payload_bytes") == [
        ("a", "revisit", "10", 1000),
        ("b", "response", None, 1000),
        ("c", "revisit", "10", 1000),
        ("d", "response", None, 999),
        ("e", "response", None, 999),
    ]
    digests = [(url, hashlib.sha1(html.encode()).hexdigest()) for _, url, html in data]
    assert rows(records, "url", "payload_digest") == digests


def test_edge_case_pages_round_trip_through_one_file_with_multiple_splits(
    spark, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nb",
        prose(0, 200_000),
        *(prose(n, 50) for n in range(1, 200)),
    ]
    data = [
        (i, None if i % 2 else "http://a/\r\nWARC-Type: x", html)
        for i, html in enumerate(htmls)
    ]
    output_dir = tmp_path / "crawl 100% é"
    pages = frame(spark, data, PAGE_SCHEMA).coalesce(1)
    manifest = write_warc(
        pages, str(output_dir), captured_at=datetime(2024, 1, 2, tzinfo=UTC)
    )
    assert rows(manifest, "records") == [(len(data),)]
    records = read_warc(spark, str(output_dir), split_bytes=20_000)
    expected = sorted((str(i), (html or "").encode()) for i, html in enumerate(htmls))
    assert rows(records, "record_id", "payload") == expected
    assert set(rows(records, "url")) == {(None,), ("http://a/%0D%0AWARC-Type:%20x",)}
    assert records.select(spark_partition_id()).distinct().count() > 1
    decompressed = gzip.decompress((output_dir / "part-000000.warc.gz").read_bytes())
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert decompressed.count(b"\r\nWARC-Date: 2024-01-02T00:00:00Z\r\n") == len(data)


def test_uncommitted_task_output_is_ignored_and_archives_are_not_overwritten(
    spark, tmp_path
):
    pages = frame(spark, [(1, "a", "x"), (1, "a", "x"), (None, "b", "y")], PAGE_SCHEMA)
    write_warc(pages, str(tmp_path))
    (tmp_path / ".part-000000.warc.gz.lost.draft").write_bytes(resource(b"unfinished"))
    assert rows(read_warc(spark, str(tmp_path)), "url") == [("a",), ("a",), ("b",)]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(
        frame(spark, [], f"{PAGE_SCHEMA}, payload int, digest int"), str(tmp_path)
    )
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_generated_pages_match_reference_sql(spark, tables):
    assert_same_table(
        archived_pages(spark, tables), run_reference_sql(tables, ARCHIVED_PAGES)
    )
