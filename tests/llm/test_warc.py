"""Test WARC archives: lossless round trips, indexing and range reads."""

import gzip
import re
from hashlib import sha1

import pyarrow as pa
import pytest

from playmart.llm import warc, warc_format
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    generate_text,
    table,
    with_conflicting_columns,
)

# Synthetic data, including a page that mimics a WARC record and a URL with an injected header.
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *[(n, f"https://example.org/{n}", LARGE) for n in (1, 7, 7, 3)],
    (None, "https://example.org/none", LARGE),
    *[(n, f"https://example.org/{n}", SMALL) for n in (10, 11)],
    (12, None, None),
    (13, "https://example.org/ü b\r\nWARC-Type: x", ""),
    (14, "https://example.org/14", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (15, "https://example.org/15", generate_text(100_000, 1)),
    *[(n, f"https://example.org/{n}", generate_text(200, n)) for n in range(20, 50)],
]


def page_table(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my crawl"
    pages = with_conflicting_columns(
        page_table(spark, PAGES), "payload", "content", "original", "offset"
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        return archive_dir, warc.write_archive(
            pages, str(archive_dir), max_file_bytes=6000
        )


def test_pages_round_trip_and_large_duplicates_become_revisits(archive):
    archive_dir, index = archive
    records = warc.read_records(index, str(archive_dir)).collect()
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    resolved = [
        (row, responses[row.refers_to_record or row.record_id]) for row in records
    ]
    assert_rows(
        [
            (row.page_id, bytes(response.payload), row.payload_digest)
            for row, response in resolved
        ],
        [
            (n, (html or "").encode(), sha1((html or "").encode()).hexdigest())
            for n, _, html in PAGES
        ],
    )
    revisits = [
        (row.page_id, response.page_id, bytes(row.payload))
        for row, response in resolved
        if row.record_type == "revisit"
    ]
    assert_rows(revisits, [(1, 7, b""), (3, 7, b""), (None, 7, b"")])
    urls = {row.page_id: row.url for row in records}
    assert (urls[12], urls[13]) == (
        "about:blank",
        "https://example.org/ü%20b%0D%0AWARC-Type:%20x",
    )


def test_each_index_entry_points_to_one_standard_gzip_member(archive):
    archive_dir, index = archive
    entries = index.collect()
    assert len({entry.file for entry in entries}) > 3
    for entry in entries:
        member = (archive_dir / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: " + entry.record_type.encode()
        )
        assert f"WARC-Target-URI: {entry.url}\r\n".encode() in header
        assert re.search(rb"WARC-Date: [\d-]{10}T[\d:]{8}Z", header)
        assert (
            block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_scanning_archives_rebuilds_same_index(spark, archive):
    archive_dir, index = archive
    rebuilt_index = warc.index_archives(spark, str(archive_dir))
    assert_rows(rebuilt_index.filter("record_type != 'warcinfo'"), index.collect())


def test_only_selected_records_are_parsed(spark, tmp_path):
    archive_dir = tmp_path / "crawl"
    index = warc.write_archive(page_table(spark, PAGES[-30:]), str(archive_dir))
    corrupt_entry = index.filter("page_id = 30").first()
    # Intentionally corrupt one record.
    with open(archive_dir / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damaged")
    valid_records = warc.read_records(index.filter("page_id % 2 = 1"), str(archive_dir))
    assert sorted(row.page_id for row in valid_records.collect()) == list(
        range(21, 50, 2)
    )
    with pytest.raises(Exception, match="damaged WARC record"):
        warc.read_records(index, str(archive_dir)).collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [
        (0, 10),
        (10, 20),
        (10, 20),
        (25, 30),
        (36, 40),
        (40, 90),
        (90, 500),
        (500, 501),
    ]
    reads = list(warc.coalesce_ranges(ranges, max_gap=5, max_bytes=60))
    assert reads == [ranges[:4], ranges[4:6], ranges[6:7], ranges[7:]]


def test_rejects_truncated_archive():
    member = warc_format.serialize_record({"WARC-Type": "resource"}, b"content", 1)
    assert [
        r.payload for *_, r in warc_format.scan_records(pa.BufferReader(member * 2))
    ] == [b"content"] * 2
    with pytest.raises(ValueError, match="cut off"):
        list(warc_format.scan_records(pa.BufferReader(member + member[:-3])))


def test_empty_table(spark, tmp_path):
    index = warc.write_archive(page_table(spark, []), f"{tmp_path}/crawl")
    assert warc.read_records(index, f"{tmp_path}/crawl").collect() == []
