"""Read and write indexed WARC archives.

Writing an archive also creates a Parquet index of each record's file, offset, length, URL and
digest. Readers can filter the index with any DataFrame operation. The selected records are sorted
by file and offset, and nearby records are coalesced into a single byte-range read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm import task_files, warc_format
from playmart.llm.documents import text_bytes
from playmart.llm.tasks import Batches, map_batches, checkpoint_and_free_shuffles
from playmart.operators.joins import lookup_join
from playmart.storage import files
from playmart.storage.scratch import release

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "refers_to_record": pa.string(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_METADATA_FIELDS,
    }
)
RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})

_BYTES_PER_READ = 8 * 2**20
_BYTES_PER_TASK = 64 * 2**20
_INDEX_ROWS_PER_BATCH = 10_000


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 2**30,
    captured_at: datetime | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new `folder` and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID becomes a response record, and the rest become revisit records that refer to it. All other
    pages are written as responses.

    Null HTML becomes an empty payload, and long pages are not truncated. Null URLs are written as
    `about:blank`; spaces and control characters in URLs are percent-encoded. Null IDs sort lowest.
    Rows tied for the largest ID are all written as responses, and duplicate rows produce duplicate
    records. Empty input produces an empty index. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in _rows(batch))
        records = (_serialize_page(row, date, gzip_level) for row in rows)
        return _batch_index_entries(_write_files(records, folder, date, max_file_bytes))

    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = checkpoint_and_free_shuffles(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    pages_with_originals = lookup_join(hashed_pages, originals, "content", "left").drop(
        "content", "copies"
    )
    map_batches(
        pages_with_originals, write_records, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    release(originals)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `write_archive` wrote to `folder`, using `INDEX_SCHEMA`."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index externally written `.warc.gz` files under `folder` in a single pass."""
    folder = files.qualify_path(spark, folder)

    def index_file(name: str) -> Iterator[dict]:
        with task_files.open_file(folder, name) as archive:
            for offset, length, record in warc_format.scan_records(archive):
                yield {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    **_extract_metadata(record),
                }

    def scan_files(batches: Batches) -> Batches:
        names = (
            path[len(folder) + 1 :]
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        return _batch_index_entries(chain.from_iterable(map(index_file, names)))

    archive_files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    return map_batches(
        archive_files.select("path"), scan_files, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame, folder: str, max_gap: int = 2**16) -> DataFrame:
    """Read the records referenced by `index_df` into a DataFrame with `RECORD_SCHEMA`.

    Records at most `max_gap` bytes apart are fetched in one read. All values come from the archive:
    response digests are recomputed, and revisit payloads are empty. Duplicate index rows produce
    duplicate records, and rows with a null file, offset or length are skipped. A corrupt record
    fails the job.
    """
    spark = index_df.sparkSession
    folder = files.qualify_path(spark, folder)

    def fetch_records(batches: Batches) -> Batches:
        for batch in batches:
            for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                byte_ranges = [
                    (row["offset"], row["offset"] + row["length"]) for row in rows
                ]
                with task_files.open_file(folder, name) as archive:
                    for range_group in coalesce_ranges(
                        byte_ranges, max_gap, _BYTES_PER_READ
                    ):
                        yield _read_range(archive, range_group)

    locations = checkpoint_and_free_shuffles(
        index_df.select("file", "offset", "length").dropna()
    )
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    sort_cols = ["file", "offset"]
    sorted_locations = locations.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_locations, fetch_records, from_arrow_schema(RECORD_SCHEMA)
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) ranges into reads. Only single-range reads can exceed `max_bytes`."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _read_range(
    archive: pa.NativeFile, ranges: Sequence[tuple[int, int]]
) -> pa.RecordBatch:
    read_start, read_end = ranges[0][0], ranges[-1][1]
    content = archive.read_at(read_end - read_start, read_start)
    records = (
        warc_format.deserialize_record(content[start - read_start : end - read_start])
        for start, end in ranges
    )
    rows = [
        {**_extract_metadata(record), "payload": record.payload} for record in records
    ]
    return pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _extract_metadata(record: warc_format.Record) -> dict:
    get_header = record.headers.get
    is_revisit = get_header("warc-type") == "revisit"
    return {
        "page_id": get_header("page-id") and int(get_header("page-id")),
        "url": get_header("warc-target-uri"),
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_digest": (
            warc_format.parse_digest_header(get_header("warc-payload-digest"))
            if is_revisit
            else sha1(record.payload).hexdigest()
        ),
    }


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts, converting in chunks to avoid copying the whole batch at once."""
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(*key_parts: object) -> str:
    """Build a deterministic ID, so a revisit can refer to its response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _serialize_page(page: dict, date: str, gzip_level: int) -> tuple[dict, bytes]:
    """Return a page's index entry (without file, offset or length) and its compressed record."""
    payload = page["payload"]
    original = page["original"]
    digest = sha1(payload).hexdigest()
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    entry = {
        "page_id": page["page_id"],
        "url": _encode_target_uri(page["url"]),
        "record_type": "revisit" if is_revisit else "response",
        "record_id": _record_id(page["page_id"], page["url"], digest),
        "payload_digest": digest,
    }
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": entry["url"],
        "WARC-Payload-Digest": warc_format.format_digest_header(digest),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        entry["refers_to_record"] = _record_id(
            original["page_id"], original["url"], digest
        )
        headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": entry["refers_to_record"],
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    block = warc_format.build_http_headers(len(payload)) + (
        b"" if is_revisit else payload
    )
    return entry, warc_format.serialize_record(headers, block, gzip_level)


def _write_files(
    records: Iterator[tuple[dict, bytes]], folder: str, date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write records, rolling over to a new file at `max_file_bytes`, and yield their index entries."""
    for file_index, first_record in zip(count(), records):
        name = task_files.attempt_file_name(file_index, "warc.gz")
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(folder, name),
            "WARC-Date": date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        with task_files.create(folder, name) as archive:
            offset = archive.write(
                warc_format.serialize_record(
                    warcinfo_headers, b"software: playmart\r\n", 1
                )
            )
            for entry, gzip_member in chain([first_record], records):
                yield {
                    "file": name,
                    "offset": offset,
                    "length": len(gzip_member),
                    **entry,
                }
                offset += archive.write(gzip_member)
                if offset >= max_file_bytes:
                    break


def _batch_index_entries(entries: Iterable[dict]) -> Batches:
    groups = groupby(enumerate(entries), lambda pair: pair[0] // _INDEX_ROWS_PER_BATCH)
    for _, group in groups:
        yield pa.RecordBatch.from_pylist([entry for _, entry in group], INDEX_SCHEMA)
