"""Remove all repeated passages from a corpus using a distributed, bucketed suffix sort.

Spark builds the first level of q-gram buckets by assigning each text window to the bucket of its
anchor q-gram. Singleton buckets need no further work, which rules out most of a corpus without
shuffling any text, and identical members are deduplicated by their 128-bit digest. Tasks then sort
the suffixes of the remaining buckets by bucket-pointer refinement. A bucket too large for one task,
such as that of a passage found in a million different contexts, is rebucketed by longer q-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from playmart.llm.anchors import split_into_chunks
from playmart.llm.arrays import flatten_binary, find_true_runs
from playmart.llm.documents import document_key, text_bytes, join_by_document_key
from playmart.llm.suffix_array import find_repeated_windows
from playmart.llm.tasks import (
    Batches,
    make_arrow_udf,
    split_ranges_by_size,
    map_batches,
    checkpoint_and_free_shuffles,
    whole_groups,
)
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import release

MAX_WINDOW = 2**16
# Bytes of text per vectorized batch, sized to keep the working set in the CPU cache.
_TEXT_BYTES_PER_BATCH = 2**17
_CHUNK_SCHEMA = "key binary, start bigint, length bigint, anchor bigint, periodic boolean, digest binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 400, max_bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove all repeated passages, adding `removed_spans`, `kept_bytes` and `kept_text`.

    A UTF-8 byte is removed if it lies in a substring of `window` bytes that also occurs elsewhere
    in the input, in the same or another document, overlapping or not. All occurrences are removed,
    and substrings never cross documents. Spans are the maximal removed ranges as (`start`,
    exclusive `end`). They may split a character, which then appears as U+FFFD in `kept_text`.
    `max_bucket_bytes` bounds memory per task and does not affect the result.

    Null text is treated as empty, texts shorter than `window` are unchanged, and long texts are
    processed in full. A duplicate row counts as a second occurrence. IDs, including nulls, do not
    affect the result. Empty input yields empty output. Existing output columns are replaced.
    """
    docs_with_spans = join_by_document_key(
        docs, find_repeated_spans(docs, window, max_bucket_bytes)
    )
    spans = col("removed_spans")
    remove_spans_udf = make_arrow_udf(docs.sparkSession, _cut_out, "binary")
    kept_bytes = coalesce(
        remove_spans_udf(when(spans.isNotNull(), text_bytes()), spans), text_bytes()
    )
    return docs_with_spans.withColumns(
        {"kept_bytes": kept_bytes, "removed_spans": coalesce(spans, array())}
    ).withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))


def find_repeated_spans(
    docs: DataFrame, window: int = 400, max_bucket_bytes: int = 2**19
) -> DataFrame:
    """Return `key` and `removed_spans` for each document `remove_repeated_passages` shortens."""
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 2 to {MAX_WINDOW} bytes")
    # At the final q-gram length, each bucket holds a single string and cannot be oversized.
    gram_lengths = sorted({max(window // 4, 1), window - window // 16, window})
    texts = docs.select(document_key().alias("key"), text_bytes().alias("body"))
    spans = _find_repeated_window_spans(texts, window, gram_lengths, max_bucket_bytes)
    merge_spans_udf = make_arrow_udf(
        docs.sparkSession, _merge, "array<struct<start: bigint, end: bigint>>"
    )
    spans_by_key = spans.groupBy("key").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    merged = checkpoint_and_free_shuffles(
        spans_by_key.select("key", merge_spans_udf("spans").alias("removed_spans"))
    )
    release(spans)
    return merged


def _find_repeated_window_spans(
    texts: DataFrame, window: int, gram_lengths: Sequence[int], max_bytes: int
) -> DataFrame:
    """Return the spans (`key`, `start`, `end`) of repeated windows in `texts` (`key`, `body`)."""
    chunks = _find_candidate_chunks(texts, window, gram_lengths[0])
    distinct_chunks = checkpoint_and_free_shuffles(
        chunks.groupBy("anchor", "digest", "length").agg(
            count("*").alias("copies"),
            bool_or("periodic").alias("periodic"),
            F.min(struct("key", "start")).alias("sample"),
        )
    )
    members = checkpoint_and_free_shuffles(
        _fetch_bucket_members(texts, distinct_chunks)
    )
    is_oversized = (col("bucket_bytes") > max_bytes) & lit(len(gram_lengths) > 1)
    span_dfs = [
        distinct_chunks.filter("copies > 1").selectExpr(
            "digest AS key", "0L AS start", "length AS end"
        ),
        _refine_buckets(members.filter(~is_oversized), window),
    ]
    if not members.filter(is_oversized).isEmpty():
        span_dfs.append(
            _find_repeated_window_spans(
                members.filter(is_oversized), window, gram_lengths[1:], max_bytes
            )
        )
    spans_by_digest = (
        union_all(span_dfs)
        .groupBy(col("key").alias("digest"))
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    spans = checkpoint_and_free_shuffles(
        lookup_join(chunks, spans_by_digest, "digest")
        .selectExpr("key", "start", "explode(spans) AS span")
        .selectExpr("key", "start + span.start AS start", "start + span.end AS end")
    )
    release(chunks, distinct_chunks, members, *span_dfs[2:])
    return spans


def _find_candidate_chunks(
    texts: DataFrame, window: int, gram_length: int
) -> DataFrame:
    """Return the offsets and digests of chunks whose anchor occurs more than once."""

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            if sub_batches := list(_chunk_batch(batch, window, gram_length)):
                yield pa.concat_batches(sub_batches)

    chunks = checkpoint_and_free_shuffles(
        map_batches(texts.select("key", "body"), chunk_batches, _CHUNK_SCHEMA)
    )
    buckets = chunks.groupBy("anchor").agg(
        expr("count(*) > 1 OR any(periodic) AS shared")
    )
    candidates = checkpoint_and_free_shuffles(
        lookup_join(chunks, buckets.filter("shared").select("anchor"), "anchor")
    )
    release(chunks)
    return candidates


def _chunk_batch(
    batch: pa.RecordBatch, window: int, gram_length: int
) -> Iterator[pa.RecordBatch]:
    """Chunk texts in sub-batches, splitting long texts into parts that overlap by `window - 1`."""
    data, bounds = flatten_binary(batch["body"])
    parts = [
        (
            row,
            start - low,
            data[start : min(start + _TEXT_BYTES_PER_BATCH + window - 1, high)],
        )
        for row, (low, high) in enumerate(zip(bounds.tolist(), bounds[1:].tolist()))
        for start in range(low, high - window + 1, _TEXT_BYTES_PER_BATCH)
    ]
    for first, stop in split_ranges_by_size(
        [len(body) for _, _, body in parts], _TEXT_BYTES_PER_BATCH
    ):
        rows, offsets, bodies = zip(*parts[first:stop])
        part_data = np.concatenate(bodies)
        part_bounds = np.cumsum([0, *map(len, bodies)])
        chunks = split_into_chunks(part_data, part_bounds, window, gram_length)
        starts, content = part_bounds[chunks.text] + chunks.start, part_data.tobytes()
        byte_ranges = zip(starts.tolist(), (starts + chunks.length).tolist())
        yield pa.record_batch(
            {
                "key": batch["key"].take(np.array(rows)[chunks.text]),
                "start": np.array(offsets)[chunks.text] + chunks.start,
                "length": chunks.length,
                "anchor": chunks.anchor,
                "periodic": chunks.periodic,
                "digest": [
                    blake2b(content[a:b], digest_size=16).digest()
                    for a, b in byte_ranges
                ],
            }
        )


def _fetch_bucket_members(texts: DataFrame, distinct_chunks: DataFrame) -> DataFrame:
    """Fetch the bytes of each distinct chunk in an unresolved bucket, with its digest as `key`."""

    def extract_chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            bounds = flatten_binary(batch["body"])[1]
            for first, stop in split_ranges_by_size(
                np.diff(bounds), 16 * _TEXT_BYTES_PER_BATCH
            ):
                yield _extract_chunks(batch.slice(first, stop - first))

    buckets = distinct_chunks.groupBy("anchor").agg(
        F.sum("length").alias("bucket_bytes"),
        expr("(count(*) > 1 OR any(periodic)) AND min(copies) = 1 AS undecided"),
    )
    chunk = struct("sample.start", "length", "digest", "anchor", "bucket_bytes")
    chunks_by_key = (
        lookup_join(distinct_chunks, buckets.filter("undecided"), "anchor")
        .groupBy("sample.key")
        .agg(collect_list(chunk).alias("pieces"))
    )
    texts_with_chunks = (
        texts.select("key", "body").dropDuplicates(["key"]).join(chunks_by_key, "key")
    )
    schema = "key binary, body binary, anchor bigint, bucket_bytes bigint"
    return map_batches(texts_with_chunks, extract_chunk_batches, schema)


def _extract_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = flatten_binary(batch["body"])
    start, length, digest, anchor, bucket_bytes = batch["pieces"].flatten().flatten()
    starts = np.repeat(bounds[:-1], batch["pieces"].value_lengths()) + start.to_numpy()
    byte_ranges = zip(starts.tolist(), (starts + length.to_numpy()).tolist())
    content = data.tobytes()
    body = pa.array([content[a:b] for a, b in byte_ranges], pa.binary())
    return pa.record_batch(
        {"key": digest, "body": body, "anchor": anchor, "bucket_bytes": bucket_bytes}
    )


def _refine_buckets(members: DataFrame, window: int) -> DataFrame:
    """Suffix-sort complete buckets and return the repeated spans of their members."""

    def refine_buckets(batches: Batches) -> Batches:
        for rows, bucket_bounds in whole_groups(batches, "anchor"):
            sizes = np.diff(flatten_binary(rows["body"])[1][bucket_bounds])
            for first, stop in split_ranges_by_size(sizes, _TEXT_BYTES_PER_BATCH):
                sub_batch = rows.slice(
                    bucket_bounds[first], bucket_bounds[stop] - bucket_bounds[first]
                )
                data, bounds = flatten_binary(sub_batch["body"])
                starts, stops = find_true_runs(
                    find_repeated_windows(data, bounds, window)
                )
                row_indices = np.searchsorted(bounds, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "key": sub_batch["key"].take(row_indices),
                        "start": starts - bounds[row_indices],
                        "end": stops - bounds[row_indices] + window - 1,
                    }
                )

    buckets = (
        members.drop("bucket_bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(buckets, refine_buckets, "key binary, start bigint, end bigint")


def _merge(span_lists: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each list."""

    def merge_intervals(spans: list[list[int]]) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        return merged

    return pa.array(
        [merge_intervals(spans.as_py()) for spans in span_lists], _SPAN_LIST_TYPE
    )


def _cut_out(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Remove sorted, disjoint spans from each text, returning null where the span list is null."""

    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        starts, ends = ([span[bound] for span in spans] for bound in ("start", "end"))
        return b"".join(
            text[low:high] for low, high in zip([0, *ends], [*starts, None])
        )

    pairs = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [spans and remove_from_text(text, spans) for text, spans in pairs], pa.binary()
    )
