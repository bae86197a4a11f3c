"""Line-level deduplication: keep boilerplate shared by many documents in only one of them.

Only line hashes are sorted. They are range-partitioned by hash, document and position, which avoids
skew even if a line appears in every document. Each task streams through its partition, keeping
first occurrences. The result is a compressed bitmap per document rather than text.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    size,
    when,
    zeroifnull,
)

from playmart.llm.arrays import run_start_mask
from playmart.llm.documents import document_key, text_bytes, join_by_document_key
from playmart.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    checkpoint_and_free_shuffles,
)
from playmart.storage.scratch import release

_LINE_SCHEMA = "high bigint, low bigint, document bigint, key binary, position int"
_RAW_DEFLATE_WBITS = -15


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return `key`, `keep_bitmap` and `n_dropped` for documents `drop_duplicate_lines` shortens.

    A bitmap has one bit per line, most significant bit first, compressed as raw deflate. Lines past
    the end of the bitmap are kept.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    sort_keys = ["high", "low", desc("document"), "position"]
    lines = checkpoint_and_free_shuffles(_hash_lines(docs, min_chars))
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    first_pass = checkpoint_and_free_shuffles(
        _find_duplicate_lines(sorted_lines, min_documents, whole_runs=False)
    )
    release(lines)
    # A partition's first and last hash each leave at most `min_documents` documents unresolved.
    unresolved = (
        first_pass.filter("open")
        .drop("open")
        .repartition("high")
        .sortWithinPartitions(*sort_keys)
    )
    duplicates = first_pass.filter("NOT open").unionByName(
        _find_duplicate_lines(unresolved, min_documents, whole_runs=True)
    )
    encode_udf = make_arrow_udf(docs.sparkSession, encode_bitmaps, "binary")
    positions = duplicates.groupBy("key").agg(
        collect_set("position").alias("positions")
    )
    n_dropped = size("positions").cast("bigint").alias("n_dropped")
    bitmaps = checkpoint_and_free_shuffles(
        positions.select("key", encode_udf("positions").alias("keep_bitmap"), n_dropped)
    )
    release(first_pass)
    return bitmaps


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines, adding `kept_text`, `n_dropped` and `keep_bitmap` (null if all are kept).

    Lines are split on line feeds and compared by a 128-bit hash after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least `min_chars` code points that occurs under at least
    `min_documents` ids is kept only under the largest id, including any repeats in that document.

    A null or empty text is one empty line and gives an empty `kept_text`. Long texts are not
    truncated. Rows with the same id, including duplicates, count as one document, and null is the
    smallest id. Empty input returns no rows. Existing columns with the output names are replaced.
    """
    joined = join_by_document_key(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    )
    apply_udf = make_arrow_udf(docs.sparkSession, apply_bitmaps, "binary")
    deduped_text = apply_udf(
        when(col("keep_bitmap").isNotNull(), text_bytes()), "keep_bitmap"
    )
    kept_text = coalesce(deduped_text, text_bytes()).cast("string")
    return joined.withColumns(
        {"n_dropped": zeroifnull("n_dropped"), "kept_text": kept_text}
    )


def encode_bitmaps(dropped: pa.Array) -> pa.Array:
    """Encode lists of line positions to drop as compressed keep bitmaps."""
    bitmaps = []
    for positions in dropped.to_pylist():
        mask = np.ones((max(positions) // 8 + 1) * 8, bool)
        mask[positions] = False
        compressor = zlib.compressobj(wbits=_RAW_DEFLATE_WBITS, memLevel=1)
        bitmaps.append(
            compressor.compress(np.packbits(mask).tobytes()) + compressor.flush()
        )
    return pa.array(bitmaps, pa.binary())


def apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Filter each text's lines by its keep bitmap, returning null where the bitmap is null."""

    def filter_lines(text: bytes, bitmap: bytes) -> bytes:
        mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE_WBITS), np.uint8)
        )
        return b"\n".join(compress(text.split(b"\n"), chain(mask.tolist(), repeat(1))))

    pairs = zip(texts.to_pylist(), bitmaps.to_pylist())
    return pa.array(
        [bitmap and filter_lines(text, bitmap) for text, bitmap in pairs], pa.binary()
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Emit a `_LINE_SCHEMA` row per line of at least `min_chars`, hashed into `high` and `low`."""

    def hash_lines(batches: Batches) -> Batches:
        for batch in batches:
            digests, row_indices, positions = [], [], []
            for row_idx, text in enumerate(batch["text"]):
                lines = map(bytes.strip, text.as_py().lower().split(b"\n"))
                for position, line in enumerate(lines):
                    if len(line[: 4 * min_chars].decode(errors="replace")) >= min_chars:
                        digests.append(blake2b(line, digest_size=16).digest())
                        row_indices.append(row_idx)
                        positions.append(position)
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            doc_keys = batch.select(["document", "key"]).take(
                pa.array(row_indices, pa.int32())
            )
            columns = [high, low, *doc_keys.columns, pa.array(positions, pa.int32())]
            yield pa.record_batch(
                columns, ["high", "low", "document", "key", "position"]
            )

    texts = docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(-(2**63))).alias("document"),
        document_key().alias("key"),
        text_bytes().alias("text"),
    )
    return map_batches(texts, hash_lines, _LINE_SCHEMA)


def _find_duplicate_lines(
    lines: DataFrame, min_documents: int, whole_runs: bool
) -> DataFrame:
    """Scan sorted `lines` and return the duplicates to drop, plus unresolved lines flagged `open`.

    Unless `whole_runs` is set, a partition's first and last hash may span adjacent partitions. Only
    the first `min_documents` documents of such a run are unresolved; later ones are always dropped.
    """

    def with_open_flag(rows: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
        return rows.append_column("open", pa.array(np.full(len(rows), is_open)))

    def stream_lines(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            is_duplicate, is_unresolved = _classify_lines(rows, min_documents)
            yield with_open_flag(rows.filter(is_duplicate & ~is_unresolved), False)
            pending = [rows.filter(is_unresolved)]
        for rows in pending:
            if whole_runs:
                rows = rows.filter(_classify_lines(rows, min_documents)[0])
            yield with_open_flag(rows, not whole_runs)

    return map_batches(lines, stream_lines, f"{_LINE_SCHEMA}, open boolean")


def _classify_lines(
    rows: pa.RecordBatch, min_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicates in a sorted batch and the lines that depend on other rows."""
    new_hash = run_start_mask(rows["high"].to_numpy(), rows["low"].to_numpy())
    new_document = new_hash | run_start_mask(rows["document"].to_numpy())
    run = np.cumsum(new_hash) - 1
    document = np.cumsum(new_document)
    rank = document - document[new_hash][run]
    is_frequent = np.bincount(run[new_document])[run] >= min_documents
    return is_frequent & (rank > 0), ((run == 0) | (run == run[-1])) & (
        rank < min_documents
    )
