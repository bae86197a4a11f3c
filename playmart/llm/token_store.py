"""A tokenized corpus stored as one wavelet matrix per shard, searchable without decoding.

Shards are ordered by ascending `doc_id`. A Parquet manifest, written last, lists each shard and
its starting token position. All reads run as Spark jobs over this manifest.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64

from playmart.llm import task_files
from playmart.llm.arrays import flatten_binary
from playmart.llm.documents import text_bytes
from playmart.llm.encoding import Encoder, load_encoder
from playmart.llm.tasks import (
    Batches,
    split_ranges_by_size,
    map_batches,
    release_unused_memory,
    checkpoint_and_free_shuffles,
)
from playmart.llm.wavelet import WaveletMatrix, write_matrix
from playmart.operators.numbering import with_running_totals
from playmart.storage import files
from playmart.storage.scratch import release

_SHARD_SCHEMA = "file string, n_docs bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start bigint"
_TEXT_BYTES_PER_BATCH = 2**20
_TOKENS_PER_BATCH = 2**19
_SHARDS_PER_TASK = 2


class _TokenBatch(NamedTuple):
    """The IDs, token counts and concatenated tokens of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 2**23,
) -> TokenStore:
    """Tokenize each document, append `end_id`, and write to a new `folder` in `doc_id` order.

    `tokenizer_file` is a local `tokenizers` file whose contents are broadcast to the executors. The
    tokenizer adds no special tokens. Shards roll over at a document boundary shortly after reaching
    `shard_tokens` tokens.

    Null or empty text produces only `end_id`, and long texts are not truncated. Null IDs sort
    first, and rows with the same ID are ordered by text hash. Duplicate rows are preserved. Empty
    input produces a store with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shards(batches: Batches) -> Batches:
        token_batches = _encode_batches(
            batches, load_encoder(tokenizer_broadcast.value), end_id, shard_tokens
        )
        for shard_index, first_batch in zip(count(), token_batches):
            name = task_files.attempt_file_name(shard_index, "wm")
            yield _write_shard(
                _take_shard(chain([first_batch], token_batches), shard_tokens),
                folder,
                name,
            )

    # input_partition is only a tiebreaker, so heavily duplicated rows can span range partitions.
    sort_cols = ["doc_id", "text_hash", "input_partition"]
    texts = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text_bytes()).alias("text_hash"),
        spark_partition_id().alias("input_partition"),
        make_valid_utf8(text_bytes().cast("string")).alias("text"),
    )
    sorted_texts = (
        texts.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    shards = checkpoint_and_free_shuffles(
        map_batches(sorted_texts, write_shards, _SHARD_SCHEMA)
    )
    shards_with_offsets = with_running_totals(shards, ["file"], end=col("n_tokens"))
    manifest = shards_with_offsets.selectExpr(
        "file", "n_docs", "n_tokens", "end - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    release(shards)
    return TokenStore(spark, folder)


def _encode_batches(
    batches: Batches, encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[_TokenBatch]:
    for batch in batches:
        sizes = np.diff(flatten_binary(batch["text"])[1]) + 1
        for start, stop in split_ranges_by_size(
            sizes, min(_TEXT_BYTES_PER_BATCH, shard_tokens)
        ):
            ids, ends = encoder.encode(batch["text"][start:stop])
            ids = ids.astype(
                np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
            )
            doc_ids = batch["doc_id"].take(np.arange(start, stop))
            yield _TokenBatch(
                doc_ids, np.diff(ends, prepend=0) + 1, np.insert(ids, ends, end_id)
            )


def _take_shard(token_batches: Iterator[_TokenBatch], shard_tokens: int) -> _TokenBatch:
    shard_batches, num_tokens = [], 0
    for batch in token_batches:
        shard_batches.append(batch)
        num_tokens += len(batch.tokens)
        if num_tokens >= shard_tokens:
            break
    doc_ids, lengths, token_arrays = zip(*shard_batches)
    return _TokenBatch(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(token_arrays)
    )


def _write_shard(shard: _TokenBatch, folder: str, name: str) -> pa.RecordBatch:
    release_unused_memory()
    with task_files.create(folder, name) as out:
        write_matrix(
            out,
            shard.tokens,
            doc_ids=shard.doc_ids.fill_null(0).to_numpy(),
            doc_id_is_null=shard.doc_ids.is_null().to_numpy(zero_copy_only=False),
            doc_lengths=shard.lengths,
        )
    stats = {"n_docs": [len(shard.lengths)], "n_tokens": [len(shard.tokens)]}
    return pa.record_batch({"file": [name], **stats})


def _read_document_index(matrix: WaveletMatrix) -> tuple[pa.Array, np.ndarray]:
    """Return a shard's document IDs and document boundary offsets."""
    metadata = matrix.directory
    doc_ids = pa.array(metadata["doc_ids"], mask=metadata["doc_id_is_null"])
    return doc_ids, np.concatenate([[0], np.cumsum(metadata["doc_lengths"])])


class TokenStore:
    """Reader for `write_token_store` output. Positions are zero-based and global across shards."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, first token position (`start`) and token `ids`."""

        def decode_documents(matrix: WaveletMatrix, shard_start: int) -> Batches:
            (doc_ids, bounds), tokens = _read_document_index(
                matrix
            ), matrix.decode().view(np.int32)
            for start, stop in split_ranges_by_size(np.diff(bounds), _TOKENS_PER_BATCH):
                offsets = (bounds[start : stop + 1] - bounds[start]).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    offsets, tokens[bounds[start] : bounds[stop]]
                )
                doc_starts = shard_start + bounds[start:stop]
                yield pa.record_batch(
                    {"doc_id": doc_ids[start:stop], "start": doc_starts, "ids": ids}
                )

        return self._scan(
            self.manifest,
            decode_documents,
            "doc_id bigint, start bigint, ids array<int>",
        )

    def checksums(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids_crc32`.

        The checksum is computed over the decoded token IDs as little-endian 32-bit integers.
        """

        def compute_checksums(matrix: WaveletMatrix, shard_start: int) -> Batches:
            (doc_ids, bounds), tokens = _read_document_index(
                matrix
            ), matrix.decode().astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": [
                        zlib.crc32(tokens[start:stop])
                        for start, stop in pairwise(bounds)
                    ],
                }
            )

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        return self._scan(self.manifest, compute_checksums, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token` at each `position` in the range [`start`, `stop`)."""

        def read_tokens(matrix: WaveletMatrix, shard_start: int) -> Batches:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, len(matrix))
            )
            tokens = matrix.access(positions).view(np.int32)
            yield pa.record_batch(
                {"position": shard_start + positions, "token": tokens}
            )

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._scan(
            self.manifest.filter(overlaps), read_tokens, "position bigint, token int"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token` without decoding shards, omitting zero counts."""
        query_tokens = sorted(set(tokens))

        def count_tokens(matrix: WaveletMatrix, _: int) -> Batches:
            token_counts = pa.array(
                [matrix.count(token) for token in query_tokens], pa.int64()
            )
            yield pa.record_batch(
                {"token": pa.array(query_tokens, pa.int32()), "found": token_counts}
            )

        shard_counts = self._scan(
            self.manifest, count_tokens, "token int, found bigint"
        ).filter("found > 0")
        return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of `token`, with its `doc_id` and `offset` within the document."""

        def find_occurrences(matrix: WaveletMatrix, shard_start: int) -> Batches:
            (doc_ids, bounds), positions = _read_document_index(
                matrix
            ), matrix.positions(token)
            doc_indices = np.searchsorted(bounds, positions, "right") - 1
            yield pa.record_batch(
                {
                    "position": shard_start + positions,
                    "doc_id": doc_ids.take(doc_indices),
                    "offset": positions - bounds[doc_indices],
                }
            )

        return self._scan(
            self.manifest,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _scan(
        self,
        shards: DataFrame,
        reader: Callable[[WaveletMatrix, int], Batches],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def read_shards(batches: Batches) -> Batches:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with task_files.open_file(folder, shard["file"]) as file:
                    yield from reader(WaveletMatrix(file), shard["start"])

        parallelism = shards.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, shards.count() // _SHARDS_PER_TASK)
        return map_batches(
            shards.select("file", "start").repartition(num_partitions),
            read_shards,
            schema,
        )
