"""Near-duplicate document detection based on the Hamming distance between SimHash fingerprints.

When fingerprints are split into bit blocks, two within distance r differ in at most r blocks.
Building one hash table per combination of blocks therefore finds every matching pair (Manku et al.,
"Detecting near-duplicates for web crawling", 2007). Comparisons within a bucket are bit-sliced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from playmart.llm.arrays import merge_components
from playmart.llm.bit_slices import find_pairs_within_radius
from playmart.llm.documents import document_key, unique_column_name, text_bytes
from playmart.llm.neighbours import TILE_KEYS, assign_tiles, assign_component_ids
from playmart.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    checkpoint_and_free_shuffles,
    whole_groups,
)
from playmart.operators.joins import lookup_join

HASH_SEED = 42
# Add hash tables until the expected number of random collisions per bucket is at most this value.
_CHANCE_NEIGHBOURS = 1024
_MAX_TABLES = 256
_SHINGLES_PER_BATCH = 2**16 - 1


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    stripe_size: int = 8192,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` (bigint) and `component_id` of each row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the shingles, counting duplicates; ties give 0.
    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest document ID in the connected component.

    Text with fewer than `shingle_words` words forms a single shingle. Null, empty and blank texts
    get fingerprint 0, which is clustered like any other. Long texts are not truncated, and
    duplicate rows are preserved. `component_id` is null only if all IDs in the component are null.
    Empty input returns no rows. Other columns are ignored.
    """
    components = _assign_components(docs, shingle_words, max_distance, stripe_size)
    return components.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    stripe_size: int = 8192,
) -> DataFrame:
    """Deduplicate to exactly one row per `cluster_by_simhash` component, keeping the smallest ID."""
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance, stripe_size)
        .filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("key").alias(key_col))
        .select(key_col)
    )
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(checkpoint_and_free_shuffles(canonical_keys), key_col)
    )
    return deduplicated.drop(key_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def build_table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build unsigned bit masks so that fingerprints within `max_distance` match on at least one."""
    target_bits = math.log2(max(num_fingerprints / _CHANCE_NEIGHBOURS, 1))
    num_blocks = max_distance + 1
    while (
        64 * (num_blocks - max_distance) // num_blocks < target_bits
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        2 ** (64 * (i + 1) // num_blocks) - 2 ** (64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    return [
        sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, stripe_size: int
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `node` (its fingerprint), `root` and `component_id`."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError("shingles need a word, and max_distance must be from 0 to 63")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = make_arrow_udf(docs.sparkSession, compute_fingerprints, "bigint")(
        text_bytes()
    )
    hashed_docs = checkpoint_and_free_shuffles(
        docs.select(
            "doc_id", document_key().alias("key"), fingerprint_col.alias("node")
        )
    )
    nodes = checkpoint_and_free_shuffles(
        hashed_docs.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = assign_component_ids(
        nodes, link_fingerprints(nodes, max_distance, stripe_size)
    )
    return lookup_join(hashed_docs, components, "node")


def link_fingerprints(
    nodes: DataFrame, max_distance: int, stripe_size: int
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connectivity as all pairs within `max_distance`."""

    def compare_fingerprints(batches: Batches) -> Batches:
        for batch, bounds in whole_groups(batches, *TILE_KEYS):
            fingerprints = batch["node"].to_numpy()
            unique_nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(unique_nodes))
            for left, right in _find_similar_pairs(
                fingerprints, batch["side"].to_numpy(), bounds, max_distance
            ):
                roots = merge_components(roots, node_indices[left], node_indices[right])
            edges = pa.record_batch({"node": unique_nodes, "root": unique_nodes[roots]})
            yield edges.filter(unique_nodes != unique_nodes[roots])

    masks = (
        np.array(build_table_masks(nodes.count(), max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    bucketed_nodes = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    tiles = assign_tiles(bucketed_nodes, stripe_size)
    return map_batches(tiles, compare_fingerprints, "node bigint, root bigint")


def _find_similar_pairs(
    fingerprints: np.ndarray, sides: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row with the subsequent rows in its stripe, or with its tile's second stripe."""
    tile_sizes = np.diff(bounds)
    tile_ends = np.repeat(bounds[1:], tile_sizes)
    second_stripe_starts = tile_ends - np.repeat(
        np.add.reduceat(sides > 0, bounds[:-1]), tile_sizes
    )
    candidate_starts = np.select(
        [sides == 0, sides < 0],
        [np.arange(len(sides)) + 1, second_stripe_starts],
        tile_ends,
    )
    return find_pairs_within_radius(
        fingerprints.view(np.uint64), candidate_starts, tile_ends, max_distance
    )
