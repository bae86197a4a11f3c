"""Set similarity search using MinHash LSH for candidates, followed by exact verification."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    bit_xor,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from playmart.operators.frames import union_all
from playmart.operators.joins import broadcast_or_salted_join, lookup_join
from playmart.operators.pairs import candidate_pairs, chunk_groups
from playmart.operators.sizing import task_count_by_size
from playmart.storage.scratch import materialize, materialize_in_passes

# Sets are compared in chunks of this many elements.
PIECE_SIZE = 4_096
# Assumed similarity of unrelated sets sharing only common elements, as a fraction of the threshold.
BASELINE_SIMILARITY = 0.4
# Maximum number of bands on disk at once, regardless of how many the input requires.
BANDS_PER_PASS = 128
# Number of 64-bit words in each set's bitmap, in which every element sets one bit.
BITMAP_WORDS = 4
_KEYS_PER_TASK = 500_000


class LshBandConfig(NamedTuple):
    """LSH layout: `short_bands` bands of `hashes` hashes and `long_bands` of `hashes + 1`."""

    hashes: int
    short_bands: int
    long_bands: int

    @property
    def bands(self) -> range:
        """The 1-based band numbers, with short bands first."""
        return range(1, self.short_bands + self.long_bands + 1)


def find_similar_sets(
    rows: DataFrame, threshold: float, min_size: int = 1, recall: float = 0.98
) -> DataFrame:
    """Find owner pairs `a < b` with Jaccard similarity >= `threshold` in (owner, element) rows.

    `shared` and `similarity` are exact. Identical sets are always found. Pairs at the threshold are
    found with probability `recall`, and more similar pairs with higher probability.
    """
    members = materialize(rows.toDF("owner", "element").dropna().distinct())
    digest = struct(*(bit_xor(xxhash64(lit(seed), "element")) for seed in (0, 1)))
    sets = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), digest.alias("digest"))
        .filter(col("size") >= min_size)
    )
    # Duplicate sets would collide in every band, so search only one representative of each.
    representatives = sets.groupBy("size", "digest").agg(F.min("owner").alias("first"))
    owners = materialize(
        lookup_join(sets, representatives, ["size", "digest"]).drop("digest")
    )
    unique_sets = owners.filter("owner = first").select("owner", "size")
    search_members = materialize(lookup_join(members, unique_sets, "owner"))

    config = choose_band_config(unique_sets.count(), threshold, recall)
    num_passes = math.ceil(len(config.bands) / BANDS_PER_PASS)
    num_tasks = max(
        task_count_by_size(members),
        unique_sets.count() * BANDS_PER_PASS // _KEYS_PER_TASK,
    )

    def find_candidates_for_pass(pass_index: int) -> DataFrame:
        candidates = find_lsh_candidates(
            search_members, config, num_tasks, config.bands[pass_index::num_passes]
        )
        return (
            candidates.filter(_may_reach(threshold))
            .selectExpr("a.owner AS a", "b.owner AS b", "a.size + b.size AS sizes")
            .distinct()
        )

    all_candidates = materialize_in_passes(
        rows.sparkSession, num_passes, find_candidates_for_pass
    ).distinct()
    matches = _measure(all_candidates, search_members).filter(
        col("similarity") >= threshold
    )
    for side in "ab":
        owner_lookup = owners.select(col("first").alias(side), "owner")
        matches = (
            lookup_join(matches, owner_lookup, side)
            .drop(side)
            .withColumnRenamed("owner", side)
        )

    owner_sets = owners.select("first", struct("owner", "size").alias("set"))
    identical_pairs = candidate_pairs(owner_sets, ["first"], "set").selectExpr(
        "a.owner AS a", "b.owner AS b", "a.size AS shared", "1d AS similarity"
    )
    ordered = matches.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "shared", "similarity"
    )
    return ordered.unionByName(identical_pairs)


def choose_band_config(num_sets: int, threshold: float, recall: float) -> LshBandConfig:
    """Choose bands that meet `recall` with about one false positive per set and band.

    The candidate count then scales with sets times bands, or num_sets^1.43 at a threshold of 0.5,
    rather than quadratically as it does with a fixed band length.
    """
    threshold = min(threshold, 0.99)
    band_length = max(
        math.log(max(num_sets, 1)) / -math.log(BASELINE_SIMILARITY * threshold), 1
    )
    hashes = math.floor(band_length)
    long_fraction = band_length % 1
    num_short, num_long = (
        math.log1p(-recall) / math.log1p(-(threshold**n)) for n in (hashes, hashes + 1)
    )
    return LshBandConfig(
        hashes,
        math.ceil(num_short * (1 - long_fraction)),
        math.ceil(num_long * long_fraction),
    )


def find_lsh_candidates(
    members: DataFrame, shape: LshBandConfig, num_tasks: int, bands: range | None = None
) -> DataFrame:
    """Return set pairs `a < b` from (owner, element, size) rows, once per band they collide in.

    Each side is a struct of the set's size, owner and bitmap words. `bands` defaults to all bands.
    """
    bands = bands or shape.bands
    hashed = members.withColumn("element", xxhash64("element"))
    band_expr = f"explode(sequence({bands[0]}, {bands[-1]}, {bands.step})) AS band"
    extra_hash, *min_hashes = (
        F.min(xxhash64("element", "band", lit(n))) for n in range(shape.hashes + 1)
    )
    key = xxhash64(
        *min_hashes, when(col("band") > shape.short_bands, extra_hash)
    ).alias("key")
    # A single-chunk set is aggregated in one task; only larger sets shuffle partial MinHash values.
    is_single_chunk = col("size") <= PIECE_SIZE
    chunk_id = pmod(F.hash("element"), ceil(col("size") / PIECE_SIZE))
    band_keys = union_all(
        df.selectExpr("*", band_expr).groupBy("owner", "band").agg(key).drop("band")
        for df in (
            hashed.filter(is_single_chunk).repartition(num_tasks, "owner"),
            hashed.filter(~is_single_chunk).repartition(num_tasks, "owner", chunk_id),
        )
    )
    collisions = (
        band_keys.repartition(num_tasks, "key")
        .withColumn("sets", count("*").over(Window.partitionBy("key")))
        .filter("sets > 1")
        .drop("sets")
    )
    bitmaps = materialize(_build_bitmaps(hashed))
    enriched = broadcast_or_salted_join(materialize(collisions), bitmaps, ["owner"])
    return candidate_pairs(
        enriched.withColumn("set", struct(*bitmaps.columns)), ["key"], "set"
    )


def _build_bitmaps(hashed: DataFrame) -> DataFrame:
    word_index = pmod(shiftright("element", 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(element & 63))")
    bitmap = (
        bit_or(when(word_index == n, bit_mask).otherwise(0)).alias(f"word_{n}")
        for n in range(BITMAP_WORDS)
    )
    return hashed.groupBy("size", "owner").agg(*bitmap)


def _may_reach(threshold: float) -> Column:
    """Return a predicate that prunes only pairs whose similarity cannot reach `threshold`.

    Each differing bitmap bit implies at least one element that is in only one of the two sets.
    """
    hamming = expr(
        " + ".join(f"bit_count(a.word_{n} ^ b.word_{n})" for n in range(BITMAP_WORDS))
    )
    smaller, larger = col("a.size"), col("b.size")
    upper_bound = (smaller + larger - hamming) / (smaller + larger + hamming)
    return (smaller >= threshold * larger) & (upper_bound >= threshold)


def _measure(pairs: DataFrame, members: DataFrame) -> DataFrame:
    chunks = chunk_groups(members, ["owner"], "element", PIECE_SIZE).select(
        "owner", "items"
    )
    for side in "ab":
        pairs = lookup_join(pairs, chunks.toDF(side, f"items_{side}"), side)
    return (
        pairs.groupBy("a", "b", "sizes")
        .agg(F.sum(size(array_intersect("items_a", "items_b"))).alias("shared"))
        .selectExpr("a", "b", "shared", "shared / (sizes - shared) AS similarity")
    )
