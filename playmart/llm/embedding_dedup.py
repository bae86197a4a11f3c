"""Find near-duplicate embeddings with Euclidean p-stable LSH, verified by exact cosine similarity.

Unit vectors with cosine similarity c are at distance sqrt(2 - 2c). Each hash table buckets them by
several Gaussian projections quantised into equal-width cells (Datar et al., "Locality-sensitive
hashing scheme based on p-stable distributions", 2004). Only vectors in one bucket are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    md5,
    monotonically_increasing_id,
    posexplode_outer,
    unhex,
    when,
    zeroifnull,
)

from playmart.llm.arrays import merge_components
from playmart.llm.neighbours import TILE_KEYS, assign_tiles, assign_component_ids
from playmart.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    checkpoint_and_free_shuffles,
    whole_groups,
)
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import release

# Projection cell width, as a multiple of the maximum distance between linked vectors.
_CELL_WIDTH = 4.0
# Target number of unrelated vectors per bucket. Comparing that many costs about as much as
# shuffling one, so smaller buckets would not justify the extra hash tables they require.
_CHANCE_NEIGHBOURS = 512
# Projection inputs are rounded to this many fractional bits. Their dot products are exact in a
# double, so bucket assignment is deterministic across machines and batches.
_PRECISION_BITS = 20
_TABLES_PER_BATCH = 16


def cluster_by_embedding(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    stripe_size: int = 1024,
    tables_per_pass: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`); return `vec_id`, `n_links`, `component_id` and `kept`.

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine`.
    There are no false positives. A pair at the threshold is found with probability `recall` at any
    input size, and closer pairs with higher probability. `component_id` is the smallest id in the
    connected component, and `kept` is true if that is the row's own id. Each hash table shuffles
    one copy of the vectors. `tables_per_pass` limits how many copies are on disk at once and
    `stripe_size` limits task memory; neither affects the result.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor
    are vectors of different lengths. Identical vectors, including duplicate rows, are compared once
    and linked to each other. `component_id` is null only if the component has no non-null id. Empty
    input returns no rows, and other columns are ignored.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    hashed = vectors.select(
        "vec_id", _null_if_degenerate(col("embedding")).alias("embedding")
    ).withColumn("digest", unhex(md5(col("embedding").cast("string"))))
    family = HashFamily.tuned(vectors.count(), min_cosine, recall, seed)
    unique_vectors = checkpoint_and_free_shuffles(
        hashed.filter("embedding IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    pass_results = []
    for start in range(0, family.tables, tables_per_pass):
        bucketed = _assign_buckets(
            unique_vectors, family, slice(start, start + tables_per_pass)
        )
        pass_results.append(
            checkpoint_and_free_shuffles(
                _compare_buckets(bucketed, family, min_cosine, stripe_size)
            )
        )
    links = union_all(pass_results)
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = unique_vectors.join(degrees, "node", "left").selectExpr(
        "node", "first_id", "digest", "copies - 1 + zeroifnull(links) AS n_links"
    )
    components = assign_component_ids(nodes, links.select("node", "root"))
    release(unique_vectors, *pass_results)
    component_id = coalesce("component_id", "vec_id").cast("bigint")
    return lookup_join(hashed, components, "digest", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _null_if_degenerate(vector: Column) -> Column:
    """Return `vector`, or null if it is empty, all zeros or has a null or non-finite value."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def collision_probability(distance: float, width: float) -> float:
    """Return the collision probability of one quantised Gaussian projection at `distance`."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of `tables` hash functions, each with `projections` projections of `width`."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> HashFamily:
        """Choose enough projections to keep buckets small, then enough tables to reach `recall`."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _CELL_WIDTH * radius
        p_near = collision_probability(radius, width)
        p_far = collision_probability(math.sqrt(2), width)
        target_collision_rate = _CHANCE_NEIGHBOURS / max(n_vectors, 1)
        projections = max(
            1, math.ceil(math.log(target_collision_rate) / math.log(p_far))
        )
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(tables, projections, width, seed % 2**64)

    def buckets(self, vectors: pa.Array, tables: slice = slice(None)) -> pa.Array:
        """Return each vector's bucket id in each of the selected `tables`."""
        lengths = vectors.value_lengths().to_numpy()
        n_tables = len(range(self.tables)[tables])
        buckets = np.empty((len(vectors), n_tables), np.int64)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            buckets[indices] = self.hash_rows(
                _to_scaled_matrix(vectors.take(indices)), tables
            )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_tables
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    def hash_rows(self, vectors: np.ndarray, tables: slice) -> np.ndarray:
        """Hash matrix rows to bucket ids, with one column for each of the selected `tables`."""
        hash_params = _sample_projections(self, vectors.shape[1])
        directions, shifts, multipliers, salts = (
            param[tables] for param in hash_params
        )
        unit_vectors = _round_to_precision(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        cells = np.floor(
            np.tensordot(unit_vectors, directions, (1, 2)) / self.width + shifts
        )
        return np.einsum("vtp,tp->vt", cells.astype(np.int64), multipliers) + salts


def _round_to_precision(values: np.ndarray) -> np.ndarray:
    return np.rint(values * 2**_PRECISION_BITS) / 2**_PRECISION_BITS


@lru_cache(maxsize=2)
def _sample_projections(family: HashFamily, dimensions: int) -> tuple[np.ndarray, ...]:
    """Sample each table's directions and shifts, and the multipliers and salt for bucket ids."""
    rng = np.random.default_rng([family.seed, dimensions])
    shape = family.tables, family.projections
    return (
        _round_to_precision(rng.standard_normal((*shape, dimensions))),
        rng.random(shape),
        rng.integers(2**63, size=shape),
        rng.integers(2**63, size=family.tables),
    )


def _assign_buckets(
    unique_vectors: DataFrame, family: HashFamily, tables: slice
) -> DataFrame:
    """Explode each vector into one row per selected hash `table`, with its `bucket` id."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return family.buckets(vectors, tables)

    buckets = make_arrow_udf(
        unique_vectors.sparkSession, hash_vectors, "array<bigint>"
    )("embedding")
    bucketed = unique_vectors.select(
        "node",
        "copies",
        "embedding",
        posexplode_outer(buckets).alias("table", "bucket"),
    )
    return bucketed.withColumn("table", col("table") + tables.start)


def _compare_buckets(
    bucketed: DataFrame, family: HashFamily, min_cosine: float, stripe_size: int
) -> DataFrame:
    """Return the linked row count (`links`) and local `root` for each tile and linked `node`.

    Pairs are aggregated within the task, so a group of near-duplicates emits one row per member.
    """

    def compare_vectors(batches: Batches) -> Batches:
        for rows, bounds in whole_groups(batches, *TILE_KEYS):
            tiles = (
                rows[low:high]
                for low, high in pairwise(bounds.tolist())
                if high > low + 1
            )
            results = [
                links
                for tile in tiles
                if (links := _link_tile(tile, family, min_cosine))
            ]
            if results:
                yield pa.concat_batches(results)

    schema = "node bigint, links bigint, root bigint"
    return map_batches(assign_tiles(bucketed, stripe_size), compare_vectors, schema)


def _link_tile(
    tile: pa.RecordBatch, family: HashFamily, min_cosine: float
) -> pa.RecordBatch | None:
    vectors = _to_scaled_matrix(tile["embedding"])
    left, right = _find_similar_pairs(vectors, tile["side"].to_numpy(), min_cosine)
    left, right = _filter_first_collisions(
        vectors, left, right, family, tile["table"][0].as_py()
    )
    if not len(left):
        return None
    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    node_order = np.argsort(nodes)
    ranks = np.argsort(node_order)
    roots = node_order[
        merge_components(np.arange(len(tile)), ranks[left], ranks[right])[ranks]
    ]
    return pa.record_batch(
        {"node": nodes, "links": links, "root": nodes[roots]}
    ).filter(links > 0)


def _filter_first_collisions(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    family: HashFamily,
    table_idx: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in a table before `table_idx`, so each pair is counted once.

    Earlier buckets are recomputed for the linked vectors to avoid shuffling them with every vector.
    """
    for start in range(0, table_idx, _TABLES_PER_BATCH):
        if not len(left):
            break
        is_linked = np.zeros(len(vectors), bool)
        is_linked[left] = is_linked[right] = True
        linked_indices = np.cumsum(is_linked) - 1
        earlier_tables = slice(start, min(start + _TABLES_PER_BATCH, table_idx))
        for buckets in family.hash_rows(vectors[is_linked], earlier_tables)[
            linked_indices
        ].T:
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
    return left, right


def _find_similar_pairs(
    vectors: np.ndarray, sides: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs across a tile's sides, or within a one-sided tile."""
    split = int(np.searchsorted(sides, 0))
    left_side = slice(split or None)
    right_side = slice(split, None)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cosines = vectors[left_side] @ vectors[right_side].T
    cosines /= np.sqrt(np.outer(squared_norms[left_side], squared_norms[right_side]))
    left, right = np.divmod(np.flatnonzero(cosines >= min_cosine), cosines.shape[1])
    right += split
    return left[left < right], right[left < right]
