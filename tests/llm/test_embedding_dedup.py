"""Test embedding clustering against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import embedding_dedup
from playmart.llm.embedding_dedup import HashFamily, cluster_by_embedding
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    min_component_ids,
    table,
    with_conflicting_columns,
)


def vector_table(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to `unit_vectors`."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("table_rows", [100, 10**5, 10**9])
def test_recall_at_threshold_holds_across_table_sizes(table_rows):
    rng = np.random.default_rng(0)
    unit_vectors = random_unit_vectors(2000, rng)
    family = HashFamily.tuned(table_rows, 0.9, 0.999, 0)

    def get_buckets(vectors):
        return np.array(family.buckets(pa.array(list(vectors))).to_pylist())

    assert (
        get_buckets(unit_vectors)
        == get_buckets(3 * rotate_to_cosine(unit_vectors, 0.9, rng))
    ).any(axis=1).mean() > 0.99
    collision_rate = (
        get_buckets(unit_vectors) == get_buckets(rotate_to_cosine(unit_vectors, 0, rng))
    ).mean()
    assert collision_rate < max(1000 / table_rows, 1e-5)


def test_buckets_are_independent_of_batch_and_pass():
    unit_vectors = random_unit_vectors(300, np.random.default_rng(2))
    family = HashFamily.tuned(10**6, 0.9, 0.999, 0)
    batch_hashes = family.hash_rows(unit_vectors, slice(None))
    per_row_hashes = np.concatenate(
        [family.hash_rows(vector[None], slice(5, 8)) for vector in unit_vectors]
    )
    assert (per_row_hashes == batch_hashes[:, 5:8]).all()
    assert not set(batch_hashes[:, 0]) & set(batch_hashes[:, 1])


def test_clusters_match_brute_force_with_chains_duplicates_and_skewed_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_CHANCE_NEIGHBOURS", 30)
    rng = np.random.default_rng(1)
    base = random_unit_vectors(80, rng)
    chain = [random_unit_vectors(1, rng)]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.92, rng))
    dense_cluster = rotate_to_cosine(np.repeat(base[:1], 90, axis=0), 0.955, rng)
    near_threshold = [
        rotate_to_cosine(base[1:21], 0.9001, rng),
        rotate_to_cosine(base[21:41], 0.8999, rng),
    ]
    unit_vectors = np.concatenate(
        [
            base,
            *chain,
            dense_cluster,
            *near_threshold,
            dense_cluster[:5],
            dense_cluster[:5],
        ]
    )
    ids = rng.permutation(len(unit_vectors)).tolist()
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (i, n, c, i == c)
        for i, n, c in zip(ids, adjacency.sum(axis=1).tolist(), components)
    ]
    with session_settings(
        spark, SMALL_BATCH_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        vectors = vector_table(spark, zip(ids, (2 * unit_vectors).tolist()))
        actual = cluster_by_embedding(
            vectors, recall=1 - 1e-7, stripe_size=32, tables_per_pass=16
        )
        assert_rows(actual, expected)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0])] + [(23, [-1.0, -1.0])] * 2 + [(None, [1.0] * 5000)]
    expected = [(n, 0, n, True) for n in [*range(12), 22]] + [(23, 1, 23, True)] * 2
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (None, 0, None, True),
    ]
    vectors = with_conflicting_columns(
        vector_table(spark, rows), "node", "digest", "n_links", "kept"
    )
    assert_rows(cluster_by_embedding(vectors), expected)


def test_empty_table(spark):
    assert cluster_by_embedding(vector_table(spark, [])).collect() == []
