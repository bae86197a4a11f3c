"""Test shuffled sharding for exact sizes, uniformity and independence from input partitioning."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import sharding
from playmart.llm.sharding import (
    Exchange,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
)
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.settings import get_executed_plan


def test_samples_match_hypergeometric_moments_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    for population, count in [
        (np.array([5, 0, 12, 3]), 7),
        (np.array([4, 1, 5]) * 10**10, 3 * 10**10),
    ]:
        samples = np.array(
            [
                sample_multivariate_hypergeometric(rng, population, count)
                for _ in range(3000)
            ]
        )
        total = population.sum()
        proportions = population / population.sum()
        variance = (
            count * proportions * (1 - proportions) * ((total - count) / (total - 1))
        )
        assert (
            (samples.sum(axis=1) == count).all()
            and (samples >= 0).all()
            and (samples <= population).all()
        )
        assert (
            abs(samples.mean(axis=0) - count * proportions)
            <= 4 * np.sqrt(variance / 3000)
        ).all()
        assert samples.var(axis=0) == pytest.approx(variance, rel=0.12)


def test_independently_sampled_matrix_rows_match_row_and_column_totals(monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 400)
    exchange = Exchange.plan([(7, 1000), (8, 1), (9, 402)], shards=6, seed=-3)
    matrix = np.array([exchange.counts(block) for block in range(6)])
    assert matrix.sum(axis=1).tolist() == [400, 400, 200, 1, 400, 2]
    assert matrix.sum(axis=0).tolist() == np.diff(exchange.cell_bounds).ravel().tolist()
    assert matrix.sum(axis=0).reshape(6, -1).sum(axis=1).tolist() == [234] * 5 + [233]


def test_shard_assignments_are_uniformly_distributed():
    file_ids = pa.array([1, 1, 1, 2, 3])
    row_indices = pa.array([0, 1, 2, 0, 0])
    assignment_counts = Counter(
        tuple(
            Exchange.plan([(1, 3), (2, 1), (3, 1)], 2, seed)
            .route(file_ids, row_indices)
            .field("shard")
        )
        for seed in range(2000)
    )
    assert len(assignment_counts) == 10
    assert (
        sum((observed - 200) ** 2 / 200 for observed in assignment_counts.values()) < 28
    )


def test_slots_are_unique_and_contiguous_with_edge_case_rows(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(95)] + make_edge_case_rows()
    result = shuffle_into_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "_metadata"), 4
    )
    actual = result.collect()
    assert_rows([(row.doc_id, row.text) for row in actual], rows)
    expected_slots = [
        (shard, slot)
        for shard, size in enumerate([27, 27, 27, 26])
        for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in actual) == expected_slots
    assert_conflicting_columns_preserved(result, actual)


def test_shuffle_uses_one_exchange_and_order_depends_only_on_seed(spark):
    docs = documents(spark, [(doc_id, "x") for doc_id in range(600)])
    baseline = shuffle_into_shards(docs, 3)
    assert get_executed_plan(baseline).count("Exchange") == 1
    with session_settings(
        spark, SMALL_BATCH_CONF | {"spark.sql.files.minPartitionNum": "1"}
    ):
        assert_rows(shuffle_into_shards(docs, 3), baseline.collect())
    assert (
        len(
            set(baseline.collect())
            & set(shuffle_into_shards(docs, 3, seed=1).collect())
        )
        < 10
    )
    ids, slots = zip(*baseline.select("doc_id", "slot").collect())
    assert abs(np.corrcoef(ids, slots)[0, 1]) < 0.15


def test_empty_tables_and_more_shards_than_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []
    result = shuffle_into_shards(documents(spark, [(1, "a"), (2, "b")]), 16)
    assert_rows(result.select("shard", "slot"), [(0, 0), (1, 0)])


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(
        documents(spark, [(n, "x") for n in range(50)]), f"{tmp_path}/out", 2
    )
    for shard in range(2):
        parts = (tmp_path / "out" / f"shard={shard}").glob("*.parquet")
        slots = [pq.read_table(part)["slot"].to_pylist() for part in parts]
        assert all(part == sorted(part) for part in slots)
        assert sorted(sum(slots, [])) == list(range(25))
