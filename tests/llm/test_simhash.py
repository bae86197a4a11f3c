"""Test SimHash fingerprints and clusters against brute-force pairwise Hamming distances."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from playmart.llm.bit_slices import find_pairs_within_radius
from playmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    cluster_by_simhash,
    build_table_masks,
)
from playmart.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    min_component_ids,
    table,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairs_within_hamming_radius(values, radius):
    pairs = combinations(range(len(values)), 2)
    return [(a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= radius]


def make_near_duplicate_fingerprints(count, seed):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        )
        values = list(dict.fromkeys([*values, rng.choice(values) ^ flip_mask]))
    return values


@pytest.fixture(scope="module")
def corpus():
    original = generate_text(1500, 1).split(" ")
    variants = [
        " ".join(original[:position] + ["changed"] + original[position + 1 :])
        for position in range(0, 900, 30)
    ]
    texts = [
        *variants,
        *(generate_text(60, seed) for seed in range(2, 30)),
        "Two words",
        "TWO\twords\n",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, variants[0])]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        min_component_ids(
            [doc_id for doc_id, _ in rows], pairs_within_hamming_radius(fingerprints, 3)
        ),
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30, 63])
def test_bit_sliced_search_matches_brute_force(radius):
    values = make_near_duplicate_fingerprints(300, radius) + [0]
    starts = np.arange(len(values)) + 1
    stops = np.minimum(starts + np.arange(len(values)) * 7 % 400, len(values))
    batches = find_pairs_within_radius(
        np.array(values, np.uint64), starts, stops, radius
    )
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == [
        (a, b) for a, b in pairs_within_hamming_radius(values, radius) if b < stops[a]
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**9, 10**12])
def test_every_three_bit_difference_is_excluded_by_some_table_mask(fingerprints):
    masks = build_table_masks(fingerprints, 3)
    differences = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )
    assert fingerprints / 2 ** min(mask.bit_count() for mask in masks) <= 2048


def test_skewed_buckets_preserve_connected_components(spark):
    values = make_near_duplicate_fingerprints(400, 9)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    with session_settings(
        spark, SMALL_BATCH_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "90"}
    ):
        edges = link_fingerprints(
            table(spark, zip(signed), node=pa.int64()), 3, stripe_size=20
        ).collect()
    actual = min_component_ids(signed, [map(signed.index, edge) for edge in edges])
    assert actual == min_component_ids(signed, pairs_within_hamming_radius(values, 3))


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(xxhash64(lit("two wörds"))).first()[0]
    assert fingerprint(" Two\r\nWöRDS".encode(), 3) == expected


def test_clusters_match_brute_force(spark, corpus):
    rows, fingerprints, components = corpus
    actual = cluster_by_simhash(
        with_conflicting_columns(documents(spark, rows), "node", "fingerprint")
    ).collect()
    assert_rows(
        [(doc_id, value % 2**64, component) for doc_id, value, component in actual],
        zip([doc_id for doc_id, _ in rows], fingerprints, components),
    )
    assert len(set(fingerprints[:30])) > 3 > len(set(components[:30]))


def test_deduplication_keeps_one_row_per_cluster(spark, corpus):
    rows, _, components = corpus
    docs = with_conflicting_columns(documents(spark, rows))
    result = drop_near_duplicates(docs)
    actual = result.collect()
    assert_rows(
        [row[:2] for row in actual],
        {row for row, component in zip(rows, components) if row[0] == component},
    )
    assert result.columns == docs.columns
    assert_conflicting_columns_preserved(result, actual)


def test_empty_table(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
