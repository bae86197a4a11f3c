"""Test graph and set operators against brute-force reference implementations."""

from itertools import combinations, pairwise, permutations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playmart.operators import set_similarity
from playmart.operators.communities import detect_communities
from playmart.operators.components import connected_components
from playmart.operators.cooccurrence import count_cooccurrences
from playmart.operators.pagerank import pagerank
from playmart.storage.scratch import IterationCheckpoint
from tests.brute_force import modularity, pagerank_rows, sets_by_key, similar_pairs
from tests.compare import assert_rows
from tests.rows import create_dataframe
from tests.settings import get_executed_plan


def test_connected_components_handles_long_chains(spark):
    chain = Random(0).sample(range(100, 200), 100)
    edges = [*pairwise(chain), (1, 2), (2, 1), (3, 2), (7, 7), (8, None)]
    assert_rows(
        connected_components(create_dataframe(spark, edges, a="int", b="int")),
        [(2, 1), (3, 1), *((node, 100) for node in range(101, 200))],
    )


@pytest.mark.parametrize(("min_shared", "long_group"), [(3, 6), (2, 1), (1, 6)])
def test_cooccurrence_counts_are_exact_for_any_group_size(
    spark, min_shared, long_group
):
    rng = Random(min_shared)
    sizes = [60, 50, 40, 30, 20, *(rng.randint(1, 8) for _ in range(60))]
    rows = [
        (rng.randrange(50), group) for group, n in enumerate(sizes) for _ in range(n)
    ]
    rows += [(None, 1), (1, None)]
    groups = sets_by_key(rows)
    counts = [
        (a, len(groups[a]), b, len(groups[b]), len(groups[a] & groups[b]))
        for a, b in permutations(groups, 2)
    ]
    members = create_dataframe(spark, rows, song="int", session="int")
    actual = count_cooccurrences(members, ["session"], "song", min_shared, long_group)
    assert_rows(
        actual.select("item", "item_groups", "other", "other_groups", "shared"),
        [pair for pair in counts if pair[-1] >= min_shared],
    )


def test_large_group_is_counted_without_generating_all_pairs(spark):
    # Generating all pairs for the large session would produce five billion rows.
    members = spark.range(100_000).selectExpr(
        "id AS song", "explode(array(-1, id div 2, 100000 + id div 2)) AS session"
    )
    actual = count_cooccurrences(members, ["session"], "song", min_shared=3)
    assert_rows(
        actual.agg(count("*"), F.min("shared"), F.max("shared")), [(100_000, 3, 3)]
    )


def test_similar_sets_have_no_false_positives_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "PIECE_SIZE", 4)
    rng = Random(0)
    artist_pools = [rng.sample(range(200), 14) for _ in range(12)]
    rows = [
        (user, artist)
        for user in range(120)
        for artist in rng.sample(artist_pools[user % 12], 10)
    ]
    rows += [
        (user, artist) for user in range(200, 206) for artist in artist_pools[0][:10]
    ]
    rows += [(300, 1), (301, 1), (None, 1), (0, None), *rows[:50]]
    expected = similar_pairs(sets_by_key(rows), 0.5, 8)

    result = set_similarity.find_similar_sets(
        create_dataframe(spark, rows, user="int", artist="int"), 0.5, 8
    )
    actual = [tuple(row) for row in result.collect()]
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected


def test_lsh_candidate_count_grows_subquadratically(spark):
    # Synthetic listeners, all skewed towards the same popular artists.
    def build_candidates(num_sets):
        members = spark.range(num_sets * 16).selectExpr(
            "id div 16 AS owner",
            "int(pow(2000, pmod(xxhash64(id), 9973) / 9973)) AS element",
            "16 AS size",
        )
        return set_similarity.find_lsh_candidates(
            members, set_similarity.choose_band_config(num_sets, 0.5, 0.98), 4
        )

    assert build_candidates(4_000).count() < 2.7 * build_candidates(2_000).count()


def test_pagerank_handles_dangling_nodes_and_sharded_hubs(spark):
    edges = [("hub", f"n{n}", n) for n in range(1, 9)] + [
        ("n1", "hub", 2),
        ("start", "n1", 1),
    ]
    graph = create_dataframe(
        spark, edges, source="string", target="string", weight="int"
    )
    assert_rows(
        pagerank(graph, iterations=3, links_per_shard=2), pagerank_rows(edges, 3)
    )


def test_community_detection_separates_loosely_linked_cliques(spark):
    edges = [
        (a, b, 5) for n in (0, 10, 20) for a, b in combinations(range(n, n + 6), 2)
    ]
    edges += [(0, 10, 1), (11, 20, 1)]
    edges += [(b, a, weight) for a, b, weight in edges]
    actual = detect_communities(
        create_dataframe(spark, edges, a="int", b="int", weight="int")
    ).collect()
    communities = {row.node: row.community for row in actual}
    assert communities == {node: node // 10 * 10 for node, _, _ in edges}
    assert actual[0].modularity == pytest.approx(modularity(edges, communities))


def test_communities_are_locally_optimal_and_independent_of_edge_order(spark):
    rng = Random(0)
    edges = [(a, b, 3) for a, b in combinations(range(30), 2) if rng.random() < 0.15]
    edges += [(b, a, weight) for a, b, weight in edges]
    first, second = (
        detect_communities(
            create_dataframe(spark, rows, a="int", b="int", weight="int")
        )
        for rows in (edges, rng.sample(edges, len(edges)))
    )
    assert sorted(first.collect()) == sorted(second.collect())
    labels = {row.node: row.community for row in first.collect()}
    candidates = (labels | {node: labels[neighbour]} for node, neighbour, _ in edges)
    assert (
        max(modularity(edges, candidate) for candidate in candidates)
        <= modularity(edges, labels) + 1e-12
    )


def test_community_detection_raises_if_not_converged(spark):
    edges = create_dataframe(
        spark, [(1, 2, 3), (2, 1, 3)], a="int", b="int", weight="int"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        detect_communities(edges, max_sweeps=1)


def test_community_detection_iterations_do_not_broadcast(spark, monkeypatch):
    original_advance = IterationCheckpoint.advance
    plans = []

    def spy_advance(checkpoint, df):
        plans.append(get_executed_plan(df))
        original_advance(checkpoint, df)

    monkeypatch.setattr(IterationCheckpoint, "advance", spy_advance)
    edges = [(a, b, 3) for a, b in permutations(range(4), 2)]
    actual = detect_communities(
        create_dataframe(spark, edges, a="int", b="int", weight="int")
    )
    assert_rows(actual.select("node", "community"), [(node, 0) for node in range(4)])
    assert plans
    assert not any("Broadcast" in plan for plan in plans)
