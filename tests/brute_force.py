"""Brute-force reference implementations used to verify the library's algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

Edge = tuple[Hashable, Hashable, int]


def sets_by_key(pairs: Iterable[tuple]) -> dict[Hashable, set]:
    grouped = defaultdict(set)
    for key, member in pairs:
        if key is not None and member is not None:
            grouped[key].add(member)
    return dict(grouped)


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def similar_pairs(
    sets: Mapping[Hashable, set], threshold: float, min_size: int
) -> set[tuple]:
    eligible_keys = sorted(
        key for key, members in sets.items() if len(members) >= min_size
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(eligible_keys, 2)
    )
    scored_pairs = (
        (a, b, count, count / len(sets[a] | sets[b])) for a, b, count in overlaps
    )
    return {pair for pair in scored_pairs if pair[-1] >= threshold}


def pagerank_rows(edges: list[Edge], iterations: int) -> list[tuple]:
    weight_in, weight_out = Counter(), Counter()
    for source, target, weight in edges:
        weight_out[source] += weight
        weight_in[target] += weight
    nodes = set(weight_in) | set(weight_out)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not weight_out[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / weight_out[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, scores[node], weight_in[node], weight_out[node]) for node in nodes]


def modularity(edges: list[Edge], community: Mapping) -> float:
    """Compute weighted modularity. `edges` must list each edge in both directions."""
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    volumes = Counter()
    for node, _, weight in edges:
        volumes[community[node]] += weight
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )
