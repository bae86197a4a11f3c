"""Plan a data mix from aggregates: allocate per-source quotas and fill them at minimum cost."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
# The sources to which a document belongs.
Pattern = tuple[Source, ...]

# Number of piecewise-linear segments per epoch, and per quota, that approximate the convex costs.
_STEPS = 8


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `total` by weight, redistributing any excess until no cap is exceeded."""
    shares = dict.fromkeys(caps, 0.0)
    active_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        fair_share = total * weights[source] / max(remaining_weight, weights[source])
        shares[source] = float(min(caps[source], fair_share))
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of tokens each pattern supplies to each of its sources.

    Solves a min-cost max-flow from patterns, with capacity `max_epochs` times their size, to
    quotas. The cost is the sum of size times epochs squared, so a source uses its exclusive
    documents before repeating shared ones. If overlapping quotas cannot all be met, a convex cost
    on the sources' side keeps their relative shortfalls similar.

    Only the first and last arc of a path have a cost, so successive shortest paths reduces to
    raising these arcs' capacities step by step, cheapest first, and augmenting while a path exists.
    """
    network = _FlowNetwork(sizes, quotas)
    for quota_step in range(1, _STEPS + 1):
        for epoch_step in range(1, max_epochs * _STEPS + 1):
            limits = {
                pattern: size * epoch_step // _STEPS for pattern, size in sizes.items()
            }
            exhausted: set[Source] = set()
            for source, quota in quotas.items():
                network.fill(source, quota * quota_step // _STEPS, limits, exhausted)
    return network.flow


class _FlowNetwork:
    """Tracks the current flow from patterns to the sources that have a quota."""

    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {
            pattern: {source: 0 for source in pattern if source in quotas}
            for pattern in sizes
        }
        self._given = dict.fromkeys(sizes, 0)
        self._received = dict.fromkeys(quotas, 0)
        self._patterns: dict[Source, list[Pattern]] = defaultdict(list)
        for pattern in sizes:
            for source in pattern:
                self._patterns[source].append(pattern)

    def fill(
        self,
        source: Source,
        target: int,
        limits: Mapping[Pattern, int],
        exhausted: set[Source],
    ) -> None:
        """Fill `source` up to `target`, adding sources with no augmenting path to `exhausted`."""
        while self._received[source] < target and source not in exhausted:
            previous_inflow = self._received[source]
            visited = self._search(source, target, limits, exhausted)
            if self._received[source] == previous_inflow:
                exhausted.update(visited)

    def _search(
        self,
        source: Source,
        target: int,
        limits: Mapping[Pattern, int],
        exhausted: set[Source],
    ) -> list[Source]:
        """Augment along one breadth-first search tree and return the visited sources.

        Each visited source draws on spare capacity and reroutes the same number of tokens toward
        the root, along a path of (pattern, donor, recipient) transfers.
        """
        paths: dict[Source, list[tuple[Pattern, Source, Source]]] = {source: []}
        queue = deque([source])
        while queue and self._received[source] < target:
            current = queue.popleft()
            path = paths[current]
            for pattern in self._patterns[current]:
                bottleneck = min(
                    target - self._received[source],
                    limits[pattern] - self._given[pattern],
                    *(
                        self.flow[shared_pattern][donor]
                        for shared_pattern, donor, _ in path
                    ),
                )
                if bottleneck > 0:
                    self._given[pattern] += bottleneck
                    self._received[source] += bottleneck
                    self.flow[pattern][current] += bottleneck
                    for shared_pattern, donor, recipient in path:
                        self.flow[shared_pattern][donor] -= bottleneck
                        self.flow[shared_pattern][recipient] += bottleneck
                for neighbour, tokens in self.flow[pattern].items():
                    if tokens and neighbour not in paths and neighbour not in exhausted:
                        paths[neighbour] = [(pattern, neighbour, current), *path]
                        queue.append(neighbour)
        return list(paths)
