"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Repeatedly finds the longest common substring of unmarked tokens and marks it in both sequences.
Tiles can appear in any order, so reordered sentences still match. Tiles cannot overlap, so a phrase
repeated in one sequence matches only as many times as it occurs in the other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playmart.llm.arrays import HASH_MULTIPLIER

# Sentinel token that never matches any token, including itself.
BLANK = 0
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class Tile(NamedTuple):
    """A match of `length` tokens, with its start offset in each sequence."""

    item_start: int
    doc_start: int
    length: int


class RollingHash:
    """Karp-Rabin rolling hash (modulo 2^64) over token windows of any length."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = tokens == BLANK
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        powers = np.cumprod(np.full(len(tokens), HASH_MULTIPLIER))
        np.cumsum(tokens.astype(np.uint64) * powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(np.full(len(tokens), _MULTIPLIER_INVERSE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows with no marked tokens."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        sums = self._sums[starts + length] - self._sums[starts]
        return starts, sums * self._inverse_powers[starts]


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Return the tiles of at least `min_match` tokens, longest first.

    Ties are broken by the earliest position in `item`, then in `doc`.
    """
    item_hasher = RollingHash(item)
    doc_hasher = RollingHash(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while best := _find_first_match(item_hasher, doc_hasher, min_match):
        # Binary search for the longest match, using the previous tile's length as the upper bound.
        search_length = max_length
        while best.length < max_length:
            if match := _find_first_match(item_hasher, doc_hasher, search_length):
                best = match
            else:
                max_length = search_length - 1
            search_length = (best.length + max_length + 1) // 2
        tiles.append(best)
        item_hasher.marked[best.item_start : best.item_start + best.length] = True
        doc_hasher.marked[best.doc_start : best.doc_start + best.length] = True
    return tiles


def _find_first_match(item: RollingHash, doc: RollingHash, length: int) -> Tile | None:
    """Return the first common unmarked window, comparing tokens to rule out hash collisions."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.windows(
        length
    ), doc.windows(length)
    for window_index in np.flatnonzero(np.isin(item_hashes, doc_hashes)):
        pattern = item.tokens[item_starts[window_index] :][:length]
        for start in doc_starts[doc_hashes == item_hashes[window_index]]:
            if np.array_equal(doc.tokens[start : start + length], pattern):
                return Tile(int(item_starts[window_index]), int(start), length)
    return None
