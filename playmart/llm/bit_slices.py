"""Hamming range search on bit-sliced fingerprints, stored in blocks of 64.

Word b of a block holds bit b of its 64 fingerprints, one per lane. A single XOR compares that bit
of a query with all 64 fingerprints, and a carry-save counter of a few more words tracks all 64
distances. A block is pruned once every lane has exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from playmart.llm.tasks import split_ranges_by_size

_LANES = 64
_ALL = np.uint64(2**64 - 1)
# Visit bits in strided order: fingerprints in the same bucket share contiguous runs of bits,
# which do not help prune candidates.
_BIT_PAIRS = (np.arange(64) * 27 % 64).reshape(-1, 2).tolist()
_COMPARISONS_PER_BATCH = 2**14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints: bit i of `planes[b, k]` is bit b of fingerprint 64k + i."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs (i, j) with Hamming distance at most `radius`.

    Only pairs with lower_bounds[i] <= j < upper_bounds[i] are considered.
    """
    planes = to_bit_planes(fingerprints)
    first_blocks = lower_bounds // _LANES
    block_counts = np.where(
        lower_bounds < upper_bounds, (upper_bounds - 1) // _LANES - first_blocks + 1, 0
    )
    for start, stop in split_ranges_by_size(block_counts, _COMPARISONS_PER_BATCH):
        counts = block_counts[start:stop]
        query_ids = np.repeat(np.arange(start, stop), counts)
        block_offsets = np.arange(len(query_ids)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        blocks = first_blocks[query_ids] + block_offsets
        lane_masks = _lane_mask_from(
            lower_bounds[query_ids], blocks
        ) & ~_lane_mask_from(upper_bounds[query_ids], blocks)
        matches, lane_masks = _filter_lanes_by_radius(
            planes, fingerprints[query_ids], blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield query_ids[matches[match_idx]], blocks[
            matches[match_idx]
        ] * _LANES + lane_idx


def _lane_mask_from(start_rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask for each block that selects the lanes at or after its start row."""
    return _ALL << np.clip(start_rows - blocks * _LANES, 0, _LANES).astype(np.uint64)


def _filter_lanes_by_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and matching-lane masks of query-block pairs with a match in `radius`."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counter so that a lane overflows as soon as its distance exceeds the radius.
    bias = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(lane_masks), _ALL * (bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    pair_indices = np.arange(len(lane_masks))
    for step, bit_pair in enumerate(_BIT_PAIRS):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (queries >> bit & 1) * _ALL for bit in bit_pair
        )
        partial_sum = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ partial_sum, (diff_a & diff_b) | (
            counter[0] & partial_sum
        )
        for digit in range(1, counter_bits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks = lane_masks & ~carry
        if step % 4 == 3:
            active_indices = np.flatnonzero(lane_masks)
            pair_indices, queries, blocks, lane_masks, *counter = (
                column[active_indices]
                for column in (pair_indices, queries, blocks, lane_masks, *counter)
            )
            if not len(active_indices):
                break
    return pair_indices, lane_masks
