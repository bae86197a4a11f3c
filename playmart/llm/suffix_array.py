"""Suffix array construction by bucket-pointer refinement, for the text within a single task.

Suffixes are first bucketed by their leading q-gram, and every position points to its bucket. A
bucket whose suffixes share a d-byte prefix is refined by sorting them on the pointers at offset d.
Pointers are updated immediately, so later buckets benefit from all previous refinements
(Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007).
"""

from __future__ import annotations

from collections import deque
from itertools import pairwise

import numpy as np

from playmart.llm.arrays import eight_byte_grams, run_start_mask

# Each suffix is sorted as a packed 64-bit word: its key (q-gram, or bucket and pointer) + position.
_GRAM_BYTES = 5
_POSITION_BITS = 24
_POSITION_MASK = 2**_POSITION_BITS - 1
MAX_TEXT_BYTES = _POSITION_MASK - 1
# Adjacent buckets are refined in batches of roughly this many suffixes.
_STEP_SUFFIXES = 2**15


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of `data`, sorted by at least the first `depth` bytes."""
    if len(data) > MAX_TEXT_BYTES:
        raise ValueError(f"a task can sort at most {MAX_TEXT_BYTES} bytes at once")
    suffix_array = np.empty(len(data), np.int64)
    # Per text position: its bucket's start index plus 1, and that bucket's common prefix length.
    pointers = np.zeros(len(data) + depth, np.uint32)
    prefix_lengths = np.full(len(data) + depth, depth, np.int32)
    pending_batches: deque[np.ndarray] = deque()

    def update_buckets(
        slots: np.ndarray,
        words: np.ndarray,
        suffixes: np.ndarray,
        new_lengths: np.ndarray,
    ) -> None:
        is_start = run_start_mask(words >> _POSITION_BITS)
        suffix_array[slots], prefix_lengths[suffixes] = suffixes, new_lengths
        pointers[suffixes] = np.maximum.accumulate(slots * is_start) + 1
        unresolved = ~(is_start & np.append(is_start[1:], True)) & (new_lengths < depth)
        slots, starts = slots.compress(unresolved), np.flatnonzero(
            is_start.compress(unresolved)
        )
        splits = starts[run_start_mask(starts // _STEP_SUFFIXES)]
        pending_batches.extend(
            slots[low:high] for low, high in pairwise([*splits, len(slots)])
        )

    grams = eight_byte_grams(np.pad(data, (0, 7))).byteswap() >> (64 - 8 * _GRAM_BYTES)
    words = np.sort(grams << _POSITION_BITS | np.arange(len(data), dtype=np.uint64))
    update_buckets(
        np.arange(len(data)),
        words,
        _unpack_positions(words),
        np.full(len(data), _GRAM_BYTES),
    )
    while pending_batches:
        slots = pending_batches.popleft()
        suffixes = suffix_array[slots]
        offsets = prefix_lengths[suffixes]
        buckets = np.cumsum(run_start_mask(pointers[suffixes]), dtype=np.uint64)
        sort_keys = buckets << _POSITION_BITS | pointers[suffixes + offsets]
        words = np.sort(sort_keys << _POSITION_BITS | suffixes.view(np.uint64))
        suffixes = _unpack_positions(words)
        update_buckets(
            slots, words, suffixes, offsets + prefix_lengths[suffixes + offsets]
        )
    return suffix_array


def _unpack_positions(words: np.ndarray) -> np.ndarray:
    return (words & _POSITION_MASK).view(np.int64)


def find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions where a duplicated `window`-byte substring starts.

    Windows that cross `bounds` are excluded. Equal windows are adjacent in the suffix array, so
    adjacent entries are compared byte for byte.
    """
    suffix_array = build_suffix_array(data, window)
    remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    suffix_array = suffix_array.compress((remaining_bytes >= window)[suffix_array])
    left, right = suffix_array[:-1], suffix_array[1:]
    step, grams = (8, eight_byte_grams(data).copy()) if window >= 8 else (1, data)
    for offset in [*range(window - step, 0, -step), 0]:
        is_equal = grams[left + offset] == grams[right + offset]
        left = left.compress(is_equal)
        right = right.compress(is_equal)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated
