"""Content-defined chunking that always assigns identical windows to the same bucket.

A window's anchor is its minimizer, the n-gram with the smallest hash, so it depends only on the
window's bytes (Schleimer et al., "Winnowing", 2003). Consecutive windows usually share an anchor,
and the bytes covered by such a run of windows form one chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playmart.llm.arrays import (
    HASH_MULTIPLIER,
    combine_hashes,
    eight_byte_grams,
    run_start_mask,
)

_POSITION_MASK = np.uint64(2**20 - 1)
# In periodic text the anchor repeats every few bytes, so adjacent chunks are merged. A merged
# chunk can exceed the regular maximum chunk size by up to this many windows.
_JOINED_WINDOWS = 32


class Chunks(NamedTuple):
    """Per-chunk arrays of text index, byte offset, length, anchor hash and repeated-anchor flag."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Chunks:
    """Split the texts delimited by `offsets` into chunks of windows that share an anchor.

    The texts must total less than 1 MiB, and each must be at least `window_size` bytes long.
    Every window belongs to exactly one chunk. Only `periodic` chunks can contain duplicate windows.
    """
    hashes = _hash_ngrams(data, ngram_size)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window_size - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    window_ends = offsets[1:] - window_size + 1
    anchor_changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    boundaries = np.unique(np.concatenate([anchor_changes, offsets[:-1], window_ends]))
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_ids]
    run_starts = boundaries[:-1][in_bounds]
    run_ends = boundaries[1:][in_bounds]
    text_ids = text_ids[in_bounds]
    anchors = hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64)

    local_starts = run_starts - offsets[text_ids]
    first_runs = np.flatnonzero(
        run_start_mask(
            text_ids,
            anchors,
            local_starts // (window_size - ngram_size + _JOINED_WINDOWS),
        )
    )
    last_runs = np.append(first_runs[1:], len(local_starts)) - 1
    lengths = run_ends[last_runs] - run_starts[first_runs] + window_size - 1
    return Chunks(
        text_ids[first_runs],
        local_starts[first_runs],
        lengths,
        anchors[first_runs],
        last_runs > first_runs,
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    initial_width, hashes = (
        (8, eight_byte_grams(data)) if ngram_size >= 8 else (1, data)
    )
    hashes = hashes * HASH_MULTIPLIER
    for step in _doubling_steps(initial_width, ngram_size):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that extend a sliding-window aggregate from `width` to `target_width`."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
