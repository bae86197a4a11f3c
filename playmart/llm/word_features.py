"""Feature extraction for the text quality filter: heuristic signals and hashed word features."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from playmart.llm.arrays import (
    combine_hashes,
    eight_byte_grams,
    flatten_binary,
    run_start_mask,
)
from playmart.llm.tasks import split_ranges_by_size

FEATURE_BITS = 16
SIGNALS = (
    "words",
    "plain",
    "symbolic",
    "shouted",
    "stuttered",
    "repeated_pairs",
    "variety",
)

# Byte classes are bit flags, ORed together to record which classes a word contains.
_SPACE, _LOWER, _UPPER, _DIGIT = 0, 1, 2, 4
_PUNCTUATION = 8
_EXCLAMATION = 16
_SYMBOL = 32
_WIDE = 64
_TEXT_BYTES_PER_BATCH = 2**19
_TEXTS_PER_BATCH = 2**12
# Added to the word count when normalising feature counts, so that a few unusual words do not get
# a short text rejected.
_SMOOTHING_WORDS = 4


def _build_byte_classes() -> np.ndarray:
    """Build the byte class lookup table. Non-ASCII bytes share one class and count as letters."""
    classes = np.array([_SYMBOL] * 128 + [_WIDE] * 128, np.uint8)
    for byte_class, characters in {
        _SPACE: string.whitespace,
        _LOWER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
        _DIGIT: string.digits,
        _PUNCTUATION: ".,;:?'\"()-",
        _EXCLAMATION: "!",
    }.items():
        classes[list(characters.encode())] = byte_class
    return classes


_BYTE_CLASSES = _build_byte_classes()


def split_words(texts: pa.Array) -> Iterator[Words]:
    """Split non-null UTF-8 `texts` into words, yielding consecutive batches of bounded size."""
    data, bounds = flatten_binary(texts)
    sizes = np.maximum(np.diff(bounds), _TEXT_BYTES_PER_BATCH // _TEXTS_PER_BATCH)
    for start, stop in split_ranges_by_size(sizes, _TEXT_BYTES_PER_BATCH):
        yield Words(
            data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
        )


class Words:
    """A batch of texts split on ASCII whitespace, with each word stored as a hash and a shape."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.texts = len(bounds) - 1
        padded = np.pad(
            np.insert(data, bounds[:-1], ord(" ")), (0, 8), constant_values=ord(" ")
        )
        classes = _BYTE_CLASSES.take(padded)
        edges = np.flatnonzero(np.diff(classes != _SPACE)) + 1
        starts, stops = edges[::2], edges[1::2]
        self._counts = np.diff(np.searchsorted(starts, bounds + np.arange(len(bounds))))
        self._text = np.repeat(np.arange(self.texts), self._counts)
        self._kinds = np.bitwise_or.reduceat(classes, starts)

        self._hashes = _hash_words(padded, starts, stops)
        shape_prefix = (
            self._kinds.astype(np.uint64) << 16 | classes[starts].astype(np.uint64) << 8
        )
        self._shapes = shape_prefix | classes[stops - 1]

        # Every word except the first in its text forms a bigram with the previous word.
        self._follower = np.flatnonzero(~run_start_mask(self._text))
        self._pair_text = self._text[self._follower]
        previous = self._hashes[self._follower - 1]
        current = self._hashes[self._follower]
        self._stutters = self._pair_text[previous == current]
        self._pair_repeats = _find_repeated_hashes(
            self._pair_text, combine_hashes(previous, current)
        )

    def signals(self) -> dict[str, np.ndarray]:
        """Compute `SIGNALS` per text: the word count, fractions of that count, and `variety`.

        `variety` is the log type-token ratio, which, unlike the plain ratio, is largely
        independent of text length.
        """
        classes = self._kinds
        word_counts = np.maximum(self._counts, 1)
        has_letter = classes & (_LOWER | _UPPER | _WIDE) != 0
        occurrences = {
            "plain": self._text[has_letter & (classes & (_SYMBOL | _EXCLAMATION) == 0)],
            "symbolic": self._text[classes & (_SYMBOL | _EXCLAMATION) != 0],
            "shouted": self._text[classes & (_LOWER | _UPPER) == _UPPER],
            "stuttered": self._stutters,
            "repeated_pairs": self._pair_repeats,
        }
        num_distinct = word_counts - self._per_text(
            _find_repeated_hashes(self._text, self._hashes)
        )
        return {
            "words": self._counts.astype(np.float64),
            **{
                name: self._per_text(ids) / word_counts
                for name, ids in occurrences.items()
            },
            "variety": np.log1p(num_distinct) / np.log1p(word_counts),
        }

    def sparse_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature vectors in CSR format: row pointers, column indices and values."""
        keys = [
            text_ids << FEATURE_BITS | features
            for text_ids, features in self._features()
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_ids, features = np.divmod(keys, 2**FEATURE_BITS)
        indptr = np.searchsorted(text_ids, np.arange(self.texts + 1))
        return indptr, features, counts / (self._counts[text_ids] + _SMOOTHING_WORDS)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's features and `weights`; -inf if it has no words."""
        sums = sum(
            self._per_text(ids, weights[features]) for ids, features in self._features()
        )
        return np.where(
            self._counts > 0, sums / (self._counts + _SMOOTHING_WORDS), -np.inf
        )

    def _features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text ids and hashed feature indices of all occurrences, per feature family."""
        classes = self._kinds.astype(np.uint64)
        families = [
            (self._text, self._hashes),
            (self._text, self._shapes),
            (
                self._pair_text,
                classes[self._follower - 1] << 8 | classes[self._follower],
            ),
            (self._stutters, np.zeros(len(self._stutters), np.uint64)),
            (self._pair_repeats, np.zeros(len(self._pair_repeats), np.uint64)),
        ]
        for family, (text_ids, values) in enumerate(families, 1):
            hashed = combine_hashes(values, np.uint64(family)) >> 64 - FEATURE_BITS
            yield text_ids, hashed.view(np.int64)

    def _per_text(
        self, text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, self.texts)


def _hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash all bytes of each word. `data` must have eight bytes of padding after the last word."""
    lengths = (stops - starts).astype(np.uint64)
    grams = eight_byte_grams(data)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    head, tail = (
        grams[pos] << unused_bits for pos in (starts, np.maximum(stops - 8, starts))
    )
    hashes = combine_hashes(head + lengths, tail >> unused_bits)
    # The first and last eight bytes cover most words; longer words are hashed individually.
    long_indices = np.flatnonzero(lengths > 16)
    view = memoryview(data)
    spans = zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    digests = (xxh64_intdigest(view[start:stop]) for start, stop in spans)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def _find_repeated_hashes(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the text id of each duplicate hash within a text, excluding first occurrences."""
    text_bits = _TEXTS_PER_BATCH.bit_length()
    keys = np.sort(text_ids.astype(np.uint64) << 64 - text_bits | hashes >> text_bits)
    return (keys.compress(~run_start_mask(keys)) >> 64 - text_bits).view(np.int64)
