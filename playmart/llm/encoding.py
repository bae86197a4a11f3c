"""Encode texts as token ids with the `tokenizers` library, caching frequent words.

A byte-level BPE tokenizer splits a text by a fixed pattern and encodes the parts independently, so
texts can be pre-split wherever that pattern is guaranteed to split and each piece's ids cached. The
output matches the library's and is several times faster. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.arrays import flatten_binary

# Together these limit the word cache to about 100 MB per worker.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Load an encoder from a tokenizer's JSON definition, caching it across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` without truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(self._tokenizer.to_str()))
        vocabulary = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        # In a byte-level vocabulary, each character of a token represents one byte of text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null, valid UTF-8 `texts` into concatenated ids and per-text end offsets."""
        data, bounds = flatten_binary(texts)
        offsets = (
            _find_word_boundaries(data, bounds) if self._by_words else np.unique(bounds)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        pieces = pieces.dictionary_encode()
        uniques = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        piece_ids = (
            self._look_up(uniques)
            if self._by_words
            else map(self._encode_whole, uniques)
        )
        encoded = pa.array(piece_ids, pa.large_binary())
        id_bytes, piece_bounds = flatten_binary(encoded.take(pieces.indices))
        ids = id_bytes.view(self._id_type)
        return ids, piece_bounds[np.searchsorted(offsets, bounds[1:])] // ids.itemsize

    def _encode_whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return np.array(ids, self._id_type).tobytes()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = [words[idx] for idx in indices]
            for idx, word, ids in zip(
                indices, new_words, self._encode_words(new_words)
            ):
                encoded[idx] = ids
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = ids
            if len(self._known) > _REMEMBERED_WORDS:
                self._forget_newest()
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one pre-tokenized input, then split the ids at the words' byte offsets.

        Separate inputs would each allocate a result object and trigger the library's thread pool.
        """
        (result,) = self._tokenizer.encode_batch_fast(
            [list(map(bytes.decode, words))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(result.ids, self._id_type)
        word_ends = np.cumsum([0, *map(len, words)])
        offsets = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
            * ids.itemsize
        )
        id_bytes = ids.tobytes()
        return [id_bytes[low:high] for low, high in pairwise(offsets.tolist())]

    def _forget_newest(self) -> None:
        """Evict the newest quarter of the cache, since frequent words tend to be cached first."""
        for _ in range(len(self._known) // 4):
            self._known.popitem()


def _supports_word_splitting(config: dict) -> bool:
    """Return whether splitting at `_find_word_boundaries` always preserves the tokenizer output."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            char in token["content"] for token in added_tokens for char in " \n.,"
        )
    )


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Find split offsets: `bounds`, space or LF after non-whitespace, "." or "," after A-Z/a-z."""
    before, after = data[:-1], data[1:]
    ends_word = before > 0x20
    maybe_space = np.logical_or.reduce(
        [data[:-2] == byte for byte in _UNICODE_SPACE_BYTES]
    )
    ends_word[1:] &= ~maybe_space | (before[1:] < 0x80)
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
