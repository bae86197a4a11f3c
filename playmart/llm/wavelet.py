"""Token shard file format, based on a wavelet matrix ("The wavelet matrix", Inf. Syst. 47, 2015).

Tokens are assigned codes in descending order of frequency. Bit plane 0 holds the most significant
bit of every code. Each subsequent plane holds the next bit, after the codes are stably partitioned
by the previous bit (zeros first). Planes are split into independently compressed blocks, and the
cumulative count of ones before each block is stored, so rank and select read a single block. No
other copy of the tokens is stored.

Layout: the Zstandard blocks, plane by plane; a directory in NumPy's `.npz` format; the directory's
length as 8 bytes, little-endian; `MAGIC`.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike

from playmart.llm.arrays import run_start_mask

MAGIC = b"WAVEMAT1"
BLOCK_BITS = 2**16


def write_matrix(
    out: pa.NativeFile, tokens: np.ndarray, **extra_arrays: np.ndarray
) -> None:
    """Write `tokens` as a wavelet matrix, storing `extra_arrays` in `WaveletMatrix.directory`."""
    splits = range(BLOCK_BITS, len(tokens), BLOCK_BITS)
    frequencies = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
    for block in np.split(tokens, splits):
        frequencies += np.bincount(block, minlength=len(frequencies))
    by_frequency = np.argsort(-frequencies, kind="stable")
    alphabet = by_frequency[: np.count_nonzero(frequencies)].astype(np.uint32)
    token_to_code = np.argsort(by_frequency).astype(
        np.min_scalar_type(len(frequencies))
    )
    codes = token_to_code[tokens]

    depth = max(len(alphabet) - 1, 1).bit_length()
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    ones = np.zeros((depth, len(splits) + 2), np.int64)
    lengths = [0]
    for plane in range(depth):
        # Stable partition: codes with a 0 bit are compacted in place; only the rest are buffered.
        num_zeros, one_chunks = 0, []
        for block in np.split(codes, splits):
            bits = block & 1 << depth - 1 - plane != 0
            lengths.append(out.write(compressor.compress(np.packbits(bits).tobytes())))
            one_chunks.append(block.compress(bits))
            zero_chunk = block.compress(~bits)
            codes[num_zeros : num_zeros + len(zero_chunk)] = zero_chunk
            num_zeros += len(zero_chunk)
        ones[plane, 1:] = np.cumsum([len(chunk) for chunk in one_chunks])
        np.concatenate(one_chunks, out=codes[num_zeros:])

    directory = io.BytesIO()
    tables = {"alphabet": alphabet, "ones": ones, "offsets": np.cumsum(lengths)}
    np.savez_compressed(directory, size=len(tokens), **tables, **extra_arrays)
    out.write(
        directory.getvalue() + len(directory.getvalue()).to_bytes(8, "little") + MAGIC
    )


class WaveletMatrix:
    """Shard file reader whose access, rank and select queries load only the blocks they need."""

    def __init__(self, file: pa.NativeFile):
        footer_start = max(file.size() - 8 - len(MAGIC), 0)
        footer = file.read_at(8 + len(MAGIC), footer_start)
        if footer[8:] != MAGIC:
            raise ValueError("not a complete token shard")
        length = int.from_bytes(footer[:8], "little")
        self.directory = dict(
            np.load(io.BytesIO(file.read_at(length, footer_start - length)))
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._alphabet, self._offsets = (
            self.directory["alphabet"],
            self.directory["offsets"],
        )
        ones = self.directory["ones"]
        self._depth = ones.shape[0]
        self._blocks = ones.shape[1] - 1
        self._block_bounds = np.minimum(
            np.arange(self._blocks + 1) * BLOCK_BITS, len(self)
        )
        zeros = self._block_bounds - ones
        # Indexed by [plane, bit, block]: next-plane position of the block's first matching bit.
        self._targets = np.stack([zeros, zeros[:, -1:] + ones], axis=1)

    def __len__(self) -> int:
        return int(self.directory["size"])

    def access(self, positions: ArrayLike) -> np.ndarray:
        """Return the tokens at `positions`."""
        pos = np.array(positions, np.int64)
        if ((pos < 0) | (pos >= len(self))).any():
            raise IndexError("position outside the shard")
        codes = np.zeros(len(pos), np.int64)
        for plane in range(self._depth):
            for block, rows in _group_indices_by_value(pos // BLOCK_BITS):
                bits = self._bits(plane, block)
                offset = pos[rows] % BLOCK_BITS
                bit = bits[offset].astype(np.int64)
                ones = np.cumsum(bits)[offset] - bit
                codes[rows] = 2 * codes[rows] + bit
                pos[rows] = self._targets[plane, bit, block] + np.where(
                    bit, ones, offset - ones
                )
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count occurrences of `token` in `[start, stop)` using two rank queries per plane."""
        low, high, _ = slice(start, stop).indices(len(self))
        return len(self._bottom_range(self._code_bits(token), low, high))

    def positions(self, token: int, occurrences: slice = slice(None)) -> np.ndarray:
        """Return the ascending positions of `token`, sliced by `occurrences`, using select."""
        code_bits = self._code_bits(token)
        selected = self._bottom_range(code_bits, 0, len(self))[occurrences]
        pos = np.arange(selected.start, selected.stop, selected.step)
        for plane, bit in reversed(list(enumerate(code_bits))):
            targets = self._targets[plane, bit]
            for block, rows in _group_indices_by_value(
                np.searchsorted(targets, pos, "right") - 1
            ):
                matching = np.flatnonzero(self._bits(plane, block) == bit)
                pos[rows] = block * BLOCK_BITS + matching[pos[rows] - targets[block]]
        return pos

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's permutation, from last plane to first."""
        codes = np.zeros(len(self), np.min_scalar_type(2**self._depth - 1))
        for plane in reversed(range(self._depth)):
            permuted, codes = codes, np.empty_like(codes)
            zero_pos, one_pos = self._targets[plane]
            permuted[one_pos[0] :] |= 1 << self._depth - 1 - plane
            for block, bits in enumerate(self._read_blocks(plane, 0, self._blocks)):
                restored = codes[block * BLOCK_BITS :]
                restored[np.flatnonzero(~bits)] = permuted[
                    zero_pos[block] : zero_pos[block + 1]
                ]
                restored[np.flatnonzero(bits)] = permuted[
                    one_pos[block] : one_pos[block + 1]
                ]
        return self._alphabet[codes]

    def _code_bits(self, token: int) -> list[int]:
        """Return the token's code bits, most significant first, or an empty list if absent."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(self._depth))
        ]

    def _bottom_range(self, code_bits: list[int], start: int, stop: int) -> range:
        """Map a code's occurrences in `[start, stop)` to their range after the last plane."""
        for plane, bit in enumerate(code_bits):
            start = self._descend(plane, bit, start)
            stop = self._descend(plane, bit, stop)
        return range(start, stop) if code_bits else range(0)

    def _descend(self, plane: int, bit: int, pos: int) -> int:
        block, offset = divmod(pos, BLOCK_BITS)
        rank = offset and np.count_nonzero(self._bits(plane, block)[:offset] == bit)
        return int(self._targets[plane, bit, block] + rank)

    def _bits(self, plane: int, block: int) -> np.ndarray:
        return next(self._read_blocks(plane, block, block + 1))

    def _read_blocks(self, plane: int, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield consecutive blocks of a plane as boolean arrays, using a single file read."""
        offsets = self._offsets[plane * self._blocks :][start : stop + 1].tolist()
        content = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        for size, (low, high) in zip(
            np.diff(self._block_bounds[start:]), pairwise(offsets)
        ):
            packed = self._decompressor.decompress(
                content[low - offsets[0] : high - offsets[0]]
            )
            yield np.unpackbits(np.frombuffer(packed, np.uint8), count=size).view(bool)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices at which it occurs."""
    order = np.argsort(values)
    for low, high in pairwise(
        [*np.flatnonzero(run_start_mask(values[order])), len(order)]
    ):
        yield int(values[order[low]]), order[low:high]
