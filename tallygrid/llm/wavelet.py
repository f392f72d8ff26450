"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015) that stores a shard's token ids.

Plane 0 holds the most significant bit of every id. Each later plane holds the next bit, after a stable partition
that moves ids with a zero in the previous plane to the front. Rank queries trace an id down the planes and select
queries trace it back up, so the planes serve as both the sequence and its index.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tallygrid.llm.arrays import lengths_to_offsets

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
# Planes are reordered in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15


class BitPlane:
    """A packed bit vector that supports rank and select using one cumulative popcount per 512-bit block."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        num_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0")
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def ones(self) -> int:
        return int(self._ones_before[-1])

    def unpacked(self, count: int) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=count, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each of ``positions``."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS), 0, _WORD_BITS
        )
        shifted = self._blocks[blocks] << (-prefix_bits % _WORD_BITS).astype(np.uint64)
        return self._ones_before[blocks] + np.bitwise_count(shifted).sum(
            axis=1, where=prefix_bits > 0, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[blocks] if bit else ~self._blocks[blocks]
        counts = np.bitwise_count(words).astype(np.int64)
        local_ranks = (ranks - block_ranks[blocks])[:, None]
        skipped = counts.cumsum(axis=1) <= local_ranks
        word_idx = skipped.sum(axis=1)
        bits = np.unpackbits(
            np.take_along_axis(words, word_idx[:, None], 1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        bit_offsets = (
            bits.cumsum(axis=1, dtype=np.uint8)
            <= local_ranks - (counts * skipped).sum(1, keepdims=True)
        ).sum(axis=1)
        return blocks * _BLOCK_BITS + word_idx * _WORD_BITS + bit_offsets


class WaveletMatrix:
    """A sequence of ``length`` non-negative ids. The planes encode each id's index in the sorted ``alphabet``."""

    def __init__(self, planes: Sequence[BitPlane], alphabet: np.ndarray, length: int):
        self.planes = planes
        self.alphabet = alphabet
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present).astype(np.int32)
        planes = []
        max_code = max(len(alphabet) - 1, 1)
        codes = (
            (np.cumsum(is_present) - 1).astype(np.min_scalar_type(max_code)).take(ids)
        )
        bits = np.empty(len(ids), bool)
        for shift in reversed(range(max_code.bit_length())):
            zero_chunks, one_chunks = [codes[:0]], []
            for start in range(0, len(ids), _CHUNK_SIZE):
                chunk = codes[start : start + _CHUNK_SIZE]
                is_one = np.not_equal(
                    chunk & (1 << shift), 0, out=bits[start : start + _CHUNK_SIZE]
                )
                zero_chunks.append(chunk.compress(~is_one))
                one_chunks.append(chunk.compress(is_one))
            np.concatenate(zero_chunks + one_chunks, out=codes)
            planes.append(BitPlane.of(bits))
        return cls(planes, alphabet, len(ids))

    def ids(self) -> np.ndarray:
        """Decode the whole sequence, from the last plane to the first."""
        codes, next_codes = np.zeros(
            (2, self.length), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked(self.length)
            zero_codes, one_codes = np.split(codes, [self.length - plane.ones])
            one_codes |= 1 << shift
            for start in range(0, self.length, _CHUNK_SIZE):
                is_one = bits[start : start + _CHUNK_SIZE]
                chunk = next_codes[start : start + _CHUNK_SIZE]
                zeros = np.flatnonzero(~is_one)
                ones = np.flatnonzero(is_one)
                chunk[zeros], chunk[ones] = (
                    zero_codes[: len(zeros)],
                    one_codes[: len(ones)],
                )
                zero_codes = zero_codes[len(zeros) :]
                one_codes = one_codes[len(ones) :]
            codes, next_codes = next_codes, codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = self._below(plane, positions, bits)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        return len(self._gathered(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        leaf_range = self._gathered(token)
        chunks = [np.empty(0, np.int64)]
        for start in leaf_range[::_CHUNK_SIZE]:
            positions = np.arange(start, min(start + _CHUNK_SIZE, leaf_range.stop))
            for plane, bit in reversed(self._path(token)):
                positions = plane.select(
                    bit, positions - bit * (self.length - plane.ones)
                )
            chunks.append(positions)
        return np.concatenate(chunks)

    def _below(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        """Map ``positions`` in ``plane`` to positions in the next plane, for ids with the given ``bits``."""
        ones = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ones, positions - ones)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return each plane, first to last, with the token's bit in it. ``token`` must be in the alphabet."""
        code = int(np.searchsorted(self.alphabet, token))
        return [
            (plane, code >> shift & 1)
            for plane, shift in zip(self.planes, reversed(range(len(self.planes))))
        ]

    def _gathered(self, token: int) -> range:
        """Return the contiguous range that holds all occurrences of ``token`` after the last plane's partitioning."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.array([0, self.length])
        for plane, bit in self._path(token):
            bounds = self._below(plane, bounds, bit)
        return range(*bounds)
