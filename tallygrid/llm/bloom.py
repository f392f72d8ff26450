"""Blocked Bloom filters over words, one for each word length (Putze, Sanders and Singler, 2007).

Each word sets its bits in a single 64-bit block, so a lookup needs only one memory read. The filters for all
lengths are stored contiguously, so any range of blocks can be built, broadcast and probed independently.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tallygrid.llm.arrays import lengths_to_offsets

BLOCK_BYTES = 8

_BITS_SET_PER_KEY = 5
# Base bits per word. One is added per character, since longer words have more edits that could be false positives.
_BITS_PER_WORD = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class BloomFilterLayout:
    """Maps words of length ``lengths[i]`` to the block range ``[offsets[i], offsets[i + 1])``."""

    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def for_words(cls, word_counts_by_length: Mapping[int, int]) -> BloomFilterLayout:
        lengths = sorted(word_counts_by_length)
        bit_counts = np.array(
            [
                word_counts_by_length[length] * (_BITS_PER_WORD + length)
                for length in lengths
            ],
            np.int64,
        )
        return cls(
            np.array(lengths, np.int64),
            lengths_to_offsets(bit_counts // (8 * BLOCK_BYTES) + 1),
        )

    def stretches(self, max_bytes: int) -> list[range]:
        """Split the blocks into contiguous ranges of at most ``max_bytes`` each."""
        num_blocks = int(self.offsets[-1])
        step = max(max_bytes // BLOCK_BYTES, 1)
        return [
            range(start, min(start + step, num_blocks))
            for start in range(0, num_blocks, step)
        ]

    def lengths_in(self, block_range: range) -> tuple[int, int]:
        """Return the minimum and maximum word lengths whose filters overlap ``block_range``."""
        first, last = (
            np.searchsorted(
                self.offsets, [block_range[0], block_range[-1]], side="right"
            )
            - 1
        )
        return int(self.lengths[first]), int(self.lengths[last])

    def locate(
        self, lengths: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's block index and bitmask. The index is -1 if there is no filter for the word's length."""
        mixed = mix64(hashes)
        filter_indices = np.minimum(
            np.searchsorted(self.lengths, lengths), len(self.lengths) - 1
        )
        block_indices = (
            self.offsets[filter_indices]
            + (mixed >> 6 * _BITS_SET_PER_KEY).astype(np.int64)
            % np.diff(self.offsets)[filter_indices]
        )
        bitmasks = np.bitwise_or.reduce(
            [np.uint64(1) << ((mixed >> 6 * i) & 63) for i in range(_BITS_SET_PER_KEY)]
        )
        return (
            np.where(self.lengths[filter_indices] == lengths, block_indices, -1),
            bitmasks,
        )


@dataclass(frozen=True)
class BloomFilterSegment:
    """A contiguous range of populated ``blocks``, beginning at block index ``start``."""

    layout: BloomFilterLayout
    start: int
    blocks: np.ndarray

    def may_hold(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Test words for membership in this segment, with no false negatives and a few false positives per thousand."""
        block_indices, bitmasks = self.layout.locate(lengths, hashes)
        local_indices = block_indices - self.start
        in_segment = (local_indices >= 0) & (local_indices < len(self.blocks))
        return in_segment & (
            self.blocks.take(local_indices, mode="clip") & bitmasks == bitmasks
        )
