"""NumPy routines for substring deduplication: anchored suffixes and per-group suffix subtrees."""

from __future__ import annotations

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallygrid.llm.arrays import TokenizedTexts, as_list, concat_ranges

# Minimum number of words from an anchor to the end of its window.
ANCHOR_WORDS = 4

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(2**32 - 1)


def prefix_lengths(window: int) -> list[int]:
    """Return the valid prefix lengths: up to the word count guaranteed to follow an anchor, plus the full window."""
    return sorted({*range(1, min(ANCHOR_WORDS, window) + 1), window})


class AnchoredWindows:
    """All sliding windows of ``width`` words in a batch of texts, each with the anchor at which its suffix starts.

    The anchor is the window's minimizer: its leftmost n-gram with the lowest hash (Roberts et al., 2004).
    It depends only on the window's words, so identical windows have it at the same offset, and adjacent
    windows usually share it.
    """

    def __init__(self, words: TokenizedTexts, width: int):
        word_ids, vocabulary = words.numbered()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(vocabulary)),
            np.uint64,
            len(vocabulary),
        )[word_ids]
        self._sums = np.cumulative_sum(
            hashes * _powers(_HASH_BASE, len(hashes)), include_initial=True
        )
        self._unshift = _powers(pow(_HASH_BASE, -1, 2**64), len(hashes))
        self.width = width
        self.starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - width + 1, 0)
        )

        ngram_size = min(ANCHOR_WORDS, width)
        positions = np.arange(max(len(hashes) - ngram_size + 1, 0))
        sort_keys = (
            self._fingerprints(positions, ngram_size) & ~_LOW_32_MASK
        ) | positions.view(np.uint64)
        self.anchors = (
            _sliding_minimum(sort_keys, width - ngram_size + 1)[self.starts]
            & _LOW_32_MASK
        ).view(np.int64)

    def prefixes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Return fingerprints of the first ``length`` words of the selected windows' suffixes.

        If ``length`` equals the window width, the whole windows are fingerprinted instead.
        """
        starts = self.starts if length == self.width else self.anchors
        return self._fingerprints(starts[indices], length).view(np.int64)

    def _fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._unshift[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Subtree:
    """A compacted trie of word sequences, stored as its sorted leaves and a longest common prefix (LCP) array.

    An internal node of depth ``d`` is a maximal run of leaves whose LCP is at least ``d``
    (Abouelhoda, Kurtz and Ohlebusch, 2004). Only the first ``lengths[i]`` entries of ``labels[i]`` are used.
    """

    def __init__(self, labels: np.ndarray, lengths: np.ndarray):
        count, depth = labels.shape
        # Terminate each sequence with a unique sentinel so that it ends in a leaf.
        terminated = np.repeat(
            -1 - np.arange(count, dtype=np.int32)[:, None], depth + 1, axis=1
        )
        np.copyto(
            terminated[:, :depth], labels, where=np.arange(depth) < lengths[:, None]
        )
        self._leaves = np.argsort(terminated.view(f"S{4 * (depth + 1)}").ravel())
        sorted_labels = terminated[self._leaves]
        self._parting = np.full(count + 1, -1)
        self._parting[1:-1] = (sorted_labels[1:] != sorted_labels[:-1]).argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return each sequence's shallowest internal node that is at least ``depth`` deep, or -1 if it has none."""
        shares_prefix = self._parting >= depth
        nodes = np.empty(len(self._leaves), np.int64)
        nodes[self._leaves] = np.where(
            shares_prefix[:-1] | shares_prefix[1:], np.cumsum(~shares_prefix[:-1]), -1
        )
        return nodes


def find_maximal_repeats(
    contexts: TokenizedTexts, anchor_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(context, start, end)`` for the maximal spans in which every window also occurs in another context.

    A context is a suffix, truncated after the last window that it anchors, plus the ``anchor_offsets`` words
    before it. The suffixes under a deep node share words to the right. A second tree, built over the preceding
    words in reverse, determines how far each such repeat extends to the left.
    """
    word_ids, _ = contexts.numbered()
    padded_windows = sliding_window_view(np.pad(word_ids, window), window)
    anchors = contexts.first[:-1] + anchor_offsets
    right_tree = Subtree(
        padded_windows[anchors + window], contexts.counts - anchor_offsets
    )
    min_depth = min(ANCHOR_WORDS, window)
    candidates = np.flatnonzero(right_tree.nodes_at(min_depth) >= 0)
    left_tree = Subtree(
        padded_windows[anchors[candidates], ::-1], anchor_offsets[candidates]
    )

    max_offset = window - min_depth
    is_repeat = np.zeros((len(candidates), max_offset + 1), np.int8)
    for offset in range(max_offset + 1):
        right = right_tree.nodes_at(window - offset)[candidates]
        left = left_tree.nodes_at(offset)
        shared = np.flatnonzero((right >= 0) & (left >= 0))
        _, pair_ids, counts = np.unique(
            right[shared] << 32 | left[shared], return_inverse=True, return_counts=True
        )
        is_repeat[shared, max_offset - offset] = counts[pair_ids] > 1

    edges = np.diff(is_repeat, axis=1, prepend=0, append=0)
    (rows, run_starts), (_, run_ends) = np.nonzero(edges > 0), np.nonzero(edges < 0)
    base_offsets = anchor_offsets[candidates[rows]] - max_offset
    return (
        candidates[rows],
        base_offsets + run_starts,
        base_offsets + run_ends - 1 + window,
    )
