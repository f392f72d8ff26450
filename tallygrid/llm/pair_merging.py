"""BPE merging: the adjacent tokens whose concatenation has the lowest rank merge first, with ties broken leftmost first.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair. Two
overlapping windows can therefore be spliced at any token they share at the same byte offset, so a piece of any
length can be encoded in short windows.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np

from tallygrid.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

# Vectorized merging takes up to one iteration per byte of the longest piece, so longer pieces are split into windows.
LONG_PIECE_BYTES = 64

_OVERLAP_BYTES = 16
_WINDOWS_PER_BATCH = 1024
_NO_RANK = 2**31 - 1


class PairMerger:
    """Encodes pieces using ``ranks``, which must contain all 256 single-byte tokens. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_RANK)]).T.copy()
        self._byte_pair_ranks = self._rank_of(
            self._byte_ids[:, None], self._byte_ids[None, :]
        )
        self._widths = {rank: len(token) for token, rank in ranks.items()}

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-piece offsets. A piece in the vocabulary encodes as one token."""
        is_token = np.array([piece in self._ranks for piece in pieces])
        is_long = ~is_token & (
            np.fromiter(map(len, pieces), np.int64) > LONG_PIECE_BYTES
        )
        skip_mask = (is_token | is_long).tolist()
        piece_indices, ids = self._merge_in_step(
            [b"" if skip else piece for piece, skip in zip(pieces, skip_mask)]
        )
        piece_indices.append(np.flatnonzero(is_token))
        ids.append(
            np.array(
                [self._ranks[pieces[idx]] for idx in piece_indices[-1].tolist()],
                np.int32,
            )
        )

        long_indices = np.flatnonzero(is_long).tolist()
        windows = self._merged_windows(pieces[idx] for idx in long_indices)
        for idx in long_indices:
            ids.append(self._joined(pieces[idx], windows))
            piece_indices.append(np.full(len(ids[-1]), idx))
        return _group_ids_by_piece(piece_indices, ids)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)

    def _merge_in_step(self, pieces: list[bytes]) -> tuple[list, list]:
        """Merge one pair per piece per iteration. Return the piece indices and token ids finished in each iteration."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self._byte_ids[data]
        piece_indices = offsets_to_parent_indices(
            lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        )
        # ranks[i] is the merge rank of tokens i and i + 1.
        ranks = self._byte_pair_ranks[data, np.roll(data, -1)]
        finished_piece_indices, finished_ids = [], []
        while len(ids):
            bounds = run_offsets(piece_indices)
            ranks[bounds[1:] - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            is_done = best_pairs >> 32 == _NO_RANK
            drop_mask = np.repeat(is_done, np.diff(bounds))
            finished_piece_indices.append(piece_indices[drop_mask])
            finished_ids.append(ids[drop_mask])

            merge_idx = best_pairs[~is_done] & 0xFFFFFFFF
            ids[merge_idx], drop_mask[merge_idx + 1] = ranks[merge_idx], True
            ranks[merge_idx - 1] = self._rank_of(ids[merge_idx - 1], ids[merge_idx])
            ranks[merge_idx] = self._rank_of(
                ids[merge_idx], ids.take(merge_idx + 2, mode="clip")
            )
            active_idx = np.flatnonzero(~drop_mask)
            ids = ids[active_idx]
            piece_indices = piece_indices[active_idx]
            ranks = ranks[active_idx]
        return finished_piece_indices, finished_ids

    def _merged_windows(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """Yield the token ids for each window of each piece. Duplicate windows within a batch are encoded once."""
        windows = (
            piece[start : start + LONG_PIECE_BYTES]
            for piece in pieces
            for start in _window_starts(piece)
        )
        while batch := list(islice(windows, _WINDOWS_PER_BATCH)):
            unique_windows = list(dict.fromkeys(batch))
            ids, offsets = (
                values.tolist()
                for values in _group_ids_by_piece(*self._merge_in_step(unique_windows))
            )
            ids_by_window = {
                window: ids[start:end]
                for window, (start, end) in zip(unique_windows, pairwise(offsets))
            }
            yield from map(ids_by_window.get, batch)

    def _joined(self, piece: bytes, windows: Iterator[list[int]]) -> array:
        """Consume the encoded windows of ``piece`` from ``windows`` and splice them into its token ids.

        A window may share no token with the preceding ones, e.g. when it is misaligned within a run of one letter.
        It is then re-encoded from the start of an earlier token, doubling the lookback on each retry.
        """
        ids = array("i")
        ids_end = 0
        cached_merge = lru_cache(_WINDOWS_PER_BATCH)(self._merge_alone)
        for start, window in zip(_window_starts(piece), windows):
            end, lookback = start + LONG_PIECE_BYTES, 1
            while not (splice_point := self._shared_token(ids, ids_end, window, start)):
                lookback *= 2
                start = ids_end - sum(map(self._widths.get, ids[-lookback:]))
                window = cached_merge(piece[start:end])
            ids[splice_point[0] :], ids_end = array("i", window[splice_point[1] :]), end
        return ids

    def _shared_token(
        self, ids: array, ids_end: int, window: list[int], window_start: int
    ) -> tuple[int, int] | None:
        """Return the indices in ``ids`` and ``window`` of a token they share at the same byte offset, or None.

        ``ids_end`` and ``window_start`` are byte offsets into the piece.
        """
        if window_start == 0:
            return 0, 0
        idx_by_offset = dict(
            zip(
                accumulate(map(self._widths.get, window), initial=window_start),
                range(len(window)),
            )
        )
        idx = len(ids)
        while ids_end > window_start:
            idx -= 1
            ids_end -= self._widths[ids[idx]]
            if ids_end in idx_by_offset and window[idx_by_offset[ids_end]] == ids[idx]:
                return idx, idx_by_offset[ids_end]
        return None

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Encode a single piece using a min-heap of candidate pairs."""
        token_end = list(range(1, len(piece) + 1))
        prev_start = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := token_end[start]) < len(piece):
                rank = self._ranks.get(piece[start : token_end[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, token_end[middle]))

        for start in range(len(piece)):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] == middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_pair(prev_start[start])
                push_pair(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_end) if end
        ]


def _window_starts(piece: bytes) -> range:
    return range(0, len(piece) - _OVERLAP_BYTES, LONG_PIECE_BYTES - _OVERLAP_BYTES)


def _group_ids_by_piece(
    piece_indices: list, ids: list
) -> tuple[np.ndarray, np.ndarray]:
    flat_piece_indices = np.concatenate(piece_indices)
    grouped_ids = np.concatenate(ids)[np.argsort(flat_piece_indices, kind="stable")]
    return grouped_ids.astype(np.int32), lengths_to_offsets(
        np.bincount(flat_piece_indices)
    )
