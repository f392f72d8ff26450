"""Hashes of words and their single-character edits, computed incrementally without building the edited strings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallygrid.llm.bloom import mix64


@dataclass(frozen=True)
class EditBatch:
    """Edits that each replace the character at one index in ``spots`` with ``letter`` (empty for a deletion).

    ``lengths`` and ``hashes`` describe the edited words.
    """

    letter: str
    spots: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


class EncodedWords:
    """Words stored as a flat array of code points. A word's hash is the position-weighted sum of its code points."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self.owners = offsets_to_parent_indices(self.offsets)
        self.places = np.arange(len(self.owners)) - self.offsets[self.owners]
        self.letters = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._factors = _position_multipliers(self.places)
        self._sums = _prefix_sums(self.letters * self._factors)
        self.hashes = np.diff(self._sums[self.offsets])

    def deletions(self) -> EditBatch:
        """Return each word's distinct single-character deletions. Later characters shift left by one position."""
        indices = np.flatnonzero(
            (self.places == 0) | (self.letters != np.roll(self.letters, 1))
        )
        word_ids = self.owners[indices]
        shifted_sums = _prefix_sums(
            self.letters * _position_multipliers(self.places - 1)
        )
        prefix_hashes = self._sums[indices] - self._sums[self.offsets[word_ids]]
        return EditBatch(
            "",
            indices,
            self.lengths[word_ids] - 1,
            prefix_hashes
            + shifted_sums[self.offsets[word_ids + 1]]
            - shifted_sums[indices + 1],
        )

    def replacements(self, alphabet: np.ndarray) -> Iterator[EditBatch]:
        """Yield substitutions of each character with every earlier one in ``alphabet``, so word pairs match only once."""
        sort_order = np.argsort(alphabet)
        ranks = sort_order[np.searchsorted(alphabet, self.letters, sorter=sort_order)]
        indices = np.arange(len(self.letters))
        for rank, code_point in enumerate(alphabet[: ranks.max(initial=0)].tolist()):
            indices = indices[ranks[indices] > rank]
            word_ids = self.owners[indices]
            hash_deltas = (
                np.uint64(code_point) - self.letters[indices]
            ) * self._factors[indices]
            yield EditBatch(
                chr(code_point),
                indices,
                self.lengths[word_ids],
                self.hashes[word_ids] + hash_deltas,
            )


def _position_multipliers(positions: np.ndarray) -> np.ndarray:
    return mix64((positions + 2).astype(np.uint64)) | 1


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, dtype=np.uint64, include_initial=True)
