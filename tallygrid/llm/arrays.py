"""Texts as flat NumPy arrays, for the work that operators do inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_SIZE = 2**21


def chunk_slices(lengths: np.ndarray, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Runs of whole rows whose ``lengths`` add up to about ``size``, which bounds the memory of array code."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths + 1)[:-1] // size).tolist()
        )
    )


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy())


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs with a bounded amount of ``text``."""
    return (batch[run] for batch in batches for run in text_chunk_slices(batch["text"]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of ``lists`` among their flattened elements. A null list has none."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Offsets of the runs in which all ``columns`` stay equal."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``strings`` end to end, not copied, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between ``offsets``, not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(strings: pa.Array) -> list:
    """The values as Python objects; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, each followed by exactly one space.

    Word ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``t`` has the words from ``first[t]`` to ``first[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split ``texts``, of which none is null, at ASCII white space."""
        nothing, space = pa.array(["", " "], texts.type)
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, nothing, space)
        )
        blank = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        kept = ~blank
        kept[1:] |= ~blank[:-1]
        first = np.searchsorted(np.flatnonzero(blank & kept), offsets)
        spaces = np.flatnonzero(blank[kept])
        data = data[kept]
        data[spaces] = ord(" ")
        return cls(data, np.concatenate([[0], spaces + 1]), first)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """A number for each word, equal for equal words only, and the word that each number stands for."""
        encoded = byte_slices(self.data, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The words from each start up to its end, joined by spaces. No passage may be empty."""
        text = self.data.tobytes()
        return [
            text[low:high]
            for low, high in zip(
                self.bounds[starts].tolist(), (self.bounds[ends] - 1).tolist()
            )
        ]
