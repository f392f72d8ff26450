"""Converts pre-tokenized texts to token ids, encoding each distinct piece only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.arrays import (
    as_list,
    byte_slices,
    flatten_bytes,
    list_offsets,
    concat_ranges,
)

# Maps pieces to their concatenated int32 token ids and the per-piece offsets into them.
PieceEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_CACHE_BYTES = 2**27
_SLOT_BITS = 24
_HASH_FACTORS = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def id_bytes(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian 32-bit integers."""
    return byte_slices(
        ids.flatten().to_numpy().astype("<i4", copy=False), list_offsets(ids)
    ).cast(pa.binary())


class PieceCache:
    """Caches the token ids of pieces in flat arrays. The cache is cleared when it exceeds a fixed size.

    The cache is direct-mapped: a piece's hash selects one candidate entry, and a byte comparison confirms the hit.
    """

    def __init__(self, encode_pieces: PieceEncoder):
        self._encode_pieces = encode_pieces
        self._forget()

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, piece_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``. Every text must start on a piece boundary."""
        if self._pieces.size + self._ids.size > _CACHE_BYTES:
            self._forget()
        pieces = byte_slices(data, piece_offsets).dictionary_encode()
        entries = self._entries_of(pieces.dictionary)
        packed, offsets = flatten_bytes(self._ids.take(entries).take(pieces.indices))
        ids = packed.view(np.int32)
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(piece_offsets, text_offsets)] // ids.itemsize, ids
        )

    def _forget(self) -> None:
        self._pieces, self._ids, self._slots = (
            _ByteStrings(),
            _ByteStrings(),
            np.zeros(2**_SLOT_BITS, np.int32),
        )

    def _entries_of(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return the cache entry index for each of the distinct ``pieces``, encoding and inserting any misses."""
        data, offsets = flatten_bytes(pieces)
        factors = _HASH_FACTORS.take(
            concat_ranges(0, np.diff(offsets)).astype(np.uint8)
        )
        slots = np.add.reduceat(factors * data, offsets[:-1]) >> (64 - _SLOT_BITS)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), pieces).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_pieces = pieces.filter(is_miss)
            self._ids.append(byte_slices(*self._encode_pieces(as_list(new_pieces))))
            entries[is_miss] = self._slots[slots[is_miss]] = self._pieces.append(
                new_pieces
            )
        return entries


class _ByteStrings:
    """An append-only list of byte strings, with the empty string at index 0."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int64))

    @property
    def size(self) -> int:
        return len(self._data) + len(self._offsets)

    def append(self, strings: pa.Array) -> np.ndarray:
        """Append ``strings`` and return their indices."""
        (data, offsets), start_idx = flatten_bytes(strings), len(self._offsets) // 8 - 1
        self._offsets += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()
        return np.arange(start_idx, start_idx + len(strings))

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) // 8 - 1, buffers
        ).take(indices)
