"""Encodes texts with a byte-level BPE file from the ``tokenizers`` library, encoding each distinct word once."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallygrid.llm.arrays import flatten_bytes, lengths_to_offsets
from tallygrid.llm.pieces import PieceCache

# The library is fastest on texts of a few dozen words.
_WORDS_PER_CALL = 32


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# The leading UTF-8 bytes of all whitespace characters.
_MAY_START_WHITESPACE = _byte_lookup_table(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
_IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_IS_TERMINATOR = _byte_lookup_table(b"\n!,.:;?")


class LibraryTokenizer:
    """Produces the same ids as ``Tokenizer.encode``, treating special token strings as ordinary text.

    Texts are split only where the byte-level pre-tokenizer always splits: before a word's leading space,
    and between an ASCII letter and trailing punctuation.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError(f"{path} has added tokens that may span words")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero((data <= ord("?")) & (data != ord(" ")))
        is_boundary[candidates] = _IS_TERMINATOR.take(
            data[candidates]
        ) & _IS_LETTER.take(data[candidates - 1])
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~_MAY_START_WHITESPACE.take(data[1:].take(spaces))
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        return self._cache.encode(data, offsets, np.flatnonzero(is_boundary))

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, batching space-prefixed ones, and recover piece boundaries from token byte lengths."""
        joined = b"".join(pieces)
        offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        data = np.frombuffer(joined + b" ", np.uint8)
        starts = offsets[:-1]
        can_append = (
            (data[starts] == ord(" "))
            & (np.diff(offsets) > 1)
            & ~_MAY_START_WHITESPACE[data[starts + 1]]
        )
        can_append[::_WORDS_PER_CALL] = False
        texts = (
            joined[start:end].decode()
            for start, end in pairwise([*starts[~can_append].tolist(), len(joined)])
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
