"""Byte-level BPE encoding and decoding that produces the same token ids as ``tiktoken`` for a given rank file.

Both directions run in a single pass without a shuffle. The vocabulary is broadcast and is the size of its rank file.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.arrays import (
    byte_slices,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    iter_row_chunks,
    chunk_slices,
)
from tallygrid.llm.columns import select_id_and_text
from tallygrid.llm.pair_merging import PairMerger
from tallygrid.llm.pieces import PieceCache, id_bytes
from tallygrid.llm.pretokenizer import code_point_classes, find_piece_offsets
from tallygrid.llm.workers import ship_library


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class BytePairCodec:
    """Encodes and decodes DataFrames using the BPE merge ``ranks``. Special tokens are not supported."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        ship_library(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, ids, offsets)`` with each text's token ids and their starting byte offsets.

        Tokens ``i`` to ``j`` decode to the text's bytes from ``offsets[i]`` to ``offsets[j]``.
        A null or empty text has no tokens. Each input row produces one output row, even if its id is null or
        duplicated. Other columns are ignored. Each text, even one long run of letters, is encoded in full by a
        single task, which needs tens of times the text's size in memory.
        """
        vocabulary = self._vocabulary

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_row_chunks(batches):
                ids = vocabulary.value.encode(chunk["text"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "ids": ids,
                        "offsets": vocabulary.value.offsets(ids),
                    }
                )

        return select_id_and_text(docs).mapInArrow(
            encode_batches, "doc_id bigint, ids array<int>, offsets array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode the ``ids`` column to bytes, adding or replacing the ``decoded`` column.

        A null ``ids`` array decodes to empty bytes. An out-of-vocabulary id fails the job.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            chunks = chunk_slices(np.diff(list_offsets(ids)))
            return pa.concat_arrays(
                [vocabulary.value.decode(ids[chunk]) for chunk in chunks]
            )

        return encoded.withColumn("decoded", decode_ids("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in one worker instead of two.

        Returns ``(doc_id, id_bytes, decoded)``, where ``id_bytes`` holds the ids as little-endian 32-bit integers.
        """
        vocabulary = self._vocabulary

        def round_trip_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_row_chunks(batches):
                ids = vocabulary.value.encode(chunk["text"])
                packed = id_bytes(ids)
                decoded = vocabulary.value.decode(ids)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "id_bytes": packed, "decoded": decoded}
                )

        return select_id_and_text(docs).mapInArrow(
            round_trip_batches, "doc_id bigint, id_bytes binary, decoded binary"
        )


class Vocabulary:
    """The executor-side part of the codec. Each worker reuses its cache across tasks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._classes = code_point_classes()

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(PairMerger(self._ranks))

    @cached_property
    def _tokens(self) -> pa.LargeBinaryArray:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        return self._cache.encode(
            data, offsets, find_piece_offsets(data, offsets, self._classes)
        )

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        token_lengths = np.diff(flatten_bytes(self._tokens)[1])
        row_offsets = list_offsets(ids)
        byte_offsets = lengths_to_offsets(token_lengths.take(ids.flatten().to_numpy()))
        relative_offsets = byte_offsets[:-1] - np.repeat(
            byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        return pa.ListArray.from_arrays(row_offsets, relative_offsets.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return byte_slices(data, offsets[list_offsets(ids)]).cast(pa.binary())
