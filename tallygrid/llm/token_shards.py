"""Store a tokenised corpus as a directory of shards that can be read, counted and searched without a second copy.

A shard is one zstd-compressed Parquet file with a single row: the bit planes of a wavelet matrix over the
token ids of consecutive documents, and those documents' ids and lengths. Spark commits the files, so a lost
executor leaves no partial output. A manifest with one row per shard maps token positions to files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.sql import literal
from tallygrid.llm.arrays import lengths_to_offsets, iter_row_chunks, chunk_slices
from tallygrid.llm.columns import select_id_and_text
from tallygrid.llm.library_tokenizer import LibraryTokenizer
from tallygrid.llm.pieces import id_bytes
from tallygrid.llm.wavelet import BitPlane, WaveletMatrix
from tallygrid.llm.workers import ship_library

# Each task writes one range partition of document ids; range_offset is a shard's token offset within that partition.
_SHARD_SCHEMA = (
    "range_no bigint, range_offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<int>, "
    "alphabet array<int>, planes array<binary>"
)
_MANIFEST_SCHEMA = "file string, range_no bigint, range_offset bigint, n_tokens bigint"
_MANIFEST_FOLDER = "_index/manifest"
_TOKENS_PER_BATCH = 2**19


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: LibraryTokenizer,
    end_id: int = 0,
    shard_tokens: int = 2**22,
) -> TokenShards:
    """Write each text's token ids, followed by ``end_id``, to the new directory ``path`` in ascending ``doc_id`` order.

    A shard holds whole documents and about ``shard_tokens`` tokens. A null or empty text yields only ``end_id``.
    Null document ids sort first, and rows with the same id are ordered by text hash so that they can be split
    across tasks. Other columns are ignored. Empty input produces a directory without shards. Each text, regardless
    of length, is encoded by a single task, and produces an oversized shard if it alone exceeds ``shard_tokens``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    build = partial(
        _build_shards,
        tokenizer=spark.sparkContext.broadcast(tokenizer),
        end_id=end_id,
        size=shard_tokens,
    )
    sort_cols = ["doc_id", "text_hash"]
    hashed_docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    sorted_docs = hashed_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": "1",
        "parquet.enable.dictionary": "false",
    }
    sorted_docs.mapInArrow(build, _SHARD_SCHEMA).write.options(**options).parquet(path)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    manifest = shards.selectExpr(
        "_metadata.file_name AS file", "range_no", "range_offset", "n_tokens"
    )
    manifest.hint("rebalance").write.parquet(f"{path}/{_MANIFEST_FOLDER}")
    return TokenShards(spark, path)


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast[LibraryTokenizer],
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    encoded = (
        (chunk["doc_id"].to_pylist(), tokenizer.value.encode(chunk["text"]))
        for chunk in iter_row_chunks(batches)
    )
    tokens_written = 0
    while True:
        doc_ids, doc_lengths, token_ids = [], [], []
        for chunk_doc_ids, tokens in encoded:
            doc_ids += chunk_doc_ids
            doc_lengths.append(tokens.value_lengths().to_numpy() + 1)
            token_ids.append(
                np.insert(
                    tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:], end_id
                )
            )
            if sum(map(len, token_ids)) >= size:
                break
        if not doc_ids:
            return
        matrix = WaveletMatrix.of(np.concatenate(token_ids))
        yield pa.record_batch(
            {
                "range_no": [TaskContext.get().partitionId()],
                "range_offset": [tokens_written],
                "n_tokens": [matrix.length],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_lengths": pa.array(
                    [np.concatenate(doc_lengths)], pa.list_(pa.int32())
                ),
                "alphabet": pa.array([matrix.alphabet], pa.list_(pa.int32())),
                "planes": [[plane.packed for plane in matrix.planes]],
            }
        )
        tokens_written += matrix.length


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def located(self, positions: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return pa.record_batch(
            {
                "position": self.start + positions,
                "token": tokens.astype(np.int32),
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - self.doc_offsets[doc_indices],
            }
        )


class TokenShards:
    """Reader for a directory of shards. A ``position`` is a zero-based token index into the whole corpus."""

    _LOCATED = "position bigint, token int, doc_id bigint, offset bigint"

    def __init__(self, spark: SparkSession, path: str):
        ship_library(spark)
        self._spark, self._path = spark, path
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{path}/{_MANIFEST_FOLDER}"
        )

    @cached_property
    def _start(self) -> Column:
        """Column expression for a shard's start position. Collects one token total per write task to the driver."""
        totals = dict(self._manifest.groupBy("range_no").sum("n_tokens").collect())
        starts = list(
            accumulate(
                (totals.get(range_no, 0) for range_no in range(max(totals, default=0))),
                initial=0,
            )
        )
        return F.expr(f"{literal(starts)}[range_no] + range_offset")

    def _read(self, *paths: str) -> DataFrame:
        return (
            self._spark.read.schema(_SHARD_SCHEMA)
            .parquet(*paths)
            .withColumn("start", self._start)
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return ``(doc_id, start, ids)``: each document's start position and token ids, including the end id.

        The ids are an array or, with ``as_bytes``, packed little-endian 32-bit integers.
        """

        def decode_documents(shard: _Shard) -> Iterator[pa.RecordBatch]:
            token_ids = shard.matrix.ids()
            for doc_slice in chunk_slices(
                np.diff(shard.doc_offsets), _TOKENS_PER_BATCH
            ):
                offsets = shard.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                id_lists = pa.ListArray.from_arrays(
                    offsets - offsets[0],
                    token_ids[offsets[0] : offsets[-1]].astype(np.int32),
                )
                columns = [
                    shard.doc_ids[doc_slice],
                    shard.start + offsets[:-1],
                    id_bytes(id_lists) if as_bytes else id_lists,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

        id_type = "binary" if as_bytes else "array<int>"
        return _map_shards(
            self._read(self._path),
            decode_documents,
            f"doc_id bigint, start bigint, ids {id_type}",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``(position, token, doc_id, offset)`` for ``[start, end)``, reading only the overlapping shards."""

        def read_token_range(shard: _Shard) -> Iterator[pa.RecordBatch]:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            )
            for batch_positions in np.array_split(
                positions, len(positions) // _TOKENS_PER_BATCH + 1
            ):
                yield shard.located(
                    batch_positions, shard.matrix.access(batch_positions)
                )

        overlapping = self._manifest.filter(
            (self._start < end) & (self._start + F.col("n_tokens") > start)
        )
        files = [
            f"{self._path}/{name}" for (name,) in overlapping.select("file").collect()
        ]
        return _map_shards(self._read(*files), read_token_range, self._LOCATED)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``(token, count)`` over the corpus, using two rank queries per token and bit plane in each shard."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Iterator[pa.RecordBatch]:
            counts = pa.array(map(shard.matrix.count, unique_tokens), pa.int64())
            yield pa.record_batch(
                {"token": pa.array(unique_tokens, pa.int32()), "count": counts}
            )

        shard_counts = _map_shards(
            self._read(self._path), count_tokens, "token int, count bigint"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``(position, token, doc_id, offset)`` for every occurrence of ``token``."""

        def find_occurrences(shard: _Shard) -> Iterator[pa.RecordBatch]:
            positions = shard.matrix.occurrences(token)
            yield shard.located(positions, np.full(len(positions), token))

        return _map_shards(self._read(self._path), find_occurrences, self._LOCATED)


def _map_shards(
    shards: DataFrame,
    shard_fn: Callable[[_Shard], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                planes = list(map(BitPlane, row["planes"].as_py()))
                matrix = WaveletMatrix(
                    planes, row["alphabet"].values.to_numpy(), row["n_tokens"].as_py()
                )
                doc_offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                yield from shard_fn(
                    _Shard(
                        row["start"].as_py(), row["doc_ids"].values, doc_offsets, matrix
                    )
                )

    return shards.mapInArrow(process_batches, schema)
