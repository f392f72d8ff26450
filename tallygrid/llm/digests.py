"""Digests of id sets that may be too large to fit in a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import as_list
from tallygrid.llm.workers import ship_library

_DIGESTS_PER_BATCH = 2**13


def compute_id_digests(members: DataFrame, range_bits: int = 16) -> DataFrame:
    """``(label, sha256)`` of each label's ids in ``members(label binary, id bigint)``: ascending, joined by commas.

    All tasks spell out the ids, ``2 ** range_bits`` at most in one piece. SHA-256 cannot be computed in parts, so
    one task then streams a label's pieces through it, holding one batch of them at a time.
    """
    ship_library(members.sparkSession)
    ranges = members.groupBy("label", F.shiftright("id", range_bits).alias("range"))
    chunks = ranges.agg(F.expr("array_join(sort_array(collect_list(id)), ',') AS ids"))
    sorted_chunks = chunks.repartition("label").sortWithinPartitions("label", "range")
    return sorted_chunks.mapInArrow(_digest_batches, "label binary, sha256 string")


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(as_list(batch["label"]), as_list(batch["ids"]))
    )
    digests = (
        (label, _hash_joined_pieces(ids for _, ids in group))
        for label, group in groupby(chunks, itemgetter(0))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], ["label", "sha256"]
        )


def _hash_joined_pieces(chunks: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for index, chunk in enumerate(chunks):
        digest.update(f"{',' if index else ''}{chunk}".encode())
    return digest.hexdigest()
