"""Shuffle suffixes to the tasks that build their subtrees, in compressed blocks that stay large at any scale.

Suffix groups are assigned round-robin to *bundles* that fit in a task's memory, and a map task writes one block per
address, not per group. If there are more bundles than a map task can fill blocks for, an address covers a range of
bundles, and relay stages repartition the suffixes into narrower ranges, like the passes of a radix sort.

Routing depends only on a suffix's group and source partition, never on row order, so it is deterministic across
task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import (
    byte_slices,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    chunk_slices,
)

# Approximate number of suffixes a task keeps in memory, whether it is writing blocks or building subtrees.
HELD_SUFFIXES = 2**18
# Maximum fan-out per task, so that a full buffer yields blocks averaging at least 64 suffixes.
MAX_ADDRESSES = 2**12

# A suffix's location: its document keys, its group, and its context's start, length and anchor offset, in words.
PLACE = np.dtype(
    [
        ("id_key", "<i8"),
        *((name, "<i4") for name in ("text_key", "group", "start", "length", "lead")),
    ]
)

_BUNDLES_PER_TASK = 2
_BLOCKS = "address int, places binary, sizes binary, contexts binary"


@dataclass(frozen=True)
class SuffixBatch:
    """Locations and context words for a batch of suffixes."""

    places: np.ndarray
    contexts: pa.LargeBinaryArray

    @classmethod
    def joined(cls, parts: Sequence[SuffixBatch]) -> SuffixBatch:
        return cls(
            np.concatenate([part.places for part in parts]),
            pa.concat_arrays([part.contexts for part in parts]),
        )

    @classmethod
    def unpacked(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[SuffixBatch]:
        """Decompress blocks into suffix batches, a few megabytes at a time."""
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row_slice in chunk_slices(
                np.diff(
                    flatten_bytes(batch["contexts"])[1]
                    + flatten_bytes(batch["places"])[1]
                )
            ):
                locations, sizes, contexts = (
                    b"".join(map(decompress, batch[name][row_slice].to_pylist()))
                    for name in ("places", "sizes", "contexts")
                )
                offsets = lengths_to_offsets(np.frombuffer(sizes, "<i4"))
                yield cls(
                    np.frombuffer(locations, PLACE),
                    byte_slices(np.frombuffer(contexts, np.uint8), offsets),
                )

    def split(self, keys: np.ndarray) -> Iterator[tuple[int, SuffixBatch]]:
        """Group the suffixes by ``keys`` and yield ``(key, suffixes)`` for each distinct key."""
        order = np.argsort(keys, kind="stable")
        for start, end in pairwise(run_offsets(keys[order])):
            indices = order[start:end]
            yield int(keys[indices[0]]), SuffixBatch(
                self.places[indices], self.contexts.take(indices)
            )


@dataclass(frozen=True)
class RoutingPlan:
    """Shuffle plan for ``bundles`` bundles in ``tasks`` tasks. At each hop, ``spans[hop]`` bundles share an address."""

    bundles: int
    tasks: int
    spans: Sequence[int]

    @classmethod
    def of(cls, n_groups: int, group_suffixes: int, min_tasks: int) -> RoutingPlan:
        """Build a plan that scales the number of bundles and tasks with ``n_groups``, keeping their size bounded."""
        min_bundles = math.ceil(n_groups / max(HELD_SUFFIXES // group_suffixes, 1))
        n_tasks = max(math.ceil(min_bundles / _BUNDLES_PER_TASK), min_tasks)
        n_bundles = n_tasks * math.ceil(min_bundles / n_tasks)
        n_hops = next(
            n_hops for n_hops in count(1) if MAX_ADDRESSES**n_hops >= n_bundles
        )
        fan_out = next(fan_out for fan_out in count(1) if fan_out**n_hops >= n_bundles)
        return cls(
            n_bundles, n_tasks, [fan_out**hop for hop in reversed(range(n_hops))]
        )

    def deliver(
        self,
        rows: DataFrame,
        extract_fn: Callable[[Iterable[pa.RecordBatch]], Iterable[SuffixBatch]],
    ) -> DataFrame:
        """Return the suffixes of ``rows`` as blocks partitioned by ``address``, with one address per bundle."""
        blocks = rows.mapInArrow(
            partial(self._blocks, extract_fn, self.spans[0]), _BLOCKS
        )
        for span, next_span in pairwise(self.spans):
            n_addresses = math.ceil(self.bundles / span)
            n_relays = math.ceil(self.tasks / n_addresses)
            with_relay = blocks.withColumn(
                "relay", F.col("address") * n_relays + F.spark_partition_id() % n_relays
            )
            shuffled = with_relay.repartitionById(n_addresses * n_relays, "relay")
            blocks = shuffled.mapInArrow(
                partial(self._blocks, SuffixBatch.unpacked, next_span), _BLOCKS
            )
        # Bundles are similar in size, so round-robin assignment balances tasks better than hash partitioning.
        return blocks.repartitionById(self.tasks, "address")

    def _blocks(
        self, extract_fn: Callable, span: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining_capacity = [], HELD_SUFFIXES
        for suffixes in extract_fn(batches):
            buffer.append(suffixes)
            remaining_capacity -= len(suffixes.places)
            if remaining_capacity <= 0:
                yield from self._emptied(buffer, span)
                remaining_capacity = HELD_SUFFIXES
        if buffer:
            yield from self._emptied(buffer, span)

    def _emptied(
        self, buffer: list[SuffixBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        """Flush ``buffer`` into one compressed block per address, clearing it in place."""
        suffixes = SuffixBatch.joined(buffer)
        compress = zstandard.ZstdCompressor().compress
        buffer.clear()
        for address, part in suffixes.split(
            suffixes.places["group"] % self.bundles // span
        ):
            context_bytes, offsets = flatten_bytes(part.contexts)
            columns = {
                "places": part.places,
                "sizes": np.diff(offsets).astype("<i4"),
                "contexts": context_bytes,
            }
            compressed = {
                name: [compress(values.tobytes())] for name, values in columns.items()
            }
            yield pa.record_batch(
                {"address": pa.array([address], pa.int32()), **compressed}
            )


def iter_bundle_groups(
    bundle: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, SuffixBatch]]:
    """Yield ``(group_id, suffixes)`` for each group in a bundle, merged across all of the bundle's blocks."""
    parts_by_group: dict[int, list[SuffixBatch]] = {}
    for suffixes in SuffixBatch.unpacked(bundle):
        for group_id, part in suffixes.split(suffixes.places["group"]):
            parts_by_group.setdefault(group_id, []).append(part)
    for group_id in sorted(parts_by_group):
        yield group_id, SuffixBatch.joined(parts_by_group.pop(group_id))
