"""Merge-on-read keyed tables whose write cost is proportional to the batch size.

Rewriting a large table for every micro-batch would dominate a stream's runtime. Changes are appended
instead, merged by key on read and periodically compacted on disk.

Tables used for lookups are also bucketed by key. Their files are sorted by bucket, so Parquet
statistics let a lookup skip the row groups and pages of the buckets it does not need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.functions.sql import quoted
from tallygrid.operators.skew import lookup_join
from tallygrid.sources.collection import Collection, MergeSpec, Part

MAX_PARTS = 24
# Collection subfolder for the checkpoint of the stream that writes to it and assigns its batch ids.
STREAM_FOLDER = "_stream"
BUCKETS = 2**13

_BUCKET = "_bucket"


def has_batch(collection: Collection, batch: int) -> bool:
    """Return whether the batch is already committed. Batch ids increase monotonically."""
    last_batch = collection.notes.get("batch")
    return last_batch is not None and batch <= last_batch


def append_once(collection: Collection, rows: DataFrame, batch: int) -> None:
    """Append a batch idempotently, skipping it if an earlier attempt committed it."""
    if not has_batch(collection, batch):
        collection.append(rows, batch=batch)
        compact_if_needed(collection)


def compact(collection: Collection, keep: int = 0) -> None:
    """Compact all parts after the first ``keep`` into one. Tombstones can be dropped only when no part is kept.

    If another job commits concurrently, its rows are preserved and compaction is deferred.
    """
    version = collection.version()
    df = collection.read_parts(
        version.parts[keep:], StructType.fromJson(version.schema)
    )
    merge_spec = version.folding and MergeSpec(**version.folding)
    if merge_spec:
        df = merge_spec.fold(df).filter("TRUE" if keep else merge_spec.alive)
    compacted_part = collection.stage(_cluster_by_bucket(df))
    collection.commit_after(
        version, compacted_part, version.parts[:keep], merge_spec, **version.notes
    )


def _cluster_by_bucket(rows: DataFrame) -> DataFrame:
    return (
        rows.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)
        if _BUCKET in rows.columns
        else rows
    )


def compact_if_needed(collection: Collection) -> None:
    """Compact a collection with too many parts, skipping the oldest until the others' combined size reaches its own."""
    oldest_part, *recent_parts = collection.version().parts
    if len(recent_parts) >= MAX_PARTS:
        needs_full_compaction = sum(
            map(collection.bytes_in, recent_parts)
        ) >= collection.bytes_in(oldest_part)
        compact(collection, keep=0 if needs_full_compaction else 1)


@dataclass(frozen=True)
class MergedTable:
    """The writer for a merge-on-read collection. Readers need only the collection."""

    collection: Collection
    schema: str
    folding: MergeSpec
    bucket_keys: Sequence[str] = ()

    @classmethod
    def of_latest(
        cls,
        collection: Collection,
        schema: str,
        keys: Sequence[str],
        order: str,
        alive: str = "TRUE",
    ) -> MergedTable:
        """Create an upsert table that keeps the row with the highest ``order`` for each key."""
        value_columns = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]
        aggregates = {
            name: f"max_by({quoted(name)}, {order})" for name in value_columns
        }
        return cls(collection, schema, MergeSpec(keys, aggregates, alive))

    @classmethod
    def of_sums(
        cls,
        collection: Collection,
        schema: str,
        keys: Sequence[str],
        value_column: str,
        shown: str = "TRUE",
    ) -> MergedTable:
        """Create a table that sums changes by key and omits keys whose total is zero."""
        return cls(
            collection,
            schema,
            MergeSpec(
                keys,
                {value_column: f"sum({value_column})"},
                f"{value_column} != 0",
                shown,
            ),
        )

    def bucketed_by(self, *keys: str) -> MergedTable:
        """Return this table bucketed for lookups by a subset of its key columns."""
        merge_spec = replace(
            self.folding, folds={**self.folding.folds, _BUCKET: f"max({_BUCKET})"}
        )
        return MergedTable(
            self.collection, f"{self.schema}, {_BUCKET} int", merge_spec, keys
        )

    def changes(self, within: DataFrame | None = None) -> DataFrame:
        """Return the unmerged changes, semi-joined with ``within`` on its columns if it is given."""
        if within is None:
            return self.collection.read_parts(
                self.collection.version().parts, self.schema
            )
        return lookup_join(self.buckets_of(within), within, within.columns, "left_semi")

    def buckets_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored changes that share a bucket with any of ``rows``. Other buckets may be included."""
        if not self.bucket_keys or not self.collection.exists():
            return self.changes()
        bucket_ids = [
            str(bucket)
            for (bucket,) in rows.select(self._bucket()).distinct().collect()
        ]
        if not bucket_ids:
            return self.changes().limit(0)
        should_prune = len(bucket_ids) < BUCKETS / 2
        return (
            self.changes().filter(f"{_BUCKET} IN ({', '.join(bucket_ids)})")
            if should_prune
            else self.changes()
        )

    def read(self, within: DataFrame | None = None) -> DataFrame:
        return self.folding.view(self.changes(within))

    def stage(self, rows: DataFrame, **figures: str) -> Part:
        """Write changes in the table's layout without committing them."""
        clustered_df = (
            _cluster_by_bucket(rows.withColumn(_BUCKET, self._bucket()))
            if self.bucket_keys
            else rows
        )
        return self.collection.stage(clustered_df, figures=figures)

    def replace(self, rows: DataFrame) -> None:
        self.collection.commit(self.stage(rows), folding=self.folding)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Stage a batch of changes and commit it, unless an earlier attempt already committed it."""
        self.commit(self.stage(rows), batch)

    def commit(self, part: Part, batch: int) -> None:
        if not has_batch(self.collection, batch):
            self.collection.commit(part, keep=None, folding=self.folding, batch=batch)
            compact_if_needed(self.collection)

    def _bucket(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        return F.pmod(
            F.hash(
                *(
                    F.col(quoted(key)).cast(schema[key].dataType)
                    for key in self.bucket_keys
                )
            ),
            BUCKETS,
        )
