"""Storage layout for keyed collections that lets key lookups skip most of the data.

Keys are hashed to shards, one partition directory each. Within a file, rows are sorted by key and the key has a
Parquet Bloom filter, so a reader opens one directory and skips the row groups and pages that cannot contain the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallygrid.functions.sql import quoted

SHARD_COLUMN = "_shard"

# Above this shard count, rebalance by shard first; otherwise every task would write a file to every shard.
_FILES_PER_TASK = 8
# Each row group gets the smallest of ten filter sizes, from 1 MiB down, that fits its key count.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2**20),
}
_COLUMN_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled": "true",
    "parquet.bloom.filter.candidates.number": "10",
}


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning into ``count`` shards on the ``key`` columns. Without a key, whole rows are hashed."""

    key: Sequence[str]
    count: int

    def __post_init__(self):
        if self.count < 1:
            raise ValueError(f"a collection needs at least one shard, not {self.count}")

    def number(self, *key_exprs: str) -> str:
        """Return the SQL expression for a key's shard id. Pass the key as separate columns or as one struct."""
        return f"pmod(xxhash64({', '.join(key_exprs)}), {self.count})"

    def spread(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Add the shard column. Spark splits large shards across tasks, so ``count`` does not limit parallelism."""
        if self.count == 1:
            return df
        row_expr = "to_json(struct(*))" if "map<" in df.schema.simpleString() else "*"
        sharded = df.withColumn(
            SHARD_COLUMN, F.expr(self.number(*([*map(quoted, self.key)] or [row_expr])))
        )
        return (
            sharded.hint("rebalance", *partition_cols, SHARD_COLUMN)
            if self.count > _FILES_PER_TASK
            else sharded
        )

    def writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        """Return a writer for the output of :meth:`spread`, partitioned by ``partition_cols`` and then by shard."""
        bloom_options = {
            f"{name}#{column}": value
            for column in self.key
            for name, value in _COLUMN_BLOOM_FILTER_OPTIONS.items()
        }
        if self.count > 1:
            partition_cols = (*partition_cols, SHARD_COLUMN)
            df = df.sortWithinPartitions(*partition_cols, *map(quoted, self.key))
        return df.write.options(**_BLOOM_FILTER_OPTIONS, **bloom_options).partitionBy(
            *partition_cols
        )


def parse_shard_id(path: str) -> int | None:
    """Return the shard id of a partition directory, or ``None`` if the directory may contain any shard."""
    column, _, value = path.rpartition("/")[2].partition("=")
    return int(value) if column == SHARD_COLUMN else None
