"""Skew-aware joins that stay balanced when one join key accounts for a large fraction of the rows.

If one side is below the session's broadcast threshold, it is broadcast and key skew is irrelevant.
Otherwise the keys are counted first. A key whose workload exceeds that of an average task is *hot*:
its rows are salted across a grid of tiles, and the tile ID becomes part of the join key. There
are fewer hot keys than tasks, so the hot key list stays small regardless of data size.
The counts also determine how many partitions a large join needs to keep the work per task bounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from tallygrid.functions.sql import literal, quoted
from tallygrid.session import materialize, observe_metrics, get_shuffle_partitions

MAX_HOT_KEYS = 2048
# A task that sorts or sums this many narrow rows needs about 200 MB.
ROWS_PER_TASK = 2**20
_TILE = "_tile"
_EXACT_TYPES = (IntegralType, StringType, BinaryType, DateType, TimestampType)
_BYTES_WORTH_A_TASK = 2**17
_BYTES_FILLING_A_TASK = 2**23
_TASK_GROUPS = 512
# Lookup joins detect hot keys by sampling this many bytes or this fraction of the input, whichever is larger.
_SAMPLE_BYTES = 2**20
_SAMPLE_SHARE = 1 / 64


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate, which tends to be too high."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    threshold = get_broadcast_threshold(rows.sparkSession)
    return threshold >= 0 and estimate_size_bytes(rows) <= threshold


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to get a reliable size estimate, unless it already fits the broadcast threshold.

    Use it for an aggregate of a large table that is probably small enough to broadcast.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def choose_partition_count(rows: DataFrame) -> int:
    """Choose a partition count from the size of ``rows``, for partitioning that Spark does not tune adaptively.

    Small inputs get up to one partition per core, and large inputs up to ``spark.sql.shuffle.partitions``.
    """
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    count_for_parallelism = min(
        size_bytes // _BYTES_WORTH_A_TASK, spark.sparkContext.defaultParallelism
    )
    count_for_memory = min(
        size_bytes // _BYTES_FILLING_A_TASK, get_shuffle_partitions(spark)
    )
    return max(count_for_parallelism, count_for_memory, 1)


def choose_partition_count_for_rows(spark: SparkSession, rows: float) -> int | None:
    """Return a partition count that keeps tasks within ``ROWS_PER_TASK``, or ``None`` if the session default does.

    Spark only coalesces shuffle partitions, and it does so based on their compressed size rather than
    the number of rows they produce.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = get_shuffle_partitions(spark)
    if rows <= min(cores, partitions) * ROWS_PER_TASK:
        return None
    return max(cores * int(-(-rows // (ROWS_PER_TASK * cores))), partitions)


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input, which Spark would read in one task, before an operation that fans out its rows.

    Partitioning by the downstream grouping ``keys`` avoids shuffling the expanded rows.
    """
    if rows.isStreaming or not fits_broadcast(rows):
        return rows
    num_partitions = choose_partition_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def group_by_partition_bucket(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by partition ID bucket and ``keys``, so per-task sketches merge in two stages instead of in one task."""
    return rows.withColumn("_tasks", F.spark_partition_id() % _TASK_GROUPS).groupBy(
        "_tasks", *keys
    )


@dataclass(frozen=True)
class Tiling:
    """Salting plan for a join. ``slices`` maps each hot key's hash to its left and right salt bucket counts.

    ``tasks`` is the join's partition count, or ``None`` to let Spark choose.
    """

    on: Sequence[str]
    slices: Mapping[int, tuple[int, int]]
    tasks: int | None = None

    @property
    def keys(self) -> list[str]:
        return [*self.on, _TILE] if self.slices else list(self.on)

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return (
            f"{_hash_sql(self.on)} IN ({', '.join(map(literal, self.slices))})"
            if self.slices
            else "FALSE"
        )

    def left(self, rows: DataFrame) -> DataFrame:
        """Salt the left side, replicating each hot key record to all tiles in one row of the key's grid."""
        if not self.slices:
            return rows
        grid_rows, grid_cols = self._grid()
        first_tile = f"pmod({_salt_sql(rows)}, {grid_rows}) * {grid_cols}"
        return self._tiled(
            rows, f"sequence({first_tile}, {first_tile} + {grid_cols} - 1)"
        )

    def right(self, rows: DataFrame) -> DataFrame:
        """Salt the right side, replicating each hot key record to all tiles in one column of the key's grid."""
        if not self.slices:
            return rows
        grid_rows, grid_cols = self._grid()
        return self._tiled(
            rows,
            f"sequence(pmod({_salt_sql(rows)}, {grid_cols}), {grid_rows} * {grid_cols} - 1, {grid_cols})",
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Run the salted join. Each pair matches in exactly one tile, where its grid row and column intersect."""
        for name in self.on:
            if left.schema[name].dataType != right.schema[name].dataType:
                raise TypeError(
                    f"the key {name} must have one type on both sides, or its hashes would differ"
                )
        left, right = self.left(left), self.right(right)
        if self.tasks:
            left, right = (
                side.repartition(self.tasks, *map(quoted, self.keys))
                for side in (left, right)
            )
        return left.join(right, self.keys, how).drop(_TILE)

    def _grid(self) -> list[str]:
        """Return SQL expressions for the number of rows and columns in the grid of a record's hot key."""
        hot_keys = literal(list(self.slices))
        return [
            f"map_from_arrays({hot_keys}, {literal(counts)})[{_hash_sql(self.on)}]"
            for counts in zip(*self.slices.values())
        ]

    def _tiled(self, rows: DataFrame, tiles_sql: str) -> DataFrame:
        return rows.withColumn(
            _TILE, F.expr(f"explode(IF({self.is_hot}, {tiles_sql}, array(0L)))")
        )


def _salt_sql(rows: DataFrame) -> str:
    """Return SQL for a salt that is stable across task retries. Excludes doubles, whose sums depend on row order."""
    exact_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return _hash_sql(exact_cols) if exact_cols else "0L"


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


def _plan_tiling(
    loads: DataFrame, on: Sequence[str], rows_per_work_unit: float = 1
) -> Tiling:
    """Split each hot key in ``loads(key, lefts, rights, work)`` into tiles of about half a task's workload.

    If ``rows_per_work_unit`` is 0, Spark chooses the partition count.
    """
    spark = loads.sparkSession
    loads, get_metrics = observe_metrics(loads, {"total": "sum(work)"})
    top_loads = (
        loads.orderBy(F.desc("work"))
        .limit(MAX_HOT_KEYS)
        .select("key", "lefts", "rights", "work")
        .collect()
    )
    total_work = get_metrics()["total"] if top_loads else 0
    num_partitions = choose_partition_count_for_rows(
        spark, total_work * rows_per_work_unit
    )
    work_per_task = total_work / min(
        num_partitions or get_shuffle_partitions(spark), MAX_HOT_KEYS
    )
    salt_buckets = {}
    for load in takewhile(lambda load: load.work > work_per_task, top_loads):
        num_tiles = math.ceil(2 * load.work / work_per_task)
        # Bucket counts proportional to the two sides' row counts minimize replication.
        ideal_left_buckets = round(
            math.sqrt(num_tiles * load.lefts / max(load.rights, 1))
        )
        left_buckets = max(1, min(ideal_left_buckets, num_tiles, load.lefts))
        right_buckets = max(1, min(math.ceil(num_tiles / left_buckets), load.rights))
        if left_buckets * right_buckets > 1:
            salt_buckets[load.key] = (left_buckets, right_buckets)
    return Tiling(on, salt_buckets, num_partitions)


def plan_lookup_tiling(
    rows: DataFrame, on: Sequence[str], narrow: bool = False
) -> Tiling:
    """Plan a salted join of ``rows`` with a lookup table that has few rows per key. Only the table is replicated.

    Hot keys are detected from a sample, which affects partitioning but never the join result.
    Set ``narrow`` to derive the partition count from the row count, as Spark puts too many narrow rows in a task.
    """
    counts, fraction = _sample_key_counts(rows, on)
    loads = counts.selectExpr("key", "count AS lefts", "1 AS rights", "count AS work")
    return _plan_tiling(loads, on, 1 / fraction if narrow else 0)


def has_hot_key(rows: DataFrame, on: Sequence[str], threshold: int) -> bool:
    """Estimate from a sample whether any key exceeds ``threshold`` rows. Use for planning, never for results."""
    counts, fraction = _sample_key_counts(rows, on)
    return counts.selectExpr("nvl(max(count), 0)").first()[0] > threshold * fraction


def _sample_key_counts(rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, float]:
    """Return ``(key, count)`` for a sample of ``rows``, along with the sampling fraction."""
    fraction = max(
        _SAMPLE_BYTES / max(estimate_size_bytes(rows), _SAMPLE_BYTES), _SAMPLE_SHARE
    )
    return (
        rows.select(*map(quoted, on))
        .sample(fraction, seed=0)
        .groupBy(F.expr(f"{_hash_sql(on)} AS key"))
        .count(),
        fraction,
    )


def plan_many_to_many_tiling(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> Tiling:
    """Plan a salted many-to-many join, where a key's workload is dominated by its output row count."""
    combined = _union_join_sides(
        left.select(*map(quoted, on)), right.select(*map(quoted, on))
    )
    # Assuming one byte per row overestimates the row count, but is enough to let small joins skip the extra steps.
    may_be_large = choose_partition_count_for_rows(
        combined.sparkSession, estimate_size_bytes(combined)
    )
    return _plan_tiling(
        (
            _compute_large_join_loads(materialize(combined), on)
            if may_be_large
            else _compute_join_loads(combined, on)
        ),
        on,
    )


def measure_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None,
    **figures: tuple[str, str],
) -> tuple[Tiling | None, dict[str, Any]]:
    """Compute metrics and, if needed, a join tiling in one pass over two materialized tables with the same columns.

    Each metric in ``figures`` is ``name=(function, value)``, where the function is ``sum``, ``min`` or ``max``. It
    aggregates the rows of both tables, distinguished by ``is_left``. Without ``on``, only the metrics are computed.
    Metrics are observed while the keys are materialized, so a task holds one set of them instead of one per key.
    """
    combined = _union_join_sides(left, right)
    metric_exprs = {
        name: f"{function}({value})" for name, (function, value) in figures.items()
    }
    if not on or fits_broadcast(left) or fits_broadcast(right):
        return (
            None,
            combined.selectExpr(
                *(f"{sql} AS {name}" for name, sql in metric_exprs.items())
            )
            .first()
            .asDict(),
        )
    combined, get_metrics = observe_metrics(combined, metric_exprs)
    keys = materialize(combined.select(*map(quoted, on), "is_left"))
    return _plan_tiling(_compute_large_join_loads(keys, on), on), get_metrics()


def _union_join_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.selectExpr("*", "TRUE AS is_left").unionByName(
        right.selectExpr("*", "FALSE AS is_left")
    )


def _compute_join_loads(combined: DataFrame, on: Sequence[str]) -> DataFrame:
    counts = combined.groupBy(F.expr(f"{_hash_sql(on)} AS key")).agg(
        F.expr("count_if(is_left) AS lefts"), F.expr("count_if(NOT is_left) AS rights")
    )
    return counts.selectExpr("*", "double(lefts) * rights + lefts + rights AS work")


def _compute_large_join_loads(combined: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute the same exact counts as :func:`_compute_join_loads` while keeping task size bounded.

    A plain aggregation holds all keys of a file split in one task, and then all keys of a shuffle partition. Here
    only the few hot keys are counted that way; the rest are first repartitioned according to their row count.
    ``combined`` is scanned three times, so it should be materialized.
    """
    tiling = plan_lookup_tiling(combined, on, narrow=True)
    if not tiling.tasks:
        return _compute_join_loads(combined, on)
    non_hot_rows = combined.filter(f"NOT ({tiling.is_hot})").repartition(
        tiling.tasks, F.expr(_hash_sql(on))
    )
    return _compute_join_loads(non_hot_rows, on).union(
        _compute_join_loads(combined.filter(tiling.is_hot), on)
    )


def spread_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tiling: Tiling | None = None
) -> DataFrame:
    """Run an inner equi-join in which either side may have hot keys.

    Unless ``tiling`` is provided, counting the keys requires an extra scan of both sides.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(on))
    if fits_broadcast(left):
        return F.broadcast(left).join(right, list(on))
    return (tiling or plan_many_to_many_tiling(left, right, on)).join(left, right)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
    narrow: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with a lookup ``table`` that has none.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Counting the keys scans ``rows``
    a second time; set ``costly`` to materialize it first if it is expensive to recompute. For ``narrow``,
    see :func:`plan_lookup_tiling`.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    if costly:
        rows = materialize_unless_small(rows)
    if fits_broadcast(rows):
        return rows.join(table, list(on), how)
    return plan_lookup_tiling(rows, on, narrow).join(rows, table, how)
