"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a document maps to the first node at or after the hash of
its id. If that node's shard is at capacity, the document overflows clockwise to the next node whose shard is not.
Documents are assigned in ring order, so the row count per arc determines all overflow. The assignment plan is
built from those counts, whose number depends only on the ring, and tasks then apply it to the rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.sql import literal
from tallygrid.operators.ordering import with_position
from tallygrid.session import materialize, get_shuffle_partitions

_MAX_RING_POSITION = 2**63 - 1
_PIECES_PER_TASK = 4
# Pieces with at most this many rows are not worth a distributed sort, whatever their share of the data.
_SMALL_ROW_COUNT = 1024
_PLAN_SCHEMA = "arc int, piece int, runs array<struct<first_rank: bigint, shard: int, first_slot: bigint>>"


class HashRing:
    """A hash ring split into arcs at every virtual node, and into equal ``sectors`` to limit arc length."""

    def __init__(self, shards: int, virtual_nodes: int, sectors: int = 1):
        if shards < 1 or virtual_nodes < 1:
            raise ValueError(
                "a ring needs at least one shard and one virtual node for each"
            )
        self.shards = shards
        self.nodes = sorted(
            (xxhash.xxh64_intdigest(f"{shard}:{node}".encode()) - 2**63, shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self._sector_ends = [
            _MAX_RING_POSITION - 2**64 * sector // sectors
            for sector in reversed(range(sectors))
        ]
        self._arc_ends = sorted(
            {*(position for position, _ in self.nodes), *self._sector_ends}
        )

    def arc_of(self, position_col: str) -> Column:
        """Return the index of the arc containing the ring position in ``position_col``, using binary search."""
        strides = [
            2**power for power in reversed(range(len(self._arc_ends).bit_length()))
        ]
        is_past_end = (
            f"get({literal(self._arc_ends)}, int(arc + stride - 1)) < {position_col}"
        )
        return F.expr(
            f"int(aggregate({literal(strides)}, 0L, (arc, stride) -> IF({is_past_end}, arc + stride, arc)))"
        )

    def capacities(self, row_count: int, slack: float) -> list[int]:
        """Split a total capacity of ``row_count * (1 + slack)``, rounded up, as evenly as possible across shards."""
        base_capacity, remainder = divmod(
            row_count + math.ceil(row_count * slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def plan(
        self, arc_counts: Mapping[int, int], capacities: Sequence[int]
    ) -> list[dict]:
        """Split each non-empty arc into runs of consecutive rows assigned to the same shard.

        The arcs of one shard's nodes within one sector form a *piece*, a window partition that is sorted
        independently. Each run records its starting rank within its piece.
        """
        loads = [0] * self.shards
        next_rank = Counter()
        plan = []
        for arc, remaining in sorted(arc_counts.items()):
            node_idx = bisect_left(self.nodes, (self._arc_ends[arc], 0))
            piece = bisect_left(
                self._sector_ends, self._arc_ends[arc]
            ) * self.shards + self._shard_at(node_idx)
            runs = []
            while remaining:
                shard = self._shard_at(node_idx)
                if run_length := min(remaining, capacities[shard] - loads[shard]):
                    runs.append(
                        {
                            "first_rank": next_rank[piece],
                            "shard": shard,
                            "first_slot": loads[shard],
                        }
                    )
                    loads[shard] += run_length
                    next_rank[piece] += run_length
                remaining = remaining - run_length
                node_idx = node_idx + 1
            plan.append({"arc": arc, "piece": piece, "runs": runs})
        return plan

    def _shard_at(self, node_idx: int) -> int:
        return self.nodes[node_idx % len(self.nodes)][1]


def assign_shards(
    docs_df: DataFrame, shards: int, slack: float = 0.0, virtual_nodes: int = 256
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack, row counts
    differ by at most one; with more slack, fewer rows are reassigned when shards or rows are added.

    The sharding key is ``doc_id``, so texts may be null, long or identical. Null ids hash to a single ring
    position, as duplicate ids do; such rows are ranked consecutively by text hash, and large groups of them are
    distributed across all tasks. Existing ``shard`` and ``slot`` columns are overwritten and all others are
    preserved. Empty input gives empty output.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    spark = docs_df.sparkSession
    ring = HashRing(
        shards,
        virtual_nodes,
        math.ceil(_PIECES_PER_TASK * get_shuffle_partitions(spark) / max(shards, 1)),
    )
    hashed_df = docs_df.select(
        F.xxhash64(F.col("doc_id").cast("bigint")).alias("point"),
        F.struct("*").alias("row"),
    )
    # Wrap the binary search in a generator so the optimizer does not copy it into filters inferred for both join sides.
    hashed_df = hashed_df.withColumn("arc", F.explode(F.array(ring.arc_of("point"))))

    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    arc_plans = ring.plan(arc_counts, ring.capacities(sum(arc_counts.values()), slack))
    plan_df = spark.createDataFrame(
        pa.Table.from_pylist(arc_plans) if arc_plans else [], _PLAN_SCHEMA
    )
    piece_sizes = Counter()
    for arc_plan in arc_plans:
        piece_sizes[arc_plan["piece"]] += arc_counts[arc_plan["arc"]]

    ranked_df = _with_rank(hashed_df.join(F.broadcast(plan_df), "arc"), piece_sizes)
    with_run_df = ranked_df.withColumn(
        "run", F.expr("element_at(filter(runs, run -> run.first_rank <= rank), -1)")
    )
    slot = F.expr("run.first_slot + rank - run.first_rank")
    row = F.col("row").withField("shard", F.col("run.shard")).withField("slot", slot)
    return with_run_df.select(row.alias("row")).select("row.*")


def _with_rank(df: DataFrame, piece_sizes: Counter) -> DataFrame:
    """Add each row's ``rank`` within its piece.

    A piece is normally sorted by a single task. Skewed pieces that exceed one task's share of rows, e.g. due to
    heavily duplicated ids, are fewer than the tasks, so they use a distributed sort that yields the same ranks.
    """
    sort_keys = ["point", F.xxhash64("row.doc_id", "row.text")]
    rank = F.row_number().over(Window.partitionBy("piece").orderBy(*sort_keys)) - 1
    skew_threshold = max(
        piece_sizes.total() / get_shuffle_partitions(df.sparkSession), _SMALL_ROW_COUNT
    )
    skewed_pieces = sorted(
        piece for piece, size in piece_sizes.items() if size > skew_threshold
    )
    if not skewed_pieces:
        return df.withColumn("rank", rank)
    is_skewed = F.col("piece").isin(skewed_pieces)
    # Materialize the tie-breaker ids so that a retried task sorts identical rows by the same values.
    skewed_df = materialize(
        df.filter(is_skewed).withColumn("copy", F.monotonically_increasing_id())
    )
    offsets = list(
        accumulate((piece_sizes[piece] for piece in skewed_pieces[:-1]), initial=0)
    )
    rank_in_piece = F.expr(
        f"rank - map_from_arrays({literal(skewed_pieces)}, {literal(offsets)})[piece]"
    )
    ranked_skewed_df = with_position(
        skewed_df, ["piece", *sort_keys, "copy"], "rank", first=0
    ).withColumn("rank", rank_in_piece)
    return (
        df.filter(~is_skewed)
        .withColumn("rank", rank)
        .unionByName(ranked_skewed_df.drop("copy"))
    )


def write_shards(
    docs_df: DataFrame, path: str, shards: int, slack: float = 0.0
) -> DataFrame:
    """Write :func:`assign_shards` output to the new directory ``path``, partitioned by shard, and read it back."""
    sharded_df = assign_shards(docs_df, shards, slack)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
