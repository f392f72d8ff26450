"""Finds near-duplicate 64-bit fingerprints using a Gray-order hierarchical index (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray order share many bits. The sorted fingerprints are therefore grouped into a
tree in which each node stores the bits common to all its fingerprints: ``ones`` are set in all of them and
``zeros`` are clear in all. The index is self-joined top-down. The lower bound on the Hamming distance between two
nodes never decreases with depth, so a pair that exceeds the threshold is pruned along with its subtrees.

Fingerprints within Hamming distance ``d`` match exactly in at least one of ``d + 1`` bit blocks. Each block has its
own index, sorted with that block as the prefix, and any mismatch within the block prunes a pair immediately. Each
node is thus compared with a few others rather than a fraction of all nodes. Node size is fixed, so a skewed block
value only produces more nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.workers import ship_library
from tallygrid.operators.ordering import with_position
from tallygrid.session import materialize

_BITS = 64
# Children per node in the upper levels (DataFrames) and the lower levels (built per page within a task).
_UPPER_FANOUT = 32
_LOWER_FANOUT = 4
_PAIRS_PER_BATCH = 2**15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 4096
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    Values in the ``fingerprint`` column must be distinct. Each page pair emits a spanning forest of its
    matching pairs, so a dense cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}")
    ship_library(fingerprints.sparkSession)
    num_fingerprints = fingerprints.count()
    pages = materialize(
        _build_pages(
            fingerprints, max(num_fingerprints, 1), max_distance + 1, page_size
        )
    )
    page_pairs = _find_candidate_node_pairs(
        pages.drop("members"), -(-num_fingerprints // page_size), max_distance
    )
    build_forests = partial(_build_spanning_forests, max_distance=max_distance)
    return _join_members(page_pairs, pages).mapInArrow(
        build_forests, "left bigint, right bigint"
    )


def _build_pages(
    fingerprints: DataFrame, num_fingerprints: int, num_blocks: int, page_size: int
) -> DataFrame:
    """Group Gray-ordered fingerprints into ``(block, node, ones, zeros, members)`` pages for each block mask."""
    fingerprint, rotations = F.col("fingerprint"), []
    for high, low in pairwise(
        _BITS - _BITS * block // num_blocks for block in range(num_blocks + 1)
    ):
        mask = int(np.uint64(2**high - 2**low).view(np.int64))
        rotated = F.shiftleft(fingerprint, _BITS - high).bitwiseOR(
            F.shiftrightunsigned(fingerprint, high)
        )
        rotations.append(
            F.struct(F.lit(mask).cast("bigint").alias("block"), rotated.alias("rank"))
        )
    entries = fingerprints.select(fingerprint, F.inline(F.array(*rotations)))
    # The Gray rank is the prefix XOR of the bits, starting from the most significant.
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    numbered = with_position(entries, ["block", F.col("rank") < 0, "rank"], first=0)
    return numbered.groupBy(
        "block", F.expr(f"position % {num_fingerprints} div {page_size} AS node")
    ).agg(
        F.expr("bit_and(fingerprint) AS ones"),
        F.expr("~bit_or(fingerprint) AS zeros"),
        F.expr(
            "sort_array(collect_list(struct(position, fingerprint))).fingerprint AS members"
        ),
    )


def _find_candidate_node_pairs(
    nodes: DataFrame, nodes_per_block: int, max_distance: int
) -> DataFrame:
    """Return the ``(block, left, right)`` node pairs that cannot be pruned based on their common bits."""
    if nodes_per_block <= 1:
        return nodes.selectExpr("block", "node AS left", "node AS right")
    parents = nodes.groupBy("block", F.expr(f"node div {_UPPER_FANOUT} AS parent")).agg(
        F.expr("bit_and(ones) AS ones"),
        F.expr("bit_and(zeros) AS zeros"),
        F.expr("collect_list(struct(node, ones, zeros)) AS members"),
    )
    parents = parents.withColumnRenamed("parent", "node")
    parent_pairs = _find_candidate_node_pairs(
        parents.drop("members"), -(-nodes_per_block // _UPPER_FANOUT), max_distance
    )
    diff_bits = "(one.ones & other.zeros | one.zeros & other.ones)"
    is_close = f"one.node <= other.node AND {diff_bits} & block = 0 AND bit_count({diff_bits}) <= {max_distance}"
    return (
        _join_members(parent_pairs, parents)
        .selectExpr("block", "explode(left) AS one", "right")
        .selectExpr(
            "block",
            "one.node AS left",
            f"explode(filter(right, other -> {is_close}).node) AS right",
        )
    )


def _join_members(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the node ids in ``left`` and ``right`` with those nodes' members."""
    for side in ("left", "right"):
        members = nodes.selectExpr("block", f"node AS {side}", "members")
        pairs = (
            pairs.join(members, ["block", side])
            .drop(side)
            .withColumnRenamed("members", side)
        )
    return pairs


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            left = pair["left"].values.to_numpy()
            right = pair["right"].values.to_numpy()
            members, member_idx = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(members))
            for left_idx, right_idx in find_close_pairs(
                left, right, pair["block"].as_py(), max_distance
            ):
                _union_components(
                    roots, member_idx[left_idx], member_idx[len(left) + right_idx]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            yield pa.record_batch(
                {"left": members[roots[non_roots]], "right": members[non_roots]}
            )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, block_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for fingerprints within ``max_distance`` that match on ``block_mask``."""
    depth = 0
    while _LOWER_FANOUT**depth < max(len(left), len(right)):
        depth += 1
    left_levels = _build_tree_levels(left, depth)
    right_levels = _build_tree_levels(right, depth)
    left_child, right_child = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)

    def descend(
        level: int, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_levels[level],
            right_levels[level],
        )
        in_bounds = (left_idx < len(left_ones)) & (right_idx < len(right_ones))
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        diff_bits = (
            left_ones[left_idx] & right_zeros[right_idx]
            | left_zeros[left_idx] & right_ones[right_idx]
        )
        is_close = (diff_bits & block_mask == 0) & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )
        left_idx = left_idx[is_close]
        right_idx = right_idx[is_close]
        if level == 0:
            yield left_idx, right_idx
            return
        for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            children = (
                _LOWER_FANOUT * left_idx[batch, None] + left_child,
                _LOWER_FANOUT * right_idx[batch, None] + right_child,
            )
            yield from descend(level - 1, *map(np.ravel, children))

    return descend(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))


def _build_tree_levels(page: np.ndarray, depth: int) -> list[list[np.ndarray]]:
    """Return the ones and zeros masks for each level of a page's tree, from the leaves up to the root."""
    levels = [[page, ~page]]
    for _ in range(depth):
        levels.append(
            [
                np.bitwise_and.reduceat(bits, np.arange(0, len(bits), _LOWER_FANOUT))
                for bits in levels[-1]
            ]
        )
    return levels


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each pair in place, compressing paths so every member points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
