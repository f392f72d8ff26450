"""Block partitioning for matrix multiplication: splits a product into balanced blocks and assigns cells to them.

The outer indices are partitioned into ``g`` ranges of ``size`` and the inner index into ranges half as
wide. A cell of A belongs to the blocks ``(bi, bj, *)`` and a cell of B to the blocks
``(*, bj, bk)``. Run logs count the free coordinate from 1 to ``g + 1``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import block_index, half_block_index
from tallygrid.operators.matrix import CELL_KEY, drop_zeros, union_with_label
from tallygrid.operators.products import require_ansi_mode, sum_cells, sum_terms, terms
from tallygrid.operators.skew import plan_many_to_many_tiling
from tallygrid.session import get_shuffle_partitions

BLOCK_COLUMNS = ("bi", "bj", "bk")


@dataclass(frozen=True)
class Grid:
    g: int
    size: int

    @classmethod
    def for_product(
        cls, m: int, n: int, p: int, cell_count: int, g: int | None = None
    ) -> Grid:
        """Build the grid for an m x n and an n x p operand that hold ``cell_count`` cells in total.

        By default, ``g`` is the fourth root of ``d * x**2 / 2``, rounded half up and at least 1,
        for combined density ``d`` and largest dimension ``x``. Integer roots keep the rounding exact.
        """
        max_dim, dense_size = max(m, n, p), m * n + n * p
        if g is None:
            doubled_root = (
                math.isqrt(math.isqrt(8 * cell_count * max_dim**2 // dense_size))
                if dense_size
                else 0
            )
            g = max((doubled_root + 1) // 2, 1)
        if g < 1:
            raise ValueError(f"the replication factor must be at least 1, not {g}")
        return cls(g, max(-(-max_dim // g), 1))

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.g, 2 * self.g, self.g

    def place_left(self, a: DataFrame) -> DataFrame:
        return a.withColumns(
            {
                "bi": block_index("row_no", self.size),
                "bj": half_block_index("col_no", self.size),
            }
        )

    def place_right(self, b: DataFrame) -> DataFrame:
        return b.withColumns(
            {
                "bj": half_block_index("row_no", self.size),
                "bk": block_index("col_no", self.size),
            }
        )

    def copy_along(self, df: DataFrame, coordinate: str) -> DataFrame:
        return df.withColumn(
            coordinate, F.expr(f"explode(sequence(1L, {self.g + 1}L))")
        )


@dataclass(frozen=True)
class HashedGrid:
    """A grid with a separate block count for each dimension, chosen by :mod:`tallygrid.operators.grids`.

    Indices are hash-partitioned rather than range-partitioned, so that clustered or outlying ones do not cause skew.
    """

    rows: int
    inner: int
    cols: int

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.rows, self.inner, self.cols

    def place_left(self, a: DataFrame) -> DataFrame:
        return a.withColumns(
            {
                "bi": _hash_to_block("row_no", "bi", self.rows),
                "bj": _hash_to_block("col_no", "bj", self.inner),
            }
        )

    def place_right(self, b: DataFrame) -> DataFrame:
        return b.withColumns(
            {
                "bj": _hash_to_block("row_no", "bj", self.inner),
                "bk": _hash_to_block("col_no", "bk", self.cols),
            }
        )

    def copy_along(self, df: DataFrame, coordinate: str) -> DataFrame:
        return df.withColumn(
            coordinate,
            F.expr(
                f"explode(sequence(1L, {self.shape[BLOCK_COLUMNS.index(coordinate)]}L))"
            ),
        )


def _hash_to_block(index_col: str, coordinate: str, num_blocks: int) -> Column:
    """Hash an index to a block, salting by coordinate so that a matrix's diagonal does not map to the grid's diagonal."""
    return F.expr(
        f"pmod(xxhash64({BLOCK_COLUMNS.index(coordinate)}, bigint({index_col})), {num_blocks}) + 1"
    )


def replicate_left(a: DataFrame, grid: Grid | HashedGrid) -> DataFrame:
    """Replicate every cell of A to each of its blocks."""
    return grid.copy_along(grid.place_left(a), "bk").select(
        *BLOCK_COLUMNS, *CELL_KEY, "val"
    )


def replicate_right(b: DataFrame, grid: Grid | HashedGrid) -> DataFrame:
    """Replicate every cell of B to each of its blocks."""
    return grid.copy_along(grid.place_right(b), "bi").select(
        *BLOCK_COLUMNS, *CELL_KEY, "val"
    )


def block_entries(a: DataFrame, b: DataFrame, grid: Grid | HashedGrid) -> DataFrame:
    """Return the entries of all blocks, with a ``side`` column labelling each as A or B."""
    return union_with_label(
        "side", {"A": replicate_left(a, grid), "B": replicate_right(b, grid)}
    )


def count_tile_cells(a: DataFrame, b: DataFrame, grid: Grid) -> DataFrame:
    """Count the cells per ``(bi, bj)`` of A and per ``(bj, bk)`` of B. The free coordinate is null."""
    assigned_cells = grid.place_left(a).unionByName(
        grid.place_right(b), allowMissingColumns=True
    )
    return assigned_cells.groupBy(*BLOCK_COLUMNS).count()


def compute_block_loads(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Return ``(bi, bj, bk, a_entries, b_entries)`` per non-empty block by replicating :func:`count_tile_cells` output."""
    replicated = grid.copy_along(tiles, "free").selectExpr(
        "nvl(bi, free) AS bi",
        "bj",
        "nvl(bk, free) AS bk",
        "nvl2(bi, count, 0) AS of_a",
        "nvl2(bk, count, 0) AS of_b",
    )
    return replicated.groupBy(*BLOCK_COLUMNS).agg(
        F.expr("sum(of_a) AS a_entries"), F.expr("sum(of_b) AS b_entries")
    )


def compute_mean_load(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Return one row with the mean entries per non-empty block, rounded down, or null if there are no entries.

    ``tiles`` is the output of :func:`count_tile_cells`.
    Within one ``bj``, ``x`` tiles of A and ``y`` tiles of B occupy ``(g + 1) * (x + y) - x * y`` blocks.
    """
    by_inner_block = tiles.groupBy("bj")
    counts = by_inner_block.agg(
        F.expr("sum(count) AS cells"),
        F.expr("count(bi) AS x"),
        F.expr("count(bk) AS y"),
    )
    return counts.selectExpr(
        f"({grid.g + 1} * sum(cells)) div sum({grid.g + 1} * (x + y) - x * y) AS grp_cnt_avg"
    )


def compute_partial_sums(a: DataFrame, b: DataFrame, grid: Grid) -> DataFrame:
    """Return the non-zero partial sums per inner block and output cell as ``(bj, row_no, col_no, val)``."""
    per_block = terms(a, b).groupBy(
        half_block_index("inner_no", grid.size).alias("bj"), *CELL_KEY
    )
    return drop_zeros(per_block.agg(F.expr("sum(val) AS val")))


def blocked_product(
    a: DataFrame, b: DataFrame, grid: Grid | HashedGrid, large_blocks: bool = False
) -> DataFrame:
    """Multiply A by B by joining their cells within blocks, with each block handled by a single task.

    A cell is shuffled once per block it is replicated to. Each task aggregates its own terms, and those partial
    sums are shuffled only if the inner index is also partitioned.

    ``large_blocks`` splits each block across tasks by inner index. Unlike a finer grid, this adds no replication.
    """
    require_ansi_mode(a)
    rows, inner, cols = grid.shape
    num_partitions = min(rows * inner * cols, get_shuffle_partitions(a.sparkSession))
    # No cell lies beyond the last outer block, so replicas there would have no join matches.
    entries = block_entries(a, b, grid).filter(f"bi <= {rows} AND bk <= {cols}")
    entries = entries.withColumn(
        "block", F.expr(f"int(((bi - 1) * {inner} + bj - 1) * {cols} + bk - 1)")
    )

    def select_side(side: str, *columns: str) -> DataFrame:
        return entries.filter(F.col("side") == side).selectExpr("block", *columns)

    left = select_side("A", "row_no", "col_no AS inner_no", "val AS a_val")
    right = select_side("B", "row_no AS inner_no", "col_no", "val")
    join_keys = ["block", "inner_no"]
    if large_blocks:
        tiling = plan_many_to_many_tiling(left, right, join_keys)
        return sum_terms(
            tiling.join(left, right).selectExpr(*CELL_KEY, "a_val * val AS val"),
            a,
            b,
            tiling.tasks,
        )
    joined = left.repartitionById(num_partitions, "block").join(
        right.repartitionById(num_partitions, "block").hint("merge"), join_keys
    )
    partial_sums = drop_zeros(
        joined.groupBy("block", *CELL_KEY).agg(F.expr("sum(a_val * val) AS val"))
    ).drop("block")
    return sum_cells(partial_sums) if inner > 1 else partial_sums
