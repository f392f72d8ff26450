"""Choose the grid for a block matrix product by allocating tasks to each dimension (Afrati and Ullman, 2010).

Partitioning by row replicates B, partitioning by column replicates A, and partitioning by inner index replicates
nothing but requires shuffling partial sums. A dimension's heaviest index limits how finely it can be partitioned.
Among the grids whose maximum block load is close to optimal, the one that shuffles the fewest rows is chosen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.blocks import HashedGrid

# Maximum ratio of a grid's largest block load to that of the most balanced grid.
MAX_IMBALANCE = 1.5


@dataclass(frozen=True)
class ProductShape:
    """Statistics for a matrix product: counts of cells, terms and non-empty rows and columns, and per-index maxima."""

    a_cells: float
    b_cells: float
    terms: float
    rows: float
    cols: float
    row_cells: float
    col_cells: float
    inner_a_cells: float
    inner_b_cells: float
    inner_terms: float

    @classmethod
    def measure(cls, a: DataFrame, b: DataFrame) -> ProductShape:
        """Compute the statistics in one pass over each index column.

        Only counts are shuffled, and each task counts along a single axis.
        """
        axes = ((a, "row", "row_no", True), (a, "inner", "col_no", True))
        axes += ((b, "inner", "row_no", False), (b, "col", "col_no", False))
        projections = (
            cells.selectExpr(
                f"'{axis}' AS axis", f"{index_col} AS idx", f"{in_a} AS in_a"
            )
            for cells, axis, index_col, in_a in axes
        )
        occurrences = reduce(DataFrame.union, projections)
        counts = occurrences.groupBy("axis", "idx").agg(
            F.expr("double(count_if(in_a)) AS of_a"),
            F.expr("double(count_if(NOT in_a)) AS of_b"),
        )
        metrics = {
            "a_cells": ("sum(of_a)", "row"),
            "b_cells": ("sum(of_b)", "col"),
            "terms": ("sum(of_a * of_b)", "inner"),
            "rows": ("count(*)", "row"),
            "cols": ("count(*)", "col"),
            "row_cells": ("max(of_a)", "row"),
            "col_cells": ("max(of_b)", "col"),
            "inner_a_cells": ("max(of_a)", "inner"),
            "inner_b_cells": ("max(of_b)", "inner"),
            "inner_terms": ("max(of_a * of_b)", "inner"),
        }
        agg_exprs = (
            f"nvl({sql} FILTER (WHERE axis = '{axis}'), 0) AS {name}"
            for name, (sql, axis) in metrics.items()
        )
        return cls(**counts.selectExpr(*agg_exprs).first().asDict())

    def shuffled_rows(self, grid: HashedGrid) -> float:
        """Estimate the rows shuffled: the replicated cells of both operands plus an upper bound on partial sums."""
        partial_sums = (
            min(self.terms, self.rows * self.cols * grid.inner) if grid.inner > 1 else 0
        )
        return self.a_cells * grid.cols + self.b_cells * grid.rows + partial_sums

    def fullest_block(self, grid: HashedGrid) -> float:
        """Estimate the cells and terms in the largest block, assuming a row's terms are proportional to its cells."""
        x, y, z = grid.shape
        a_load = max(self.a_cells / (x * y), self.row_cells / y, self.inner_a_cells / x)
        b_load = max(self.b_cells / (y * z), self.col_cells / y, self.inner_b_cells / z)
        row_fraction = max(1 / x, self.row_cells / max(self.a_cells, 1))
        col_fraction = max(1 / z, self.col_cells / max(self.b_cells, 1))
        return (
            a_load
            + b_load
            + max(self.terms / y, self.inner_terms) * row_fraction * col_fraction
        )

    def best_grid(self, num_tasks: int) -> HashedGrid:
        """Return the balanced grid with the smallest shuffle, among those that cannot grow within ``num_tasks`` blocks."""
        shapes = [
            (x, y, num_tasks // (x * y))
            for x in range(1, num_tasks + 1)
            for y in range(1, num_tasks // x + 1)
        ]
        grids = [
            HashedGrid(x, y, z)
            for x, y, z in shapes
            if x == num_tasks // (y * z) and y == num_tasks // (x * z)
        ]
        load_limit = MAX_IMBALANCE * min(map(self.fullest_block, grids))
        balanced = (grid for grid in grids if self.fullest_block(grid) <= load_limit)
        return min(
            balanced,
            key=lambda grid: (self.shuffled_rows(grid), self.fullest_block(grid)),
        )
