"""Sparse matrices in coordinate (COO) format, as tables of cells ``(row_no, col_no, val)``.

Indices are 1-based, cell coordinates are unique and zeros are not stored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.labels import format_dense_row
from tallygrid.operators.ordering import get_latest_per_key
from tallygrid.operators.skew import lookup_join

CELL_KEY = ("row_no", "col_no")
IS_VALID_CELL = "row_no >= 1 AND col_no >= 1 AND val != 0"

# SQL aggregates over a matrix's cells, used to derive its statistics.
CELL_AGGREGATES = {"cell_count": "count(*)", "square_sum": "sum(double(val) * val)"}


def check_sizes(*sizes: int) -> None:
    for size in sizes:
        if not isinstance(size, int) or size < 0:
            raise ValueError(
                f"a matrix size must be a whole number of at least 0, not {size!r}"
            )


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix's cells and its shape, which cannot be inferred from the cells alone."""

    cells: DataFrame
    n_rows: int
    n_cols: int

    def __post_init__(self):
        check_sizes(self.n_rows, self.n_cols)


@dataclass(frozen=True)
class MatrixStats:
    n_rows: int
    n_cols: int
    cell_count: int
    norm: float

    @classmethod
    def from_figures(
        cls, n_rows: int, n_cols: int, metrics: Mapping[str, Any]
    ) -> MatrixStats:
        """Build statistics from the results of :data:`CELL_AGGREGATES`. The norm is the Frobenius norm."""
        return cls(
            n_rows,
            n_cols,
            metrics["cell_count"],
            math.sqrt(metrics["square_sum"] or 0.0),
        )

    @property
    def area(self) -> int:
        return self.n_rows * self.n_cols

    @property
    def zero_count(self) -> int:
        return self.area - self.cell_count

    @property
    def density(self) -> float | None:
        return self.cell_count / self.area if self.area else None

    def __str__(self) -> str:
        return (
            f"{self.n_rows} x {self.n_cols}, {self.cell_count} cells, {self.zero_count} zeros, "
            f"density {self.density}, norm {self.norm}"
        )


def drop_zeros(cells: DataFrame) -> DataFrame:
    return cells.filter("val != 0")


def filter_valid_cells(entries: DataFrame) -> DataFrame:
    """Keep the entries with both indices at least 1 and a non-null, nonzero value."""
    return entries.filter(IS_VALID_CELL).select(*CELL_KEY, "val")


def transpose_cells(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("col_no AS row_no", "row_no AS col_no", "val")


def in_bounds_sql(n_rows: int | None = None, n_cols: int | None = None) -> str:
    """Build a SQL predicate that checks a cell is in bounds; ``None`` means no upper bound for that dimension."""
    upper_bounds = [
        f"{index_col} <= {size}"
        for index_col, size in zip(CELL_KEY, (n_rows, n_cols))
        if size is not None
    ]
    return " AND ".join(["row_no >= 1", "col_no >= 1", *upper_bounds])


def filter_valid_writes(
    writes: DataFrame, n_rows: int | None = None, n_cols: int | None = None
) -> DataFrame:
    """Keep complete, in-bounds writes. Zeros are dropped here, so a later zero does not clear a cell."""
    return drop_zeros(
        writes.filter(f"seq IS NOT NULL AND {in_bounds_sql(n_rows, n_cols)}")
    )


def cells_from_writes(
    writes: DataFrame, n_rows: int | None = None, n_cols: int | None = None
) -> DataFrame:
    """Build matrix cells from a write log, keeping the valid write with the highest ``seq`` per cell."""
    return get_latest_per_key(
        filter_valid_writes(writes, n_rows, n_cols), CELL_KEY, "seq", ["val"]
    )


def _rejection_reason_sql(n_rows: int | None, n_cols: int | None) -> str:
    return f"""CASE WHEN seq IS NULL OR row_no IS NULL OR col_no IS NULL OR val IS NULL THEN 'incomplete'
                    WHEN NOT ({in_bounds_sql(n_rows, n_cols)}) THEN 'out_of_range'
                    WHEN val = 0 THEN 'zero' END"""


def find_invalid_writes(
    writes: DataFrame, n_rows: int | None = None, n_cols: int | None = None
) -> DataFrame:
    """Return the invalid writes with a ``verdict`` column of ``incomplete`` or ``out_of_range``."""
    return writes.selectExpr(
        "*", f"{_rejection_reason_sql(n_rows, n_cols)} AS verdict"
    ).filter("verdict != 'zero'")


def summarize_write_outcomes(
    writes: DataFrame, n_rows: int | None = None, n_cols: int | None = None
) -> DataFrame:
    """Count all rows of a write log by outcome, returning ``(verdict, writes, first_seq)``.

    A row gets the first matching outcome of ``redelivered``, ``incomplete``, ``out_of_range``, ``zero``,
    ``overwritten`` and ``stored``. Per-cell counts distinguish the last two without ranking rows.
    """
    delivery_counts = writes.groupBy(
        "seq", *CELL_KEY, F.expr(f"{_rejection_reason_sql(n_rows, n_cols)} AS flaw")
    ).count()
    per_cell = delivery_counts.groupBy(*CELL_KEY, "flaw").agg(
        F.expr("count(*) AS sent"),
        F.expr("min(seq) AS lowest"),
        F.expr("max(seq) AS highest"),
        F.expr("sum(count - 1) AS copies"),
        F.expr("min(IF(count > 1, seq, NULL)) AS lowest_copied"),
    )
    outcomes = per_cell.selectExpr(
        """stack(3, 'redelivered', copies, lowest_copied,
                    nvl(flaw, 'overwritten'), nvl2(flaw, sent, sent - 1), lowest,
                    'stored', nvl2(flaw, 0L, 1L), highest) AS (verdict, writes, first_seq)"""
    )
    grouped_outcomes = outcomes.filter("writes > 0").groupBy("verdict")
    return grouped_outcomes.agg(
        F.expr("sum(writes) AS writes"), F.expr("min(first_seq) AS first_seq")
    )


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()),
    )


def infer_product_dimensions(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """Return the smallest ``(m, n, p)`` for which ``a`` fits in m x n and ``b`` in n x p."""
    indices = a.selectExpr("row_no AS m", "col_no AS n", "0L AS p").union(
        b.selectExpr("0L", *CELL_KEY)
    )
    return tuple(
        size or 0 for size in indices.selectExpr("max(m)", "max(n)", "max(p)").first()
    )


def compute_statistics(matrices: Mapping[str, SparseMatrix]) -> DataFrame:
    """Compute ``(matrix, cell_count, zero_count, density, norm)`` in a single pass over each named matrix."""
    stats_by_name = {}
    for name, matrix in matrices.items():
        total_cells = matrix.n_rows * matrix.n_cols
        stats_by_name[name] = matrix.cells.selectExpr(
            "count(*) AS cell_count",
            f"CAST({total_cells}BD - count(*) AS decimal(38, 0)) AS zero_count",
            f"nvl(try_divide(count(*), {total_cells}D), 0) AS density",
            f"sqrt(nvl({CELL_AGGREGATES['square_sum']}, 0)) AS norm",
        )
    return union_with_label("matrix", stats_by_name)


def normalize_rows(cells: DataFrame) -> DataFrame:
    """Replace each value with its absolute value divided by the row's L1 norm."""
    weights = cells.selectExpr(*CELL_KEY, "abs(double(val)) AS val")
    row_totals = weights.groupBy("row_no").agg(F.expr("sum(val) AS total"))
    return lookup_join(weights, row_totals, ["row_no"], narrow=True).selectExpr(
        *CELL_KEY, "val / total AS val"
    )


def to_dense_rows(matrix: SparseMatrix) -> DataFrame:
    """Return ``(row_no, cells, line)`` for every row of the matrix, including all-zero rows.

    Each group corresponds to one output row, so it collects at most ``n_cols`` cells.
    """
    zero_sql = f"CAST(0 AS {matrix.cells.schema['val'].dataType.simpleString()})"
    sparse_rows = matrix.cells.groupBy("row_no").agg(
        F.expr("sort_array(collect_list(struct(col_no, val))) AS stored")
    )
    gap_sql = "int(cell.col_no - nvl(get(stored, place - 1).col_no, 0) - 1)"
    zero_filled_sql = f"flatten(transform(stored, (cell, place) -> concat(array_repeat({zero_sql}, {gap_sql}), array(cell.val))))"
    trailing_zeros_sql = f"array_repeat({zero_sql}, int({matrix.n_cols} - nvl(element_at(stored, -1).col_no, 0)))"
    row_indices = matrix.cells.sparkSession.range(1, matrix.n_rows + 1).toDF("row_no")
    dense_rows = row_indices.join(sparse_rows, "row_no", "left").selectExpr(
        "row_no",
        f"concat(nvl({zero_filled_sql}, array()), {trailing_zeros_sql}) AS cells",
    )
    return dense_rows.withColumn("line", format_dense_row("cells"))
