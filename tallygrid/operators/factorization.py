"""Low-rank matrix completion, treating missing cells as unobserved."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tallygrid.functions.numbers import deterministic_uniform
from tallygrid.functions.sql import literal
from tallygrid.operators.links import Links, partition_bidirectional_links
from tallygrid.operators.matrix import CELL_KEY
from tallygrid.operators.skew import lookup_join
from tallygrid.session import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Factors:
    """Latent factors ``rows(row_no, factors)`` and ``columns(col_no, factors)``.

    A cell's predicted value is ``mean`` plus the dot product of its row and column factors.
    """

    rows: DataFrame
    columns: DataFrame
    mean: float

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add ``predicted`` to each cell, falling back to the mean for rows or columns not seen in training."""
        joined = lookup_join(
            cells, self.rows.toDF("row_no", "_left"), ["row_no"], "left"
        )
        joined = lookup_join(
            joined,
            self.columns.toDF("col_no", "_right"),
            ["col_no"],
            "left",
            costly=True,
        )
        dot_sql = "aggregate(zip_with(_left, _right, (x, y) -> x * y), 0D, (total, term) -> total + term)"
        # Round for reproducibility: further digits depend on Spark's floating-point summation order.
        return joined.selectExpr(
            *cells.columns,
            f"{literal(self.mean)} + nvl(round({dot_sql}, 6), 0) AS predicted",
        )


def factorize(
    cells: DataFrame,
    rank: int = 4,
    reg_param: float = 1.0,
    tolerance: float = 0.01,
    seed: int = 42,
) -> Factors:
    """Fit row and column factors by alternating least squares (ALS).

    Each factor's normal equations are sums over its cells, partially aggregated in the cells' partitions,
    so only factors are shuffled and no task holds an entire hot row or column. Training stops when an
    iteration's relative improvement in squared training error falls below ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be above 0")
    cells, stats = materialize_with_metrics(
        cells, mean="nvl(avg(val), 0)", spread="nvl(nullif(stddev_pop(val), 0), 1)"
    )
    standardized = cells.selectExpr(
        *CELL_KEY,
        f"(val - {literal(stats['mean'])}) / {literal(stats['spread'])} AS val",
    )
    initial_factors = [
        (2 * deterministic_uniform(seed, "idx", str(dim)) - 1).alias(f"x{dim}")
        for dim in range(rank)
    ]
    col_factors = (
        cells.selectExpr("col_no AS idx").distinct().select("idx", *initial_factors)
    )
    by_row, by_column = partition_bidirectional_links(standardized, rank)
    with by_row, by_column:
        error, is_improving = math.inf, True
        while is_improving:
            refitted = _refit_factors(
                by_column,
                _refit_factors(by_row, col_factors, rank, reg_param),
                rank,
                reg_param,
            )
            col_factors, metrics = checkpoint_with_metrics(
                refitted, error="nvl(sum(error), 0)"
            )
            is_improving, error = (
                0 < metrics["error"] < (1 - tolerance) * error,
                metrics["error"],
            )
            log.debug("the squared training error is %g", error)
        row_factors = checkpoint(_refit_factors(by_row, col_factors, rank, reg_param))

    def pack_factors(df: DataFrame, index_col: str, scale: float) -> DataFrame:
        factors_sql = ", ".join(f"x{dim} * {literal(scale)}" for dim in range(rank))
        return df.selectExpr(f"idx AS {index_col}", f"array({factors_sql}) AS factors")

    return Factors(
        pack_factors(row_factors, "row_no", stats["spread"]),
        pack_factors(col_factors, "col_no", 1.0),
        stats["mean"],
    )


def _refit_factors(
    links: Links, fixed_factors: DataFrame, rank: int, reg_param: float
) -> DataFrame:
    """Fit a ridge regression of each target's cells on the ``fixed_factors`` of their sources.

    The small systems ``g x = b`` are positive definite, so elimination needs no pivoting and can be
    written as column expressions. The residual squared ``error`` is derived from the same sums.
    """
    dims = range(rank)
    upper_triangle = combinations_with_replacement(dims, 2)
    gram_exprs = [
        f"sum(x{i} * x{j}) + {literal(reg_param * (i == j))} AS g{i}_{j}"
        for i, j in upper_triangle
    ]
    rhs_exprs = [f"sum(weight * x{i})" for i in dims]
    sums_sql = f"array({', '.join(rhs_exprs)}, sum(weight * weight)) AS sums"
    augmented_column = [f"{rhs} AS g{i}_{rank}" for i, rhs in enumerate(rhs_exprs)]
    systems = links.gather(
        fixed_factors.drop("error"), sums_sql, *gram_exprs, *augmented_column
    )
    for pivot in dims:
        remaining = [(i, j) for j in range(pivot + 1, rank + 1) for i in dims if i <= j]
        systems = systems.selectExpr(
            "idx",
            "sums",
            *(
                f"{_elimination_step_sql(i, j, pivot)} AS g{i}_{j}"
                for i, j in remaining
            ),
        )
    solved = systems.toDF("idx", "sums", *(f"x{i}" for i in dims))
    explained_sql = " + ".join(
        f"x{i} * (sums[{i}] + {literal(reg_param)} * x{i})" for i in dims
    )
    return solved.selectExpr("*", f"sums[{rank}] - ({explained_sql}) AS error").drop(
        "sums"
    )


def _elimination_step_sql(i: int, j: int, pivot: int) -> str:
    """Return SQL for entry ``(i, j)`` after one Gauss-Jordan elimination step. Only the upper triangle is stored."""
    scaled = f"g{pivot}_{j} / g{pivot}_{pivot}"
    return (
        scaled
        if i == pivot
        else f"g{i}_{j} - g{min(i, pivot)}_{max(i, pivot)} * {scaled}"
    )
