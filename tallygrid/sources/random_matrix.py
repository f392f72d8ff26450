"""Seeded random sparse matrices."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.sql import literal
from tallygrid.operators.matrix import SparseMatrix, cells_from_writes

# Values are drawn from -VALUE_RANGE to VALUE_RANGE - 1.
VALUE_RANGE = 10
_DRAWS_PER_TASK = 4_000_000
_MIN_DRAWS_PER_TASK = 400_000


def sweep_density(size: int) -> float:
    """Return the density at which a square matrix gets ``log2(size) ** 4`` draws."""
    return math.log2(size) ** 4 / size**2


def generate_random_writes(
    spark: SparkSession,
    n_rows: int,
    n_cols: int,
    n_draws: int,
    value_range: int,
    seed: int | str,
) -> DataFrame:
    """Generate ``n_draws`` uniform cell writes by hashing the seed and row id, so task retries are deterministic."""

    def random_int_sql(salt: str, upper_bound: int) -> str:
        return f"pmod(xxhash64({literal(f'{seed}:{salt}')}, id), {upper_bound}L)"

    min_partitions = min(
        spark.sparkContext.defaultParallelism, n_draws // _MIN_DRAWS_PER_TASK
    )
    return spark.range(
        n_draws, numPartitions=max(min_partitions, n_draws // _DRAWS_PER_TASK, 1)
    ).selectExpr(
        "id AS seq",
        f"{random_int_sql('row', n_rows)} + 1 AS row_no",
        f"{random_int_sql('col', n_cols)} + 1 AS col_no",
        f"{random_int_sql('val', 2 * value_range)} - {value_range} AS val",
    )


def random_matrix(
    spark: SparkSession,
    n_rows: int,
    n_cols: int,
    density: float | Fraction,
    value_range: int = VALUE_RANGE,
    seed: int | str = 42,
) -> SparseMatrix:
    """Generate a matrix by sampling ``density * n_rows * n_cols`` cells with replacement.

    Zero values are skipped and only the last draw per cell is kept, so the actual density is slightly lower.
    """
    if density < 0 or value_range < 1:
        raise ValueError(
            "density must not be negative and the value range must be at least 1"
        )
    n_draws = math.floor(Fraction(density) * n_rows * n_cols + Fraction(1, 2))
    return SparseMatrix(
        cells_from_writes(
            generate_random_writes(spark, n_rows, n_cols, n_draws, value_range, seed)
        ),
        n_rows,
        n_cols,
    )
