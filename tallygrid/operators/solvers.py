"""Iterative linear algebra on sparse matrices: power iteration, singular values and linear systems."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import deterministic_uniform
from tallygrid.functions.sql import literal
from tallygrid.operators.links import (
    Links,
    lay_out,
    partition_bidirectional_links,
    build_links_to_rows,
)
from tallygrid.operators.skew import choose_partition_count
from tallygrid.session import checkpoint_with_metrics, materialize_with_metrics

# Squared norms below this fraction of the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-14


def power_iteration(cells: DataFrame, iterations: int = 10) -> DataFrame:
    """Repeatedly multiply a vector of ones by A and its transpose, returning ``(col_no, weight, stretch)``.

    The weight vector has unit norm or is all zeros, and ``stretch`` is the norm of A times that vector.
    """
    vector = cells.selectExpr("col_no AS idx", "1D AS x").distinct()
    matvec_sql = "sum(weight * x) AS x"
    forward, backward = partition_bidirectional_links(cells)
    with forward, backward:
        for _ in range(iterations):
            product, metrics = checkpoint_with_metrics(
                backward.gather(forward.gather(vector, matvec_sql), matvec_sql),
                square="sum(x * x)",
            )
            vector = product.selectExpr(
                "idx", f"x / {literal(math.sqrt(metrics['square'] or 1.0))} AS x"
            )
        product_norm = (
            forward.gather(vector, matvec_sql)
            .selectExpr("sqrt(nvl(sum(x * x), 0))")
            .first()[0]
        )
    return vector.selectExpr(
        "idx AS col_no", "x AS weight", f"{literal(product_norm)} AS stretch"
    )


@dataclass(frozen=True)
class Spectrum:
    """Singular values in descending order, and the right singular vectors as cells with one column per vector."""

    values: list[float]
    vectors: DataFrame
    iterations: int


def _multiply_and_orthonormalize(
    links: Links, block: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Multiply a block of vectors by the matrix and return the product's orthonormal basis and singular values.

    Only the product's Gram matrix, a few dozen numbers, is collected to the driver.
    """
    vector_cols = block.columns[1:]
    pairs = list(combinations_with_replacement(range(len(vector_cols)), 2))
    product, dot_products = checkpoint_with_metrics(
        links.gather(
            block, *(f"sum(weight * {name}) AS {name}" for name in vector_cols)
        ),
        **{
            f"dot_{i}_{j}": f"sum({vector_cols[i]} * {vector_cols[j]})"
            for i, j in pairs
        },
    )
    gram = np.zeros((len(vector_cols), len(vector_cols)))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = dot_products[f"dot_{i}_{j}"] or 0.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    significant_indices = np.flatnonzero(
        eigenvalues > _NOISE_THRESHOLD * eigenvalues[-1]
    )[::-1]
    singular_values = np.sqrt(eigenvalues[significant_indices])
    basis_exprs = (
        " + ".join(
            f"{name} * {literal(coefficient)}"
            for name, coefficient in zip(vector_cols, coefficients)
        )
        for coefficients in (eigenvectors[:, significant_indices] / singular_values).T
    )
    return (
        product.selectExpr(
            "idx", *(f"{expr} AS x{i}" for i, expr in enumerate(basis_exprs))
        ),
        singular_values,
    )


def compute_truncated_svd(
    cells: DataFrame,
    count: int = 3,
    tolerance: float = 2e-3,
    max_iterations: int = 200,
    seed: int = 42,
) -> Spectrum:
    """Compute the largest positive singular values by subspace iteration (Halko, Martinsson and Tropp, 2011).

    Starting from a block of more than ``count`` random vectors resolves repeated singular values. The estimates
    converge from below. Even without a spectral gap, the remaining error is roughly the last relative
    change times the iteration count, and iteration stops once that is within ``tolerance``.
    """
    block_size = count + 5
    random_cols = [
        (deterministic_uniform(seed, "idx", str(i)) - 0.5).alias(f"x{i}")
        for i in range(block_size)
    ]
    right, metrics = checkpoint_with_metrics(
        cells.selectExpr("col_no AS idx").distinct().select("idx", *random_cols),
        columns="count(*)",
    )
    if not metrics["columns"]:
        return Spectrum(
            [], cells.selectExpr("row_no", "col_no", "double(val) AS val"), 0
        )
    # Blocks are shuffled in single precision. Products are summed in double, so rounding does not inflate the rank.
    forward, backward = partition_bidirectional_links(cells, block_size, "float")
    with forward, backward:
        for iteration in range(1, max_iterations + 1):
            left, previous_estimates = _multiply_and_orthonormalize(forward, right)
            right, estimates = _multiply_and_orthonormalize(backward, left)
            values = estimates[:count]
            relative_change = np.abs(
                1 - previous_estimates[: len(values)] / values
            ).max()
            # A singular direction starts with a weight of about 1 / columns and needs enough iterations to dominate.
            growth_rate = max(10.0, (values[-1] / estimates[-1]) ** 4)
            if (
                iteration > 1
                and iteration >= math.log(metrics["columns"], growth_rate)
                and 2 * iteration * relative_change <= tolerance
            ):
                break
        else:
            raise ArithmeticError(
                f"the singular values did not settle in {max_iterations} iterations"
            )
    stack_args = ", ".join(f"{i + 1}L, x{i}" for i in range(len(values)))
    vectors = right.selectExpr(
        "idx AS row_no", f"stack({len(values)}, {stack_args}) AS (col_no, val)"
    )
    return Spectrum(values.tolist(), vectors.filter("val != 0"), iteration)


@dataclass(frozen=True)
class Solution:
    """Solver result: ``values`` holds ``(idx, x)`` and ``residual`` is the maximum absolute entry of ``1 - S x``."""

    values: DataFrame
    iterations: int
    residual: float


def solve_dominant_system(cells: DataFrame, tolerance: float = 1e-6) -> Solution:
    """Solve ``S x = 1`` by Jacobi iteration, to within ``tolerance`` in every unknown.

    S takes its off-diagonal entries from ``cells``, and each diagonal entry is 1 plus twice the row's absolute
    off-diagonal sum. Each iteration therefore at least halves the error, which is bounded by twice the
    next iteration's largest change.
    """
    off_diagonal = cells.filter("row_no != col_no")
    magnitudes = cells.selectExpr(
        "stack(2, row_no, IF(row_no = col_no, 0, abs(double(val))), col_no, 0D) AS (idx, size)"
    )
    diagonal, metrics = materialize_with_metrics(
        magnitudes.groupBy("idx").agg(F.expr("1 + 2 * sum(size) AS diagonal")),
        unknowns="count(*)",
    )
    # A self-loop on each unknown carries its diagonal entry and its previous value.
    links = build_links_to_rows(off_diagonal).unionByName(
        diagonal.selectExpr(
            "idx AS source", "idx AS target", "0D AS weight", "diagonal"
        ),
        allowMissingColumns=True,
    )
    update_exprs = (
        "(1 - sum(weight * x)) / max(diagonal) AS x",
        "max(nvl2(diagonal, x, NULL)) AS before",
        "max(diagonal) AS scale",
    )
    vector = diagonal.selectExpr("idx", "1 / diagonal AS x")
    iteration = 0
    with lay_out(links, metrics["unknowns"], choose_partition_count(cells)) as system:
        while True:
            iteration += 1
            next_vector, step_metrics = system.keep(
                system.gather(vector, *update_exprs),
                "before",
                "scale",
                change="nvl(max(abs(x - before)), 0)",
                residual="nvl(max(scale * abs(x - before)), 0)",
            )
            if 2 * min(step_metrics["change"], 0.5**iteration) <= tolerance:
                return Solution(vector, iteration, step_metrics["residual"])
            vector = next_vector
