"""Matrix product variants, and jobs that estimate, verify and incrementally refresh a product."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators import blocks, matrix, products
from tallygrid.operators.grids import ProductShape
from tallygrid.operators.incremental import IncrementalProduct
from tallygrid.operators.matrix import SparseMatrix
from tallygrid.operators.similarity import find_similar_column_pairs
from tallygrid.operators.skew import choose_partition_count_for_rows
from tallygrid.plans.operands import (
    RECT_COLUMNS,
    read_rect_operands,
    read_rect_writes,
    read_square_operands,
    infer_square_size,
    read_cells,
)
from tallygrid.session import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    run_in_parallel,
)
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.matrices import read_entries
from tallygrid.sources.merged_table import compact

log = logging.getLogger(__name__)

LAST_DAY = datetime(2024, 3, 31, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Verification:
    """Row and column checksums of a stored product, with the number of mismatches."""

    sums: DataFrame
    mismatches: int

    @property
    def passed(self) -> bool:
        return self.mismatches == 0


def verify_product(
    a: DataFrame, b: DataFrame, stored_product: Collection
) -> Verification:
    """Compare a stored product's row and column sums with the expected sums computed from its operands."""
    checksums_df, metrics = materialize_with_metrics(
        products.checksums(a, b, read_entries(stored_product)),
        mismatches="count_if(expected_sum != stored_sum)",
    )
    if metrics["mismatches"]:
        log.error(
            "%s is not the product of its operands: %d checksums differ",
            stored_product.path,
            metrics["mismatches"],
        )
    return Verification(checksums_df, metrics["mismatches"])


def multiply_by_blocks(
    a: DataFrame, b: DataFrame, n_cols: int, target: Collection, g: int | None = None
) -> DataFrame:
    """Overwrite ``target`` with A times B and return the per-block partial sums, stored in a sibling collection."""
    aggregates = {
        "cells": "count(*)",
        "n_rows": "nvl(max(row_no), 0)",
        "n_cols": "nvl(max(col_no), 0)",
    }
    (a, a_metrics), (b, b_metrics) = run_in_parallel(
        target.spark,
        lambda: materialize_with_metrics(a, **aggregates),
        lambda: materialize_with_metrics(b, **aggregates),
    )
    inner_dim = max(a_metrics["n_cols"], b_metrics["n_rows"])
    grid = blocks.Grid.for_product(
        a_metrics["n_rows"],
        inner_dim,
        n_cols,
        a_metrics["cells"] + b_metrics["cells"],
        g,
    )
    partials = target.sibling("partials")
    partials.replace(blocks.compute_partial_sums(a, b, grid))
    target.replace(
        products.sum_cells(partials.read()), n_rows=a_metrics["n_rows"], n_cols=n_cols
    )
    return partials.read()


def multiply_in_fitted_grid(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiply A by B with about one block per task, using the grid that minimizes shuffled rows."""
    shape = ProductShape.measure(a, b)
    grid = shape.best_grid(get_shuffle_partitions(a.sparkSession))
    log.info(
        "a grid of %d x %d x %d blocks shuffles at most %d rows",
        *grid.shape,
        shape.shuffled_rows(grid),
    )
    required_partitions = choose_partition_count_for_rows(
        a.sparkSession,
        shape.shuffled_rows(grid) + min(shape.terms, shape.rows * shape.cols),
    )
    return blocks.blocked_product(
        a, b, grid, large_blocks=required_partitions is not None
    )


def raise_to_power(cells_df: DataFrame, exponent: int, store: Store) -> DataFrame:
    """Store a square matrix's power as the collection ``power-<exponent>`` and return its cells.

    Uses exponentiation by squaring. Each stored power records a fingerprint of the input and is reused
    only if it matches, so an interrupted run resumes and a changed matrix is recomputed.
    """
    if exponent < 1:
        raise ValueError(f"the exponent must be at least 1, not {exponent}")
    fingerprint = list(
        cells_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(row_no, col_no, val))"
        ).first()
    )

    def get_factor(power: int) -> DataFrame:
        return cells_df if power == 1 else get_or_compute_power(power)

    def get_or_compute_power(power: int) -> DataFrame:
        target = store.collection(f"power-{power}")
        if target.notes.get("source") != fingerprint:
            if power == 1:
                target.replace(cells_df, source=fingerprint)
            elif power % 2:
                target.replace(
                    products.product(get_factor(power - 1), cells_df),
                    source=fingerprint,
                )
            else:
                half_power_df = get_factor(power // 2)
                target.replace(
                    products.product(half_power_df, half_power_df), source=fingerprint
                )
        return target.read()

    return get_or_compute_power(exponent)


def _build_square_grid(a: DataFrame, b: DataFrame) -> blocks.Grid:
    n, cell_count = (
        a.union(b)
        .selectExpr("nvl(max(greatest(row_no, col_no)), 0)", "count(*)")
        .first()
    )
    return blocks.Grid.for_product(n, n, n, cell_count)


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored and zero cell counts, density and Frobenius norm for the square operands and their product."""
    n = infer_square_size(spark, data_dir)
    a, b = (
        SparseMatrix(cells_df, n, n)
        for cells_df in read_square_operands(spark, data_dir)
    )
    return matrix.compute_statistics({"A": a, "B": b, "C": products.multiply(a, b)})


def product_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unaggregated terms of the square product, for tracing each cell back to its inputs."""
    return products.terms(*read_square_operands(spark, data_dir))


def block_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that each block of the square product's grid would receive."""
    a, b = read_square_operands(spark, data_dir)
    grid = _build_square_grid(a, b)
    tile_counts_df = checkpoint(blocks.count_tile_cells(a, b, grid))
    loads_df = blocks.compute_block_loads(tile_counts_df, grid).selectExpr(
        "*", f"{grid.g}L AS g", f"{grid.size}L AS grp_size"
    )
    return loads_df.withColumn(
        "grp_cnt_avg", blocks.compute_mean_load(tile_counts_df, grid).scalar()
    )


def multiply_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square and rectangular products by block multiplication, each on a grid tuned to its shape."""
    operand_pairs = {
        "square": read_square_operands(spark, data_dir),
        "rect": map(materialize, read_rect_operands(spark, data_dir)),
    }
    return matrix.union_with_label(
        "pair",
        {name: multiply_in_fitted_grid(*pair) for name, pair in operand_pairs.items()},
    )


def block_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial sums of the rectangular product by inner block and cell."""
    return multiply_by_blocks(
        *read_rect_operands(spark, data_dir),
        RECT_COLUMNS,
        Store.scratch(spark).collection("matrix-c"),
    )


def validate_matrix_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the writes to the rectangular operands by outcome and quarantine the invalid ones."""
    a, b = read_rect_writes(spark, data_dir)
    invalid_dfs = {
        "A": matrix.find_invalid_writes(a),
        "B": matrix.find_invalid_writes(b, n_cols=RECT_COLUMNS),
    }
    Store.scratch(spark).collection("operands").quarantine.replace(
        matrix.union_with_label("matrix", invalid_dfs)
    )
    return matrix.union_with_label(
        "matrix",
        {
            "A": matrix.summarize_write_outcomes(a),
            "B": matrix.summarize_write_outcomes(b, n_cols=RECT_COLUMNS),
        },
    )


def product_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 inner indices that generate the most terms in the square product."""
    return products.find_costliest_indices(*read_square_operands(spark, data_dir))


def approx_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the square product's term count, with estimates of its cell count and norm."""
    return products.estimate_product(*read_square_operands(spark, data_dir))


def verify_stored_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the square product and return its actual and expected row and column sums."""
    a, b = read_square_operands(spark, data_dir)
    stored_product = Store.scratch(spark).collection("matrix-c")
    stored_product.replace(products.product(a, b))
    return verify_product(a, b, stored_product).sums


def refresh_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply the last day's writes to the stored rectangular product and return the changed cells."""
    a, b = read_rect_writes(spark, data_dir)
    a = matrix.filter_valid_writes(a)
    b = matrix.filter_valid_writes(b, n_cols=RECT_COLUMNS)
    is_before_cutoff = (F.col("sent_at") < F.lit(LAST_DAY)).eqNullSafe(True)
    incremental_product = IncrementalProduct(
        Store.scratch(spark).collection("matrix-c")
    )
    incremental_product.apply(a.filter(is_before_cutoff), b.filter(is_before_cutoff))
    delta = incremental_product.apply(
        a.filter(~is_before_cutoff), b.filter(~is_before_cutoff)
    )
    compact(incremental_product.target)
    return incremental_product.before_and_after(delta)


def multiply_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``A^T (A B)`` for the rectangular operands.

    ``A B`` is computed first because B has few columns; ``A^T A`` would generate every pair of cells in each row.
    """
    a, b = read_rect_operands(spark, data_dir)
    a = materialize(a)
    return products.product(
        matrix.transpose_cells(a), materialize(products.product(a, b))
    )


def multiply_real_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-step transition probabilities by multiplying the square operands with rows normalized to sum to 1."""
    a, b = read_square_operands(spark, data_dir)
    return products.product(
        *run_in_parallel(
            spark,
            lambda: materialize(matrix.normalize_rows(a)),
            lambda: materialize(matrix.normalize_rows(b)),
        )
    )


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of every pair of columns of the square B."""
    return products.gram(read_cells(spark, data_dir, "matrix_b"))


def masked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``A A^T`` only at B's nonzero positions, as the full product is too large to materialize."""
    return products.compute_row_dot_products(*read_square_operands(spark, data_dir))


def product_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest cells in each row of the square product."""
    return products.get_top_product_cells(*read_square_operands(spark, data_dir), 3)


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all column pairs of the square A with a cosine similarity of at least 0.5."""
    return find_similar_column_pairs(read_cells(spark, data_dir, "matrix_a"))


def matrix_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the square B to the fourth power."""
    return raise_to_power(
        read_cells(spark, data_dir, "matrix_b"), 4, Store.scratch(spark)
    )
