"""Jobs that analyze matrix structure by iterative multiplication: SVD, PageRank, clustering and shortest paths."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.sql import create_literal_df
from tallygrid.operators import graph, solvers
from tallygrid.operators.matrix import CELL_AGGREGATES
from tallygrid.plans.operands import read_square_operands, read_cells
from tallygrid.session import run_in_parallel
from tallygrid.sources.collection import Collection, Store

log = logging.getLogger(__name__)


def store_spectrum(
    cells: DataFrame, target: Collection, num_components: int = 3
) -> DataFrame:
    """Write the top right singular vectors to ``target`` and return ``(position, singular_value, energy_share)``."""
    spectrum = solvers.compute_truncated_svd(cells, num_components)
    (squared_norm,), _ = run_in_parallel(
        target.spark,
        cells.selectExpr(CELL_AGGREGATES["square_sum"]).first,
        lambda: target.replace(spectrum.vectors),
    )
    log.info("singular values settled after %d iterations", spectrum.iterations)
    rows = [
        {
            "position": position,
            "singular_value": value,
            "energy_share": value**2 / squared_norm,
        }
        for position, value in enumerate(spectrum.values, 1)
    ]
    return create_literal_df(
        target.spark, rows, "position int, singular_value double, energy_share double"
    )


def dominant_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant right singular vector of square matrix A with ten power iterations."""
    return solvers.power_iteration(read_cells(spark, data_dir, "matrix_a"))


def top_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three singular values of square matrix A and each one's share of its squared Frobenius norm."""
    return store_spectrum(
        read_cells(spark, data_dir, "matrix_a"),
        Store.scratch(spark).collection("singular-vectors"),
    )


def solve_sparse_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve the diagonally dominant system derived from square matrix A, with an all-ones right-hand side."""
    solution = solvers.solve_dominant_system(read_cells(spark, data_dir, "matrix_a"))
    log.info(
        "solved in %d iterations; largest residual %.3g",
        solution.iterations,
        solution.residual,
    )
    return solution.values


def stationary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each index of square matrix A, treating its cells as weighted edges."""
    return graph.compute_pagerank(read_cells(spark, data_dir, "matrix_a"))


def independent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the square operands, which form blocks that can be multiplied independently."""
    a, b = read_square_operands(spark, data_dir)
    return graph.find_connected_components(a.union(b))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path hop count and next hop from each index of square matrix A to its densest column."""
    cells = read_cells(spark, data_dir, "matrix_a")
    return graph.find_shortest_paths(cells, graph.find_densest_column(cells))


def flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the indices of square matrix B using Markov clustering."""
    return graph.find_markov_clusters(read_cells(spark, data_dir, "matrix_b"))
