"""Tests for iterative graph algorithms and solvers on matrices with known results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallygrid.operators import graph, solvers
from tallygrid.operators.products import sum_cells
from tallygrid.plans.structure import store_spectrum
from tallygrid.sources.tables import CELL_SCHEMA
from tests.support import (
    dense_to_cells,
    cells_to_dense,
    make_df,
    random_dense,
    collect_sorted,
    settings,
    shuffles_of,
)


def make_shuffled_chain(length: int) -> list[int]:
    return random.Random(0).sample(range(1, 10**6), length)


def test_long_chain_is_one_connected_component(spark):
    chain = make_shuffled_chain(2000)
    edges_df = make_df(
        spark,
        [*((a, b, 1) for a, b in zip(chain, chain[1:])), (10**7, 10**7, 1)],
        CELL_SCHEMA,
    )
    assert collect_sorted(graph.find_connected_components(edges_df)) == [
        *((vertex, min(chain), 2000) for vertex in sorted(chain)),
        (10**7, 10**7, 1),
    ]


def test_shortest_paths_on_long_chain(spark):
    chain = make_shuffled_chain(200)
    edges_df = make_df(
        spark, [(b, a, 1) for a, b in zip(chain, chain[1:])], CELL_SCHEMA
    )
    paths_df = graph.find_shortest_paths(
        edges_df, make_df(spark, [(chain[0],)], "idx bigint")
    )
    assert collect_sorted(paths_df) == sorted(zip(chain, range(200), [None, *chain]))


def test_markov_clustering_separates_cliques_joined_by_weak_edges(spark):
    adjacency = np.kron(np.eye(4, dtype=int), np.full((5, 5), 6))
    adjacency[4, 5] = adjacency[9, 10] = adjacency[14, 15] = -1
    assert collect_sorted(
        graph.find_markov_clusters(dense_to_cells(spark, adjacency))
    ) == [(n + 1, n // 5 * 5 + 1, 5) for n in range(20)]


def test_markov_clustering_does_not_split_large_cliques(spark):
    sizes, starts = (11, 20, 200), (0, 11, 31)
    labels = np.repeat(starts, sizes)
    adjacency = np.triu(6 * (labels[:, None] == labels), 1)
    adjacency[10, 11] = adjacency[30, 31] = 1
    expected = list(zip(range(1, 232), labels + 1, np.repeat(sizes, sizes)))
    assert (
        collect_sorted(graph.find_markov_clusters(dense_to_cells(spark, adjacency)))
        == expected
    )


def dense_markov_clusters(adjacency: np.ndarray) -> list[tuple]:
    """Compute reference Markov clusters in NumPy, using the full matrix square at each expansion step."""

    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / matrix.sum(1, keepdims=True)

    weights = np.abs(adjacency) + np.abs(adjacency).T
    affinity = normalize_rows(weights) + normalize_rows(weights).T
    flow = normalize_rows(affinity + np.diag(affinity.max(1)))
    previous_flow = 0
    while np.abs(flow - previous_flow).max() > 1e-3:
        inflated, previous_flow = (flow @ flow) ** 2, flow
        flow = (
            normalize_rows(
                inflated * (inflated >= 0.1 * inflated.max(1, keepdims=True))
            )
            .astype(np.float32)
            .astype(float)
        )
    attractor_edges = np.eye(len(flow))[flow.argmax(1)]
    reachability = np.linalg.matrix_power(
        (attractor_edges + attractor_edges.T + np.eye(len(flow))) > 0, len(flow)
    )
    return [
        (index + 1, members.argmax() + 1, members.sum())
        for index, members in enumerate(reachability)
    ]


def make_graph_with_hubs(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    adjacency = rng.integers(1, 1000, (200, 200)) * (rng.random((200, 200)) < 0.006)
    adjacency[:, 0], adjacency[:150, 1] = (
        rng.integers(1, 1000, 200),
        rng.integers(1, 10, 150) ** 4,
    )
    np.fill_diagonal(adjacency, 0)
    return adjacency


def test_markov_clustering_with_hubs_matches_dense_reference(spark):
    adjacency = make_graph_with_hubs(0)
    assert collect_sorted(
        graph.find_markov_clusters(dense_to_cells(spark, adjacency))
    ) == dense_markov_clusters(adjacency)


@pytest.mark.parametrize(("seed", "faint"), [(1, 0.3), (2, 0.01), (3, 0.0)])
def test_flow_expansion_with_hubs_is_exact_above_pruning_threshold(spark, seed, faint):
    weights = make_graph_with_hubs(seed) + make_graph_with_hubs(seed).T + np.eye(200)
    flow = weights / weights.sum(1, keepdims=True)
    cells = [
        (i + 1, k + 1, flow[i, k], np.count_nonzero(flow[i]))
        for i, k in zip(*np.nonzero(flow))
    ]
    terms_df = graph._expand_flow(
        make_df(spark, cells, "row_no long, col_no long, val double, width long"),
        True,
        faint,
    )
    actual = cells_to_dense(sum_cells(terms_df), flow.shape)
    expected = flow @ flow
    assert actual[actual > 0] == pytest.approx(expected[actual > 0])
    assert (expected <= faint * expected.max(1, keepdims=True))[actual == 0].all()


def test_next_flow_packs_short_rows_for_shuffle_and_drops_pruned_fill_in(unbroadcast):
    flow = (
        sum(
            np.roll(np.eye(64), offset, axis=1)
            for offset in (0, 1, 2, 4, 8, 16, 23, 37)
        )
        / 8
    )
    cells = [(i + 1, k + 1, flow[i, k], 8) for i, k in zip(*np.nonzero(flow))]
    flow_df = make_df(
        unbroadcast, cells, "row_no long, col_no long, val double, width long"
    )
    with settings(unbroadcast, {"spark.sql.adaptive.enabled": "false"}):
        next_flow_df = graph._compute_next_flow(flow_df, flow_df, False, 2.0, 0.5)
        retained_count = len(next_flow_df.collect())
        assert max(count for _, count in shuffles_of(next_flow_df)) == len(cells)
    inflated = (flow @ flow) ** 2
    inflated *= inflated >= 0.5 * inflated.max(1, keepdims=True)
    assert cells_to_dense(next_flow_df.filter("val > 0"), flow.shape) == pytest.approx(
        inflated / inflated.sum(1, keepdims=True)
    )
    assert retained_count == np.count_nonzero(inflated + flow)


def test_markov_clustering_avoids_quadratic_cost_on_star_graph(spark):
    star_df = spark.range(2, 100_001).selectExpr(
        "id AS row_no", "1L AS col_no", "1L AS val"
    )
    assert collect_sorted(
        graph.find_markov_clusters(star_df).drop("idx").distinct()
    ) == [(1, 100_000)]


def test_split_absorbed_rows_retains_rows_reachable_from_active_rows(spark):
    absorbed_cells = [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    active_cells = [(6, 2, 0.25, 2), (6, 7, 0.75, 2), (7, 6, 1.0, 1), (8, 2, 1.0, 1)]
    cells = [*((*cell, 1.0, 1) for cell in absorbed_cells), *active_cells]
    retained_df, absorbed_df = graph._split_absorbed_rows(
        make_df(spark, cells, "row_no long, col_no long, val double, width long")
    )
    assert (
        collect_sorted(retained_df) == [*cells[:2], *active_cells]
        and collect_sorted(absorbed_df) == absorbed_cells
    )


def test_markov_clustering_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        graph.find_markov_clusters(
            dense_to_cells(spark, np.eye(6, k=1, dtype=int)), max_iterations=1
        )


def test_power_iteration_handles_vector_that_becomes_zero(spark):
    assert collect_sorted(
        solvers.power_iteration(dense_to_cells(spark, [[3, -3]]), iterations=3)
    ) == [(1, 0.0, 0.0), (2, 0.0, 0.0)]


def test_spectrum_keeps_repeated_singular_values_and_truncates_to_rank(spark, store):
    dense = np.kron(np.eye(2, dtype=int), [[1, 2], [2, 4]])
    spectrum_df = store_spectrum(
        dense_to_cells(spark, dense), store.collection("vectors")
    )
    assert np.array(collect_sorted(spectrum_df)) == pytest.approx(
        np.array([(1, 5, 0.5), (2, 5, 0.5)])
    )
    vectors = cells_to_dense(store.collection("vectors").read(), (4, 2))
    assert vectors.T @ vectors == pytest.approx(
        np.eye(2)
    ) and dense.T @ dense @ vectors == pytest.approx(25 * vectors)


def test_truncated_svd_is_within_one_percent_without_spectral_gap(spark):
    dense = random_dense(1, (200, 150), 0.1)
    singular_values = solvers.compute_truncated_svd(dense_to_cells(spark, dense)).values
    assert singular_values == pytest.approx(
        np.linalg.svd(dense, compute_uv=False)[:3], rel=0.01
    )


def test_solver_matches_numpy_and_reports_residual(spark):
    dense = random_dense(2, (30, 30), 0.2)
    coefficients = dense.astype(float)
    np.fill_diagonal(coefficients, 0)
    np.fill_diagonal(coefficients, 1 + 2 * np.abs(coefficients).sum(1))
    solution = solvers.solve_dominant_system(dense_to_cells(spark, dense))
    x = np.array([value for _, value in collect_sorted(solution.values)])
    assert x == pytest.approx(np.linalg.solve(coefficients, np.ones(30)), abs=1e-6)
    assert (
        solution.residual
        == pytest.approx(np.abs(1 - coefficients @ x).max(), abs=1e-12)
        and solution.iterations <= 20
    )
