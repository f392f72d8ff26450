"""Tests for correctness and shuffle size of matrix-vector products when the vector is too large to broadcast."""

from __future__ import annotations

import numpy as np
import pytest

from tallygrid.operators import factorization, graph, links, solvers
from tests.support import (
    dense_to_cells,
    make_df,
    random_dense,
    recorded_plans,
    collect_sorted,
    settings,
    shuffles_of,
)

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


def test_refit_shuffles_factors_instead_of_normal_equations(unbroadcast):
    dense = random_dense(1, (90, 40), 0.4)
    factors = np.random.default_rng(2).random((40, 2))
    rows = [(idx, *pair) for idx, pair in enumerate(factors.tolist(), 1)]
    fixed_factors = make_df(unbroadcast, rows, "idx long, x0 double, x1 double")
    cells = dense_to_cells(unbroadcast, dense)
    with settings(unbroadcast, AQE_DISABLED), links.lay_out(
        links.build_links_to_rows(cells), 40, 3, 2
    ) as partitioned_links:
        refitted = factorization._refit_factors(
            partitioned_links, fixed_factors, 2, 1.0
        )
        actual = np.array(collect_sorted(refitted))[:, 1:3]
        assert sorted(row_count for _, row_count in shuffles_of(refitted)) == [
            3 * 3,
            40,
        ]
    expected = [
        np.linalg.solve(
            factors[row != 0].T @ factors[row != 0] + np.eye(2), row @ factors
        )
        for row in dense
    ]
    assert actual == pytest.approx(np.array(expected))


def test_blocked_vector_product_handles_hot_target_and_missing_sources(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(links, "_BLOCK_SOURCES", 50)
    dense = random_dense(3, (100, 200), 0.02)
    x = np.arange(1.0, 201) * (np.arange(200) % 3 > 0)
    dense[6] = 2
    rows = [(int(value), value) for value in x.tolist() if value]
    vector = make_df(unbroadcast, [*rows, (999, 1.0)], "idx long, x double")
    with links.lay_out(
        links.build_links_to_rows(dense_to_cells(unbroadcast, dense)), 200, 2
    ) as partitioned_links:
        assert (
            partitioned_links.has_hot_targets and partitioned_links.routes.blocks == 4
        )
        actual = collect_sorted(
            partitioned_links.gather(vector, "sum(weight * x) AS x")
        )
    assert actual == [
        (idx, row @ x) for idx, row in enumerate(dense, 1) if (row * x).any()
    ]


def test_svd_shuffles_single_precision_vectors_and_preserves_low_rank(unbroadcast):
    dense = random_dense(4, (30, 2), 1) @ random_dense(5, (2, 20), 1)
    with recorded_plans(unbroadcast) as plans:
        singular_values = solvers.compute_truncated_svd(
            dense_to_cells(unbroadcast, dense)
        ).values
    assert singular_values == pytest.approx(
        np.linalg.svd(dense, compute_uv=False)[:2], rel=1e-6
    )
    assert "as float" in plans[-1]


def test_large_solution_is_materialized_with_only_index_and_value_columns(unbroadcast):
    solution = solvers.solve_dominant_system(
        dense_to_cells(unbroadcast, [[0, 2, 0], [0, 0, -1], [0, 0, 0]])
    )
    assert dict(collect_sorted(solution.values)) == pytest.approx(
        {1: -1 / 15, 2: 2 / 3, 3: 1}
    )
    assert unbroadcast.read.parquet(*solution.values.inputFiles()).columns == [
        "idx",
        "x",
    ]


def test_large_pagerank_result_is_materialized_to_files(unbroadcast):
    scores = graph.compute_pagerank(
        dense_to_cells(unbroadcast, [[0, 3], [0, 0]]), iterations=2, damping=0.5
    )
    assert (
        dict(collect_sorted(scores)) == pytest.approx({1: 13 / 32, 2: 19 / 32})
        and scores.inputFiles()
    )
