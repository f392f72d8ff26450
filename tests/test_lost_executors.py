"""Tests that results remain correct after a simulated executor loss drops all shuffle output and cached data."""

from __future__ import annotations

import numpy as np
import pytest

from tallygrid.operators import solvers
from tallygrid.operators.links import Links
from tallygrid.operators.ordering import with_position
from tallygrid.operators.products import product
from tests.support import (
    dense_to_cells,
    simulate_executor_loss,
    random_dense,
    collect_sorted,
)


def test_power_iteration_recovers_from_executor_loss_at_every_step(
    unbroadcast, monkeypatch
):
    original_gather = Links.gather

    def gather_after_executor_loss(*args):
        simulate_executor_loss(unbroadcast)
        return original_gather(*args)

    monkeypatch.setattr(Links, "gather", gather_after_executor_loss)
    dense = random_dense(1, (20, 6), 0.6)
    expected = np.linalg.matrix_power(dense.T @ dense, 3).sum(axis=1)
    actual = collect_sorted(
        solvers.power_iteration(dense_to_cells(unbroadcast, dense), iterations=3)
    )
    assert [weight for _, weight, _ in actual] == pytest.approx(
        expected / np.linalg.norm(expected)
    )


def test_positions_and_tiled_products_are_deterministic_on_recompute(unbroadcast):
    a, b = (
        dense_to_cells(unbroadcast, random_dense(2, shape, 0.9))
        for shape in ((40, 2), (2, 40))
    )
    for result in (
        product(a, b),
        with_position(product(a, b), ["val", "row_no", "col_no"]),
    ):
        expected = collect_sorted(result)
        simulate_executor_loss(unbroadcast)
        assert collect_sorted(result) == expected
