"""Tests for operand-dependent matrix multiplication plans: bucketing, optimized grids and packed rows."""

from __future__ import annotations

import numpy as np
import pytest

from tallygrid.operators import blocks, products
from tallygrid.operators.bucketed import bucketed_terms
from tallygrid.operators.grids import ProductShape
from tallygrid.operators.matrix import SparseMatrix
from tallygrid.plans import operands, product_runs
from tallygrid.session import materialize
from tallygrid.sources.buckets import read_bucketed, write_bucketed
from tallygrid.sources.collection import Store
from tallygrid.sources.tables import CELL_SCHEMA
from tests.support import (
    dense_to_cells,
    data_dir,
    cells_to_dense,
    list_data_files,
    make_df,
    get_executed_plan,
    random_dense,
    collect_sorted,
    settings,
    shuffles_of,
)

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


def write_bucketed_pair(store: Store, a: np.ndarray, b: np.ndarray):
    for name, dense, bucket_col in (("a", a, "col_no"), ("b", b, "row_no")):
        write_bucketed(
            SparseMatrix(dense_to_cells(store.spark, dense), *dense.shape),
            store.collection(name),
            bucket_col,
            4,
        )
    return store.collection("a"), store.collection("b")


def test_bucketed_join_avoids_shuffle_and_leaves_no_catalog_tables(spark, store):
    a = random_dense(1, (30, 80), 0.2)
    b = random_dense(2, (80, 20), 0.2)
    collections = write_bucketed_pair(store, a, b)
    joined_df = bucketed_terms(*map(read_bucketed, collections))
    assert collect_sorted(joined_df) == collect_sorted(
        products.terms(dense_to_cells(spark, a), dense_to_cells(spark, b))
    )
    assert "Exchange" not in get_executed_plan(
        joined_df
    ) and "Bucketed: true" in get_executed_plan(joined_df)
    assert (
        len(
            [
                path
                for path in list_data_files(collections[0])
                if path.parent.name == "light"
            ]
        )
        == 4
    )
    assert not spark.catalog.listTables()


def test_hot_keys_are_tiled_instead_of_bucketed(unbroadcast, tmp_path):
    a, b = (random_dense(seed, (300, 300), 0.01) for seed in (3, 4))
    store = Store(unbroadcast, str(tmp_path))
    a[:, 6], b[6, :20], a[:70, 8], b[8, :70] = 1, 2, 3, 4
    collections = write_bucketed_pair(store, a, b)
    left, right = map(read_bucketed, collections)
    assert (left.heavy_indices, right.heavy_indices) == ([7], [])
    plan = get_executed_plan(bucketed_terms(left, right))
    assert "_tile" in plan and "IN (7,9)" in plan
    product_runs.run_square_product(*collections, 300, store)
    assert (
        cells_to_dense(store.collection("matrix-c").read(), (300, 300)) == a @ b
    ).all()
    collections[0].append(dense_to_cells(unbroadcast, [[0]]))
    assert read_bucketed(collections[0]) is None


def test_best_grid_shuffles_fewer_rows_than_balanced_grid_for_rectangular_product(
    spark,
):
    a, b = map(materialize, operands.read_rect_operands(spark, data_dir("sf0.01")))
    shape = ProductShape.measure(a, b)
    expected = collect_sorted(products.product(a, b))
    shuffle_counts = []
    with settings(spark, AQE_DISABLED):
        for grid in (shape.best_grid(8), blocks.HashedGrid(2, 4, 2)):
            product = blocks.blocked_product(a, b, grid)
            assert collect_sorted(product) == expected
            shuffle_counts.append(
                sum(row_count for _, row_count in shuffles_of(product))
            )
            assert shuffle_counts[-1] <= shape.shuffled_rows(grid)
    assert shuffle_counts[0] < shuffle_counts[1] / 2


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        (np.eye(200, dtype=int), np.eye(200, dtype=int), (1, 16, 1)),
        (np.ones((200, 1), int), np.ones((1, 200), int), (4, 1, 4)),
        (np.ones((400, 4), int), np.ones((4, 2), int), (16, 1, 1)),
        (np.ones((2, 4), int), np.ones((4, 400), int), (1, 1, 16)),
    ],
)
def test_best_grid_adapts_to_operand_shapes(spark, a, b, expected):
    assert (
        ProductShape.measure(dense_to_cells(spark, a), dense_to_cells(spark, b))
        .best_grid(16)
        .shape
        == expected
    )


def test_packs_only_dense_right_operand_and_still_tiles_hot_key(unbroadcast):
    a = random_dense(5, (200, 40), 0.02)
    b = random_dense(6, (40, 70), 0.6)
    a[:, 3] = 5
    left, right = (
        SparseMatrix(dense_to_cells(unbroadcast, dense), *dense.shape)
        for dense in (a, b)
    )
    packed = products.multiply(left, right, b_density=0.6).cells
    assert (
        (cells_to_dense(packed, (200, 70)) == a @ b).all()
        and "panel" in get_executed_plan(packed)
        and "_tile" in get_executed_plan(packed)
    )
    assert "panel" not in get_executed_plan(
        products.multiply(left, right, b_density=0.01).cells
    )


def test_packed_product_handles_duplicate_cells_and_non_positive_column_indices(spark):
    a = make_df(spark, [(1, 1, 2), (1, 1, 1), (2, 2, 5), (3, 1, None)], CELL_SCHEMA)
    b = make_df(
        spark,
        [
            (1, 1, 3),
            (1, 1, 4),
            (1, 0, 6),
            (2, -4, 7),
            (2, 5, 1),
            (2, 5, -1),
            (2, 2, None),
        ],
        CELL_SCHEMA,
    )
    expected = [(1, 0, 18), (1, 1, 21), (2, -4, 35)]
    assert (
        collect_sorted(products.multiply_by_panels(a, b, 3))
        == collect_sorted(products.product(a, b))
        == expected
    )
