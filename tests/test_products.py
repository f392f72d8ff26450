"""Tests for matrix products against NumPy, and for the jobs that store, measure and log them."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallygrid.operators import blocks, matrix, products
from tallygrid.operators.incremental import IncrementalProduct
from tallygrid.operators.matrix import SparseMatrix
from tallygrid.operators.similarity import find_similar_column_pairs
from tallygrid.plans import product_runs
from tallygrid.plans.products import multiply_by_blocks, raise_to_power, verify_product
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.matrices import read_matrix
from tallygrid.sources.random_matrix import random_matrix
from tallygrid.sources.tables import CELL_SCHEMA
from tests.support import (
    dense_to_cells,
    cells_to_dense,
    list_data_files,
    make_df,
    random_dense,
    recorded_plans,
    collect_sorted,
    settings,
    stopping,
)

A = np.array([[2, -1, 0], [0, 3, 4]])
B = np.array([[1, 0, 0, 5], [2, -3, 0, 0], [0, 1, 0, 0]])
WRITE_SCHEMA = f"seq bigint, {CELL_SCHEMA}"


@st.composite
def operands(draw):
    m, n, p = (draw(st.integers(1, 6)) for _ in range(3))
    return [
        draw(arrays(int, shape, elements=st.integers(-2, 2), fill=st.nothing()))
        for shape in ((m, n), (n, p))
    ]


def make_writes_df(spark, dense, *extra_writes):
    writes = [
        (seq, i + 1, j + 1, int(val))
        for seq, ((i, j), val) in enumerate(np.ndenumerate(dense))
        if val
    ]
    return make_df(spark, [*writes, *extra_writes], WRITE_SCHEMA)


@examples(max_examples=6, deadline=None, database=None, derandomize=True)
@given(operands(), st.integers(1, 7))
def test_plain_panel_and_blocked_products_match_numpy(spark, matrices, g):
    a, b = (dense_to_cells(spark, dense) for dense in matrices)
    expected = matrices[0] @ matrices[1]
    grid = blocks.Grid.for_product(*matrices[0].shape, matrices[1].shape[1], 0, g)
    assert (cells_to_dense(products.product(a, b), expected.shape) == expected).all()
    assert (
        cells_to_dense(products.multiply_by_panels(a, b, g), expected.shape) == expected
    ).all()
    for layout in (grid, blocks.HashedGrid(g, 1 + g % 2, 2)):
        assert (
            cells_to_dense(blocks.blocked_product(a, b, layout), expected.shape)
            == expected
        ).all()


def test_hashed_grid_balances_skewed_column_with_outlier_index(spark):
    column_df = make_df(
        spark, [(row, 7, 1) for row in (*range(1, 3000), 10**9)], CELL_SCHEMA
    )
    loads = [
        row["count"]
        for row in blocks.HashedGrid(4, 8, 4)
        .place_left(column_df)
        .groupBy("bi")
        .count()
        .collect()
    ]
    assert len(loads) == 4 and max(loads) < 850


def test_square_run_scans_each_operand_three_times(unbroadcast, tmp_path):
    store = Store(unbroadcast, str(tmp_path))
    a = store.collection("a", "orc")
    b = store.collection("b", "json")
    a.replace(dense_to_cells(unbroadcast, A))
    b.replace(dense_to_cells(unbroadcast, B))
    with recorded_plans(unbroadcast) as plans:
        run = product_runs.run_square_product(a, b, 4, store)
    assert [
        "".join(plans).count(f"FileScan {file_format}")
        for file_format in ("orc", "json")
    ] == [3, 3]
    assert (run.a.cell_count, run.b.cell_count, run.c.cell_count) == (4, 5, 4)


@given(st.integers(1, 10**12), st.integers(1, 10**9))
def test_replication_factor_is_rounded_fourth_root(cell_count, n):
    g = blocks.Grid.for_product(n, n, n, cell_count).g
    assert (2 * g - 1) ** 4 <= 4 * cell_count < (2 * g + 1) ** 4


def test_product_raises_on_int64_overflow_and_requires_ansi_mode(spark):
    large_values_df = dense_to_cells(spark, [[2**31, 2**31], [2**31, 2**31]])
    for overflow_df in (
        products.product(large_values_df, large_values_df),
        products.multiply_by_panels(large_values_df, large_values_df, 2),
    ):
        with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
            overflow_df.collect()
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        ValueError, match="ansi"
    ):
        products.product(large_values_df, large_values_df)


def test_rejects_missing_or_incompatible_shapes(spark, store):
    a = dense_to_cells(spark, A)
    with pytest.raises(ValueError, match="cannot multiply 2 x 3 by 2 x 3"):
        products.multiply(SparseMatrix(a, 2, 3), SparseMatrix(a, 2, 3))
    with pytest.raises(ValueError, match="whole number"):
        product_runs.run_rect_product(a, a, 2, None, 4, store)
    collection = store.collection("a")
    collection.replace(a)
    with pytest.raises(ValueError, match="does not fit size 2"):
        product_runs.run_square_product(collection, collection, 2, store)


def test_block_loads_match_replicated_entry_counts(spark):
    a = dense_to_cells(spark, random_dense(1, (30, 17), 0.05))
    b = dense_to_cells(spark, random_dense(2, (17, 23), 0.05))
    grid = blocks.Grid.for_product(30, 17, 23, 0, g=6)
    block_sizes = [
        row[-1]
        for row in blocks.block_entries(a, b, grid)
        .groupBy(*blocks.BLOCK_COLUMNS)
        .count()
        .collect()
    ]
    tile_counts = blocks.count_tile_cells(a, b, grid)
    assert blocks.compute_mean_load(tile_counts, grid).first()[0] == sum(
        block_sizes
    ) // len(block_sizes)
    assert sorted(
        row.a_entries + row.b_entries
        for row in blocks.compute_block_loads(tile_counts, grid).collect()
    ) == sorted(block_sizes)


def test_rectangular_and_square_runs_share_one_log(spark, store):
    a_writes_df = make_writes_df(
        spark, A, (90, 1, 1, 0), (91, 3, 1, 5), (92, None, 1, 5)
    )
    run = product_runs.run_rect_product(
        a_writes_df, make_writes_df(spark, B), 2, 3, 4, store, nodes=5
    )
    assert [
        (stats.cell_count, stats.zero_count, round(stats.norm**2))
        for stats in (run.a, run.b, run.c)
    ] == [
        (4, 2, 30),
        (5, 7, 40),
        (4, 4, 170),
    ]
    dense_files = list_data_files(store.collection("matrix-c-dense"))
    assert "".join(path.read_text() for path in dense_files) == "0,3,0,10,\n6,-5,0,0,\n"
    rejected_df = store.collection("matrix-a").quarantine.read()
    assert collect_sorted(rejected_df.select("seq", "verdict")) == [
        (91, "out_of_range"),
        (92, "incomplete"),
    ]

    square = store.collection("square")
    square.replace(
        make_df(
            spark,
            [(1, 2, 3), (2, 1, 4), (0, 1, 1), (2, 2, 0), (1, 1, None)],
            CELL_SCHEMA,
        )
    )
    assert (
        product_runs.run_square_product(square, square, 5 * 10**9, store).ignored == 6
    )
    assert collect_sorted(store.collection("matrix-c").read()) == [
        (1, 1, 12),
        (2, 2, 12),
    ]
    run_log_df = (
        store.collection("run-log")
        .read()
        .select("run_id", "nodes", "m", "n", "p", "d", "g", "grp_cnt_avg", "nn")
    )
    assert collect_sorted(run_log_df) == [
        (1, 5, 2, 3, 4, 0.5, 1, 3, None),
        (2, 1, None, 5 * 10**9, None, 8e-20, 1, 2, 25 * 10**18),
    ]


def test_dense_export_preserves_row_order_across_files_sorted_by_name(spark, store):
    dense = random_dense(3, (300, 7), 0.1)
    target = store.collection("dense", "text")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        product_runs.export_dense(
            SparseMatrix(dense_to_cells(spark, dense), 300, 7), target
        )
    assert len(list_data_files(target)) > 1
    expected = "".join("".join(f"{value}," for value in row) + "\n" for row in dense)
    assert "".join(path.read_text() for path in list_data_files(target)) == expected


def test_zero_write_does_not_overwrite_earlier_value(spark):
    writes_df = make_df(
        spark, [(0, 1, 1, 5), (1, 1, 1, -3), (2, 1, 1, 0), (3, 2, 1, 0)], WRITE_SCHEMA
    )
    assert collect_sorted(matrix.cells_from_writes(writes_df)) == [(1, 1, -3)]


def test_random_matrix_depends_on_seed_not_partitioning(spark, monkeypatch):
    baseline = collect_sorted(random_matrix(spark, 15, 5, 1.0, seed=1).cells)
    monkeypatch.setattr("tallygrid.sources.random_matrix._DRAWS_PER_TASK", 7)
    assert collect_sorted(random_matrix(spark, 15, 5, 1.0, seed=1).cells) == baseline
    assert collect_sorted(random_matrix(spark, 15, 5, 1.0, seed=2).cells) != baseline


def test_restarted_sweep_skips_logged_sizes(store):
    (first_record,) = product_runs.run_size_sweep(store, [10]).collect()
    records = product_runs.run_size_sweep(store, [10, 30]).orderBy("n").collect()
    assert (
        records[0] == first_record and store.collection("run-log").read().count() == 2
    )
    a, b, c = (
        cells_to_dense(
            read_matrix(
                store.collection(f"sweep-seed-42-nodes-1/size-30/matrix-{name}")
            ).cells,
            (30, 30),
        )
        for name in "abc"
    )
    assert (
        (a @ b == c).all()
        and (a != b).any()
        and records[1].c_norm == pytest.approx(np.linalg.norm(c))
    )


def test_sweep_runs_timed_products_in_isolation(store, monkeypatch):
    intervals = {}
    original_store_matrix = product_runs.store_matrix

    def timed_store_matrix(matrix, target, *args):
        start_time = time.monotonic()
        stats = original_store_matrix(matrix, target, *args)
        intervals[target.path] = (start_time, time.monotonic())
        return stats

    monkeypatch.setattr(product_runs, "store_matrix", timed_store_matrix)
    product_runs.run_size_sweep(store, [10, 30, 100])
    product_intervals = [
        interval for path, interval in intervals.items() if path.endswith("matrix-c")
    ]
    assert len(product_intervals) == 3 and len(intervals) == 9
    for start, end in product_intervals:
        assert [
            other for other in intervals.values() if other[0] < end and start < other[1]
        ] == [(start, end)]


def test_write_without_seq_is_quarantined(spark, store):
    target = store.collection("a")
    product_runs.load_matrix(
        make_df(spark, [(None, 1, 1, 5), (1, 1, 2, 3)], WRITE_SCHEMA), target
    )
    assert collect_sorted(read_matrix(target).cells) == [(1, 2, 3)]
    assert collect_sorted(target.quarantine.read()) == [(None, 1, 1, 5, "incomplete")]


def test_changed_matrix_does_not_reuse_stored_powers(spark, store):
    assert collect_sorted(raise_to_power(dense_to_cells(spark, [[2]]), 2, store)) == [
        (1, 1, 4)
    ]
    assert collect_sorted(raise_to_power(dense_to_cells(spark, [[3]]), 3, store)) == [
        (1, 1, 27)
    ]


@pytest.mark.parametrize("g", [1, 3])
def test_multiply_by_blocks_matches_numpy_for_any_grid_size(spark, store, g):
    multiply_by_blocks(
        dense_to_cells(spark, A), dense_to_cells(spark, B), 4, store.collection("c"), g
    )
    assert (cells_to_dense(store.collection("c").read(), (2, 4)) == A @ B).all()


def test_checksums_detect_corrupted_cell(spark, store):
    corrupted = A @ B
    corrupted[1, 2] = 1
    store.collection("c").replace(dense_to_cells(spark, corrupted))
    verification = verify_product(
        dense_to_cells(spark, A), dense_to_cells(spark, B), store.collection("c")
    )
    assert not verification.passed
    assert collect_sorted(verification.sums.filter("expected_sum != stored_sum")) == [
        ("col", 3, 0, 1),
        ("row", 2, 1, 2),
    ]


def test_interrupted_matrix_power_resumes_from_last_committed_product(spark, store):
    dense = random_dense(4, (8, 8), 0.3)
    with stopping(
        Collection,
        "commit",
        when=lambda collection: collection.path.endswith("power-4"),
    ):
        raise_to_power(dense_to_cells(spark, dense), 5, store)
    assert (
        cells_to_dense(raise_to_power(dense_to_cells(spark, dense), 5, store), (8, 8))
        == np.linalg.matrix_power(dense, 5)
    ).all()
    assert store.collection("power-2").version().number == 1


def test_incremental_product_deletes_zeroed_cells_and_ignores_duplicate_writes(
    spark, store
):
    incremental = IncrementalProduct(store.collection("c"))
    incremental.apply(
        make_writes_df(spark, [[1, 1]]), make_writes_df(spark, [[1, 2], [1, 0]])
    )
    updates = make_df(spark, [(9, 1, 2, -1), (-5, 1, 1, 7)], WRITE_SCHEMA), make_df(
        spark, [(9, 1, 2, 3)], WRITE_SCHEMA
    )
    assert collect_sorted(
        incremental.before_and_after(incremental.apply(*updates))
    ) == [(1, 1, 2, 0), (1, 2, 2, 3)]
    assert incremental.apply(*updates).isEmpty()
    assert collect_sorted(store.collection("c").read()) == [(1, 2, 3)]


def test_row_dot_products_match_numpy_for_long_and_short_rows(unbroadcast):
    dense = np.vstack(
        [random_dense(9, (3, 400), 0.9), random_dense(10, (20, 400), 0.02)]
    )
    pair_mask = random_dense(11, (23, 23), 0.7) != 0
    dot_products = dense @ dense.T
    overlap_counts = (dense != 0).astype(int) @ (dense != 0).T
    result_df = products.compute_row_dot_products(
        dense_to_cells(unbroadcast, dense), dense_to_cells(unbroadcast, pair_mask)
    )
    assert collect_sorted(result_df) == [
        (i + 1, k + 1, overlap_counts[i, k], dot_products[i, k])
        for i, k in zip(*np.nonzero(pair_mask * overlap_counts))
    ]


@pytest.mark.parametrize("min_cosine", [0.5, 0.9])
def test_finds_all_similar_pairs_when_pair_generation_skips_long_rows(
    spark, min_cosine
):
    dense = np.vstack([random_dense(5, (3, 60), 0.9), random_dense(6, (40, 60), 0.04)])
    dot_products = dense.T @ dense
    expected = [
        (j + 1, k + 1, dot_products[j, k])
        for j, k in zip(*np.triu_indices(60, 1))
        if dot_products[j, k] > 0
        and 100 * dot_products[j, k] ** 2
        >= round(100 * min_cosine**2) * dot_products[j, j] * dot_products[k, k]
    ]
    actual = collect_sorted(
        find_similar_column_pairs(dense_to_cells(spark, dense), min_cosine, long_row=4)
    )
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual] == pytest.approx(
        [
            dot / math.sqrt(dot_products[j - 1, j - 1] * dot_products[k - 1, k - 1])
            for j, k, dot in expected
        ]
    )


def test_fully_dense_row_does_not_cause_pair_explosion(spark):
    column_ids_df = spark.range(1, 200_001)
    cells_df = column_ids_df.selectExpr(
        "1L AS row_no", "id AS col_no", "1L AS val"
    ).union(column_ids_df.selectExpr("greatest(id, 2)", "id", "9L"))
    assert [row[:3] for row in collect_sorted(find_similar_column_pairs(cells_df))] == [
        (1, 2, 82)
    ]


def test_product_estimate_is_accurate_with_dominant_row_and_small_sample(spark):
    a = random_dense(7, (3000, 60), 0.04)
    b = random_dense(8, (60, 80), 0.05)
    a[17] = 300
    ((term_count, cell_count, norm),) = products.estimate_product(
        dense_to_cells(spark, a), dense_to_cells(spark, b), sample_rows=300
    ).collect()
    terms_per_cell = (a != 0).astype(int) @ (b != 0)
    assert term_count == terms_per_cell.sum()
    assert (cell_count, norm) == pytest.approx(
        (np.count_nonzero(terms_per_cell), np.linalg.norm(a @ b)), rel=0.1
    )
