"""Tests that larger products scale the task count rather than the task size, without changing results."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygrid.catalog import discover_queries
from tallygrid.operators import products, skew
from tallygrid.operators.matrix import MatrixStats
from tallygrid.plans.product_runs import StoredOperands
from tallygrid.sources.tables import table_collection
from tests.support import (
    assert_tables_equal,
    dense_to_cells,
    cells_to_dense,
    random_dense,
    recorded_plans,
    settings,
    shuffles_of,
    query_duckdb,
    write_tables,
)

A, B = (random_dense(seed, (160, 160), 0.014) for seed in (1, 2))
AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 32)


@pytest.fixture
def spread_keys(unbroadcast, tmp_path):
    """Provide a function that runs a named query on A and B and checks its result.

    The function returns the first partition key of each repartition that exceeds the session's
    shuffle partition count.
    """
    cells = (
        [(int(i) + 1, int(j) + 1, int(dense[i, j])) for i, j in zip(*np.nonzero(dense))]
        for dense in (A, B)
    )
    input_dir = write_tables(tmp_path, dict(zip(("matrix_a", "matrix_b"), cells)))

    def run_query(name: str, **expected) -> list[str]:
        query = discover_queries()[name]
        with recorded_plans(unbroadcast) as plans:
            result = query.run(unbroadcast, input_dir).toArrow()
        if expected:
            assert result.select(list(expected)).to_pylist() == [expected]
        else:
            assert_tables_equal(result, query_duckdb(input_dir, query.sql))
        shuffles = re.findall(
            r"hashpartitioning\((\w+)#[^)]*, (\d+)\), REPARTITION_BY_NUM",
            "".join(plans),
        )
        return [key for key, num_partitions in shuffles if int(num_partitions) > 8]

    return run_query


def count_join_keys_in_memory(spark, action) -> int:
    """Return the number of keys held in memory by map-side aggregation over both sides of a join."""
    with settings(spark, AQE_DISABLED), recorded_plans(
        spark, lambda df: df
    ) as recorded_dfs:
        action()
    shuffles = [
        shuffle
        for df in recorded_dfs
        if "work" in df.columns
        for shuffle in shuffles_of(df)
    ]
    return sum(
        row_count for columns, row_count in shuffles if columns.count("count") == 2
    )


def test_fourth_power_scales_join_and_aggregation_partitions_for_both_squarings(
    spread_keys,
):
    keys = spread_keys("matrix_power")
    assert (keys.count("inner_no"), keys.count("row_no")) == (4, 2)


def test_long_product_row_is_aggregated_across_many_partitions(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(products, "_SHORT_ROW_CELLS", 20)
    a = np.ones((1, 160), int)
    product_df = products.product(
        dense_to_cells(unbroadcast, a), dense_to_cells(unbroadcast, B)
    )
    assert product_df.select(F.spark_partition_id()).distinct().count() > 8
    assert (cells_to_dense(product_df, (1, 160)) == a @ B).all()


def test_shared_operand_scales_buckets_and_product_partitions(spread_keys):
    keys = spread_keys("multiply_shared_operand")
    assert (keys.count("col_no"), keys.count("row_no")) == (1, 4)


def test_checksum_lookups_scale_partitions(spread_keys):
    assert set(spread_keys("verify_stored_product")) == {"inner_no", "row_no", "col_no"}


def test_matrix_stats_scales_product_partitions(spread_keys):
    assert set(spread_keys("matrix_stats")) == {"inner_no", "row_no"}


def test_row_normalization_and_product_scale_partitions(spread_keys):
    keys = spread_keys("multiply_real_valued")
    assert (keys.count("inner_no"), keys.count("row_no")) == (2, 5)


def test_stored_product_scales_partitions(spread_keys):
    assert set(spread_keys("multiply_square")) == {"inner_no", "row_no"}


def test_top_cells_reuses_row_partitioning_from_aggregation(spread_keys):
    assert set(spread_keys("product_top_cells")) == {"inner_no", "row_no"}


def test_logged_run_scales_partitions_and_counts_all_cells(spread_keys):
    assert set(spread_keys("square_run_record", c_ct=np.count_nonzero(A @ B))) == {
        "inner_no",
        "row_no",
    }


def test_large_blocks_are_distributed_across_tasks(spread_keys):
    assert set(spread_keys("multiply_blocked")) == {"block", "row_no"}


@pytest.mark.parametrize("size", [300, 900])
def test_only_hot_keys_are_aggregated_map_side_and_counts_are_exact(unbroadcast, size):
    left_df = unbroadcast.range(0, size, 1, 1).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    right_df = unbroadcast.range(0, size, 1, 1).selectExpr("id div 2 AS key")
    tilings = []
    assert (
        count_join_keys_in_memory(
            unbroadcast,
            lambda: tilings.append(
                skew.plan_many_to_many_tiling(left_df, right_df, ["key"])
            ),
        )
        == 1
    )
    expected = skew._plan_tiling(
        skew._compute_join_loads(skew._union_join_sides(left_df, right_df), ["key"]),
        ["key"],
    )
    assert tilings == [expected] and len(expected.slices) == 1


def test_inspecting_stored_operands_keeps_no_per_index_counts_in_memory(
    unbroadcast, tmp_path
):
    diagonal = [(index, index, 2) for index in range(1, 401)]
    table_names = ("matrix_a", "matrix_b")
    results = []
    input_dir = write_tables(
        tmp_path,
        dict(zip(table_names, (diagonal, [*diagonal, (0, 1, 5), (1, 2, None)]))),
    )
    a, b = (table_collection(unbroadcast, input_dir, name) for name in table_names)
    assert (
        count_join_keys_in_memory(
            unbroadcast, lambda: results.append(StoredOperands.inspect(a, b))
        )
        == 0
    )
    (operands,) = results
    assert (operands.ignored, operands.largest_index) == (2, 400)
    assert [operands.shaped(side, 400, 400)[1] for side in "ab"] == [
        MatrixStats(400, 400, 400, 40.0)
    ] * 2


@pytest.mark.parametrize(("terms_per_task", "sum_shuffles"), [(1000, 1), (32, 2)])
def test_product_with_long_row_and_long_column_is_aggregated_across_many_partitions(
    unbroadcast, monkeypatch, terms_per_task, sum_shuffles
):
    monkeypatch.setattr(products, "_SHORT_ROW_CELLS", 20)
    monkeypatch.setattr(products, "ROWS_PER_TASK", terms_per_task, raising=False)
    a, b = A.copy(), B.copy()
    a[0], b[:, 0] = 1, [1, -1] * 80
    with settings(unbroadcast, AQE_DISABLED):
        product_df = products.product(
            dense_to_cells(unbroadcast, a), dense_to_cells(unbroadcast, b)
        )
        assert product_df.rdd.getNumPartitions() > 8
        assert (
            sum("val" in columns for columns, _ in shuffles_of(product_df))
            == sum_shuffles
        )
        assert (cells_to_dense(product_df, a.shape) == a @ b).all()


def test_cells_with_many_terms_are_partially_aggregated_before_shuffle(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(products, "_SHORT_ROW_CELLS", 20)
    a = np.ones((1, 160), int)
    with settings(unbroadcast, AQE_DISABLED):
        product_df = products.product(
            dense_to_cells(unbroadcast, a), dense_to_cells(unbroadcast, a.T)
        )
        assert product_df.collect() == [(1, 1, 160)]
        assert shuffles_of(product_df)[0][1] < 80


def test_top_cells_scales_ranking_partitions_when_rows_span_tasks(
    spread_keys, monkeypatch
):
    assert spread_keys("product_top_cells").count("row_no") == 1
    monkeypatch.setattr(products, "_SHORT_ROW_CELLS", 2)
    assert spread_keys("product_top_cells").count("row_no") == 3


def test_ranking_long_row_across_tasks_preserves_signs_and_tie_order(unbroadcast):
    cells_df = dense_to_cells(
        unbroadcast, np.array([[-1, 5] * 80, [-2] * 160, [0] * 159 + [7]])
    )
    expected = [
        (1, 1, 2, 5),
        (1, 2, 4, 5),
        (1, 3, 6, 5),
        (2, 1, 1, -2),
        (2, 2, 2, -2),
        (2, 3, 3, -2),
        (3, 1, 160, 7),
    ]
    assert (
        sorted(products.get_top_cells_per_row(cells_df, 3, tasks=9).collect())
        == expected
    )
