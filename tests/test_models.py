"""Tests that models recover known parameters from synthetic data and do not leak held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallygrid.operators import factorization, learning
from tallygrid.plans import models
from tallygrid.sources.tables import read_table
from tests.support import dense_to_cells, data_dir, make_df, collect_sorted

RUN_SCHEMA = "m bigint, a_ct bigint, nodes bigint, elap_sec double"


def test_stored_runtime_model_predicts_planned_runs(spark, store):
    runs = [
        (None, size, nodes, 3 * size**1.5 / nodes)
        for size in (10, 40, 90)
        for nodes in (1, 4)
    ]
    models.store_runtime_model(
        make_df(spark, [*runs, (5, 10, 1, 1.0), (None, 10, 1, math.inf)], RUN_SCHEMA),
        store.collection("model"),
    )
    model = models.read_runtime_model(store.collection("model"))
    assert (
        model.runs,
        model.size_exponent,
        model.nodes_exponent,
        model.log_rmse,
    ) == pytest.approx((6, 1.5, -1, 0))
    assert model.predict(
        make_df(spark, [(None, 100, 10, None)], RUN_SCHEMA)
    ).first().predicted_sec == pytest.approx(300)


@pytest.mark.parametrize("nodes", [lambda size: 5, lambda size: size**2])
def test_fit_runtime_returns_unfitted_model_for_collinear_features(spark, nodes):
    runs_df = make_df(
        spark,
        [(None, size, nodes(size), float(size)) for size in (3, 7, 20, 55)],
        RUN_SCHEMA,
    )
    assert learning.fit_runtime(runs_df) == learning.RuntimeModel(4)


def test_held_out_labels_do_not_affect_predicted_probabilities(spark, store):
    passengers_df = read_table(spark, data_dir("sf0.001"), "passengers")
    flipped_label_expr = "IF(right(passengerid, 1) IN ('0', '5'), translate(survived, '01', '10'), survived) AS survived"
    scores_df, error = models.score_survival(passengers_df, store.path("honest"))
    other_columns = [name for name in passengers_df.columns if name != "survived"]
    flipped_scores_df, flipped_error = models.score_survival(
        passengers_df.selectExpr(*other_columns, flipped_label_expr),
        store.path("flipped"),
    )
    assert [row[2] for row in collect_sorted(scores_df)] == pytest.approx(
        [row[2] for row in collect_sorted(flipped_scores_df)], abs=1e-9
    )
    assert error < 0.25 < flipped_error


def test_matrix_completion_recovers_low_rank_matrix_and_predicts_mean_for_unseen_rows(
    spark, store
):
    rng = np.random.default_rng(0)
    dense = rng.choice([-3, -2, 2, 3], (40, 2)) @ rng.choice([-3, -1, 1, 2], (2, 30))
    holdout_mask = rng.random(dense.shape) < 0.1
    holdout_mask[0] = True
    predictions_df, _ = models.complete_cells(
        dense_to_cells(spark, dense * ~holdout_mask),
        dense_to_cells(spark, dense * holdout_mask),
        store,
    )
    mean = dense[~holdout_mask & (dense != 0)].mean()
    for row_no, _, val, prediction in predictions_df.collect():
        assert prediction == (
            pytest.approx(mean) if row_no == 1 else pytest.approx(val, abs=2)
        )
    assert (
        store.collection("row-factors").read().count(),
        store.collection("column-factors").read().count(),
    ) == (39, 30)


def test_rows_with_same_direction_share_a_cluster(spark):
    clustering = learning.cluster_rows(
        dense_to_cells(spark, [[1, 3], [0, 0], [7, 21], [-2, 0], [11, 33]]), 2
    )
    assert [row[:2] for row in collect_sorted(clustering.members)] == [
        (1, 1),
        (3, 1),
        (4, 4),
        (5, 1),
    ]
    assert clustering.means[4] == [-1, 0]


def test_no_cluster_is_empty_when_most_points_are_duplicates(spark):
    dense = [[1, 0]] * 300 + [[1000, n] for n in range(1, 8)]
    assert sorted(learning.cluster_rows(dense_to_cells(spark, dense), 2).means) == [
        1,
        *range(301, 308),
    ]


def test_factorization_of_small_matrix_runs_until_convergence(spark, caplog):
    rng = np.random.default_rng(0)
    dense = (rng.integers(-3, 4, (30, 2)) @ rng.integers(-3, 4, (2, 30))) * (
        rng.random((30, 30)) < 0.5
    )
    with caplog.at_level("DEBUG", factorization.__name__):
        factorization.factorize(dense_to_cells(spark, dense), rank=2, tolerance=0.01)
    errors = np.array(
        [
            record.args[0]
            for record in caplog.records
            if record.name == factorization.__name__
        ]
    )
    *earlier_improvements, last_improvement = 1 - errors[1:] / errors[:-1]
    assert min(earlier_improvements) > 0.01 >= last_improvement
