"""Checks for the named queries whose expected results cannot be computed by a single SQL statement.

Each check is named after its query and validates the result by brute force, a round trip or held-out data.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pyarrow as pa
import pytest

from tallygrid.plans.operands_sql import RECTANGULAR, SQUARE
from tallygrid.plans.product_runs_sql import SQUARE_RUN_MEASURES
from tests.support import assert_tables_equal, query_duckdb


def _query_records(folder: str, sql: str) -> list[dict]:
    return query_duckdb(folder, sql).to_pylist()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _query_cells(folder: str, operands: str, name: str) -> list[tuple]:
    return _to_tuples(
        query_duckdb(folder, f"WITH {operands} SELECT row_no, col_no, val FROM {name}")
    )


def _value_counts(folder: str) -> Counter:
    return Counter(
        item
        for doc in _query_records(folder, "FROM passengers")
        for item in doc.items()
        if item[1] is not None
    )


def bulk_export_passengers(result: pa.Table, folder: str) -> None:
    documents = {
        doc["passengerid"]: doc for doc in _query_records(folder, "FROM passengers")
    }
    assert sorted(result["passengerid"].to_pylist()) == sorted(documents)
    for key, action, body, field_count in _to_tuples(result):
        non_null_fields = {
            name: value for name, value in documents[key].items() if value is not None
        }
        assert json.loads(action) == {
            "index": {"_index": "passengers", "_type": "passenger", "_id": key}
        }
        assert (json.loads(body), field_count) == (
            non_null_fields,
            len(non_null_fields),
        )
        assert not set("\r\n") & set(action + body)


def approx_field_cardinality(result: pa.Table, folder: str) -> None:
    counts = _value_counts(folder)
    assert len(set(result["field"].to_pylist())) == result.num_rows == 11
    for field, non_null_count, estimate in _to_tuples(result):
        frequencies = [count for (name, _), count in counts.items() if name == field]
        assert non_null_count == sum(frequencies)
        assert abs(estimate - len(frequencies)) <= (
            max(2, 0.05 * len(frequencies)) if frequencies else 0
        )


def sampled_profile(result: pa.Table, folder: str) -> None:
    counts = _value_counts(folder)
    for field, val, sample_count, estimate in _to_tuples(result):
        exact_count = counts.pop((field, val))
        assert 1 < sample_count <= exact_count and estimate == 10 * sample_count
        assert abs(estimate - exact_count) <= 18 * math.sqrt(exact_count) + 30
    assert max(counts.values(), default=0) < 300


def approx_frequent_words(result: pa.Table, folder: str) -> None:
    counts = Counter(
        word
        for line in _query_records(folder, "FROM text_lines")
        for word in line["line_text"].split()
    )
    total = counts.total()
    for word, estimate, total_words in _to_tuples(result):
        exact_count = counts.pop(word)
        assert (
            total_words == total
            and exact_count >= total / 2000
            and abs(estimate - exact_count) <= total / 2000
        )
    assert all(count < total / 1000 for count in counts.values())


def square_run_record(result: pa.Table, folder: str) -> None:
    assert_tables_equal(
        result.drop_columns(["elap_sec", "time_ms"]),
        query_duckdb(folder, SQUARE_RUN_MEASURES),
    )
    (record,) = result.to_pylist()
    assert (
        0 < record["elap_sec"] == round(record["elap_sec"], 2)
        and record["time_ms"] > 10**12
    )


def generate_random_matrix(result: pa.Table, folder: str) -> None:
    params_sql = """SELECT max(row_no), max(col_no), count(DISTINCT seq)
                    FROM rect_a_writes WHERE row_no > 0 AND col_no > 0"""
    ((m, n, draws),) = _to_tuples(query_duckdb(folder, params_sql))
    expected = m * n * (1 - math.exp(-0.95 * draws / (m * n))) if draws else 0
    cells = _to_tuples(result)
    assert (
        len({cell[:2] for cell in cells})
        == len(cells)
        == pytest.approx(expected, abs=5 * math.sqrt(expected))
    )
    assert all(1 <= row <= m and 1 <= col <= n for row, col, _ in cells)
    value_counts = Counter(cell[2] for cell in cells)
    for value in {*range(-10, 10)} - {0}:
        assert value_counts.pop(value, 0) == pytest.approx(
            expected / 19, abs=6 * math.sqrt(expected / 19)
        )
    assert not value_counts


def random_size_sweep(result: pa.Table, folder: str) -> None:
    prior_run_counts = Counter(
        run["n"] for run in _query_records(folder, "SELECT n FROM run_log")
    )
    assert sorted(result["n"].to_pylist()) == [
        factor * 10**power for power in range(2, 9) for factor in (1, 3)
    ]
    for n, a_ct, b_ct, c_ct, g, runs_logged in _to_tuples(result):
        expected_nnz = -(n**2) * math.expm1(-0.95 * round(math.log2(n) ** 4) / n**2)
        assert [a_ct, b_ct] == pytest.approx([expected_nnz, expected_nnz], rel=0.05)
        assert c_ct == pytest.approx(-(n**2) * math.expm1(-a_ct * b_ct / n**3), rel=0.2)
        assert (g, runs_logged) == (
            math.floor(((a_ct + b_ct) / 4) ** 0.25 + 0.5),
            prior_run_counts[n] + 1,
        )


def approx_product_size(result: pa.Table, folder: str) -> None:
    product_sql = f"""WITH {SQUARE} SELECT count(*), sum(a.val * b.val)
               FROM a JOIN b ON a.col_no = b.row_no GROUP BY a.row_no, b.col_no"""
    cells = _to_tuples(query_duckdb(folder, product_sql))
    ((term_count, cells_estimate, norm_estimate),) = _to_tuples(result)
    assert term_count == sum(count for count, _ in cells)
    assert cells_estimate == pytest.approx(len(cells), rel=0.1)
    assert norm_estimate == pytest.approx(
        math.sqrt(sum(val**2 for _, val in cells)), rel=0.15
    )


def top_singular_values(result: pa.Table, folder: str) -> None:
    cells = np.array(_query_cells(folder, SQUARE, "a")).reshape(-1, 3)
    if not len(cells):
        assert result.num_rows == 0
        return
    rows, cols = (np.unique(cells[:, axis], return_inverse=True)[1] for axis in (0, 1))

    def sparse_matmul(
        block: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(targets, cells[:, 2] * vector[sources]) for vector in block.T]
        )

    block = np.random.default_rng(0).normal(size=(cols.max() + 1, 12))
    for _ in range(60):
        block = np.linalg.qr(
            sparse_matmul(sparse_matmul(block, cols, rows), rows, cols)
        )[0]
    expected = np.linalg.svd(sparse_matmul(block, cols, rows), compute_uv=False)[:3]
    positions, values, energy_ratios = map(np.array, zip(*sorted(_to_tuples(result))))
    assert positions.tolist() == [1, 2, 3]
    np.testing.assert_allclose(values, expected, rtol=0.01)
    np.testing.assert_allclose(energy_ratios, values**2 / (cells[:, 2] ** 2).sum())


def solve_sparse_system(result: pa.Table, folder: str) -> None:
    cells = _query_cells(folder, SQUARE, "a")
    x = dict(_to_tuples(result))
    assert sorted(result["idx"].to_pylist()) == sorted(
        {index for cell in cells for index in cell[:2]}
    )
    diagonal = defaultdict(lambda: 1)
    off_diagonal_sums = defaultdict(float)
    for row, col, val in cells:
        if row != col:
            diagonal[row] += 2 * abs(val)
            off_diagonal_sums[row] += val * x[col]
    # The error is at most twice the largest diagonally scaled residual.
    assert all(
        abs((1 - off_diagonal_sums[index]) / diagonal[index] - x[index]) <= 0.5e-6
        for index in x
    )


def random_rect_run(result: pa.Table, folder: str) -> None:
    size_exprs = "count(DISTINCT row_no), count(DISTINCT col_no), count(DISTINCT seq)"
    ((m, n, draws),) = _to_tuples(
        query_duckdb(
            folder,
            f"SELECT {size_exprs} FROM rect_a_writes WHERE row_no > 0 AND col_no > 0",
        )
    )
    dense = {"A": np.zeros((m, n)), "B": np.zeros((n, 10)), "C": np.zeros((m, 10))}
    for name, row, col, val in _to_tuples(result):
        dense[name][row - 1, col - 1] = val
    assert sum(map(np.count_nonzero, dense.values())) == result.num_rows
    assert (dense["A"] @ dense["B"] == dense["C"]).all()
    for operand, count in ((dense["A"], draws), (dense["B"], 10 * n)):
        expected = operand.size * -math.expm1(-0.95 * count / max(operand.size, 1))
        assert abs(np.count_nonzero(operand) - expected) <= 5 * math.sqrt(expected)
        for value in {*range(-10, 10)} - {0}:
            assert abs((operand == value).sum() - expected / 19) <= 6 * math.sqrt(
                expected / 19
            )


def flow_clusters(result: pa.Table, folder: str) -> None:
    cells = _query_cells(folder, SQUARE, "b")
    members = defaultdict(list)
    assert sorted(result["idx"].to_pylist()) == sorted(
        {index for cell in cells for index in cell[:2]}
    )
    cluster_by_node = {index: cluster for index, cluster, _ in _to_tuples(result)}
    for index, cluster in cluster_by_node.items():
        members[cluster].append(index)
    assert all(
        (cluster, size) == (min(members[cluster]), len(members[cluster]))
        for _, cluster, size in _to_tuples(result)
    )
    if cells:
        total = sum(abs(val) for _, _, val in cells)
        volumes = Counter()
        for row, col, val in cells:
            volumes.update({cluster_by_node[row]: abs(val)})
            volumes.update({cluster_by_node[col]: abs(val)})
        coverage = (
            sum(
                abs(val)
                for row, col, val in cells
                if cluster_by_node[row] == cluster_by_node[col]
            )
            / total
        )
        null_model_coverage = sum(
            (volume / (2 * total)) ** 2 for volume in volumes.values()
        )
        assert coverage - null_model_coverage > 0.15


def predict_survival(result: pa.Table, folder: str) -> None:
    passengers = _query_records(folder, "FROM passengers")
    predictions = {
        key: (split, probability) for key, split, probability in _to_tuples(result)
    }
    assert len(predictions) == result.num_rows == len(passengers)
    by_split = defaultdict(list)
    labels_by_group = defaultdict(list)
    for doc in passengers:
        split, probability = predictions[doc["passengerid"]]
        labelled_split = (
            "holdout" if doc["passengerid"].endswith(("0", "5")) else "train"
        )
        assert (
            split == (labelled_split if doc["survived"] in ("0", "1") else "unlabelled")
            and 0 <= probability <= 1
        )
        by_split[split].append(
            ((doc["sex"], doc["pclass"]), doc["survived"] == "1", probability)
        )
    if len(by_split["train"]) >= 2000:
        for group, label, _ in by_split["train"]:
            labels_by_group[group].append(label)
        train_labels = [label for _, label, _ in by_split["train"]]
        baseline = np.mean(
            [
                (np.mean(labels_by_group.get(group, train_labels)) - label) ** 2
                for group, label, _ in by_split["holdout"]
            ]
        )
        assert (
            np.mean(
                [
                    (probability - label) ** 2
                    for _, label, probability in by_split["holdout"]
                ]
            )
            <= 1.05 * baseline
        )


def complete_matrix(result: pa.Table, folder: str) -> None:
    cells = _query_cells(folder, RECTANGULAR, "a")
    train_cells = [cell for cell in cells if sum(cell[:2]) % 10]
    assert sorted(row[:3] for row in _to_tuples(result)) == sorted(
        set(cells) - set(train_cells)
    )
    mean = np.mean([cell[2] for cell in train_cells] or [0])
    rows = {cell[0] for cell in train_cells}
    cols = {cell[1] for cell in train_cells}
    for row, col, _, predicted in _to_tuples(result):
        assert (
            math.isfinite(predicted)
            if row in rows and col in cols
            else predicted == pytest.approx(mean)
        )
    if len(train_cells) >= 5000:
        y_true = result["val"].to_numpy()
        assert np.linalg.norm(
            result["predicted"].to_numpy() - y_true
        ) <= 0.5 * np.linalg.norm(mean - y_true)


def cluster_product_rows(result: pa.Table, folder: str) -> None:
    dense = defaultdict(lambda: np.zeros(10))
    for row, col, val in _query_cells(folder, RECTANGULAR, "c"):
        dense[row][col - 1] = val
    assert sorted(result["row_no"].to_pylist()) == sorted(dense)
    if not dense:
        return
    rows, clusters, distances = (column.to_numpy() for column in result.columns)
    points = np.array([dense[row] / np.linalg.norm(dense[row]) for row in rows])
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    assert (
        cluster_ids.tolist()
        == [rows[clusters == cluster].min() for cluster in cluster_ids]
        and len(cluster_ids) == 8
    )
    centroid_distances = np.column_stack(
        [
            np.linalg.norm(points - points[clusters == cluster].mean(0), axis=1)
            for cluster in cluster_ids
        ]
    )
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(rows)), assignments], atol=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(1) + 1e-9) >= 0.95
    assert (distances**2).sum() <= 0.85 * ((points - points.mean(0)) ** 2).sum()


def _format_scientific(value: int, digits: int) -> str:
    return f"{float(Context(prec=digits, rounding=ROUND_HALF_UP).plus(Decimal(value))):.{digits - 1}e}"


def run_labels(result: pa.Table, folder: str) -> None:
    runs = {run["run_id"]: run for run in _query_records(folder, "FROM run_log")}
    assert sorted(result["run_id"].to_pylist()) == sorted(runs)
    for (
        run_id,
        unit,
        duration,
        duration_label,
        n_label,
        nn_label,
        d_label,
    ) in _to_tuples(result):
        seconds, n, nn, d = (
            runs[run_id][name] for name in ("elap_sec", "n", "nn", "d")
        )
        if seconds is None or not math.isfinite(seconds):
            assert unit is duration is duration_label is None
        else:
            expected = (
                ("hours", 3600)
                if seconds > 3600
                else ("minutes", 60) if seconds > 120 else ("seconds", 1)
            )
            assert (unit, duration) == (expected[0], seconds / expected[1])
            assert duration_label in {
                f"{round(duration + epsilon, 2)} {unit}" for epsilon in (-1e-9, 1e-9)
            }
        assert n_label == (
            None if n is None else str(n) if n < 10**4 else _format_scientific(n, 3)
        )
        assert nn_label == (
            None if nn is None else str(nn) if nn < 10**6 else _format_scientific(nn, 1)
        )
        if d is None or not math.isfinite(d):
            assert d_label is None
        else:
            bounds = (d * (1 - 1e-14), d * (1 + 1e-14))
            assert d_label in {
                f"{bound:.2e}" if d <= 1e-4 else str(float(f"{bound:.12g}"))
                for bound in bounds
            }


def approx_runtime_quantiles(result: pa.Table, folder: str) -> None:
    runtimes_sql = """SELECT n, nodes, list(elap_sec ORDER BY elap_sec) FROM run_log
                WHERE n IS NOT NULL AND nodes IS NOT NULL AND isfinite(elap_sec) GROUP BY ALL"""
    runtimes = {
        (n, nodes): values
        for n, nodes, values in _to_tuples(query_duckdb(folder, runtimes_sql))
    }
    for n, nodes, run_count, *quantiles in _to_tuples(result):
        values = runtimes.pop((n, nodes))
        assert run_count == len(values) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in values[
                    max(math.floor((q - 0.005) * run_count), 1)
                    - 1 : math.ceil((q + 0.005) * run_count)
                ]
            )
    assert not runtimes
