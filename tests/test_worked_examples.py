"""Test named queries on small synthetic tables against hand-computed results."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest

from tallygrid.catalog import discover_queries
from tests.support import collect_sorted, write_tables


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 3, 1, hour, tzinfo=timezone.utc)


def result_name(result_number) -> str:
    return f"passenger-results-{result_number}/value-counts"


BASE_RUN_RECORD = {"n": 10, "nodes": 1, "a_ct": 5}
TABLES = {
    "passenger_csv": [
        *(
            (1, line_no, line)
            for line_no, line in enumerate(
                ["PassengerId,Sex", "1,m", "2", '3,"m', "4,m,", ",m"]
            )
        ),
        *(
            (2, line_no, line)
            for line_no, line in enumerate(["sex,passengerid", "f,1"])
        ),
        (3, 9, "passengerid"),
    ],
    "passengers": [
        {
            "passengerid": "1",
            "sex": "m",
            "pclass": "1",
            "age": "30",
            "port": "Le Havre",
        },
        {
            "passengerid": "2",
            "sex": "m",
            "pclass": "1",
            "age": "-1.5",
            "port": " le  havre",
        },
        {
            "passengerid": "3",
            "sex": "f",
            "pclass": "1",
            "age": "3e1",
            "port": "Le Havre",
        },
        {"passengerid": "4", "sex": "f", "pclass": "2", "age": ""},
        {"passengerid": "5", "sex": "m"},
    ],
    "passenger_writes": [
        (1, None, "index", "1", '{"Sex": "old"}'),
        (2, None, "index", "1", '{"a.b": 7.50, "sex": null}'),
        (3, None, "index", "01", '{"sex": "m", "a.b": "7.50"}'),
        (3, None, "index", "01", '{"sex": "m", "a.b": "7.50"}'),
        (4, None, "update", "1", '{"sex": "m"}'),
        (5, None, "index", None, "[]"),
    ],
    "text_lines": [(1, 1, "b a b"), (1, 2, " "), (1, 3, "a é"), (2, 1, "")],
    # A = [[1, 3], [0, -2]] and B = [[3, 1], [-1, 0]], so A @ B = [[0, 1], [2, 0]].
    "matrix_a": [(1, 1, 1), (1, 2, 3), (2, 2, -2), (0, 9, 5), (2, 1, 0)],
    "matrix_b": [(1, 1, 3), (1, 2, 1), (2, 1, -1), (2, 2, None)],
    # A = [[2, 1]] and B = [[3], [4]].
    "rect_a_writes": [
        (seq, None, 1, col, val)
        for seq, col, val in [(1, 1, 9), (2, 1, 2), (3, 2, 1), (3, 2, 1), (4, 2, 0)]
    ],
    "rect_b_writes": [
        (1, None, 1, 1, 3),
        (2, None, 2, 1, 4),
        (3, None, 1, 11, 1),
        (4, None, None, 1, 1),
    ],
    "run_log": [
        {
            **BASE_RUN_RECORD,
            "run_id": 1,
            "time_ms": 30,
            "elap_sec": 2.0,
            "b_ct": 5,
            "d": 0.05,
            "c_ct": 4,
            "c_den": 0.5,
        },
        {
            **BASE_RUN_RECORD,
            "run_id": 2,
            "time_ms": 20,
            "elap_sec": 10.0,
            "a_norm": 1.0,
            "b_norm": 4.0,
            "c_norm": 5.0,
        },
        {**BASE_RUN_RECORD, "run_id": 3, "time_ms": 10, "elap_sec": 3.0, "nodes": 4},
        {**BASE_RUN_RECORD, "run_id": 4, "time_ms": 10, "elap_sec": 3.0, "nodes": 4},
        {**BASE_RUN_RECORD, "run_id": 5, "n": 3, "elap_sec": 0.0},
    ],
    "job_records": [
        ("a", 0, 100, "pending", timestamp_at_hour(2)),
        ("b", 0, 100, "pending", timestamp_at_hour(0)),
        ("c", 0, 100, "pending", None),
    ],
    "job_patches": [
        (1, "a", timestamp_at_hour(1), 50, None, result_name(10)),
        (2, "a", timestamp_at_hour(3), 40, None, result_name(2)),
        (3, "z", timestamp_at_hour(3), 100, None, result_name(10)),
        (4, "z", None, None, None, result_name("07")),
    ],
    "job_states": [("a", "SUCCESS", None), ("c", "SUCCESS", None)],
}

# Node 1 has a self-transition probability of 1/4 and receives no contribution from node 2.
FIRST_SCORE = 0.075 / (1 - 0.85 / 4)

EXPECTED = {
    "csv_load_audit": [
        (1, 5, 1, 1, 1, 1, 1),
        (2, 1, 0, 0, 0, 0, 1),
        (3, 0, 0, 0, 0, 0, 0),
    ],
    "lookup_passengers": [
        ("01", False, *[None] * 10),
        ("1", True, "m", None, "30", "1", None, None, None, "Le Havre", None, None),
    ],
    "discover_fields": [
        ("Sex", 1, 0, 1, False),
        ("a.b", 2, 0, 2, False),
        ("sex", 3, 1, 2, True),
    ],
    "profile_json_documents": [("a.b", "7.50", 2)],
    "top_values_per_field": [
        ("pclass", 1, "1", 3, 3 / 4),
        ("port", 1, "Le Havre", 2, 2 / 3),
        ("sex", 1, "m", 3, 3 / 5),
        ("sex", 2, "f", 2, 2 / 5),
    ],
    "field_summary": [
        ("age", 1, 1, 4, 4, 4, False),
        ("deck", 5, 0, 0, 0, None, False),
        ("passengerid", 0, 0, 5, 5, 1, True),
    ],
    "numeric_field_summary": [
        ("age", 2, 1, -1.5, 30, 14.25),
        ("deck", 0, 0, None, None, None),
        ("passengerid", 5, 0, 1, 5, 3),
    ],
    "profile_by_class": [
        ("1", "port", "Le Havre", 2, 2 / 3, 1),
        ("1", "sex", "m", 2, 2 / 3, 4 / 3),
    ],
    "field_dependencies": [
        ("deck", "sex", 0, 0, None),
        ("pclass", "sex", 4, 3, 3 / 4),
        ("port", "sex", 3, 2, 2 / 3),
    ],
    "value_spelling_variants": [("port", "le havre", 2, 3, "Le Havre")],
    "text_stats_per_file": [(1, 3, 1, 9, 5, 5, 3, "a"), (2, 1, 1, 0, 0, 0, 0, None)],
    "matrix_stats": [
        ("A", 3, 1, 0.75, math.sqrt(14)),
        ("B", 3, 1, 0.75, math.sqrt(11)),
        ("C", 2, 2, 0.5, math.sqrt(5)),
    ],
    "validate_matrix_writes": [
        ("A", "overwritten", 1, 1),
        ("A", "redelivered", 1, 3),
        ("A", "stored", 2, 2),
        ("A", "zero", 1, 4),
        ("B", "incomplete", 1, 4),
        ("B", "out_of_range", 1, 3),
        ("B", "stored", 2, 1),
    ],
    "product_cost_forecast": [(1, 1, 1, 2, 2, 0.5, 0.5), (2, 2, 2, 1, 2, 0.5, 1)],
    "multiply_chain": [(1, 1, 20), (2, 1, 10)],
    "multiply_real_valued": [(1, 1, 15 / 16), (1, 2, 1 / 16), (2, 1, 1)],
    "gram_matrix": [(1, 1, 10), (1, 2, 3), (2, 2, 1)],
    "product_top_cells": [(1, 1, 2, 1), (2, 1, 1, 2)],
    "stationary_rank": [(1, FIRST_SCORE), (2, 1 - FIRST_SCORE)],
    "first_runs": [
        (1, 5, 3, 1, 5, 0, None),
        (2, 3, 10, 4, 5, 3, 10),
        (3, 4, 10, 4, 5, 3, 10),
        (4, 2, 10, 1, 5, 10, 20),
        (5, 1, 10, 1, 5, 2, 30),
    ],
    "node_speedup": [(10, 1, 2, 6, 1, 1), (10, 4, 2, 3, 2, 0.5)],
    "slow_runs": [(2, 10, 1, 10, 2, 5)],
    "run_log_audit": [
        (1, "product_density"),
        (2, "norm_bound"),
        (4, "repeat"),
        (5, "duration"),
        (5, "incomplete"),
    ],
    "job_anomalies": [
        ("a", "early_patch"),
        ("a", "went_back"),
        ("b", "stalled"),
        ("c", "silent_failure"),
        ("z", "no_record"),
    ],
    "result_set_catalog": [(2, 1, "a", 1, 11), (10, 2, "z", 7, 11)],
}
# For queries that return one row per field or field pair, compare only a subset of rows.
COMPARISON_FILTERS = {
    "field_summary": "field IN ('age', 'deck', 'passengerid')",
    "numeric_field_summary": "field IN ('age', 'deck', 'passengerid')",
    "field_dependencies": "from_field IN ('deck', 'pclass', 'port') AND to_field = 'sex'",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, folder, name):
    actual = collect_sorted(
        discover_queries()[name]
        .run(spark, folder)
        .filter(COMPARISON_FILTERS.get(name, "TRUE"))
    )
    assert actual == [pytest.approx(row) for row in EXPECTED[name]]
