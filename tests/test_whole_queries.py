"""End-to-end tests of every named query on the provided data, edge cases (broadcast disabled) and empty tables."""

from __future__ import annotations

import pytest

from tallygrid.catalog import discover_queries
from tests import expectations
from tests.support import assert_tables_equal, query_duckdb

QUERIES = discover_queries()
SLOW_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.whole_query
@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["given", "odd", "empty"])
def test_query_returns_expected_result(query_runs, datasets, dataset, name):
    run = query_runs.get(timeout=3600).by_case[dataset, name]
    assert not run.error, run.error
    if QUERIES[name].sql:
        assert_tables_equal(
            run.result, query_duckdb(datasets[dataset], QUERIES[name].sql)
        )
    else:
        getattr(expectations, name)(run.result, datasets[dataset])
    assert not [node for node in SLOW_PLAN_NODES if node in run.plan]


def test_intermediate_plans_have_no_slow_nodes(query_runs):
    if query_runs is None:
        pytest.skip("no whole query was selected")
    plans = query_runs.get(timeout=3600).inner_plans
    assert not [plan for plan in plans if any(node in plan for node in SLOW_PLAN_NODES)]
