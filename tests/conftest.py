from __future__ import annotations

import multiprocessing

import pytest

from tallygrid.sources.collection import Store
from tests.odd_tables import make_edge_case_tables
from tests.sessions import local_session, run_queries, without_broadcasts
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def unbroadcast(spark):
    return without_broadcasts(spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Map dataset names to the directories of the provided, edge-case and empty tables."""
    return {
        "given": data_dir("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session", autouse=True)
def query_runs(request):
    """Run the selected ``whole_query`` cases in a subprocess, concurrently with the other tests."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.get_closest_marker("whole_query")
    ]
    if not selected:
        yield None
        return
    cases = [(case["dataset"], case["name"]) for case in selected]
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(
            run_queries, (request.getfixturevalue("datasets"), cases)
        )
