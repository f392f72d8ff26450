"""Tests for tracked profiling jobs and their job records."""

from __future__ import annotations

import pytest

from tallygrid.operators import jobs
from tallygrid.plans.jobs import merge_patches, read_job_results, run_tracked_profile
from tallygrid.sources.collection import Collection
from tallygrid.sources.job_log import JobLog
from tallygrid.sources.result_sets import ResultSets
from tallygrid.sources.tables import SCHEMAS
from tests.support import make_df, recorded_plans, collect_sorted, stopping

PROFILE = [("deck", "", 2), ("fare", "7", 2), ("sex", "m", 2)]


@pytest.fixture
def source(spark, store):
    collection = store.collection("docs")
    collection.replace(
        make_df(
            spark,
            [("m", "", "7"), ("m", "", "7"), ("f", None, None)],
            "sex string, deck string, fare string",
        )
    )
    return collection


def collect_job_status(log: JobLog) -> list[tuple]:
    return collect_sorted(
        jobs.get_job_status(log.records(), log.patches(), log.states()).select(
            "job_id", "task_state", "percent", "outcome"
        )
    )


def test_job_logs_progress_and_result_name(source, store):
    log = JobLog(store)
    results = ResultSets(store, "results")
    for _ in range(2):
        run_tracked_profile("a/{b}", source, results, log)
    assert [
        tuple(row)
        for row in log.patches().orderBy("seq").select(*jobs.PATCHED_FIELDS).collect()
    ] == [
        (1, "started", None),
        (31, "underway", None),
        (63, "underway", None),
        (95, "underway", None),
        (100, "finished", "results-1/value-counts"),
    ]
    assert collect_job_status(log) == [
        ("a/{b}", "SUCCESS", 100, "results-1/value-counts")
    ]
    timing = jobs.compute_timings(log.records(), log.patches()).first()
    assert timing.wait_sec >= 0 and timing.run_sec > 0


def test_failed_job_reports_failure_and_reuses_result_number_on_retry(source, store):
    log = JobLog(store)
    results = ResultSets(store, "results")
    with stopping(Collection, "commit", when=lambda collection: collection.exists()):
        run_tracked_profile("first", source, results, log)
    assert collect_job_status(log) == [("first", "FAILURE", 100, "stopped")]
    with pytest.raises(LookupError):
        read_job_results(["first"], store, log)
    run_tracked_profile("second", source, results, log)
    run_tracked_profile("first", source, results, log)
    records = [
        ("first", 100, "finished", results.name(1)),
        ("second", 100, "finished", results.name(2)),
    ]
    expected = [(*record, *row) for record in records for row in PROFILE]
    assert collect_sorted(read_job_results(["first", "second"], store, log)) == expected


def test_result_set_numbering_does_not_fill_gaps(spark, store):
    results = ResultSets(store, "results")
    store.collection(results.name(9)).replace(spark.range(1))
    assert [results.claim(owner) for owner in "aba"] == [
        results.name(10),
        results.name(11),
        results.name(10),
    ]


def test_merge_patches_preserves_unset_fields_and_quarantines_unmatched_patches(
    spark, store
):
    records = store.collection("records")
    records.replace(
        make_df(
            spark,
            [(job_id, 0, 100, "pending", None) for job_id in "ab"],
            SCHEMAS["job_records"],
        )
    )
    patches = [
        (1, "a", None, 50, "started", "r"),
        (2, "a", None, 31, None, None),
        (3, "z", None, 1, "started", None),
    ]
    for _ in range(2):
        merged = merge_patches(records, make_df(spark, patches, SCHEMAS["job_patches"]))
        assert collect_sorted(merged) == [
            ("a", 31, 100, "started", None, "r"),
            ("b", 0, 100, "pending", None, None),
        ]
        assert collect_sorted(records.quarantine.read()) == [
            (*patch, "unknown_document") for patch in patches[2:]
        ]


def test_job_lookup_reads_only_that_jobs_files(store):
    log = JobLog(store)
    for job_id in "ab":
        log.register(job_id)
        log.patch(job_id, current_step=1)
    assert (
        len(log.patches("a", "unknown").inputFiles())
        == len(log.records("a").inputFiles())
        == 1
    )
    assert len(log.patches().inputFiles()) == 2 and log.states("a").isEmpty()


def test_row_oriented_source_is_scanned_once(spark, source, store):
    json_source = store.collection("json-docs", "json")
    results = ResultSets(store, "results")
    json_source.replace(source.read())
    with recorded_plans(spark) as plans:
        run_tracked_profile("job", json_source, results, JobLog(store))
    assert sum(plan.count("FileScan json") for plan in plans) == 1
    assert collect_sorted(store.collection(results.name(1)).read()) == PROFILE
