"""Tests that streaming jobs update their output after every micro-batch and recover from failures.

Each recovery test delivers one batch, then a second that is interrupted right after its first commit,
before Spark marks the batch as complete in the checkpoint, and then restarts the job.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from itertools import count

import pytest

from tallygrid.sources.collection import Collection
from tallygrid.sources.merged_table import MergedTable, compact
from tallygrid.sources.tables import CELL_SCHEMA, SCHEMAS
from tallygrid.streaming import feeds, jobs
from tests.support import (
    make_df,
    collect_sorted,
    count_scanned_rows,
    stopping,
    write_rows,
)

WRITE_SCHEMA = "seq bigint, op string, id string, body_json string"


class FileStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        self.stream = feeds.read_parquet_stream(spark, str(folder), schema)

    def deliver(self, *rows) -> None:
        write_rows(self.folder / f"{next(self.numbers)}.parquet", rows, self.schema)


@pytest.fixture
def feed(spark, tmp_path):
    source_dirs = (tmp_path / f"feed-{index}" for index in count())
    return lambda schema: FileStreamSource(spark, next(source_dirs), schema)


def run(job, *inputs) -> list[tuple]:
    feeds.await_queries(*job.start(*inputs))
    return collect_sorted(Collection(job.target.spark, job.target.path).read())


def stop_and_resume(job, *inputs) -> list[tuple]:
    with stopping(MergedTable, "commit", afterwards=True):
        run(job, *inputs)
    return run(job, *inputs)


def patch(seq: int, job_id: str, epoch_seconds: int = 0, **fields) -> dict:
    return {
        "seq": seq,
        "job_id": job_id,
        "patched_at": datetime.fromtimestamp(epoch_seconds, timezone.utc),
        **fields,
    }


def test_word_counts(feed, store):
    lines = feed("line_text string")
    job = jobs.WordCounts(store.collection("words"))
    lines.deliver(("to be",), ("to be",))
    assert run(job, lines.stream) == [("be", 2), ("to", 2)]
    lines.deliver(("or to",), ("",))
    assert stop_and_resume(job, lines.stream) == [("be", 2), ("or", 1), ("to", 3)]
    lines.deliver(("to",))
    assert run(job, lines.stream) == [("be", 2), ("or", 1), ("to", 4)]


def test_late_run_is_aggregated_by_event_date(feed, store):
    runs = feed("time_ms bigint, n bigint, nodes bigint, elap_sec double")
    job = jobs.DailyRuns(store.collection("days"))
    runs.deliver((0, 100, 1, 2.0), (10**12, 100, 1, 9.0))
    run(job, runs.stream)
    runs.deliver((86_399_999, 100, 1, 4.0))
    assert stop_and_resume(job, runs.stream) == [
        (date(1970, 1, 1), 100, 1, 2, 3.0, 4.0),
        (date(2001, 9, 9), 100, 1, 1, 9.0, 9.0),
    ]


def test_update_is_buffered_until_late_document_arrives(feed, store):
    writes = feed(WRITE_SCHEMA)
    job = jobs.Documents(store.collection("docs"), "id", ["x", "y"])
    writes.deliver(
        (5, "update", "a", '{"x": "new"}'),
        (1, "update", "a", '{"y": "lost"}'),
        (6, "index", "", "{}"),
    )
    assert run(job, writes.stream) == []
    writes.deliver((3, "index", "a", '{"x": "old"}'), (7, "delete", "a", "{}"))
    assert stop_and_resume(job, writes.stream) == [("a", "new", None, 5)]
    assert collect_sorted(job.target.quarantine.read().select("seq", "reason")) == [
        (6, "no_id"),
        (7, "unknown_op"),
    ]


def test_value_profile_retracts_replaced_document_and_ignores_stale_write(
    spark, feed, store
):
    store.collection("docs").replace(
        make_df(spark, [("a", "1"), ("b", "1")], "id string, x string")
    )
    writes = feed(WRITE_SCHEMA)
    job = jobs.ValueProfile(store.collection("counts"), "id", ["x"]).start_from(
        store.collection("docs")
    )
    writes.deliver((9, "index", "c", '{"x": "2"}'))
    assert run(job, writes.stream) == [("x", "1", 2)]
    writes.deliver((-4, "index", "a", '{"x": "2"}'), (3, "index", "c", '{"x": "1"}'))
    assert stop_and_resume(job, writes.stream) == [("x", "2", 2)]


def test_product_updates_on_writes_to_both_operands(feed, store):
    a = feed(f"seq bigint, {CELL_SCHEMA}")
    b = feed(f"seq bigint, {CELL_SCHEMA}")
    job = jobs.Product(store.collection("c"))
    a.deliver((5, 1, 1, 2), (6, 1, 2, 1))
    b.deliver((1, 1, 1, 3), (2, 1, 2, 1), (3, 1, 3, 9))
    assert run(job, a.stream, b.stream, 2) == [(1, 1, 6), (1, 2, 2)]
    a.deliver((7, 1, 1, 4), (1, 1, 2, 50))
    b.deliver((4, 2, 1, -12))
    assert stop_and_resume(job, a.stream, b.stream, 2) == [(1, 2, 4)]


def test_manual_and_streaming_batches_cannot_share_a_table(spark, feed, store):
    a = feed(f"seq bigint, {CELL_SCHEMA}")
    b = feed(f"seq bigint, {CELL_SCHEMA}")
    writes_df = make_df(spark, [(1, 1, 1, 2)], a.schema)
    manual_job = jobs.Product(store.collection("by-hand"))
    streaming_job = jobs.Product(store.collection("streamed"))
    manual_job.apply(writes_df, writes_df)
    with pytest.raises(ValueError, match="already holds batches"):
        manual_job.start(a.stream, b.stream, 1)
    feeds.await_queries(*streaming_job.start(a.stream, b.stream, 1))
    with pytest.raises(ValueError, match="a stream numbers the batches"):
        streaming_job.apply(writes_df, writes_df)


def test_progress_board_keeps_latest_value_per_field_and_quarantines_unknown_jobs(
    spark, feed, store
):
    records_df = make_df(
        spark,
        [("a", 0, 200, "pending", None), ("idle", 0, 100, "pending", None)],
        SCHEMAS["job_records"],
    )
    patches = feed(SCHEMAS["job_patches"])
    job = jobs.ProgressBoard(store.collection("board"))
    patches.deliver(patch(5, "a", current_step=51))
    assert run(job, patches.stream, records_df) == [("a", 51, 25, "pending", None, 5)]
    patches.deliver(
        patch(2, "a", current_step=1, status_text="started"), patch(3, "stranger")
    )
    assert stop_and_resume(job, patches.stream, records_df) == [
        ("a", 51, 25, "started", None, 5)
    ]
    assert collect_sorted(job.target.quarantine.read().select("job_id")) == [
        ("stranger",)
    ]


def test_late_patch_merges_two_sessions(feed, store):
    patches = feed(SCHEMAS["job_patches"])
    job = jobs.JobActivity(store.collection("activity"))
    patches.deliver(
        patch(1, "a", 0), patch(3, "a", 600, current_step=7), patch(4, "a", 901)
    )
    assert len(run(job, patches.stream)) == 3
    patches.deliver(patch(2, "a", 300), patch(1, "a", 0))
    stop_and_resume(job, patches.stream)
    sessions_df = job.read().selectExpr(
        "unix_seconds(first_at)", "unix_seconds(last_at)", "patches", "max_step"
    )
    assert collect_sorted(sessions_df) == [(0, 600, 3, 7), (901, 901, 1, None)]


@pytest.mark.parametrize(
    ("files", "batch_bytes", "most_rows"),
    [(1, 10**9, 4000), (12, 10**9, 4000), (2, 9000, 2200)],
)
def test_replay_delivers_each_row_once_in_bounded_batches(
    spark, store, files, batch_bytes, most_rows
):
    batches = []
    spark.range(12_000, numPartitions=files).write.parquet(store.path("log"))
    replay_stream = feeds.replay(
        spark, store.path("log"), "id bigint", batch_bytes, min_batches=3
    )
    feeds.await_queries(
        feeds.start(
            replay_stream,
            store.collection("seen"),
            lambda batch_df, _: batches.append(collect_sorted(batch_df)),
            None,
        )
    )
    assert max(map(len, batches)) <= most_rows
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(12_000)
    ]


def test_replay_increases_batch_size_to_deliver_all_rows_within_max_batches(
    spark, store
):
    batches = []
    spark.range(12_000, numPartitions=2).write.parquet(store.path("log"))
    replay_stream = feeds.replay(
        spark, store.path("log"), "id bigint", batch_bytes=2000, max_batches=4
    )
    feeds.await_queries(
        feeds.start(
            replay_stream,
            store.collection("seen"),
            lambda batch_df, _: batches.append(collect_sorted(batch_df)),
            None,
        )
    )
    assert len(batches) == 4
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(12_000)
    ]


def test_small_batch_prunes_buckets_of_large_table(spark, store):
    table = MergedTable.of_sums(
        store.collection("sums"), "key bigint, n bigint", ["key"], "n"
    ).bucketed_by("key")
    table.add(spark.range(600_000).selectExpr("id AS key", "1L AS n"), 0)
    batch_df = make_df(spark, [(7,), (500_000,)], "key int")
    for _ in range(2):
        assert count_scanned_rows(table.buckets_of(batch_df)) <= 60_000
        assert collect_sorted(
            table.read(within=batch_df.selectExpr("bigint(key) AS key"))
        ) == [(7, 1), (500_000, 1)]
        compact(table.collection)


def test_stream_uses_rocksdb_state_store(feed, store):
    patches = feed(SCHEMAS["job_patches"])
    patches.deliver(patch(1, "a"))
    (query,) = jobs.JobActivity(store.collection("activity")).start(patches.stream)
    feeds.await_queries(query)
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
