"""Named queries that backfill each streaming job from a stored log and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.skew import choose_partition_count
from tallygrid.plans.operands import RECT_COLUMNS
from tallygrid.session import ROCKSDB_STATE_SETTINGS, run_in_parallel, with_settings
from tallygrid.sources.collection import Store
from tallygrid.sources.tables import (
    PASSENGER_FIELDS,
    PASSENGER_KEY,
    SCHEMAS,
    read_table,
    table_collection,
    table_path,
)
from tallygrid.streaming import jobs
from tallygrid.streaming.feeds import replay, await_queries


def _read_table_as_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream. Spark never coalesces state partitions, so their count is sized to the table."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            choose_partition_count(read_table(spark, data_dir, table))
        )
    }
    session = with_settings(spark, ROCKSDB_STATE_SETTINGS | shuffle_conf)
    return replay(session, table_path(data_dir, table), SCHEMAS[table])


def stream_passenger_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the passenger writes into an empty collection and return the resulting documents."""
    job = jobs.Documents(
        Store.scratch(spark).collection("passengers/passenger"),
        PASSENGER_KEY,
        PASSENGER_FIELDS,
    )
    await_queries(
        *job.start(_read_table_as_stream(spark, data_dir, "passenger_writes"))
    )
    return job.read()


def stream_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger value profile, updated incrementally from a stream of document upserts."""
    job = jobs.ValueProfile(
        Store.scratch(spark).collection("passengers/value-counts"),
        PASSENGER_KEY,
        PASSENGER_FIELDS,
    )
    _, writes = run_in_parallel(
        spark,
        lambda: job.start_from(table_collection(spark, data_dir, "passengers")),
        lambda: _read_table_as_stream(spark, data_dir, "passenger_writes"),
    )
    await_queries(*job.start(writes))
    return job.read()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all text lines and return the final word counts."""
    job = jobs.WordCounts(Store.scratch(spark).collection("word-counts"))
    await_queries(*job.start(_read_table_as_stream(spark, data_dir, "text_lines")))
    return job.read()


def stream_rect_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rectangular matrix product, updated incrementally from the writes to both operands."""
    job = jobs.Product(Store.scratch(spark).collection("matrix-c"))
    a_writes, b_writes = run_in_parallel(
        spark,
        lambda: _read_table_as_stream(spark, data_dir, "rect_a_writes"),
        lambda: _read_table_as_stream(spark, data_dir, "rect_b_writes"),
    )
    await_queries(*job.start(a_writes, b_writes, RECT_COLUMNS))
    return job.read()


def stream_job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all job patches and return the progress of the background jobs."""
    job = jobs.ProgressBoard(Store.scratch(spark).collection("progress-board"))
    await_queries(
        *job.start(
            _read_table_as_stream(spark, data_dir, "job_patches"),
            read_table(spark, data_dir, "job_records"),
        )
    )
    return job.read()


def stream_job_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each background job's activity sessions, split on gaps of more than five minutes."""
    job = jobs.JobActivity(Store.scratch(spark).collection("job-activity"))
    await_queries(*job.start(_read_table_as_stream(spark, data_dir, "job_patches")))
    return job.read()


def stream_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all run records and return run time metrics by day, matrix size and cluster size."""
    job = jobs.DailyRuns(Store.scratch(spark).collection("daily-runs"))
    await_queries(*job.start(_read_table_as_stream(spark, data_dir, "run_log")))
    return job.read()
