"""Streaming sources and the shared entry point for starting streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrid.operators.skew import estimate_size_bytes
from tallygrid.session import new_temporary_path
from tallygrid.sources.collection import Collection
from tallygrid.sources.merged_table import STREAM_FOLDER

BATCH_BYTES = 2**34


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in ``path``. A micro-batch is one file, or several up to ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = 3,
    max_batches: int = 16,
) -> DataFrame:
    """Replay a stored Parquet log as a stream to backfill a job.

    A batch holds at most ``batch_bytes`` and at most ``1 / min_batches`` of the log. A large batch makes a job scan
    all its stored data, so batches grow beyond ``batch_bytes`` if the log would need more than ``max_batches``.
    The file source reads whole files, so a log with an oversized file is first copied, unchanged, into smaller files.
    """
    log_df = spark.read.schema(schema).parquet(path)
    size_bytes = estimate_size_bytes(log_df)
    batch_bytes = max(batch_bytes, math.ceil(size_bytes / max_batches))
    batch_count = max(math.ceil(size_bytes / batch_bytes), min_batches, 2)
    row_count, max_file_bytes = log_df.selectExpr(
        "count(*)", "max(_metadata.file_size)"
    ).first()
    if not row_count or max_file_bytes * batch_count > size_bytes:
        path = new_temporary_path(spark, "replay")
        log_df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / batch_count)
        ).parquet(path)
        size_bytes = estimate_size_bytes(spark.read.schema(schema).parquet(path))
    return read_parquet_stream(
        spark, path, schema, min(size_bytes // batch_count + 1, batch_bytes)
    )


def start(
    stream: DataFrame,
    target: Collection,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch, or the aggregates it updated, to ``write_batch``.

    ``interval`` is the trigger interval, such as ``"1 minute"``; with ``None`` the query stops after
    processing all available data. The checkpoint is stored under ``target``, so a restart resumes from
    it and replays at most the last batch, which ``write_batch`` detects by its batch id.
    """
    if "batch" in target.notes and not target.folder.has(STREAM_FOLDER):
        raise ValueError(
            f"{target.path} already holds batches, which a new stream would mistake for its own"
        )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{target.path}/{STREAM_FOLDER}"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(write_batch).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
