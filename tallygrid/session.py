"""Spark session setup, shared scratch paths and helpers for reusing intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygrid.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch tables and collection parts are tracked by their writers, so they need no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Streaming queries never drop late rows, so their state is never evicted and must be stored off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same query plans, so cache and reuse the generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_TEMP_FOLDER_LOCK = threading.Lock()
_temporary_folders: dict[str, str] = {}


def build_session(
    app_name: str = "tallygrid",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` overridden by ``settings``; ``spark`` is not modified."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(name) != value and (
            name not in initial_conf or session.conf.isModifiable(name)
        ):
            session.conf.set(name, value)
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder stands in.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallygrid-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallygrid/{prefix}-{uuid.uuid4().hex}"


def new_temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, in a per-application subdirectory deleted on exit."""
    with _TEMP_FOLDER_LOCK:
        app_id = spark.sparkContext.applicationId
        if app_id not in _temporary_folders:
            _temporary_folders[app_id] = Folder(
                spark, f"{get_checkpoint_dir(spark)}/tallygrid"
            ).make_temporary()
    return f"{_temporary_folders[app_id]}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, figures: Mapping[str, str]
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach SQL aggregates to ``rows`` as observed metrics; the returned callable gets their values after the write.

    Call this after all other transformations. Spark only avoids double-counting retried tasks in a job's final stage.
    """
    if not figures:
        return rows, dict
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in figures.items()]
    return rows.observe(observation, *aggregates), lambda: observation.get


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` with a no-op write to trigger a side effect such as populating a cache."""
    rows.write.format("noop").mode("append").save()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **figures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute SQL aggregates over them in the same pass."""
    observed_df, get_metrics = observe_metrics(rows, figures)
    return checkpoint(observed_df), get_metrics()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a scratch table and read them back.

    Unlike a checkpoint, a table has size statistics and supports column pruning, so downstream
    joins are planned from actual sizes instead of estimates.
    """
    path = new_temporary_path(rows.sparkSession, "table")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **figures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute SQL aggregates over them in the same pass."""
    observed_df, get_metrics = observe_metrics(rows, figures)
    return materialize(observed_df), get_metrics()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of a ``with`` block, making their size known to the planner."""
    try:
        force_evaluation(rows.persist())
        yield rows
    finally:
        rows.unpersist()


def iter_parallel_results(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> Iterator[Any]:
    """Run independent Spark actions concurrently and yield their results in submission order."""
    pool = ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1))
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    return list(iter_parallel_results(spark, *actions))
