"""Background jobs modeled as three tables: registered job records, a patch log and queue states.

A null in a patch leaves the field unchanged, and patches are ordered by ``seq`` only. The log can be
heavily skewed toward one job id, so patches are always aggregated before being joined to another table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import percent, seconds_between
from tallygrid.operators.ordering import with_running_aggregates
from tallygrid.operators.patches import last_set
from tallygrid.operators.skew import lookup_join, materialize_unless_small
from tallygrid.sources.result_sets import (
    RESULT_NUMBER_PATTERN,
    RESULT_PREFIX,
    RESULT_TYPE,
)

PATCHED_FIELDS = ("current_step", "status_text", "result_name")
STALL_SECONDS = 3600
SESSION_GAP_SECONDS = 300

_IS_RUNNING = "nvl(task_state, 'PENDING') IN ('PENDING', 'PROGRESS')"


def compact_patches(patches: DataFrame) -> DataFrame:
    """Return each field's latest non-null value and the highest ``seq`` per job. Supports streaming input."""
    return patches.groupBy("job_id").agg(
        *map(last_set, PATCHED_FIELDS), F.expr("max(seq) AS last_seq")
    )


def _apply_compacted_patches(
    records: DataFrame, compacted_patches: DataFrame, how: str
) -> DataFrame:
    """Apply compacted patches to the records and append the ``last_seq`` column."""
    if "result_name" not in records.columns:
        records = records.selectExpr("*", "string(NULL) AS result_name")
    columns = [
        f"nvl(net.{name}, record.{name}) AS {name}" if name in PATCHED_FIELDS else name
        for name in records.columns
    ]
    return (
        records.alias("record")
        .join(compacted_patches.alias("net"), "job_id", how)
        .selectExpr(*columns, "last_seq")
    )


def apply_patches(records: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the records with their patches applied. Patches without a matching record are ignored."""
    return _apply_compacted_patches(records, compact_patches(patches), "left").drop(
        "last_seq"
    )


def find_orphan_patches(records: DataFrame, patches: DataFrame) -> DataFrame:
    return lookup_join(
        patches, records.select("job_id"), ["job_id"], "left_anti"
    ).select(*patches.columns)


def get_job_progress(records: DataFrame, compacted_patches: DataFrame) -> DataFrame:
    """Return the progress of each job that has both a record and a row from :func:`compact_patches`."""
    patched = _apply_compacted_patches(records, compacted_patches, "inner").withColumn(
        "percent", percent("current_step", "total_steps")
    )
    return patched.select(
        "job_id", "current_step", "percent", "status_text", "result_name", "last_seq"
    )


def get_job_status(
    records: DataFrame, patches: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the status of every job that has a record or has failed.

    A failed job reports step 1 of 1 and its error, regardless of its record.
    """
    jobs = (
        apply_patches(records, patches)
        .selectExpr("*", "TRUE AS registered")
        .join(states, "job_id", "full")
    )
    is_failed = "task_state = 'FAILURE'"
    failure_overrides = {
        "current_step": "1",
        "total_steps": "1",
        "status_text": "error_text",
        "start_time": "NULL",
        "result_name": "NULL",
    }
    statuses = jobs.filter(f"registered OR {is_failed}").selectExpr(
        "job_id",
        "nvl(task_state, 'PENDING') AS task_state",
        *(
            f"IF({is_failed}, {override}, {name}) AS {name}"
            for name, override in failure_overrides.items()
        ),
    )
    return statuses.withColumn(
        "percent", percent("current_step", "total_steps")
    ).selectExpr(
        "*",
        f"NOT {_IS_RUNNING} AS done",
        f"IF({_IS_RUNNING}, NULL, nvl(result_name, status_text)) AS outcome",
    )


def compute_timings(records: DataFrame, patches: DataFrame) -> DataFrame:
    """Compute each job's wait time (start to first patch) and run time (first patch to first result)."""
    deduplicated = patches.selectExpr(
        "job_id", "seq", "patched_at", "result_name IS NOT NULL AS is_result"
    ).distinct()
    per_job = deduplicated.groupBy("job_id").agg(
        F.expr("count(*) AS patches"),
        F.expr("min(patched_at) AS first_at"),
        F.expr("min(IF(is_result, patched_at, NULL)) AS finished_at"),
    )
    return records.join(per_job, "job_id", "left").select(
        "job_id",
        F.expr("nvl(patches, 0) AS patches"),
        "first_at",
        "finished_at",
        seconds_between("start_time", "first_at").alias("wait_sec"),
        seconds_between("first_at", "finished_at").alias("run_sec"),
    )


def find_anomalies(
    records: DataFrame,
    patches: DataFrame,
    states: DataFrame,
    stall_seconds: int = STALL_SECONDS,
) -> DataFrame:
    """Return ``(job_id, problem)`` where the three tables are inconsistent or a job stopped making progress.

    The problems are ``no_record``, ``silent_failure``, ``early_patch``, ``went_back`` and ``stalled``.
    """
    # Progress has regressed if and only if some step is below the running maximum of the preceding steps.
    updates = patches.selectExpr(
        "job_id",
        "seq",
        "patched_at",
        "current_step",
        "result_name IS NOT NULL AS is_result",
    )
    with_running_max = with_running_aggregates(
        updates, ["job_id"], "seq", highest=("max", "current_step")
    )
    events = (
        with_running_max.selectExpr(
            "job_id", "patched_at", "is_result", "current_step < highest AS is_setback"
        )
        .unionByName(
            records.selectExpr("job_id", "start_time", "TRUE AS is_record"),
            allowMissingColumns=True,
        )
        .unionByName(
            states.selectExpr(
                "job_id",
                "task_state = 'SUCCESS' AS is_success",
                f"NOT {_IS_RUNNING} AS is_ended",
            ),
            allowMissingColumns=True,
        )
    )
    per_job = events.groupBy("job_id").agg(
        *(
            F.expr(f"count_if(is_{flag}) > 0 AS {flag}")
            for flag in ("record", "result", "setback", "success", "ended")
        ),
        F.expr("min(patched_at) < min(start_time) AS early"),
        F.expr("greatest(max(patched_at), max(start_time)) AS last_seen"),
    )
    checks = {
        "no_record": "NOT record",
        "silent_failure": "success AND NOT result",
        "early_patch": "early",
        "went_back": "setback",
        "stalled": f"NOT result AND NOT ended AND last_seen < latest - INTERVAL {stall_seconds} SECONDS",
    }
    problems_sql = ", ".join(
        f"IF({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    with_latest_time = per_job.withColumn(
        "latest", patches.selectExpr("max(patched_at)").scalar()
    )
    return with_latest_time.selectExpr(
        "job_id", f"explode(array({problems_sql})) AS problem"
    ).filter("problem IS NOT NULL")


def build_result_catalog(patches: DataFrame, prefix: str = RESULT_PREFIX) -> DataFrame:
    """List numbered result sets with their claim count, last claiming job, preceding gap and the next free number."""
    pattern = rf"\A{re.escape(prefix)}-{RESULT_NUMBER_PATTERN}/{RESULT_TYPE}\z"
    result_patches = patches.filter(F.col("result_name").rlike(pattern))
    claims = result_patches.select(
        "seq",
        "job_id",
        F.regexp_extract("result_name", pattern, 1)
        .try_cast("bigint")
        .alias("result_no"),
    )
    grouped_claims = claims.distinct().groupBy("result_no")
    result_sets = materialize_unless_small(
        grouped_claims.agg(
            F.expr("count(*) AS claims"), F.expr("max_by(job_id, seq) AS last_job_id")
        )
    )
    with_previous = with_running_aggregates(
        result_sets, [], "result_no", previous=("max", "result_no")
    )
    return with_previous.select(
        *result_sets.columns,
        F.expr("result_no - nvl(previous, 0) - 1 AS gap_before"),
        result_sets.selectExpr("max(result_no) + 1").scalar().alias("next_free"),
    )


def aggregate_activity_windows(
    patches: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate already deduplicated patches per job and tumbling window, using the session schema.

    The window length equals the session gap, so all patches in a window belong to one session. Each
    job is reduced to at most one row per window of its lifetime, regardless of its patch count.
    """
    windows = patches.filter("patched_at IS NOT NULL").groupBy(
        "job_id",
        F.expr(
            f"unix_micros(patched_at) - pmod(unix_micros(patched_at), {gap_seconds * 10**6}) AS slot"
        ),
    )
    aggregates = (
        "min(patched_at) AS first_at",
        "max(patched_at) AS last_at",
        "count(*) AS patches",
        "max(current_step) AS max_step",
    )
    return windows.agg(*map(F.expr, aggregates)).drop("slot")


def merge_sessions(
    intervals: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a job's activity windows or sessions that overlap or are at most ``gap_seconds`` apart."""
    window_prefix = "PARTITION BY job_id ORDER BY first_at, last_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_sql = f"unix_micros(first_at) - unix_micros(max(last_at) OVER ({window_prefix} 1 PRECEDING))"
    with_start_flag = intervals.selectExpr(
        "*", f"IF({gap_sql} > {gap_seconds * 10**6}, 1, 0) AS starts"
    )
    with_session_id = with_start_flag.selectExpr(
        "*",
        "sum(starts) OVER (PARTITION BY job_id ORDER BY first_at, last_at) AS stretch",
    )
    aggregates = (
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(patches) AS patches",
        "max(max_step) AS max_step",
    )
    return (
        with_session_id.groupBy("job_id", "stretch")
        .agg(*map(F.expr, aggregates))
        .drop("stretch")
    )
