"""Profiling as a tracked background job, plus job monitoring reports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from tallygrid.functions.sql import literal, quoted
from tallygrid.operators import jobs, profiling
from tallygrid.operators.bodies import is_bulk_documents_schema
from tallygrid.plans.documents import patch
from tallygrid.session import iter_parallel_results, materialize
from tallygrid.sources.collection import Collection, Part, Store
from tallygrid.sources.job_log import TOTAL_STEPS, JobLog
from tallygrid.sources.keyed import read_fields
from tallygrid.sources.result_sets import ResultSets
from tallygrid.sources.tables import read_table, table_collection

# Profiling the fields advances a job's progress from step 1 to this step.
LAST_FIELD_STEP = 95
_FIELD_BATCH_SIZE = 16
_COLUMNAR_FORMATS = ("parquet", "orc")


def run_tracked_profile(
    job_id: str, source: Collection, results: ResultSets, job_log: JobLog
) -> None:
    """Profile ``source`` into a new numbered result set, reporting progress after each field.

    Each field is committed along with the list of completed fields, so an interrupted job resumes from there in
    the same result set. Failures are recorded in the job log, and a job that already succeeded is skipped.
    """
    job_log.register(job_id)
    if job_log.state(job_id) == "SUCCESS":
        return
    try:
        job_log.set_state(job_id, "PROGRESS")
        job_log.patch(job_id, current_step=1, status_text="started")
        result_name = results.claim(job_id)
        for num_completed, num_fields in _profile_field_by_field(
            source, results.store.collection(result_name)
        ):
            job_log.patch(
                job_id,
                current_step=LAST_FIELD_STEP * num_completed // num_fields,
                status_text="underway",
            )
    except Exception as error:
        job_log.set_state(job_id, "FAILURE", str(error))
        job_log.patch(job_id, status_text="failed")
        raise
    job_log.patch(
        job_id,
        current_step=TOTAL_STEPS,
        status_text="finished",
        result_name=result_name,
    )
    job_log.set_state(job_id, "SUCCESS")


def _profile_field_by_field(
    source: Collection, target: Collection
) -> Iterator[tuple[int, int]]:
    """Append the profile of each field missing from ``target``, yielding the completed and total field counts.

    Each field's job reads only its column. Sources that do not support column pruning are first materialized in one pass.
    """
    documents, completed_fields = read_fields(
        source, as_columns=True
    ), target.notes.get("fields", [])
    pending_fields = [
        name for name in documents.columns if name not in completed_fields
    ]
    version = source.version()
    is_derived = version.folding or (
        version.schema and is_bulk_documents_schema(source.schema_of(version))
    )
    if pending_fields and (source.format not in _COLUMNAR_FORMATS or is_derived):
        documents = materialize(documents.select(*map(quoted, pending_fields)))

    def stage_field_profile(field: str) -> Part:
        return target.stage(profiling.profile(documents, [field]))

    tasks = [partial(stage_field_profile, name) for name in pending_fields]
    num_fields = len(completed_fields) + len(pending_fields)
    with closing(
        iter_parallel_results(target.spark, *tasks, at_once=_FIELD_BATCH_SIZE)
    ) as parts:
        for field, part in zip(pending_fields, parts):
            completed_fields = [*completed_fields, field]
            target.commit(part, keep=None, fields=completed_fields)
            yield len(completed_fields), num_fields


def read_job_results(
    job_ids: Sequence[str], store: Store, job_log: JobLog
) -> DataFrame:
    """Read the result sets referenced by the given jobs' records, prepending each record's fields as columns."""
    records_df = jobs.apply_patches(
        job_log.records(*job_ids), job_log.patches(*job_ids)
    )
    completed_jobs = (
        records_df.filter("result_name IS NOT NULL")
        .select("job_id", *jobs.PATCHED_FIELDS)
        .collect()
    )
    missing_ids = set(job_ids) - {record.job_id for record in completed_jobs}
    if missing_ids:
        raise LookupError(f"no result for the jobs {sorted(missing_ids)}")

    def read_result_with_job_columns(record: Row) -> DataFrame:
        job_exprs = (
            f"{literal(value)} AS {name}" for name, value in record.asDict().items()
        )
        return store.collection(record.result_name).read().selectExpr(*job_exprs, "*")

    return reduce(DataFrame.union, map(read_result_with_job_columns, completed_jobs))


def merge_patches(target: Collection, patches: DataFrame) -> DataFrame:
    """Merge a patch log into stored job records and return them; unmatched patches are quarantined."""
    patch(target, patches, "job_id", jobs.PATCHED_FIELDS)
    return target.read()


def _read_job_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("job_records", "job_patches", "job_states")
    ]


def tracked_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two tracked passenger profiling jobs sequentially and return their final records and result sets."""
    store = Store.scratch(spark)
    job_ids = ("job-1", "job-2")
    job_log = JobLog(store)
    for job_id in job_ids:
        run_tracked_profile(
            job_id,
            table_collection(spark, data_dir, "passengers"),
            ResultSets(store),
            job_log,
        )
    return read_job_results(job_ids, store, job_log)


def job_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of every background job."""
    return jobs.get_job_status(*_read_job_tables(spark, data_dir))


def apply_job_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the patches to a stored copy of the job records and read back the result."""
    target = Store.scratch(spark).collection("job-records")
    target.replace(read_table(spark, data_dir, "job_records"), shards=8, key=["job_id"])
    return merge_patches(target, read_table(spark, data_dir, "job_patches"))


def job_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time and runtime of each background job."""
    return jobs.compute_timings(
        read_table(spark, data_dir, "job_records"),
        read_table(spark, data_dir, "job_patches"),
    )


def job_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with a silent failure, stalled or regressed progress, a patch before their start time or no record."""
    return jobs.find_anomalies(*_read_job_tables(spark, data_dir))


def result_set_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered result sets written by jobs, with duplicate claims, gaps and the next available number."""
    return jobs.build_result_catalog(read_table(spark, data_dir, "job_patches"))
