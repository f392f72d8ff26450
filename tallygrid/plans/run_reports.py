"""Reports on the matrix multiplication run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators import runs
from tallygrid.session import checkpoint, run_in_parallel
from tallygrid.sources.collection import Store
from tallygrid.sources.tables import read_table


def write_scaling_chart(run_log: DataFrame, store: Store) -> DataFrame:
    """Write the chart of mean run time by input size as JSON, one series per node count, and return its points."""
    points = checkpoint(runs.build_scaling_points(run_log))
    run_in_parallel(
        store.spark,
        lambda: store.collection("scaling-chart/series", "json").replace(
            runs.build_chart_series(points)
        ),
        lambda: store.collection("scaling-chart/ticks", "json").replace(
            runs.get_chart_ticks(points)
        ),
    )
    return points


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean run time by node count and matrix size, with each size's axis position and tick label."""
    return write_scaling_chart(_read_run_log(spark, data_dir), Store.scratch(spark))


def scaling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one plot-ready scaling series per node count, with a label and its points in axis order."""
    return runs.build_chart_series(
        runs.build_scaling_points(_read_run_log(spark, data_dir))
    )


def first_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 runs with the smallest matrices, for the results page."""
    return runs.get_smallest_runs(
        _read_run_log(spark, data_dir).select(
            "run_id", "n", "nodes", "a_ct", "elap_sec", "time_ms"
        )
    )


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run with a human-readable duration, size and density."""
    return runs.with_labels(_read_run_log(spark, data_dir))


def node_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speedup of square matrix multiplication over a single node, by cluster size and matrix size."""
    return runs.compute_speedups(_read_run_log(spark, data_dir))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took more than twice the median time for their matrix shape and cluster size."""
    return runs.find_stragglers(_read_run_log(spark, data_dir))


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete, duplicate or inconsistent run records."""
    return runs.audit_runs(_read_run_log(spark, data_dir))


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run times by matrix size and cluster size, using mergeable sketches."""
    return runs.estimate_runtime_quantiles(_read_run_log(spark, data_dir))
