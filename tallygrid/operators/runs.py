"""Reports on the run log, which holds one record of sizes and timings per matrix multiplication run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions import labels
from tallygrid.functions.numbers import is_finite
from tallygrid.functions.sql import literal, quoted
from tallygrid.operators.ordering import (
    get_top_n,
    compute_range_bucket,
    with_position,
    with_running_aggregates,
)
from tallygrid.operators.skew import lookup_join, materialize_unless_small
from tallygrid.session import materialize

RESULTS_PAGE = 1000
AUDIT_TOLERANCE = 1e-6

_MS_PER_DAY = 86_400_000
_END_OF_9999_MS = 253_402_300_800_000


def filter_timed_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have a size, a node count and a finite runtime."""
    return runs.filter("n IS NOT NULL AND nodes IS NOT NULL").filter(
        is_finite("elap_sec")
    )


def get_smallest_runs(runs: DataFrame, count: int = RESULTS_PAGE) -> DataFrame:
    """Return the results page: the first ``count`` runs ordered by size and then time, with their ``position``."""
    return get_top_n(
        runs, [F.asc_nulls_last(name) for name in ("n", "time_ms", "run_id")], count
    )


def compute_mean_runtimes(runs: DataFrame) -> DataFrame:
    """Return ``(n, nodes, runs, mean_sec)`` and the total input size ``a_total`` per size and node count."""
    agg_exprs = (
        "count(*) AS runs",
        "avg(elap_sec) AS mean_sec",
        "sum(double(a_ct)) AS a_total",
    )
    return filter_timed_runs(runs).groupBy("n", "nodes").agg(*map(F.expr, agg_exprs))


def build_size_axis(mean_runtimes: DataFrame) -> DataFrame:
    """Build the chart axis ``(n, mean_a_ct, idx, tick)`` from the output of :func:`compute_mean_runtimes`."""
    sizes = mean_runtimes.groupBy("n").agg(
        F.expr("sum(a_total) / sum(runs) AS mean_a_ct")
    )
    return with_position(sizes, ["n"], "idx", first=0).withColumns(
        {"idx": F.expr("int(idx)"), "tick": labels.format_axis_tick("mean_a_ct")}
    )


def build_scaling_points(runs: DataFrame) -> DataFrame:
    """Build one chart point per node count and size, plotting mean runtime against the size's axis index."""
    mean_runtimes = materialize_unless_small(
        compute_mean_runtimes(runs.filter("a_ct IS NOT NULL"))
    )
    points = lookup_join(
        mean_runtimes, build_size_axis(mean_runtimes), ["n"]
    ).withColumn("label", labels.format_series_label("nodes"))
    return points.select("nodes", "n", "label", "idx", "mean_a_ct", "tick", "mean_sec")


def build_chart_series(points: DataFrame) -> DataFrame:
    """Return ``(nodes, label, points)``. Each series has at most one point per axis tick, regardless of run count."""
    return points.groupBy("nodes", "label").agg(
        F.expr("sort_array(collect_list(struct(idx, mean_sec))) AS points")
    )


def get_chart_ticks(points: DataFrame) -> DataFrame:
    return points.select("idx", "tick").distinct().orderBy("idx")


def with_labels(runs: DataFrame) -> DataFrame:
    """Return each ``run_id`` with human-readable labels for duration, size, squared size and density."""
    cleaned = runs.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in ("elap_sec", "d")}
    )
    with_unit = cleaned.withColumn("unit", labels.duration_unit("elap_sec"))
    return with_unit.withColumn(
        "duration", labels.convert_seconds("elap_sec", "unit")
    ).select(
        "run_id",
        "unit",
        "duration",
        labels.duration_label("duration", "unit").alias("duration_label"),
        labels.format_size_label("n").alias("n_label"),
        labels.format_area_label("nn").alias("nn_label"),
        labels.format_density_label("d").alias("d_label"),
    )


def compute_speedups(runs: DataFrame) -> DataFrame:
    """Compute the speedup of square matrix products over the single-node baseline, per size and node count."""
    mean_runtimes = compute_mean_runtimes(
        runs.filter("m IS NULL AND nodes >= 1 AND elap_sec > 0")
    ).drop("a_total")
    baseline = mean_runtimes.filter("nodes = 1").selectExpr(
        "n", "mean_sec AS alone_sec"
    )
    return mean_runtimes.join(baseline, "n", "left").selectExpr(
        *mean_runtimes.columns,
        "alone_sec / mean_sec AS speedup",
        "alone_sec / mean_sec / nodes AS efficiency",
    )


def compute_lower_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the exact lower median of ``value`` as ``(key, median)`` without sending all of a key to one task."""
    counts = df.groupBy(key, value).count()
    ranked = with_running_aggregates(
        counts, [key], value, compute_range_bucket(df, value), below=("sum", "count")
    )
    totals = materialize_unless_small(df.groupBy(key).agg(F.expr("count(*) AS total")))
    lower_half = lookup_join(ranked, totals, [key], costly=True).filter(
        "2 * nvl(below, 0) < total"
    )
    return lower_half.groupBy(key).agg(F.max(value).alias("median"))


def find_stragglers(runs: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return the runs that took more than ``factor`` times the median runtime for their shape and node count."""
    valid_runs = filter_timed_runs(runs).filter("elap_sec > 0")
    valid_runs = valid_runs.selectExpr(
        "run_id",
        "n",
        "nodes",
        "elap_sec",
        "concat_ws(',', n, nodes, 'm', m, 'p', p) AS peers",
    )
    with_median = lookup_join(
        valid_runs,
        materialize(compute_lower_medians(valid_runs, "peers", "elap_sec")),
        ["peers"],
    )
    return with_median.filter(f"elap_sec > {literal(factor)} * median").selectExpr(
        "run_id",
        "n",
        "nodes",
        "elap_sec",
        "median AS median_sec",
        "elap_sec / median AS slowdown",
    )


def estimate_runtime_quantiles(
    runs: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate runtime percentiles per size and node count, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = literal([percentile / 100 for percentile in percentiles])
    grouped = filter_timed_runs(runs).groupBy("n", "nodes")
    quantiles = grouped.agg(
        F.expr("count(*) AS runs"),
        F.expr(f"approx_percentile(elap_sec, {probabilities}, {accuracy}) AS found"),
    )
    columns = (
        f"found[{i}] AS p{percentile}_sec" for i, percentile in enumerate(percentiles)
    )
    return quantiles.selectExpr("n", "nodes", "runs", *columns)


def compute_daily_metrics(runs: DataFrame) -> DataFrame:
    """Compute the run count and mean and max runtime per UTC day, size and node count. Supports streaming input."""
    valid_runs = filter_timed_runs(runs).filter(
        f"time_ms >= 0 AND time_ms < {_END_OF_9999_MS}"
    )
    grouped = valid_runs.groupBy(
        F.expr(f"date_from_unix_date(int(time_ms div {_MS_PER_DAY})) AS run_day"),
        "n",
        "nodes",
    )
    return grouped.agg(
        F.expr("count(*) AS runs"),
        F.expr("avg(elap_sec) AS mean_sec"),
        F.expr("max(elap_sec) AS max_sec"),
    )


def _exceeds_tolerance_sql(deviation: str, expected: str) -> str:
    return f"nanvl({deviation}, NULL) > {AUDIT_TOLERANCE} * abs({expected})"


def _mismatch_sql(actual: str, expected: str) -> str:
    return _exceeds_tolerance_sql(f"abs({actual} - {expected})", expected)


def audit_runs(runs: DataFrame) -> DataFrame:
    """Return ``(run_id, problem)`` for incomplete, duplicate or internally inconsistent records."""
    m = "double(nvl(m, n))"
    n = "double(n)"
    p = "double(nvl(p, n))"
    checks = {
        "incomplete": "incomplete",
        "duration": "elap_sec <= 0",
        "pooled_density": _mismatch_sql(
            "d", f"try_divide(double(a_ct) + b_ct, {m} * {n} + {n} * {p})"
        ),
        "product_density": _mismatch_sql("c_den", f"try_divide(c_ct, {m} * {p})"),
        "mean_norm": _mismatch_sql("ab_norm", "sqrt(a_norm * b_norm)"),
        "norm_bound": _exceeds_tolerance_sql(
            "c_norm - a_norm * b_norm", "a_norm * b_norm"
        ),
    }
    incomplete_sql = " OR ".join(
        f"{name} IS NULL" for name in ("time_ms", "nodes", "elap_sec", "n", "a_ct")
    )
    metric_cols = ("elap_sec", "d", "c_den", "a_norm", "b_norm", "c_norm", "ab_norm")
    cleaned = runs.withColumns(
        {
            "incomplete": F.expr(incomplete_sql),
            **{name: F.when(is_finite(name), F.col(name)) for name in metric_cols},
        }
    )
    problems_sql = ", ".join(
        f"IF({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    violations = cleaned.selectExpr(
        "run_id", f"explode(array({problems_sql})) AS problem"
    ).filter("problem IS NOT NULL")
    # Join on the unique run_id so that a large group of duplicates does not end up in a single task.
    dedup_cols = [quoted(name) for name in runs.columns if name != "run_id"]
    original_ids = (
        runs.groupBy(*dedup_cols).agg(F.expr("min(run_id) AS run_id")).select("run_id")
    )
    duplicates = runs.join(original_ids, "run_id", "left_anti").selectExpr(
        "run_id", "'repeat' AS problem"
    )
    return violations.union(duplicates)
