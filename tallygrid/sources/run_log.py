"""Run log with one record of sizes, densities, norms and run time per matrix product."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping
from typing import Any

from tallygrid.functions.sql import create_literal_df
from tallygrid.operators.blocks import Grid
from tallygrid.operators.matrix import MatrixStats
from tallygrid.sources.collection import Collection, Version
from tallygrid.sources.merged_table import compact_if_needed
from tallygrid.sources.tables import SCHEMAS

RUN_RECORD_SCHEMA = SCHEMAS["run_log"]


def _divide_half_up(numerator: int, denominator: int) -> int:
    return (2 * numerator + denominator) // (2 * denominator)


def compute_product_metrics(
    a: MatrixStats, b: MatrixStats, c: MatrixStats, grid: Grid, square: bool
) -> dict[str, Any]:
    """Return the metrics of C = A times B, keyed by run log column. Undefined metrics are ``None``.

    A square run omits ``m`` and ``p`` and adds the squared sizes ``nn``, ``gg``, ``dnn`` and ``dnn_gg``.
    """
    total_cells = a.cell_count + b.cell_count
    total_area = a.area + b.area
    pooled_density = total_cells / total_area if total_area else None
    metrics = {
        "n": a.n_cols,
        "g": grid.g,
        "d": pooled_density,
        "rel_den": (
            c.density / pooled_density
            if pooled_density and c.density is not None
            else None
        ),
        "ab_norm": math.sqrt(a.norm * b.norm),
    }
    for name, stats in (("a", a), ("b", b), ("c", c)):
        metrics |= {
            f"{name}_ct": stats.cell_count,
            f"{name}_den": stats.density,
            f"{name}_norm": stats.norm,
        }
    if square:
        return metrics | {
            "nn": a.area,
            "gg": grid.g**2,
            "dnn": _divide_half_up(total_cells, 2),
            "dnn_gg": _divide_half_up(total_cells, 2 * grid.g**2),
        }
    return metrics | {"m": a.n_rows, "p": b.n_cols}


def compute_timing_metrics(nodes: int, start_time: float) -> dict[str, Any]:
    """Return a run's node count, end time and duration. ``start_time`` is a ``time.monotonic()`` value."""
    return {
        "nodes": nodes,
        "time_ms": time.time_ns() // 10**6,
        "elap_sec": round(time.monotonic() - start_time, 2),
    }


def log_run(
    run_log: Collection, metrics: Mapping[str, Any], name: str | None = None
) -> dict[str, Any]:
    """Append and return a record with the next ``run_id``. If ``name`` is given, also store the id in that note.

    Uses optimistic concurrency: a commit succeeds only on top of the version its id was derived from. When runs
    finish concurrently, all but one retry with a new id, so ids stay unique.
    """
    while True:
        version = run_log.version()
        record = {**metrics, "run_id": _last_run_id(run_log, version) + 1}
        part = run_log.stage(
            create_literal_df(run_log.spark, [record], RUN_RECORD_SCHEMA)
        )
        notes = dict.fromkeys(filter(None, ("last_run_id", name)), record["run_id"])
        if run_log.commit_after(version, part, version.parts, **notes):
            compact_if_needed(run_log)
            return record


def _last_run_id(run_log: Collection, version: Version) -> int:
    if "last_run_id" in version.notes or not version.parts:
        return version.notes.get("last_run_id", 0)
    return (
        run_log.read_parts(version.parts, RUN_RECORD_SCHEMA)
        .selectExpr("nvl(max(run_id), 0)")
        .first()[0]
    )
