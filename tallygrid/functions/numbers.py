"""Numeric expressions for exact arithmetic and safe handling of null and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    return F.expr(f"abs(double({value})) < double('inf')")


def percent(current: str, total: str) -> Column:
    """Return ``100 * current / total`` truncated toward zero, or null if either is null or the total is 0."""
    return F.expr(f"(CAST({current} AS decimal(20, 0)) * 100) div nullif({total}, 0)")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def block_index(index: str, size: int) -> Column:
    """Compute ``ceil(index / size)`` for a 1-based index using integer arithmetic."""
    return F.expr(f"({index} - 1) div {size}L + 1")


def half_block_index(index: str, size: int) -> Column:
    """Compute ``ceil(2 * index / size)`` for a 1-based index without doubling it, which could overflow."""
    return F.expr(
        f"2 * (({index} - 1) div {size}L) + IF(({index} - 1) % {size}L < {size // 2}L, 1, 2)"
    )


def deterministic_uniform(seed: int, *key_cols: str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1), independent of row order and partitioning."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, {', '.join(key_cols)}), 11) / {2**53}D"
    )
