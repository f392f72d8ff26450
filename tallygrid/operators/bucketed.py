"""Shuffle-free joins for matrix products whose operands are already bucketed by their inner index.

Each bucket is read by a single task, so the cells of any index that would skew its bucket are stored separately.
They use a tiled join, as do the cells of any index that produces too many terms; see :mod:`tallygrid.operators.skew`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.products import (
    count_terms_per_inner_index,
    require_ansi_mode,
    sum_terms,
    terms,
)
from tallygrid.operators.skew import choose_partition_count_for_rows
from tallygrid.session import observe_metrics


@dataclass(frozen=True)
class BucketedCells:
    """A matrix bucketed by ``index`` (``row_no`` or ``col_no``).

    ``light`` holds the bucketed cells, and ``heavy`` holds the cells of hot keys, which are stored separately.
    """

    index: str
    buckets: int
    heavy_indices: Sequence[int]
    light: DataFrame
    heavy: DataFrame

    def only(self, indices: Sequence[int]) -> DataFrame:
        """Return the cells for ``indices``, which must include all heavy indices.

        Buckets are sorted, so the scan skips pages that do not match.
        """
        return self.heavy.union(
            self.light.filter(F.col(self.index).isin(list(indices)))
        )

    def without(self, indices: Sequence[int]) -> DataFrame:
        return self.light.filter(
            ~F.col(self.index).isin(list(indices))
        ).withColumnRenamed(self.index, "inner_no")


def overfull(loads: DataFrame, num_buckets: int) -> list[int]:
    """Return the indices in ``loads(idx, load)`` whose load exceeds half the average bucket load.

    There are always fewer than ``2 * num_buckets`` of them.
    """
    return _find_hot_keys_and_total(loads, num_buckets)[0]


def _find_hot_keys_and_total(
    loads: DataFrame, num_buckets: int
) -> tuple[list[int], float]:
    loads, get_metrics = observe_metrics(
        loads.toDF("idx", "load"), {"total": "sum(double(load))"}
    )
    top_loads = loads.orderBy(F.desc("load")).limit(2 * num_buckets).collect()
    total = get_metrics()["total"] if top_loads else 0
    return (
        sorted(
            idx for idx, load in top_loads if load > max(total / num_buckets / 2, 1)
        ),
        total,
    )


def can_bucket_join(a: BucketedCells, b: BucketedCells) -> bool:
    return (a.index, b.index, a.buckets) == ("col_no", "row_no", b.buckets)


def bucketed_terms(a: BucketedCells, b: BucketedCells) -> DataFrame:
    """Return ``(row_no, inner_no, col_no, val)`` like :func:`terms`, for A bucketed by column and B by row."""
    return _join_buckets(a, b)[0]


def bucketed_product(a: BucketedCells, b: BucketedCells) -> DataFrame:
    """Return the non-zero cells of A times B, choosing the partition count from the number of terms."""
    product_terms, hot_keys, term_count = _join_buckets(a, b)
    if hot_keys:
        term_count += (
            count_terms_per_inner_index(a.only(hot_keys), b.only(hot_keys))
            .selectExpr("nvl(sum(double(terms)), 0)")
            .first()[0]
        )
    return sum_terms(
        product_terms,
        a.light.union(a.heavy),
        b.light.union(b.heavy),
        choose_partition_count_for_rows(product_terms.sparkSession, term_count),
    )


def _join_buckets(
    a: BucketedCells, b: BucketedCells
) -> tuple[DataFrame, list[int], float]:
    """Return all product terms, the hot inner indices, and the number of terms from the bucketed cells."""
    if not can_bucket_join(a, b):
        raise ValueError(
            "the left operand must lie by column and the right one by row, in equally many buckets"
        )
    require_ansi_mode(a.light)
    left_counts, right_counts = (
        side.without([]).groupBy("inner_no").count() for side in (a, b)
    )
    loads = left_counts.toDF("inner_no", "lefts").join(
        right_counts.hint("merge"), "inner_no"
    )
    high_fanout_keys, term_count = _find_hot_keys_and_total(
        loads.selectExpr("inner_no", "double(lefts) * count"), a.buckets
    )
    hot_keys = sorted({*a.heavy_indices, *b.heavy_indices, *high_fanout_keys})
    joined = (
        a.without(hot_keys)
        .withColumnRenamed("val", "a_val")
        .join(b.without(hot_keys).hint("merge"), "inner_no")
    )
    colocated_terms = joined.selectExpr(
        "row_no", "inner_no", "col_no", "a_val * val AS val"
    )
    return (
        (
            colocated_terms.union(terms(a.only(hot_keys), b.only(hot_keys)))
            if hot_keys
            else colocated_terms
        ),
        hot_keys,
        term_count,
    )
