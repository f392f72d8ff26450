"""Row numbering, running aggregates and top-N per key, without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.sql import literal, quoted
from tallygrid.session import checkpoint, get_shuffle_partitions

MAX_RANGES = 4096

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "position",
    first: int = 1,
) -> DataFrame:
    """Add a global row number by ``order``, which must have no ties. The output partitions follow that order.

    Each task numbers one sorted range partition; only the partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({quoted(output_col)}, {_ROW_BITS}))"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=first,
        )
    )
    return sorted_df.withColumn(
        output_col,
        F.expr(
            f"{literal(offsets)}[{partition_id_sql}] + {quoted(output_col)} % {2**_ROW_BITS}"
        ),
    )


def get_top_n(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with ``position`` as the first column. Each task keeps only its top ``n``."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, with their ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {n}")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``order`` per key. Tied rows must be duplicates."""
    latest_exprs = [
        F.expr(f"max_by({quoted(name)}, {order}) AS {quoted(name)}") for name in columns
    ]
    group_cols = [quoted(name) for name in keys]
    return (
        rows.groupBy(*group_cols).agg(*latest_exprs)
        if latest_exprs
        else rows.select(*group_cols).distinct()
    )


def compute_range_bucket(rows: DataFrame, column: str) -> Column:
    """Return a bucket ID that is non-decreasing in the numeric ``column``, with roughly equal row counts per bucket."""
    num_buckets = min(get_shuffle_partitions(rows.sparkSession), MAX_RANGES)
    probabilities = [i / num_buckets for i in range(1, num_buckets + 1)]
    bounds = sorted(
        set(rows.approxQuantile(column, probabilities, 0.1 / num_buckets) or [0.0])
    )
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]
    exceeds_bound_sql = (
        f"get({literal(bounds)}, int(found + stride - 1)) < double({column})"
    )
    return F.expr(
        f"aggregate({literal(strides)}, 0L, (found, stride) -> IF({exceeds_bound_sql}, found + stride, found))"
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    range_bucket: Column | None = None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, sorted by ``order``, which must be unique.

    Each aggregate is ``name=(function, value)`` with ``sum``, ``min`` or ``max`` as the function;
    it is null if no preceding row has a value. A plain window would send all of a key's rows to one task,
    so each key is split into range buckets of ``order``. The first window runs over the per-bucket totals,
    and the second runs within each bucket, seeded with the aggregate of the preceding buckets.
    """
    bucketed = rows.withColumn(
        "_range",
        compute_range_bucket(rows, order) if range_bucket is None else range_bucket,
    ).selectExpr(
        "*", *(f"{value} AS {name}" for name, (_, value) in aggregates.items())
    )
    agg_exprs = {
        name: F.expr(f"{function}({name})")
        for name, (function, _) in aggregates.items()
    }

    def aggregate_preceding(
        df: DataFrame, partition_cols: Sequence[str], *order_cols: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    bucket_totals = bucketed.groupBy(*keys, "_range").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    seed_rows = aggregate_preceding(bucket_totals, keys, "_range").filter(
        " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
    )
    combined = bucketed.selectExpr("*", "TRUE AS _is_row").unionByName(
        seed_rows.selectExpr("*", "FALSE AS _is_row"), allowMissingColumns=True
    )
    return (
        aggregate_preceding(combined, [*keys, "_range"], "_is_row", order)
        .filter("_is_row")
        .drop("_range", "_is_row")
    )
