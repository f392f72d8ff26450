"""Sparse matrix multiplication, implemented as a join on the inner index followed by a sum per cell.

Each cell is shuffled at most once for the join. Only cells whose inner index is skewed enough to
overload a task are replicated across a grid of tiles; see :mod:`tallygrid.operators.skew`. Integer
arithmetic is exact, and a 64-bit overflow fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import deterministic_uniform
from tallygrid.functions.sql import create_literal_df, literal
from tallygrid.operators.matrix import (
    CELL_KEY,
    SparseMatrix,
    drop_zeros,
    union_with_label,
    transpose_cells,
)
from tallygrid.operators.ordering import get_top_n_per_key, get_top_n
from tallygrid.operators.skew import (
    ROWS_PER_TASK,
    Tiling,
    fits_broadcast,
    has_hot_key,
    lookup_join,
    plan_many_to_many_tiling,
    materialize_unless_small,
    spread_join,
    choose_partition_count_for_rows,
    repartition_small_input,
)
from tallygrid.session import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)

LONG_ROW_CELLS = 256
# A dense right operand is packed into panels of this many columns, narrow enough for Spark code generation.
PANEL_COLUMNS = 32
# Packing is worthwhile when a panel row averages at least this many cells.
_MIN_PANEL_CELLS = 4
# If no row of either operand has more cells than this, all terms of an output row fit in one task.
_SHORT_ROW_CELLS = 2048
_SHARE = "_share"


def require_ansi_mode(cells: DataFrame) -> None:
    if cells.sparkSession.conf.get("spark.sql.ansi.enabled").lower() != "true":
        raise ValueError(
            "matrix products need spark.sql.ansi.enabled=true, or an overflow would wrap around unnoticed"
        )


def terms(a: DataFrame, b: DataFrame, tiling: Tiling | None = None) -> DataFrame:
    """Return ``(row_no, inner_no, col_no, val)`` for each term A(i, j) * B(j, k). ``tiling`` is keyed by ``inner_no``."""
    require_ansi_mode(a)
    left, right = _key_by_inner_index(a, b)
    joined = spread_join(
        repartition_small_input(left, "row_no"), right, ["inner_no"], tiling
    )
    return joined.selectExpr("row_no", "inner_no", "col_no", "a_val * b_val AS val")


def _key_by_inner_index(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = a.selectExpr("row_no", "col_no AS inner_no", "val AS a_val")
    return left, b.selectExpr("row_no AS inner_no", "col_no", "val AS b_val")


def sum_cells(contributions: DataFrame) -> DataFrame:
    """Sum the contributions to each cell and drop cells that sum to zero."""
    return drop_zeros(contributions.groupBy(*CELL_KEY).agg(F.expr("sum(val) AS val")))


def sum_terms(
    terms_df: DataFrame, a: DataFrame, b: DataFrame, tasks: int | None
) -> DataFrame:
    """Apply :func:`sum_cells` to the terms of A times B, using ``tasks`` partitions to limit aggregation state per task.

    Terms are partitioned by row, or by cell if rows may be long. A cell can only be a hot key where a long row of A
    intersects a long column of B. In that case, a product with few cells relies on Spark's map-side partial
    aggregation instead. Otherwise, if one cell's terms could overload a task, they are salted and pre-aggregated.
    """
    if not tasks:
        return sum_cells(terms_df)
    terms_df = terms_df.select(*CELL_KEY, "val")
    has_long_rows = has_hot_key(a, ["row_no"], _SHORT_ROW_CELLS)
    if has_long_rows and has_hot_key(b, ["col_no"], _SHORT_ROW_CELLS):
        if not choose_partition_count_for_rows(
            terms_df.sparkSession,
            _estimate_distinct_indices(a, "row_no")
            * _estimate_distinct_indices(b, "col_no"),
        ):
            return sum_cells(terms_df)
        if has_hot_key(a, ["row_no"], ROWS_PER_TASK) and has_hot_key(
            b, ["col_no"], ROWS_PER_TASK
        ):
            salted = terms_df.withColumn(_SHARE, F.spark_partition_id()).repartition(
                tasks, *CELL_KEY, _SHARE
            )
            terms_df = (
                salted.groupBy(*CELL_KEY, _SHARE)
                .agg(F.expr("sum(val) AS val"))
                .drop(_SHARE)
            )
    partition_cols = (
        CELL_KEY
        if has_long_rows or has_hot_key(b, ["row_no"], _SHORT_ROW_CELLS)
        else ["row_no"]
    )
    return sum_cells(terms_df.repartition(tasks, *partition_cols))


def _estimate_distinct_indices(cells: DataFrame, index: str) -> int:
    """Return the approximate distinct count of ``index``. Use it only for planning; it must not affect results."""
    return cells.select(F.approx_count_distinct(index)).first()[0]


def product(a: DataFrame, b: DataFrame, tiling: Tiling | None = None) -> DataFrame:
    """Return the non-zero cells of A times B. The task count scales with the product to keep task size bounded."""
    tiling = tiling or _plan_inner_tiling(a, b)
    return sum_terms(terms(a, b, tiling), a, b, tiling and tiling.tasks)


def _plan_inner_tiling(a: DataFrame, b: DataFrame) -> Tiling | None:
    left, right = _key_by_inner_index(a, b)
    return (
        None
        if fits_broadcast(right) or fits_broadcast(left)
        else plan_many_to_many_tiling(left, right, ["inner_no"])
    )


def multiply_by_panels(a: DataFrame, b: DataFrame, width: int) -> DataFrame:
    """Return the non-zero cells of A times a dense B, packing the rows of B into panels of ``width`` columns.

    Each cell of A joins to one packed row per panel instead of one row per cell of B, and scales all its values at once.
    The terms and sums match those of :func:`product`, so precision and overflow behavior are the same, and
    duplicate entries for a cell are likewise summed. Each panel is identified by its first column.
    """
    require_ansi_mode(a)
    # A small B is packed by the single task that reads it for broadcast, producing at most ``width`` values per cell.
    can_broadcast = fits_broadcast(b)
    lanes = range(width)
    lane_sql = f"pmod(col_no - 1, {width})"
    panel_cells = (b.coalesce(1) if can_broadcast else b).selectExpr(
        "row_no AS inner_no",
        f"col_no - {lane_sql} AS panel",
        f"{lane_sql} AS lane",
        "val",
    )
    lane_values_sql = ", ".join(
        f"sum(IF(lane = {n}, val, NULL)) AS _{n}" for n in lanes
    )
    packed = panel_cells.groupBy("inner_no", "panel").agg(
        F.expr(f"struct({lane_values_sql}) AS packed")
    )
    left = repartition_small_input(
        a.selectExpr("row_no", "col_no AS inner_no", "val"), "row_no"
    )
    joined = (
        left.join(F.broadcast(packed), "inner_no")
        if can_broadcast
        else spread_join(left, materialize_unless_small(packed), ["inner_no"])
    )
    lane_sums_sql = ", ".join(f"sum(val * packed._{n})" for n in lanes)
    sums = joined.groupBy("row_no", "panel").agg(
        F.expr(f"posexplode(array({lane_sums_sql})) AS (lane, val)")
    )
    return drop_zeros(sums.selectExpr("row_no", "panel + lane AS col_no", "val"))


def multiply(
    a: SparseMatrix,
    b: SparseMatrix,
    tiling: Tiling | None = None,
    b_density: float = 0.0,
) -> SparseMatrix:
    """Multiply A by B, using panels if ``b_density`` is high enough and a term-by-term product otherwise."""
    if a.n_cols != b.n_rows:
        raise ValueError(
            f"cannot multiply {a.n_rows} x {a.n_cols} by {b.n_rows} x {b.n_cols}"
        )
    width = min(b.n_cols, PANEL_COLUMNS)
    if b_density * width >= _MIN_PANEL_CELLS:
        return SparseMatrix(
            multiply_by_panels(a.cells, b.cells, width), a.n_rows, b.n_cols
        )
    return SparseMatrix(product(a.cells, b.cells, tiling), a.n_rows, b.n_cols)


def gram(cells: DataFrame) -> DataFrame:
    """Return the upper triangle of the Gram matrix, which holds the dot product of each pair of columns."""
    return sum_cells(terms(transpose_cells(cells), cells).filter("row_no <= col_no"))


def get_top_cells_per_row(
    cells: DataFrame, count: int, tasks: int | None = None
) -> DataFrame:
    """Return the ``count`` largest cells of each row, with their ``position``.

    If ``tasks`` is set, each row is salted into that many buckets and only each bucket's top cells reach the
    final ranking, so neither one long row nor many short rows can overload a task.
    """
    order = [F.desc("val"), "col_no"]
    if tasks:
        salted = cells.withColumn(
            _SHARE, F.pmod(F.xxhash64("col_no"), tasks)
        ).repartition(tasks, "row_no", _SHARE)
        cells = get_top_n_per_key(salted, ["row_no", _SHARE], order, count).repartition(
            tasks, "row_no"
        )
    return get_top_n_per_key(cells, ["row_no"], order, count).select(
        "row_no", "position", "col_no", "val"
    )


def get_top_product_cells(a: DataFrame, b: DataFrame, count: int) -> DataFrame:
    """Apply :func:`get_top_cells_per_row` to A times B. Short rows are summed and ranked in the same task."""
    tiling = _plan_inner_tiling(a, b)
    tasks = tiling and tiling.tasks
    is_partitioned_by_cell = tasks and any(
        has_hot_key(cells, ["row_no"], _SHORT_ROW_CELLS) for cells in (a, b)
    )
    return get_top_cells_per_row(
        product(a, b, tiling), count, tasks if is_partitioned_by_cell else None
    )


def find_long_rows(cells: DataFrame, threshold: int = LONG_ROW_CELLS) -> DataFrame:
    """Return ``(row_no, count)`` for rows with more than ``threshold`` cells."""
    return materialize(cells.groupBy("row_no").count().filter(f"count > {threshold}"))


def compute_row_dot_products(cells: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Return the dot product and ``shared`` column count for each pair of rows in ``requested_pairs(row_no, col_no)``.

    For each pair, one row is scanned and its columns are looked up in the other, which avoids a
    self-join explosion on hot columns. A long row is scanned only if the other is at least as long.
    Pairs with no columns in common are omitted.
    """
    require_ansi_mode(cells)
    pairs = repartition_small_input(requested_pairs.select(*CELL_KEY), *CELL_KEY)
    long_rows = find_long_rows(cells)
    pairs = lookup_join(
        pairs, long_rows.toDF("row_no", "row_length"), ["row_no"], "left"
    )
    pairs = lookup_join(
        pairs, long_rows.toDF("col_no", "col_length"), ["col_no"], "left", costly=True
    )
    swap_sql = "row_length > nvl(col_length, 0)"
    oriented_pairs = pairs.selectExpr(
        *CELL_KEY,
        f"IF({swap_sql}, col_no, row_no) AS walked",
        f"IF({swap_sql}, row_no, col_no) AS probed",
    )
    cells = cells.select(*CELL_KEY, "val")
    join_fn = lookup_join if long_rows.isEmpty() else spread_join
    scanned_cells = join_fn(
        oriented_pairs, cells.toDF("walked", "inner_no", "a_val"), ["walked"]
    ).drop("walked")
    matched = lookup_join(
        scanned_cells,
        cells.toDF("probed", "inner_no", "b_val"),
        ["probed", "inner_no"],
        costly=True,
    )
    return matched.groupBy(*CELL_KEY).agg(
        F.expr("count(*) AS shared"), F.expr("sum(a_val * b_val) AS val")
    )


def count_terms_per_inner_index(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return ``(inner_no, a_entries, b_entries, terms)`` for each inner index that produces at least one term."""
    inner_indices = a.selectExpr("col_no AS inner_no", "TRUE AS in_a").union(
        b.selectExpr("row_no", "FALSE")
    )
    counts = inner_indices.groupBy("inner_no").agg(
        F.expr("count_if(in_a) AS a_entries"), F.expr("count_if(NOT in_a) AS b_entries")
    )
    return counts.selectExpr("*", "a_entries * b_entries AS terms").filter("terms > 0")


def find_costliest_indices(a: DataFrame, b: DataFrame, count: int = 100) -> DataFrame:
    """Return the inner indices with the most terms, with their individual and cumulative shares of all terms."""
    term_counts, metrics = checkpoint_with_metrics(
        count_terms_per_inner_index(a, b), total="sum(double(terms))"
    )
    total = literal(metrics["total"])
    running_share_sql = (
        f"sum(double(terms)) OVER (ORDER BY position) / {total} AS running_share"
    )
    return get_top_n(term_counts, [F.desc("terms"), "inner_no"], count).selectExpr(
        "*", f"terms / {total} AS share", running_share_sql
    )


def checksums(a: DataFrame, b: DataFrame, stored_product: DataFrame) -> DataFrame:
    """Return ``(axis, idx, expected_sum, stored_sum)`` for the rows and columns of a stored product.

    The row totals of A times B equal A times the row totals of B, so the expected sums take one pass
    over the operands and do not require computing the product.
    """
    require_ansi_mode(a)

    def compute_row_sums(
        left: DataFrame, right: DataFrame, actual: DataFrame
    ) -> DataFrame:
        totals = right.groupBy(F.expr("row_no AS col_no")).agg(
            F.expr("sum(val) AS total")
        )
        expected = lookup_join(left, totals, ["col_no"], narrow=True).selectExpr(
            "row_no AS idx", "val * total AS expected", "0L AS found"
        )
        combined = expected.union(actual.selectExpr("row_no", "0L", "val"))
        return combined.groupBy("idx").agg(
            F.expr("sum(expected) AS expected_sum"), F.expr("sum(found) AS stored_sum")
        )

    sums_by_axis = {
        "row": compute_row_sums(a, b, stored_product),
        "col": compute_row_sums(
            transpose_cells(b), transpose_cells(a), transpose_cells(stored_product)
        ),
    }
    return union_with_label("axis", sums_by_axis).filter(
        "expected_sum != 0 OR stored_sum != 0"
    )


def estimate_product(
    a: DataFrame, b: DataFrame, sample_rows: int = 4000, seed: int = 42
) -> DataFrame:
    """Return ``(terms, cells_estimate, norm_estimate)`` for A times B without computing the full product.

    One pass over both operands computes each output row's exact term count, a lower bound on its
    cell count and the sum of its squared terms. Rows are sampled in proportion to these weights, so
    dominant rows are always included, and each sampled row is weighted by the inverse of its inclusion
    probability (Horvitz and Thompson, 1952).
    """
    b_row_stats = b.groupBy(F.expr("row_no AS col_no")).agg(
        F.expr("count(*) AS width"), F.expr("sum(double(val) * val) AS mass")
    )
    grouped_by_row = lookup_join(a, b_row_stats, ["col_no"]).groupBy("row_no")
    weights, totals = materialize_with_metrics(
        grouped_by_row.agg(
            F.expr("sum(width) AS terms"),
            F.expr("max(width) AS width"),
            F.expr("sum(mass * val * val) AS mass"),
        ),
        terms="sum(terms)",
        width="sum(width)",
        mass="sum(mass)",
    )
    if not totals["terms"]:
        zero_estimate = {"terms": 0, "cells_estimate": 0, "norm_estimate": 0.0}
        return create_literal_df(
            a.sparkSession,
            [zero_estimate],
            "terms bigint, cells_estimate bigint, norm_estimate double",
        )
    normalized_weights_sql = ", ".join(
        f"{name} / {literal(total)}" for name, total in totals.items()
    )
    probabilities = weights.selectExpr(
        "*", f"least(1D, {sample_rows} * greatest({normalized_weights_sql})) AS chance"
    )
    sampled_weights = materialize_unless_small(
        probabilities.filter(deterministic_uniform(seed, "row_no") < F.col("chance"))
    )
    sampled_a = lookup_join(
        a, sampled_weights.select("row_no"), ["row_no"], "left_semi"
    ).selectExpr(*CELL_KEY, "double(val) AS val")
    cells = (
        terms(materialize_unless_small(sampled_a), b)
        .groupBy(*CELL_KEY)
        .agg(F.expr("sum(val) AS val"))
    )
    row_stats = cells.groupBy("row_no").agg(
        F.expr("count(*) AS cells"), F.expr("sum(val * val) AS squares")
    )
    # The sample only estimates how much terms combine and cancel; the totals themselves are exact.
    total_terms = literal(totals["terms"])
    total_mass = literal(totals["mass"])
    return row_stats.join(sampled_weights, "row_no").selectExpr(
        f"{total_terms} AS terms",
        f"bigint(round({total_terms} * sum(cells / chance) / sum(terms / chance))) AS cells_estimate",
        f"sqrt({total_mass} * sum(squares / chance) / sum(mass / chance)) AS norm_estimate",
    )
