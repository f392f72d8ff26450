"""Exact all-pairs cosine similarity search over the columns of a sparse matrix."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.matrix import transpose_cells
from tallygrid.operators.ordering import with_position, with_running_aggregates
from tallygrid.operators.products import (
    LONG_ROW_CELLS,
    find_long_rows,
    require_ansi_mode,
    compute_row_dot_products,
)
from tallygrid.operators.skew import lookup_join, spread_join, repartition_small_input
from tallygrid.session import materialize

_ROUNDING_SAFETY_FACTOR = 1 - 1e-9


def find_similar_column_pairs(
    cells: DataFrame, min_cosine: float = 0.5, long_row: int = LONG_ROW_CELLS
) -> DataFrame:
    """Return ``(left_col, right_col, dot, cosine)`` for all column pairs with cosine similarity >= ``min_cosine``.

    Short rows contribute to the dot products directly through a self-join. Rows with more than
    ``long_row`` cells are never fully self-joined: they only generate the candidate pairs that could qualify
    through long rows alone, and their products are then looked up for all candidate pairs.
    """
    threshold = Fraction(str(min_cosine))
    if not 0 < threshold <= 1:
        raise ValueError(f"min_cosine must lie in (0, 1], not {min_cosine}")
    require_ansi_mode(cells)
    squared_norms = cells.groupBy("col_no").agg(F.expr("sum(val * val) AS mass"))
    cells_with_norms = materialize(lookup_join(cells, squared_norms, ["col_no"]))
    long_row_counts = find_long_rows(cells, long_row)
    if long_row_counts.isEmpty():
        pairs = _sum_pair_products(_compute_short_row_products(cells_with_norms))
    else:
        pairs = _sum_pair_products(
            _compute_products_with_long_rows(
                cells_with_norms, long_row_counts, threshold
            )
        )
    to_decimal = "CAST({} AS decimal(38, 0))".format
    meets_threshold = f"{to_decimal('dot')} * dot * {threshold.denominator**2} >= {to_decimal('left_mass')} * right_mass * {threshold.numerator**2}"
    cosine = "dot / sqrt(double(left_mass) * right_mass)"
    similar_pairs = pairs.filter(
        f"IF({cosine} >= {float(threshold) * _ROUNDING_SAFETY_FACTOR}D, {meets_threshold}, FALSE)"
    )
    return similar_pairs.selectExpr(
        "left_col", "right_col", "dot", f"{cosine} AS cosine"
    )


def _prefix_columns(cells: DataFrame, prefix: str) -> DataFrame:
    value_cols = [name for name in cells.columns if name not in ("row_no", "col_no")]
    return cells.selectExpr(
        "row_no",
        f"col_no AS {prefix}_col",
        *(f"{name} AS {prefix}_{name}" for name in value_cols),
    )


def _compute_short_row_products(cells: DataFrame) -> DataFrame:
    """Compute the pairwise cell products within each short row. Short rows are too small to overload a task."""
    joined = repartition_small_input(_prefix_columns(cells, "left"), "left_col").join(
        _prefix_columns(cells, "right"), "row_no"
    )
    return joined.filter("left_col < right_col").selectExpr(
        "*", "left_val * right_val AS dot"
    )


def _sum_pair_products(products: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(dot) AS dot",
        "max(left_mass) AS left_mass",
        "max(right_mass) AS right_mass",
    )
    return products.groupBy("left_col", "right_col").agg(*map(F.expr, agg_exprs))


def _compute_products_with_long_rows(
    cells: DataFrame, long_row_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute partial products that sum to the full dot product of every candidate pair.

    Long rows are ranked by descending cell count, and a cell's ``reach`` is the cumulative fraction of its
    column's squared norm up to and including its row. If two columns overlap only in long rows, their squared
    cosine is at most the product of their ``reach`` values in the last shared row (Bayardo, Ma and Srikant, 2007).
    """
    ranks = with_position(long_row_counts, [F.desc("count"), "row_no"]).drop("count")
    long_row_cells = materialize(lookup_join(cells, ranks, ["row_no"]))
    short_row_cells = materialize(lookup_join(cells, ranks, ["row_no"], "left_anti"))
    squared_threshold = float(threshold**2) * _ROUNDING_SAFETY_FACTOR
    eligible_cells = materialize(
        with_running_aggregates(
            long_row_cells, ["col_no"], "position", before=("sum", "val * val")
        )
        .selectExpr(
            "row_no",
            "col_no",
            "val",
            "mass",
            "(nvl(before, 0) + val * val) / mass AS reach",
        )
        .filter(f"reach >= {squared_threshold}D")
    )
    # If the product of two reach values meets the bound, at least one of them meets the bound's square root.
    probe_cells = eligible_cells.filter(f"reach * reach >= {squared_threshold}D")
    joined = spread_join(
        _prefix_columns(probe_cells, "one"),
        _prefix_columns(eligible_cells, "other"),
        ["row_no"],
    )
    long_row_pairs = joined.filter(
        f"one_col != other_col AND one_reach * other_reach >= {squared_threshold}D"
    ).selectExpr(
        "least(one_col, other_col) AS left_col",
        "greatest(one_col, other_col) AS right_col",
        "IF(one_col < other_col, one_mass, other_mass) AS left_mass",
        "IF(one_col < other_col, other_mass, one_mass) AS right_mass",
    )
    candidates = materialize(
        _sum_pair_products(
            _compute_short_row_products(short_row_cells).unionByName(
                long_row_pairs, allowMissingColumns=True
            )
        )
    )
    dot_products = compute_row_dot_products(
        transpose_cells(long_row_cells),
        candidates.selectExpr("left_col AS row_no", "right_col AS col_no"),
    )
    long_row_products = dot_products.selectExpr(
        "row_no AS left_col", "col_no AS right_col", "val AS dot"
    )
    return candidates.unionByName(long_row_products, allowMissingColumns=True)
