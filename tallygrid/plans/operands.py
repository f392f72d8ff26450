"""Readers for the operands shared by the named matrix queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.matrix import (
    cells_from_writes,
    infer_product_dimensions,
    filter_valid_writes,
    filter_valid_cells,
)
from tallygrid.sources.tables import read_table

# Fixed column count of the rectangular B, and therefore of the product.
RECT_COLUMNS = 10


def read_cells(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return filter_valid_cells(read_table(spark, data_dir, table_name))


def read_square_operands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_cells(spark, data_dir, "matrix_a"), read_cells(
        spark, data_dir, "matrix_b"
    )


def infer_square_size(spark: SparkSession, data_dir: str) -> int:
    """Return the largest row or column index in the square operands."""
    return max(infer_product_dimensions(*read_square_operands(spark, data_dir)))


def read_rect_writes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "rect_a_writes"), read_table(
        spark, data_dir, "rect_b_writes"
    )


def read_rect_operands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    a_writes, b_writes = read_rect_writes(spark, data_dir)
    return cells_from_writes(a_writes), cells_from_writes(b_writes, n_cols=RECT_COLUMNS)


def infer_rect_shape(spark: SparkSession, data_dir: str) -> tuple[int, int, int]:
    """Return the smallest dimensions ``(m, n, p)`` that fit the rectangular operands."""
    a_writes, b_writes = read_rect_writes(spark, data_dir)
    m, n, _ = infer_product_dimensions(
        filter_valid_writes(a_writes),
        filter_valid_writes(b_writes, n_cols=RECT_COLUMNS),
    )
    return m, n, RECT_COLUMNS
