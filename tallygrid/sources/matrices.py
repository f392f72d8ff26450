"""Read and write matrix collections, which store the shape with the cells, and read cells from other collections."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.parsing import parse_json_object
from tallygrid.operators.bodies import is_bulk_documents_schema
from tallygrid.operators.documents import fields_to_map
from tallygrid.operators.matrix import (
    CELL_KEY,
    CELL_AGGREGATES,
    MatrixStats,
    SparseMatrix,
)
from tallygrid.operators.skew import repartition_small_input
from tallygrid.session import materialize_with_metrics
from tallygrid.sources.collection import Collection
from tallygrid.sources.tables import CELL_SCHEMA

# Maps each cell table column to its source field in a document.
CELL_FIELDS = {"row_no": "row", "col_no": "col", "val": "val"}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def store_matrix(
    matrix: SparseMatrix, target: Collection, shards: int | None = None, **notes: Any
) -> MatrixStats:
    """Overwrite ``target`` with the matrix and return statistics collected during the write."""
    part = target.stage(matrix.cells, shards, CELL_KEY, CELL_AGGREGATES)
    target.commit(part, n_rows=matrix.n_rows, n_cols=matrix.n_cols, **notes)
    return MatrixStats.from_figures(matrix.n_rows, matrix.n_cols, part.figures)


def read_matrix(source: Collection) -> SparseMatrix:
    metadata = source.notes
    if "n_rows" not in metadata:
        raise ValueError(f"{source.path} holds no matrix with a known shape")
    return SparseMatrix(
        source.read().select(*CELL_KEY, "val"), metadata["n_rows"], metadata["n_cols"]
    )


def read_entries(source: Collection) -> DataFrame:
    """Return ``(row_no, col_no, val, document)`` for each row of a cell table or any document collection.

    A document's ``row``, ``col`` and ``val`` fields must be integers. An invalid field becomes null, and
    ``document`` then holds the stored row as JSON. The job fails if a value overflows 64 bits. It also fails if the
    collection is missing or has documents but no valid entry, which would otherwise be mistaken for a zero matrix.
    """
    is_schemaless_csv = source.format == "csv" and not source.version().schema
    stored_df = source.read(CELL_SCHEMA if is_schemaless_csv else None)
    column_types = dict(stored_df.dtypes)
    if all(column_types.get(name) in _INTEGER_TYPES for name in CELL_FIELDS):
        return stored_df.selectExpr(
            *(f"bigint({name}) AS {name}" for name in CELL_FIELDS),
            "string(NULL) AS document",
        )

    field_map = (
        parse_json_object(F.col("body"))
        if is_bulk_documents_schema(stored_df.schema)
        else fields_to_map(stored_df.columns)
    )
    parsed_df = repartition_small_input(stored_df).select(
        F.struct("*").alias("stored"), F.explode(F.array(field_map)).alias("members")
    )
    extracted_df = parsed_df.select(
        "stored",
        *(
            _integer_string_or_null(name).try_cast("bigint").alias(name)
            for name in CELL_KEY
        ),
        _integer_string_or_null("val").alias("val"),
    )
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in CELL_FIELDS)
    entries_df, metrics = materialize_with_metrics(
        extracted_df.selectExpr(
            *CELL_KEY,
            "bigint(val) AS val",
            f"IF({is_valid}, NULL, to_json(stored)) AS document",
        ),
        documents="count(*)",
        others="count(document)",
    )
    if 0 < metrics["documents"] == metrics["others"]:
        raise ValueError(
            f"{source.path} is no matrix: none of its documents has a whole row, col and val"
        )
    return entries_df


def _integer_string_or_null(column: str) -> Column:
    text = F.coalesce(F.col("members")[CELL_FIELDS[column]], F.col("members")[column])
    return F.when(text.rlike(r"\A-?[0-9]++\z"), text)
