"""Parsing and schema inference for documents stored as raw JSON text.

A bulk load keeps each ``body`` unchanged and declares no schema. The schema is instead inferred by aggregating over
the bodies. The only state is a few counts per field name, so it scales to any number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.functions.parsing import JSON_KINDS, parse_json_types, parse_json_object
from tallygrid.functions.sql import quoted
from tallygrid.operators.documents import MAX_COLUMNS, OTHER_FIELDS
from tallygrid.operators.skew import repartition_small_input

KEY_COLUMN = "doc_id"
BULK_DOCUMENTS_SCHEMA = "doc_id string, body string, doc_version bigint"


def is_bulk_documents_schema(schema: StructType) -> bool:
    return (
        ", ".join(
            f"{column.name} {column.dataType.simpleString()}" for column in schema
        )
        == BULK_DOCUMENTS_SCHEMA
    )


def parse_bodies_to_map(documents: DataFrame) -> DataFrame:
    """Parse each ``body`` into the ``OTHER_FIELDS`` map of strings, whose entries are profiled like columns."""
    return repartition_small_input(documents.select("body")).select(
        parse_json_object(F.col("body")).alias(OTHER_FIELDS)
    )


def field_types(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, field, docs, <kind>_docs..., type)`` for every field in the bodies that are JSON objects.

    ``docs`` counts the documents in which the field is not null. ``type`` is the narrowest SQL type that holds all
    its values: ``bigint``, ``double``, ``boolean`` or else ``string``. The counts show where JSON types conflict.
    """
    fields = repartition_small_input(documents).select(
        *by, F.explode(parse_json_types(F.col("body"))).alias("field", "kind")
    )
    counts = fields.groupBy(*by, "field").agg(
        F.expr("count_if(kind != 'null') AS docs"),
        *(F.expr(f"count_if(kind = '{kind}') AS {kind}_docs") for kind in JSON_KINDS),
    )
    type_expr = """CASE docs WHEN 0 THEN 'string' WHEN integer_docs THEN 'bigint'
                             WHEN integer_docs + number_docs THEN 'double' WHEN boolean_docs THEN 'boolean'
                             ELSE 'string' END"""
    return counts.withColumn("type", F.expr(type_expr))


def parse_bodies_to_columns(
    documents: DataFrame, typed: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, then the ``body`` fields as strings or, if ``typed``, cast to their :func:`field_types`.

    The ``MAX_COLUMNS`` most frequent fields each get a column. The rest go into the ``OTHER_FIELDS`` map, as does any
    field whose name differs from an earlier column's only in case, since Spark column names are case-insensitive.
    """
    top_fields = (
        field_types(documents)
        .orderBy(F.desc("docs"), "field")
        .select("field", "type")
        .take(MAX_COLUMNS + 1)
    )
    used_names = {name.lower() for name in (*keep, OTHER_FIELDS, "")}
    column_types = {}
    for name, sql_type in top_fields[:MAX_COLUMNS]:
        if name.lower() not in used_names:
            used_names.add(name.lower())
            column_types[name] = sql_type if typed else "string"
    field_map = F.col(OTHER_FIELDS)
    columns = [
        field_map[name].cast(sql_type).alias(name)
        for name, sql_type in column_types.items()
    ]
    if len(column_types) < max(len(top_fields), 1):
        columns.append(
            F.map_filter(
                field_map, lambda name, _: ~name.isin(list(column_types))
            ).alias(OTHER_FIELDS)
        )
    # Wrapping the result in explode() keeps Spark from re-parsing the body for each column.
    parsed = F.explode(F.array(parse_json_object(F.col("body")))).alias(OTHER_FIELDS)
    return (
        repartition_small_input(documents)
        .select(*map(quoted, keep), parsed)
        .select(*map(quoted, keep), *columns)
    )
