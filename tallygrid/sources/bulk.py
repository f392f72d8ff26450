"""Bulk-load files for a document store: JSON lines that alternate between an action and a body."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.labels import cell_id
from tallygrid.functions.parsing import is_json_object, to_json_string
from tallygrid.functions.sql import let, quoted
from tallygrid.operators.bodies import is_bulk_documents_schema
from tallygrid.operators.documents import OTHER_FIELDS, STORE_ID, fields_to_map
from tallygrid.operators.skew import repartition_small_input
from tallygrid.sources.collection import Collection
from tallygrid.sources.text_files import SPLIT, read_numbered_lines, strip_line_endings

# Maximum number of documents per bulk request.
DOCUMENTS_PER_FILE = 5001

_ACTION = "index struct<_index: string, _type: string, _id: string>"
# Match an action line in the export format whose string values need no unescaping.
_PLAIN_TEXT = r'"[^"\\\x00-\x1f\x7f-\x{10ffff}]*+"'
_PLAIN_ACTION = rf'\A\{{"index":\{{"_index":{_PLAIN_TEXT},"_type":{_PLAIN_TEXT},"_id":{_PLAIN_TEXT}\}}\}}\z'
# Document type used when an action has no _type.
_DEFAULT_TYPE = "_doc"


def _build_action_line(index: str, doc_type: str, id_json: Column) -> Column:
    prefix = f'{{"index":{{"_index":{json.dumps(index)},"_type":{json.dumps(doc_type)},"_id":'
    return F.concat(F.lit(prefix), id_json, F.lit("}}")).alias("action_line")


def build_index_action(index: str, doc_type: str, key: str) -> Column:
    """Build the ``action_line`` that indexes a document, using the ``key`` column as its ID."""
    return _build_action_line(
        index, doc_type, to_json_string(F.col(quoted(key)).cast("string"))
    )


def documents_to_bulk_pairs(
    documents: DataFrame, index: str, doc_type: str, key: str
) -> DataFrame:
    """Return ``(action_line, body_line)`` per document, using ``key`` as the ID. Null fields are omitted.

    A stored JSON body is passed through unchanged, except that line breaks are replaced with spaces.
    """
    fields = [name for name in documents.columns if not name == key == STORE_ID]
    if is_bulk_documents_schema(documents.schema):
        body = F.regexp_replace("body", r"[\r\n]", " ")
    elif OTHER_FIELDS in fields:
        body = F.to_json(
            F.map_filter(fields_to_map(fields), lambda _, value: value.isNotNull())
        )
    else:
        body = F.to_json(F.struct(*map(quoted, fields)), {"ignoreNullFields": "true"})
    return repartition_small_input(documents).select(
        build_index_action(index, doc_type, key), body.alias("body_line")
    )


def cells_to_bulk_pairs(
    cells: DataFrame, index: str, doc_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keep, action_line, body_line)`` per matrix cell, using its coordinates as the ID.

    All values are numeric, so no JSON serializer is needed.
    """
    action = _build_action_line(
        index, doc_type, F.concat(F.lit('"'), cell_id(), F.lit('"'))
    )
    body = F.expr(
        """concat('{"row":', row_no, ',"col":', col_no, ',"val":', nvl(string(val), 'null'), '}')"""
    )
    return repartition_small_input(cells).select(*keep, action, body.alias("body_line"))


def write_bulk(
    pairs: DataFrame, target: Collection, documents_per_file: int = DOCUMENTS_PER_FILE
) -> None:
    """Overwrite ``target`` with bulk files. Each pair is written as one record, so it is never split across files."""
    options = {
        **target.options,
        "maxRecordsPerFile": str(documents_per_file),
        "lineSep": "\n",
    }
    text_target = Collection(target.spark, target.path, "text", options)
    text_target.replace(
        pairs.select(F.concat_ws("\n", "action_line", "body_line").alias("value"))
    )


def read_bulk(source: Collection) -> DataFrame:
    """Return ``(doc_id, action_line, body_line)`` per document. Each file holds one bulk request and is read whole."""
    files = Collection(source.spark, source.path, "text", {"wholetext": "true"}).read(
        "value string"
    )
    pair_sql = "(lines[at] AS action_line, lines[at + 1] AS body_line)"
    pairs = files.select(F.split("value", "\n").alias("lines")).selectExpr(
        f"inline(transform(IF(size(lines) > 1, sequence(0, size(lines) - 2, 2), NULL), at -> {pair_sql}))"
    )
    action = F.col("action_line")
    fast_path_id = F.substring_index(F.substring_index(action, '"_id":"', -1), '"', 1)
    use_fast_path = action.contains('"_id":"') & ~action.contains("\\")
    return pairs.select(
        F.when(use_fast_path, fast_path_id)
        .otherwise(F.get_json_object(action, "$.index._id"))
        .alias("doc_id"),
        "*",
    )


def read_bulk_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read bulk files of any size as ``(file_id, line_no, action_line, body, collection, doc_id, reason)`` per pair.

    ``line_no`` is the action's line number. ``reason`` is the validation error, or null for a valid pair.
    Lines are paired within their input split, so at most two lines per split are shuffled.
    """
    lines = read_numbered_lines(spark, folder).withColumn(
        "action_no", F.expr("line_no - 1 + line_no % 2")
    )
    spans_splits = F.expr("action_no < from_line OR action_no = to_line")
    pairs = _pair_bulk_lines(lines.filter(~spans_splits), SPLIT).union(
        _pair_bulk_lines(lines.filter(spans_splits), ["file_id"])
    )
    collection = F.expr(
        f"concat(action._index, '/', nvl(action._type, '{_DEFAULT_TYPE}'))"
    )
    parsed_pairs = pairs.withColumn(
        "action", F.explode(F.array(_parse_index_action(F.col("action_line"))))
    ).withColumns({"collection": collection, "doc_id": F.col("action._id")})
    reason = (
        F.when(F.col("action").isNull(), "unknown_action")
        .when(F.col("collection").isNull(), "no_index")
        .when(F.expr("nvl(doc_id, '') = ''"), "no_id")
        .when(~is_json_object(F.col("body")), "not_an_object")
    )
    columns = (
        "file_id",
        F.col("action_no").alias("line_no"),
        "action_line",
        "body",
        "collection",
        "doc_id",
    )
    return parsed_pairs.select(*columns, reason.alias("reason"))


def _parse_index_action(line: Column) -> Column:
    """Parse an ``index`` action into an ``(_index, _type, _id)`` struct, or null for any other line.

    Lines in the standard export format take a fast path that skips the JSON parser.
    """

    def build_action_struct(tokens: Column) -> Column:
        return F.struct(
            tokens[5].alias("_index"), tokens[9].alias("_type"), tokens[13].alias("_id")
        )

    fast_path = F.when(
        line.rlike(_PLAIN_ACTION), let(F.split(line, '"'), build_action_struct)
    )
    return fast_path.when(is_json_object(line), F.from_json(line, _ACTION)["index"])


def _pair_bulk_lines(lines: DataFrame, within: Sequence[str]) -> DataFrame:
    grouped_lines = lines.withColumn("text", strip_line_endings()).groupBy(
        *within, "action_no"
    )
    return grouped_lines.agg(
        F.expr("max(IF(line_no = action_no, text, NULL)) AS action_line"),
        F.expr("max(IF(line_no > action_no, text, NULL)) AS body"),
    ).select("file_id", "action_no", "action_line", "body")
