"""Parse CSV records ``(file_id, record_no, csv_text)`` into keyed documents with string fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.parsing import has_valid_quoting, split_raw_cells, unquoted
from tallygrid.functions.sql import literal
from tallygrid.functions.text import lower_case
from tallygrid.operators.documents import MAX_COLUMNS, OTHER_FIELDS
from tallygrid.operators.ordering import get_latest_per_key
from tallygrid.operators.skew import lookup_join, materialize_unless_small

REJECTION_REASONS = ("malformed", "too_long", "no_id")
IS_REJECTED = "verdict NOT IN ('header', 'accepted')"

# A field's position in the header: a single position, or one per record length if the name is duplicated.
_FIELD_POSITIONS_SQL = """
    IF(size(array_remove(names, field)) + 1 >= size(names),
       array(int(array_position(names, field)) - 1),
       aggregate(names, array(-1), (shorter, name) ->
           array_append(shorter, IF(name = field, size(shorter) - 1, element_at(shorter, -1)))))"""
# Header names without a dedicated column, each with its position and the offset to its next occurrence (0 if none).
_OTHER_FIELD_POSITIONS_SQL = """
    filter(transform(names, (name, place) ->
               (name, place, array_position(slice(names, place + 2, size(names)), name) AS again)),
           other -> NOT array_contains({columns}, other.name))"""


def extract_file_headers(records: DataFrame, bare_quotes: bool = False) -> DataFrame:
    """Return ``(file_id, header_no, names)`` from each file's first record.

    ``names`` holds the lowercased field names, or null if the header is malformed.
    """
    first_records = records.groupBy("file_id").agg(
        F.expr("min(record_no) AS header_no"),
        F.expr("min_by(csv_text, record_no) AS header"),
    )
    tokenized = first_records.withColumn("header", lower_case("header")).withColumn(
        "cells", split_raw_cells("header", bare_quotes)
    )
    names = F.when(has_valid_quoting("header", "cells"), F.transform("cells", unquoted))
    return materialize_unless_small(
        tokenized.select("file_id", "header_no", names.alias("names"))
    )


def select_header_fields(
    headers: DataFrame, id_field: str, reserved: Sequence[str] = ()
) -> list[str]:
    """Return the column names for all loadable files, ordered by earliest header position.

    The ``MAX_COLUMNS`` most common names get dedicated columns. If there are more, or if a name is
    ``reserved``, the list ends with ``OTHER_FIELDS``.
    """
    valid_headers = headers.filter(f"array_contains(names, {literal(id_field)})")
    field_usage = valid_headers.selectExpr(
        "posexplode(names) AS (place, name)"
    ).groupBy("name")
    field_usage = field_usage.agg(
        F.min("place").alias("place"), F.count("*").alias("files")
    )
    top_fields = (
        field_usage.orderBy(F.desc("files"), "place", "name")
        .select("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    columns = [
        name
        for _, name in sorted(top_fields[:MAX_COLUMNS])
        if name not in (OTHER_FIELDS, *reserved)
    ]
    return columns if len(columns) == len(top_fields) else [*columns, OTHER_FIELDS]


def parse_records(
    records: DataFrame,
    headers: DataFrame,
    id_field: str,
    fields: Sequence[str] = (),
    bare_quotes: bool = False,
) -> DataFrame:
    """Parse each record into named fields using its file's header.

    Adds ``doc_id``, a ``doc`` struct of the id field and ``fields``, and a ``verdict``: ``header``,
    ``broken_header``, one of :data:`REJECTION_REASONS`, or ``accepted``. Fields missing from the header
    or from a short record are null. For duplicate names, the last cell present in the record is used.
    """
    columns = [
        id_field,
        *(name for name in fields if name not in (id_field, OTHER_FIELDS)),
    ]
    layout_exprs = [
        f"transform({literal(columns)}, field -> {_FIELD_POSITIONS_SQL}) AS places"
    ]
    field_positions = (f"places[{i}]" for i in range(len(columns)))
    cells = (
        F.expr(
            f"get(cells, get({positions}, least(size(cells), size({positions}) - 1)))"
        )
        for positions in field_positions
    )
    values = dict(zip(columns, map(unquoted, cells)))
    if OTHER_FIELDS in fields:
        layout_exprs.append(
            f"{_OTHER_FIELD_POSITIONS_SQL.format(columns=literal(columns))} AS others"
        )
        values[OTHER_FIELDS] = _other_fields(F.col("others"), F.col("cells"))

    layouts = headers.selectExpr(
        "file_id", "header_no", "array_size(names) AS width", *layout_exprs
    )
    with_layout = lookup_join(records, layouts, ["file_id"])
    # A generator blocks predicate pushdown, so each record is split only once regardless of downstream use.
    tokenized = with_layout.select(
        "*", F.explode(F.array(split_raw_cells("csv_text", bare_quotes))).alias("cells")
    )
    parsed = tokenized.withColumns(
        {
            "doc_id": values[id_field],
            "doc": F.struct(*(value.alias(name) for name, value in values.items())),
            "sound": has_valid_quoting("csv_text", "cells"),
        }
    )
    verdict_sql = """CASE WHEN record_no = header_no THEN nvl2(width, 'header', 'broken_header')
                      WHEN width IS NULL OR NOT sound THEN 'malformed'
                      WHEN size(cells) > width THEN 'too_long'
                      WHEN nvl(doc_id, '') = '' THEN 'no_id'
                      ELSE 'accepted' END AS verdict"""
    return parsed.selectExpr(*records.columns, "doc_id", "doc", verdict_sql)


def _other_fields(overflow_fields: Column, cells: Column) -> Column:
    def is_last_present(field: Column) -> Column:
        is_last = (field["again"] == 0) | (
            field["place"] + field["again"] >= F.size(cells)
        )
        return is_last & (field["place"] < F.size(cells))

    def to_map_entry(field: Column) -> Column:
        return F.struct(field["name"], unquoted(cells[field["place"]]))

    return F.map_from_entries(
        F.transform(F.filter(overflow_fields, is_last_present), to_map_entry)
    )


def get_latest_records(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the accepted record with the highest ``(file_id, record_no)`` for each id."""
    accepted = parsed.filter("verdict = 'accepted'").withColumn(
        "whole", F.struct(*columns)
    )
    return get_latest_per_key(
        accepted, ["doc_id"], "struct(file_id, record_no)", ["whole"]
    ).select("whole.*")


def build_load_audit(parsed: DataFrame) -> DataFrame:
    """Count the records in each file that were rejected (by reason), replaced by a later record, or loaded."""
    # A single aggregation computes two groupings: records by file and verdict, and accepted records
    # by id. Only one record per id is loaded, and it is attributed to the last file containing that id.
    grouping_sql = "stack(2, verdict, file_id, NULL, IF(verdict = 'accepted', 'loaded', NULL), NULL, doc_id)"
    groups = parsed.selectExpr(
        f"{grouping_sql} AS (verdict, of_file, of_id)", "file_id"
    ).groupBy("verdict", "of_file", "of_id")
    verdict_counts = groups.agg(
        F.expr("max(file_id) AS file_id"),
        F.expr("IF(verdict = 'loaded', 1, count(*)) AS count"),
    )
    file_counts = verdict_counts.groupBy("file_id").agg(
        *(
            F.expr(f"sum(IF(verdict = '{name}', count, 0)) AS {name}")
            for name in (*REJECTION_REASONS, "accepted", "loaded")
        )
    )
    total_sql = f"{' + '.join(REJECTION_REASONS)} + accepted AS records"
    return file_counts.selectExpr(
        "file_id",
        total_sql,
        *REJECTION_REASONS,
        "accepted - loaded AS replaced",
        "loaded",
    )
