"""Merge keyed writes into documents with an arbitrary number of fields.

Writes are never sorted per key. Only the latest ``index`` write for each key is kept, and subsequent ``update``
writes are compacted to the latest value per key and member. Both steps are ordinary aggregations, so hot keys are
partially aggregated before the shuffle, and no row ever collects more than one final document.

Key columns are packed into the ``id`` struct, so keys can have any column names, types and number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType, StructType

from tallygrid.functions.parsing import parse_raw_json_members, to_json_object
from tallygrid.operators.bodies import KEY_COLUMN, is_bulk_documents_schema
from tallygrid.operators.documents import (
    OTHER_FIELDS,
    STORE_ID,
    merge_maps,
    parse_writes,
)
from tallygrid.operators.skew import fits_broadcast, lookup_join
from tallygrid.session import materialize, materialize_with_metrics


def prepare_writes(
    writes: DataFrame, id_col: Column, schema: StructType, key_cols: Sequence[str]
) -> DataFrame:
    """Parse a write log and validate it against the document schema.

    Returns ``(id, seq, op, body, text, reason, created, write)`` for each write. ``body`` holds the non-null
    members. ``reason`` is the rejection reason; ``wrong_type`` means a member cannot be parsed as its column's type.
    ``write`` is the original log row, retained for writes that may need to be quarantined.
    """
    keyed_writes = writes.select(
        id_col, "seq", "op", "body_json", F.struct("*").alias("write")
    )
    min_key_part = F.sort_array(
        F.array(*(F.col("id")[name].cast("string") for name in key_cols))
    )[0]
    parsed = parse_writes(keyed_writes.withColumn("id_part", min_key_part), "id_part")
    body = F.col("body")
    reason = F.when(F.isnotnull("reason"), F.col("reason")).when(
        F.isnull("seq"), "no_seq"
    )
    if is_bulk_documents_schema(schema):
        body = parse_raw_json_members(F.col("body_json"))
        text = F.col("body_json")
    else:
        text = F.lit(None).cast("string")
        for name, data_type in _get_field_types(schema, key_cols).items():
            if not isinstance(data_type, StringType):
                reason = reason.when(
                    body[name].isNotNull()
                    & _parse_as_type(body[name], data_type).isNull(),
                    "wrong_type",
                )
    return parsed.select(
        "id",
        "seq",
        "op",
        F.map_filter(body, lambda _, value: value.isNotNull()).alias("body"),
        text.alias("text"),
        reason.alias("reason"),
        F.lit(False).alias("created"),
        F.when(reason.isNotNull() | (F.col("op") == "update"), F.col("write")).alias(
            "write"
        ),
    )


def summarize_key_histories(
    prepared_writes: DataFrame, stored_ids: DataFrame
) -> DataFrame:
    """Return ``(id, first_index, last_index, was_stored)`` for each key with a valid write.

    ``first_index`` and ``last_index`` are the ``seq`` values of the key's first and last ``index`` writes.
    ``was_stored`` indicates whether the document predates these writes. It is false if one of them was already
    applied and ``created`` the document. For a small batch, only the matching stored ids are shuffled.
    """
    writes_by_key = prepared_writes.filter("reason IS NULL").groupBy("id")
    index_bounds = writes_by_key.agg(
        F.expr("min(IF(op = 'index', seq, NULL)) AS first_index"),
        F.expr("max(IF(op = 'index', seq, NULL)) AS last_index"),
        F.expr("bool_or(created) AS created"),
    )
    if fits_broadcast(prepared_writes):
        stored_ids = stored_ids.join(
            F.broadcast(prepared_writes.select("id")), "id", "left_semi"
        )
    histories = index_bounds.join(
        stored_ids.selectExpr("id", "TRUE AS is_stored").distinct(), "id", "left"
    )
    return histories.selectExpr(
        "id",
        "first_index",
        "last_index",
        "is_stored IS NOT NULL AND NOT created AS was_stored",
    )


def classify_writes(prepared_writes: DataFrame, histories: DataFrame) -> DataFrame:
    """Flag writes that create a document, and reject updates that precede its creation as ``unknown_document``."""
    exists_sql = "was_stored OR seq >= first_index"
    return lookup_join(prepared_writes, histories, ["id"], "left").withColumns(
        {
            "reason": F.expr(
                f"nvl(reason, IF({exists_sql}, NULL, 'unknown_document'))"
            ),
            "created": F.expr("nvl(seq = first_index AND NOT was_stored, FALSE)"),
        }
    )


def compact_writes(classified_writes: DataFrame) -> DataFrame:
    """Return ``(id, body, text, changes)`` per key: the latest ``index`` write, if any, and members updated since."""
    effective_writes = classified_writes.filter(
        "reason IS NULL AND nvl(seq >= last_index, TRUE)"
    )
    updates = effective_writes.filter("op = 'update'").selectExpr(
        "id", "seq", "explode(body) AS (name, val)"
    )
    latest_members = updates.groupBy("id", "name").agg(
        F.expr("struct(name, max_by(val, seq)) AS member")
    )
    index_writes = effective_writes.filter("op = 'index'").select("id", "body", "text")
    return (
        index_writes.unionByName(latest_members.drop("name"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.any_value("body", True).alias("body"),
            F.any_value("text", True).alias("text"),
            F.map_from_entries(F.sort_array(F.collect_list("member"))).alias("changes"),
        )
    )


def merge_writes(
    documents: DataFrame,
    classified_writes: DataFrame,
    id_col: Column,
    key_cols: Sequence[str],
) -> DataFrame:
    """Upsert writes into the documents. A batch known to be small is broadcast to avoid shuffling the documents."""
    stored_docs = documents.select(id_col, F.struct("*").alias("doc"))
    if is_bulk_documents_schema(documents.schema):
        return _merge_bodies(stored_docs, classified_writes)
    return _merge_fields(stored_docs, classified_writes, documents.schema, key_cols)


def _merge_fields(
    stored_docs: DataFrame,
    classified_writes: DataFrame,
    schema: StructType,
    key_cols: Sequence[str],
) -> DataFrame:
    """Merge members into their columns, or into ``OTHER_FIELDS`` if they have none. Key columns are never overwritten."""
    field_types = _get_field_types(schema, key_cols)
    column_fields = [*field_types, *(name for name in key_cols if name != STORE_ID)]
    compacted = compact_writes(classified_writes).withColumn(
        "members", merge_maps(F.col("body"), F.col("changes"))
    )
    compacted, metrics = materialize_with_metrics(
        compacted.select(
            "id",
            F.isnotnull("body").alias("is_whole"),
            F.map_filter("members", lambda name, _: name.isin(list(field_types))).alias(
                "own"
            ),
            F.map_filter("members", lambda name, _: ~name.isin(column_fields)).alias(
                "others"
            ),
        ),
        others="count_if(size(others) > 0)",
    )
    retained_docs = stored_docs.join(compacted, "id", "left").filter(
        "is_whole IS NOT TRUE"
    )
    doc, field_updates = F.col("doc"), F.col("own")
    output_cols = {
        name: F.coalesce(_parse_as_type(field_updates[name], data_type), doc[name])
        for name, data_type in field_types.items()
    }
    output_cols |= {name: F.col("id")[name] for name in key_cols}
    if OTHER_FIELDS in schema.names:
        output_cols[OTHER_FIELDS] = merge_maps(doc[OTHER_FIELDS], F.col("others"))
    elif metrics["others"]:
        output_cols[OTHER_FIELDS] = F.col("others")
    merged = retained_docs.unionByName(
        compacted.filter("is_whole"), allowMissingColumns=True
    )
    return merged.select(
        *(
            output_cols[name].alias(name)
            for name in dict.fromkeys([*schema.names, *output_cols])
        )
    )


def _merge_bodies(stored_docs: DataFrame, classified_writes: DataFrame) -> DataFrame:
    """Merge writes into JSON bodies, which stay verbatim until updated. Each applied write increments the version."""
    applied_by_key = classified_writes.filter(
        "reason IS NULL AND text IS NOT NULL"
    ).groupBy("id")
    compacted = materialize(
        compact_writes(classified_writes).join(
            applied_by_key.agg(F.count_distinct("seq").alias("writes")), "id", "full"
        )
    )
    body = F.coalesce("text", "doc.body")
    updated_body = to_json_object(
        merge_maps(parse_raw_json_members(body), F.col("changes"))
    )
    inserts = compacted.join(stored_docs.select("id"), "id", "left_anti")
    merged = stored_docs.join(compacted, "id", "left").unionByName(
        inserts, allowMissingColumns=True
    )
    return merged.select(
        F.col("id")[KEY_COLUMN].alias(KEY_COLUMN),
        F.when(F.size("changes") > 0, updated_body).otherwise(body).alias("body"),
        F.expr("nvl(doc.doc_version, 0) + nvl(writes, 0) AS doc_version"),
    )


def _get_field_types(
    schema: StructType, key_cols: Sequence[str]
) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in schema
        if field.name not in (*key_cols, OTHER_FIELDS)
    }


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    return (
        text.try_cast(data_type)
        if isinstance(data_type, AtomicType)
        else F.from_json(text, data_type)
    )
