"""Keyed reads and writes on document collections.

A write log has the columns ``seq``, ``op``, ``body_json`` and the key. ``index`` upserts a full
document and ``update`` sets the non-null fields of its body. Writes are ordered by ``seq`` only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.parsing import parse_json_object
from tallygrid.functions.sql import literal, quoted
from tallygrid.operators.ordering import get_latest_per_key, with_running_aggregates
from tallygrid.operators.skew import lookup_join, repartition_small_input
from tallygrid.session import materialize

# If a collection has more distinct fields than this, the least common ones go in the OTHER_FIELDS map column.
MAX_COLUMNS = 200
OTHER_FIELDS = "_other_fields"
# A key column with this name holds the store's internal document id and is not a document field.
STORE_ID = "_id"

_IS_APPLIED = "outcome IN ('created', 'replaced', 'updated')"


def field_value_sql(columns: Sequence[str], field: str) -> str:
    """Return SQL that reads ``field`` from its dedicated column, or from ``OTHER_FIELDS`` if it has none."""
    if field in columns and field != OTHER_FIELDS:
        return quoted(field)
    if OTHER_FIELDS not in columns:
        raise ValueError(
            f"unknown fields {[field]}; the documents have {list(columns)}"
        )
    return f"{OTHER_FIELDS}[{literal(field)}]"


def fields_to_map(
    columns: Sequence[str], fields: Sequence[str] | None = None
) -> Column:
    """Build a string map of ``fields`` (all by default) for documents with the given columns.

    Including ``OTHER_FIELDS`` in ``fields`` selects every field without a dedicated column.
    """
    fields = columns if fields is None else fields
    named_fields = [
        name
        for name in fields
        if name != OTHER_FIELDS and (name in columns or OTHER_FIELDS not in fields)
    ]
    entries_sql = ", ".join(
        f"{literal(name)}, string({field_value_sql(columns, name)})"
        for name in named_fields
    )
    if OTHER_FIELDS not in fields:
        return F.expr(f"map({entries_sql})")
    return F.expr(
        f"map_concat(map({entries_sql}), nvl({OTHER_FIELDS}, map()))"
        if entries_sql
        else f"nvl({OTHER_FIELDS}, map())"
    )


def merge_maps(base: Column, updates: Column) -> Column:
    """Merge two maps, giving precedence to non-null values in ``updates``. Either map may be null."""
    return F.coalesce(
        F.map_zip_with(base, updates, lambda _, old, new: F.coalesce(new, old)),
        base,
        updates,
    )


def parse_writes(writes: DataFrame, key: str) -> DataFrame:
    """Add each write's ``body`` as a map (null unless it is a JSON object) and the ``reason`` to skip it, if any."""
    # A generator blocks predicate pushdown, so each body is parsed only once regardless of downstream use.
    parsed = repartition_small_input(writes, "seq").withColumn(
        "body", F.explode(F.array(parse_json_object(F.col("body_json"))))
    )
    reason = f"""CASE WHEN nvl({quoted(key)}, '') = '' THEN 'no_id'
                      WHEN body IS NULL THEN 'not_an_object'
                      WHEN nvl(op, '') NOT IN ('index', 'update') THEN 'unknown_op' END"""
    return parsed.withColumn("reason", F.expr(reason))


def get_skipped_writes(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").drop("body")


def get_latest_bodies(parsed: DataFrame, key: str) -> DataFrame:
    """Return ``(key, body)`` from the latest full-document write for each key."""
    return get_latest_per_key(
        parsed.filter("op = 'index' AND reason IS NULL"), [key], "seq", ["body"]
    )


def compact_writes(parsed: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Compact the writes for each key into the final values of ``fields``, plus ``is_whole`` and ``last_seq``.

    An ``index`` sets every field, possibly to null, so each field takes its value from the latest
    write that sets it. This is a plain aggregation: it needs no per-key sort, pre-aggregates hot
    keys before the shuffle, ignores duplicate rows and runs unchanged on a stream.
    """
    value_exprs = [f"body[{literal(name)}] AS _{i}" for i, name in enumerate(fields)]
    valid_writes = parsed.filter("reason IS NULL").selectExpr(
        quoted(key), "seq", "op = 'index' AS is_whole", *value_exprs
    )
    latest_values = [
        F.expr(
            f"max_by(_{i}, IF(is_whole OR _{i} IS NOT NULL, seq, NULL)) AS {quoted(name)}"
        )
        for i, name in enumerate(fields)
    ]
    return valid_writes.groupBy(quoted(key)).agg(
        *latest_values,
        F.expr("bool_or(is_whole) AS is_whole"),
        F.expr("max(seq) AS last_seq"),
    )


def outcomes(documents: DataFrame, parsed: DataFrame, key: str) -> DataFrame:
    """Return ``(key, seq, op, reason, was_stored, outcome)`` for each distinct write.

    The outcome is ``rejected``, ``created``, ``replaced``, ``updated`` or, for an update to a document
    that does not exist yet, ``missing``. ``was_stored`` is true if the document predates the log.
    """
    quoted_key = quoted(key)
    writes = materialize(parsed.select(quoted_key, "seq", "op", "reason").distinct())
    first_index_writes = writes.groupBy(quoted_key).agg(
        F.expr("min(IF(op = 'index' AND reason IS NULL, seq, NULL)) AS created")
    )
    key_states = first_index_writes.join(
        documents.selectExpr(quoted_key, "TRUE AS was_stored"), [key], "left"
    )
    outcome = """CASE WHEN reason IS NOT NULL THEN 'rejected'
                      WHEN was_stored OR seq > created THEN IF(op = 'index', 'replaced', 'updated')
                      WHEN seq = created THEN 'created'
                      ELSE 'missing' END"""
    classified = lookup_join(writes, key_states, [key], "left").withColumn(
        "outcome", F.expr(outcome)
    )
    return materialize(classified.drop("created"))


def resolve_versioned_writes(
    documents: DataFrame, parsed: DataFrame, key: str
) -> DataFrame:
    """Return ``(seq, key, outcome, doc_version)`` for each distinct write. Stored documents start at version 1."""
    quoted_key = quoted(key)
    with_counts = with_running_aggregates(
        outcomes(documents, parsed, key),
        [quoted_key],
        "seq",
        earlier=("sum", f"bigint({_IS_APPLIED})"),
    )
    version_sql = f"IF({_IS_APPLIED}, IF(was_stored, 2, 1) + nvl(earlier, 0), NULL) AS doc_version"
    return with_counts.selectExpr("seq", quoted_key, "outcome", version_sql)


def lookup_documents(documents: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return one row per distinct non-null id, with a ``found`` flag and the document's fields (null if not found)."""
    quoted_key = quoted(key)
    fields = [quoted(column) for column in documents.columns if column != key]
    requested_ids = (
        ids.select(quoted_key).filter(f"{quoted_key} IS NOT NULL").distinct()
    )
    joined = requested_ids.join(
        documents.selectExpr("*", "TRUE AS _found"), [key], "left"
    )
    return joined.selectExpr(quoted_key, "_found IS NOT NULL AS found", *fields)


def count_rows(df: DataFrame) -> DataFrame:
    """Return the number of documents, lines or cells as a single-row DataFrame."""
    return df.groupBy().count()


def preview_documents(documents: DataFrame, key: str, limit: int = 2) -> DataFrame:
    """Return the first ``limit`` documents by key, each with the collection size as ``total_docs``."""
    return (
        documents.orderBy(quoted(key))
        .limit(limit)
        .withColumn("total_docs", count_rows(documents).scalar())
    )
