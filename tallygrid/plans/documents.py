"""Write, patch and fetch jobs for keyed collections, whose cost scales with the shards they touch.

Each job rewrites only the shards that contain changed documents and commits them atomically. An interrupted job
therefore leaves the previous version readable and is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.sql import create_literal_df, quoted
from tallygrid.operators import documents as docs
from tallygrid.operators import merging, patches
from tallygrid.operators.bodies import is_bulk_documents_schema
from tallygrid.operators.ordering import with_position
from tallygrid.operators.skew import lookup_join
from tallygrid.session import materialize, materialize_with_metrics, run_in_parallel
from tallygrid.sources.collection import Collection, MergeSpec, Part, Store
from tallygrid.sources.keyed import KeyedCollection
from tallygrid.sources.merged_table import MergedTable, has_batch, compact_if_needed
from tallygrid.sources.tables import (
    PASSENGER_KEY,
    SCHEMAS,
    read_table,
    table_collection,
)

Key = str | Sequence[str] | None

_FETCH_RESULT_SCHEMA = "batch_no int, doc_id string, found boolean, fields array<string>, vals array<string>"


def store_documents(
    documents: DataFrame, target: Collection, key: str, shards: int
) -> None:
    """Overwrite ``target`` with documents, copying ``key`` as the store id. Later writes may still set that field."""
    keyed_df = documents.select(
        F.col(quoted(key)).cast("string").alias(docs.STORE_ID), "*"
    )
    target.replace(keyed_df, shards, [docs.STORE_ID])


def write(
    target: Collection, writes: DataFrame, key: Key = None, batch: int | None = None
) -> None:
    """Apply a batch of ``index`` and ``update`` writes in ``seq`` order, preserving every field of the JSON body.

    ``key`` defaults to the key the collection was stored with. Skipped writes and updates to unknown
    documents are quarantined. Batches with increasing ``batch`` numbers are idempotent and append to the
    quarantine; an unnumbered batch overwrites the quarantine.
    """
    if batch is None or not has_batch(target, batch):
        keyed = KeyedCollection(target, key)
        prepared_df = merging.prepare_writes(writes, keyed.id, keyed.schema, keyed.key)
        _, shards, merged_part, rejected_part = _stage_merge(keyed, prepared_df)
        _publish(
            keyed,
            shards,
            merged_part,
            rejected_part,
            {} if batch is None else {"batch": batch},
        )


def upsert(target: Collection, writes: DataFrame, key: Key = None) -> DataFrame:
    """Upsert a batch's full-document (``index``) writes into ``target`` and return the stored documents."""
    write(target, writes.filter("op = 'index'"), key)
    return target.read()


def replay(target: Collection, writes: DataFrame, key: Key = None) -> DataFrame:
    """Apply the unprocessed entries of a write log to ``target`` and return the stored documents.

    The result matches applying all writes in ``seq`` order, regardless of batch boundaries, late arrivals or
    duplicates. To guarantee this, a journal records each write's ``seq`` and each update's body, and each batch
    is classified together with earlier writes to the same keys. Only the batch is appended to the journal. An update
    quarantined because its document was missing takes effect if the write that created the document arrives late.
    """
    keyed = KeyedCollection(target, key)
    metadata = target.notes
    batch_marker = {"replays": metadata.get("replays", 0) + 1}
    prepared_df = merging.prepare_writes(
        writes, keyed.id, keyed.schema, keyed.key
    ).withColumn("is_new", F.lit(True))
    journal_schema = (
        _build_journal_entries(prepared_df, batch_marker["replays"])
        .schema.toNullable()
        .toDDL()
    )
    journal = MergedTable.of_latest(
        target.sibling("journal"), journal_schema, ["id", "seq"], "replay"
    ).bucketed_by("id")
    if "replays" in metadata:
        journal_df = journal.changes(within=writes.select(keyed.id).distinct()).filter(
            f"replay <= {metadata['replays']}"
        )
        prepared_df = _with_history(prepared_df, materialize(journal_df))

    classified_df, shards, merged_part, rejected_part = _stage_merge(keyed, prepared_df)
    journal_part = journal.stage(
        _build_journal_entries(classified_df.filter("is_new"), batch_marker["replays"]),
        last_seq="max(seq)",
    )
    if journal_part.figures["last_seq"] is not None:
        _append_idempotently(
            journal.collection, journal_part, batch_marker, journal.folding
        )
        last_seq = max(
            journal_part.figures["last_seq"],
            metadata.get("last_seq", journal_part.figures["last_seq"]),
        )
        _publish(
            keyed, shards, merged_part, rejected_part, batch_marker, last_seq=last_seq
        )
        compact_if_needed(journal.collection)
    return target.read()


def _build_journal_entries(writes: DataFrame, replay_no: int) -> DataFrame:
    """Build journal rows, omitting ``index`` bodies because the stored document already reflects the latest one."""
    return writes.selectExpr(
        "id",
        "seq",
        "op",
        "IF(op = 'update', body, NULL) AS body",
        "nullif(reason, 'unknown_document') AS reason",
        "created",
        f"{replay_no}L AS replay",
    )


def _with_history(prepared_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Return the writes not yet in ``journal_df``, unioned with the journaled writes to the same keys."""
    new_writes_df = materialize(prepared_df.join(journal_df, "seq", "left_anti"))
    history_df = lookup_join(
        journal_df, new_writes_df.select("id").distinct(), ["id"], "left_semi"
    )
    return new_writes_df.unionByName(
        history_df.select("id", "seq", "op", "body", "reason", "created"),
        allowMissingColumns=True,
    )


def _stage_merge(
    keyed: KeyedCollection, prepared_df: DataFrame
) -> tuple[DataFrame, list[int], Part, Part]:
    """Stage a merge and return the classified writes, changed shard ids, rewritten shards and rejected writes."""
    prepared_df, write_metrics = materialize_with_metrics(
        prepared_df, shards=keyed.shards_figure("reason IS NULL")
    )
    histories_df, change_metrics = materialize_with_metrics(
        merging.summarize_key_histories(
            prepared_df, keyed.read(write_metrics["shards"]).select(keyed.id)
        ),
        shards=keyed.shards_figure("was_stored OR first_index IS NOT NULL"),
    )
    classified_df = merging.classify_writes(prepared_df, histories_df)
    shards = change_metrics["shards"]
    rejected_df = _flatten_with_reason(
        classified_df.filter("reason IS NOT NULL AND write IS NOT NULL"), "write"
    )
    merged_part, rejected_part = run_in_parallel(
        prepared_df.sparkSession,
        lambda: keyed.stage(
            merging.merge_writes(keyed.read(shards), classified_df, keyed.id, keyed.key)
        ),
        lambda: keyed.collection.quarantine.stage(rejected_df),
    )
    return classified_df, shards, merged_part, rejected_part


def patch(
    target: Collection,
    changes: DataFrame,
    key: Key = None,
    fields: Sequence[str] | None = None,
    order: str = "seq",
    batch: int | None = None,
) -> None:
    """Update each of ``fields`` in the stored records to its last non-null value in ``changes``, sorted by ``order``.

    ``fields`` defaults to all other columns, and fields missing from the records are added. A patch with no matching
    record, a null ``order`` or a value incompatible with its column type is skipped and quarantined with the
    rejection reason. ``key`` and ``batch`` work as in :func:`write`.
    """
    if batch is not None and has_batch(target, batch):
        return
    keyed = KeyedCollection(target, key)
    fields = fields or [
        name for name in changes.columns if name not in (*keyed.key, order)
    ]
    if set(fields) & set(keyed.key):
        raise ValueError(f"a patch cannot change the key {keyed.key}")
    if is_bulk_documents_schema(keyed.schema):
        body = F.to_json(F.struct(*map(quoted, fields))).alias("body_json")
        update_cols = (
            F.col(quoted(order)).alias("seq"),
            F.lit("update").alias("op"),
            body,
        )
        return write(target, changes.select(*keyed.key, *update_cols), key, batch)

    rejection_reason = patches.get_rejection_reason(
        changes, fields, order, keyed.schema
    )
    valid_df = changes.filter(rejection_reason.isNull())
    compacted_df, patch_metrics = materialize_with_metrics(
        patches.compact_patches(valid_df, keyed.id, fields, order),
        shards=keyed.shards_figure(),
    )
    matched_df = (
        keyed.read(patch_metrics["shards"])
        .select(keyed.id)
        .join(compacted_df, "id", "left_semi")
    )
    existing_ids_df, change_metrics = materialize_with_metrics(
        matched_df, shards=keyed.shards_figure()
    )
    incoming_df = valid_df.select(
        keyed.id, F.col(quoted(order)).alias("order"), F.struct("*").alias("patch")
    )
    unmatched_df = lookup_join(
        incoming_df, existing_ids_df, ["id"], "left_anti"
    ).selectExpr("patch", "'unknown_document' AS reason")
    rejected_df = unmatched_df.union(
        changes.filter(rejection_reason.isNotNull()).select(
            F.struct("*"), rejection_reason
        )
    )
    merged_part, rejected_part = run_in_parallel(
        target.spark,
        lambda: keyed.stage(
            patches.apply_compacted_patches(
                keyed.read(change_metrics["shards"]), compacted_df, keyed.id
            )
        ),
        lambda: target.quarantine.stage(_flatten_with_reason(rejected_df, "patch")),
    )
    _publish(
        keyed,
        change_metrics["shards"],
        merged_part,
        rejected_part,
        {} if batch is None else {"batch": batch},
    )


def _flatten_with_reason(rejected_df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten ``struct_col`` and append ``reason``, prefixed with underscores as needed to avoid a name collision."""
    existing_names = {
        field.lower() for field in rejected_df.schema[struct_col].dataType.names
    }
    reason_col = "reason"
    while reason_col in existing_names:
        reason_col = f"_{reason_col}"
    return rejected_df.select(f"{struct_col}.*", F.col("reason").alias(reason_col))


def _publish(
    keyed: KeyedCollection,
    shards: Sequence[int],
    merged_part: Part,
    rejected_part: Part,
    batch_marker: dict[str, int],
    **metadata: Any,
) -> None:
    """Commit both parts. The quarantine is compacted last, once no retry can need to replace this batch's part."""
    quarantine = keyed.collection.quarantine
    _append_idempotently(quarantine, rejected_part, batch_marker)
    keyed.replace(shards, merged_part, **batch_marker, **metadata)
    compact_if_needed(quarantine)


def _append_idempotently(
    target: Collection,
    part: Part,
    batch_marker: dict[str, int],
    merge_spec: MergeSpec | None = None,
) -> None:
    """Append a batch's rows, replacing any left by an interrupted attempt. With an empty marker, overwrite all rows."""
    is_retry = target.notes.get("attempt") == batch_marker
    target.commit(
        part,
        0 if not batch_marker else -1 if is_retry else None,
        merge_spec,
        attempt=batch_marker,
    )


def fetch_fields(source: Collection, keys: DataFrame, key: Key = None) -> DataFrame:
    """Return ``(doc_id, found, fields, vals)`` per key, with the document's sorted field names and their values."""
    keyed = KeyedCollection(source, key)
    fetched_df = keyed.fetch(keys).select(
        F.struct("doc_id", "found").alias("_answer"), "doc.*"
    )
    entries = F.sort_array(
        F.map_entries(F.map_filter(keyed.fields(), lambda _, value: value.isNotNull()))
    )
    entries_df = fetched_df.select(
        "_answer.*", F.when(F.col("_answer.found"), entries).alias("entries")
    )
    return entries_df.selectExpr(
        "doc_id", "found", "entries.key AS fields", "entries.value AS vals"
    )


def _clone_passenger_collection(spark: SparkSession, data_dir: str) -> Collection:
    target = Store.scratch(spark).collection("passengers/passenger")
    return target.clone_from(
        table_collection(spark, data_dir, "passengers"), SCHEMAS["passengers"]
    )


def upsert_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers after upserting the latest full-document write for each id."""
    writes = read_table(spark, data_dir, "passenger_writes")
    return upsert(
        _clone_passenger_collection(spark, data_dir), writes, PASSENGER_KEY
    ).drop(docs.OTHER_FIELDS)


def replay_passenger_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers after replaying the entire log of full-document writes and partial updates."""
    writes = read_table(spark, data_dir, "passenger_writes")
    return replay(
        _clone_passenger_collection(spark, data_dir), writes, PASSENGER_KEY
    ).drop(docs.OTHER_FIELDS)


def write_and_fetch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply writes to a sharded collection in batches, fetching the referenced documents after each batch.

    The first batch has nine writes, and each subsequent batch is ten times the size of the previous one.
    """
    target = Store.scratch(spark).collection("passengers/passenger")
    store_documents(
        read_table(spark, data_dir, "passengers"), target, PASSENGER_KEY, shards=32
    )
    writes = read_table(spark, data_dir, "passenger_writes").withColumnRenamed(
        PASSENGER_KEY, docs.STORE_ID
    )
    positions_df = with_position(writes.select("seq").distinct(), ["seq"])
    batch_ranges = (
        positions_df.groupBy(F.expr("length(string(position))"))
        .agg(F.min("seq"), F.max("seq"))
        .collect()
    )
    result_dfs = [create_literal_df(spark, [], _FETCH_RESULT_SCHEMA)]
    for batch_no, min_seq, max_seq in sorted(batch_ranges):
        batch_df = writes.filter(F.col("seq").between(min_seq, max_seq))
        write(target, batch_df, batch=batch_no)
        fetched_df = fetch_fields(target, batch_df.filter(F.col(docs.STORE_ID) != ""))
        result_dfs.append(
            materialize(fetched_df.select(F.lit(batch_no).alias("batch_no"), "*"))
        )
    return reduce(DataFrame.union, result_dfs)


def write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each passenger write and the resulting document version."""
    parsed_df = docs.parse_writes(
        read_table(spark, data_dir, "passenger_writes"), PASSENGER_KEY
    )
    return docs.resolve_versioned_writes(
        read_table(spark, data_dir, "passengers"), parsed_df, PASSENGER_KEY
    )


def lookup_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored document, if any, for every id in the write log."""
    return docs.lookup_documents(
        read_table(spark, data_dir, "passengers"),
        read_table(spark, data_dir, "passenger_writes"),
        PASSENGER_KEY,
    )


def peek_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two passengers by id and the total document count, as a post-load sanity check."""
    return docs.preview_documents(
        read_table(spark, data_dir, "passengers"), PASSENGER_KEY
    )
