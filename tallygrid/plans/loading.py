"""Jobs that load CSV and bulk files into collections, copy collections and export them as bulk files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators import bodies, csv_records, profiling
from tallygrid.operators.documents import STORE_ID
from tallygrid.operators.matrix import filter_valid_cells
from tallygrid.operators.skew import repartition_small_input
from tallygrid.session import materialize, materialize_with_metrics, run_in_parallel
from tallygrid.sources.bulk import (
    cells_to_bulk_pairs,
    documents_to_bulk_pairs,
    read_bulk,
    read_bulk_folder,
    write_bulk,
)
from tallygrid.sources.collection import Collection, Part, Store
from tallygrid.sources.csv_files import RECORD, CsvFiles, read_csv_files
from tallygrid.sources.files import Folder, safe_name, safe_name_column
from tallygrid.sources.keyed import KeyedCollection
from tallygrid.sources.merged_table import compact_if_needed
from tallygrid.sources.sharding import SHARD_COLUMN, Sharding
from tallygrid.sources.tables import (
    PASSENGER_FIELDS,
    PASSENGER_KEY,
    SCHEMAS,
    read_table,
    table_collection,
)

log = logging.getLogger(__name__)

BULK_QUARANTINE = "bulk-rejected"

_LINE_COUNT = "_line_count"


def load_csv(
    files: CsvFiles,
    target: Collection,
    id_field: str,
    fields: Sequence[str] | None = None,
    shards: int = 1,
    origin: str | None = None,
    **metadata: str,
) -> DataFrame:
    """Overwrite ``target`` with the documents in CSV files and return the stored documents.

    ``fields`` defaults to every name in the headers. ``origin`` optionally names a lineage column holding each
    document's source file and record number. Every line of a rejected record goes to the target's quarantine, and the
    ``lines`` metadata entry counts all lines as ``header``, ``loaded``, ``replaced`` or ``quarantined``.
    """
    id_field, lineage_cols = id_field.lower(), [origin] if origin else []
    headers = csv_records.extract_file_headers(files.records, files.bare_quotes)
    if fields is None:
        fields = csv_records.select_header_fields(
            headers, id_field, reserved=[*lineage_cols, _LINE_COUNT, SHARD_COLUMN]
        )
    parsed_df = csv_records.parse_records(
        files.spread_records(), headers, id_field, fields, files.bare_quotes
    )
    parsed_df, line_counts = materialize_with_metrics(
        parsed_df.withColumn(
            "csv_text", F.expr(f"IF({csv_records.IS_REJECTED}, csv_text, NULL)")
        ),
        header="nvl(sum(IF(verdict = 'header', line_count, 0)), 0)",
        accepted="nvl(sum(IF(verdict = 'accepted', line_count, 0)), 0)",
    )
    latest_df = csv_records.get_latest_records(
        parsed_df, [*RECORD, "line_count", "doc"]
    )
    audit_cols = [
        F.col("line_count").alias(_LINE_COUNT),
        *(F.struct(*RECORD).alias(name) for name in lineage_cols),
    ]

    def stage_accepted() -> Part:
        metric_exprs = {"loaded": f"nvl(sum({_LINE_COUNT}), 0)"}
        return target.stage(
            latest_df.select("doc.*", *audit_cols),
            shards,
            [id_field],
            metric_exprs,
            unstored=[_LINE_COUNT],
        )

    def stage_rejected() -> Part:
        rejected_df = parsed_df.filter(csv_records.IS_REJECTED).withColumnRenamed(
            "verdict", "reason"
        )
        return target.quarantine.stage(
            files.lines_of(rejected_df), figures={"quarantined": "count(*)"}
        )

    accepted_part, rejected_part = run_in_parallel(
        target.spark, stage_accepted, stage_rejected
    )
    line_counts |= accepted_part.figures | rejected_part.figures
    line_counts["replaced"] = line_counts.pop("accepted") - line_counts["loaded"]
    log.info("lines read into %s: %s", target.path, line_counts)
    target.quarantine.commit(rejected_part)
    target.commit(accepted_part, lines=line_counts, **metadata)
    return target.read()


def load_csv_folder(
    folder: str,
    target: Collection,
    id_field: str,
    shards: int = 1,
    bare_quotes: bool = False,
    origin: str | None = None,
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Overwrite ``target`` with the documents in a folder of CSV files of any size, each with a header row.

    With ``bare_quotes``, a quote inside an unquoted field is a literal character instead of a parse error.
    Each record becomes one row, and a task must hold several copies of it in memory. Record size is unlimited
    unless ``max_record_bytes`` is set, in which case larger records are quarantined as ``too_large``.
    """
    files = read_csv_files(target.spark, folder, bare_quotes, max_record_bytes)
    return load_csv(files, target, id_field, shards=shards, origin=origin)


def load_bulk_folder(
    folder: str, store: Store, shards: int = 1, load_id: str | None = None
) -> Iterator[tuple[str, int]]:
    """Load bulk files into the collections named by their actions; return each collection's name and document count.

    Files are applied in filename order. Each document keeps its latest body, and its version counts its accepted
    writes across all loads. Rejected action/body pairs are appended to the ``bulk-rejected`` collection.

    One Spark job stages all documents, in ``shards`` shards per collection. New collections are then committed
    directly, while existing ones rewrite the affected shards. A load interrupted between collections can be retried
    with the same ``load_id`` and skips the completed ones. Names are streamed to the driver, never collected.
    """
    pairs_df = materialize(read_bulk_folder(store.spark, folder))
    accepted_df = pairs_df.filter("reason IS NULL")
    sharding = Sharding([bodies.KEY_COLUMN], shards)
    collection_names_df = materialize(
        accepted_df.select("collection").distinct().orderBy("collection")
    )

    def iter_targets() -> Iterator[tuple[str, Collection]]:
        return (
            (name, Collection(store.spark, store.inside(name)))
            for (name,) in collection_names_df.toLocalIterator()
        )

    def is_pending(target: Collection) -> bool:
        return load_id is None or target.notes.get("load_id") != load_id

    for name, target in iter_targets():
        if target.exists() and not bodies.is_bulk_documents_schema(
            target.read().schema
        ):
            raise ValueError(
                f"the collection {name} was not filled from bulk files and would be overwritten"
            )
    documents = accepted_df.groupBy(
        safe_name_column("collection").alias("collection"), "doc_id"
    ).agg(
        F.expr("max_by(body, struct(file_id, line_no)) AS body"),
        F.expr("count(*) AS doc_version"),
    )
    staging_path = f"{Folder(store.spark, store.root).path}/_loads/{uuid.uuid4().hex}"
    sharding.writer(sharding.spread(documents, "collection"), "collection").parquet(
        staging_path
    )

    quarantine = store.collection(BULK_QUARANTINE)
    if is_pending(quarantine):
        quarantine.append(
            pairs_df.filter("reason IS NOT NULL").drop("collection", "doc_id"),
            load_id=load_id,
        )
        compact_if_needed(quarantine)
    for name, target in iter_targets():
        if is_pending(target):
            part = Part(
                f"{staging_path}/collection={safe_name(name)}",
                documents.drop("collection").schema,
                {},
                sharding,
            )
            _upsert_bodies(target, part, load_id)
    return ((name, target.read().count()) for name, target in iter_targets())


def _upsert_bodies(target: Collection, part: Part, load_id: str | None) -> None:
    if not target.exists():
        return target.commit(part, load_id=load_id)
    keyed = KeyedCollection(target, bodies.KEY_COLUMN)
    incoming_df = target.read_staged(part)
    (shards,) = incoming_df.select(keyed.id).selectExpr(keyed.shards_figure()).first()
    combined_df = (
        keyed.read(shards)
        .selectExpr("*", "FALSE AS is_new")
        .union(incoming_df.selectExpr("*", "TRUE"))
    )
    merged_df = combined_df.groupBy(bodies.KEY_COLUMN).agg(
        F.expr("max_by(body, is_new) AS body"),
        F.expr("sum(doc_version) AS doc_version"),
    )
    keyed.replace(shards, keyed.stage(merged_df), load_id=load_id)


def store_as_columns(
    source: Collection, target: Collection, shards: int = 1
) -> DataFrame:
    """Overwrite ``target`` with bulk-loaded documents parsed into one typed column per field, and return them.

    Jobs that read the copy benefit from column pruning and avoid JSON parsing. ``source`` is left unchanged.
    """
    documents = source.read()
    if not bodies.is_bulk_documents_schema(documents.schema):
        raise ValueError(f"{source.path} was not filled from bulk files")
    typed_df = bodies.parse_bodies_to_columns(
        documents.withColumnRenamed(bodies.KEY_COLUMN, STORE_ID),
        typed=True,
        keep=[STORE_ID],
    )
    target.replace(typed_df, shards, [STORE_ID])
    return target.read()


def load_then_profile(
    records: DataFrame,
    documents: Collection,
    value_counts: Collection,
    id_field: str,
    load_id: str,
) -> DataFrame:
    """Load CSV records, store their full profile and return its ten most frequent values.

    A retry with the same ``load_id`` skips completed steps.
    """
    if documents.notes.get("load_id") != load_id:
        load_csv(CsvFiles.of_records(records), documents, id_field, load_id=load_id)
    if value_counts.notes.get("load_id") != load_id:
        value_counts.replace(profiling.profile(documents.read()), load_id=load_id)
    return profiling.get_top_values(value_counts.read())


def copy_documents(
    source: Collection,
    target: Collection,
    shards: int,
    key: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite ``target``, in its own format, with the documents of ``source``; fail if the row counts differ.

    ``key`` defaults to the source's shard key.
    """
    documents = source.read(schema)
    source_key = (source.version().sharding or {}).get("key", ())
    part = target.stage(
        documents,
        shards,
        [key] if key else source_key,
        figures={"documents": "count(*)"},
    )
    staged_count = target.read_staged(part).count()
    if staged_count != part.figures["documents"]:
        raise RuntimeError(
            f"{source.path} has {part.figures['documents']} documents, but the copy has {staged_count}"
        )
    target.commit(part)
    return target.read()


def export_documents(
    documents: DataFrame, target: Collection, index: str, doc_type: str, key: str
) -> None:
    """Export documents as bulk files, overwriting ``target``."""
    write_bulk(documents_to_bulk_pairs(documents, index, doc_type, key), target)


def export_cells(
    cells: DataFrame, target: Collection, index: str, doc_type: str = "elem"
) -> None:
    """Export matrix cells as bulk files, overwriting ``target``."""
    write_bulk(cells_to_bulk_pairs(cells, index, doc_type), target)


def load_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passenger CSV files into a fresh collection and read back the documents."""
    target = Store.scratch(spark).collection("passengers/passenger")
    files = CsvFiles.of_records(read_table(spark, data_dir, "passenger_csv"))
    return load_csv(files, target, PASSENGER_KEY, PASSENGER_FIELDS)


def load_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a collection, store its profile and return the ten most frequent values."""
    store = Store.scratch(spark)
    documents = store.collection("passengers/passenger")
    value_counts = store.collection("passengers/value-counts")
    return load_then_profile(
        read_table(spark, data_dir, "passenger_csv"),
        documents,
        value_counts,
        PASSENGER_KEY,
        data_dir,
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, replaced and rejected records per CSV file, with rejections broken down by reason."""
    records = read_table(spark, data_dir, "passenger_csv")
    headers = csv_records.extract_file_headers(records)
    return csv_records.build_load_audit(
        csv_records.parse_records(
            repartition_small_input(records, *RECORD), headers, PASSENGER_KEY
        )
    )


def copy_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the passengers to a JSON Lines collection with four shards and return the copy."""
    target = Store.scratch(spark).collection(
        "passengers/passenger", "json", ignoreNullFields="true", mode="FAILFAST"
    )
    return copy_documents(
        table_collection(spark, data_dir, "passengers"),
        target,
        4,
        PASSENGER_KEY,
        SCHEMAS["passengers"],
    )


def bulk_export_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the passengers as bulk files and read back each passenger's action and body lines."""
    target = Store.scratch(spark).collection("passengers-bulk", "text")
    export_documents(
        read_table(spark, data_dir, "passengers"),
        target,
        "passengers",
        "passenger",
        PASSENGER_KEY,
    )
    return read_bulk(target).selectExpr(
        f"doc_id AS {PASSENGER_KEY}",
        "action_line",
        "body_line",
        "size(json_object_keys(body_line)) AS field_count",
    )


def bulk_export_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid cells of matrix A as bulk files and read back each cell's action and body lines."""
    target = Store.scratch(spark).collection("matrix-a-bulk", "text")
    export_cells(
        filter_valid_cells(read_table(spark, data_dir, "matrix_a")), target, "matrix-a"
    )
    return read_bulk(target).withColumnRenamed("doc_id", "cell_id")
