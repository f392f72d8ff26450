"""Stored aggregates that are maintained incrementally from batches of writes.

Each stores its current input alongside its result. A batch is compared with the stored input, and only
the resulting delta is added to the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.parsing import parse_json_object
from tallygrid.functions.sql import literal, quoted
from tallygrid.operators import bodies
from tallygrid.operators.documents import fields_to_map, parse_writes
from tallygrid.operators.matrix import CELL_KEY, drop_zeros
from tallygrid.operators.products import sum_cells, terms
from tallygrid.operators.profiling import VALUE_COUNTS, unpivot_fields, profile
from tallygrid.session import run_in_parallel
from tallygrid.sources.collection import Collection, MergeSpec, Part
from tallygrid.sources.merged_table import STREAM_FOLDER, MergedTable
from tallygrid.sources.tables import CELL_SCHEMA


class IncrementalSums:
    """An incrementally maintained table of sums per key, together with its input tables."""

    def __init__(self, result: MergedTable, inputs: Sequence[MergedTable]):
        self.target = result.collection
        self._result, self._inputs = result, inputs

    def read(self) -> DataFrame:
        return self._result.read()

    def before_and_after(self, delta: DataFrame, is_applied: bool = True) -> DataFrame:
        """Return the old and new value of each key in the last applied delta, or the next one if not ``is_applied``."""
        merge_spec = self._result.folding
        keys, (value_col,) = list(merge_spec.keys), merge_spec.folds
        current = merge_spec.fold(self._result.changes(within=delta.select(*keys)))
        joined = delta.withColumnRenamed(value_col, "change").join(
            current, keys, "left"
        )
        old_value_sql = (
            f"nvl({value_col}, 0) - change" if is_applied else f"nvl({value_col}, 0)"
        )
        return joined.selectExpr(
            *keys,
            f"{old_value_sql} AS old_{value_col}",
            f"{old_value_sql} + change AS new_{value_col}",
        )

    def _commit(
        self,
        delta: DataFrame,
        input_parts: Sequence[Part],
        batch_id: int | None,
        report: Collection | None = None,
    ) -> DataFrame:
        """Commit a batch's delta to the result, then its accepted writes to the inputs.

        Each table records the batch id, and the inputs are updated only after the result, so a batch
        that failed at any point is safe to retry. The ``report`` is written before any table is
        committed, and only once.
        """
        if batch_id is None:
            if self.target.folder.has(STREAM_FOLDER):
                raise ValueError(
                    f"a stream numbers the batches of {self.target.path}; send the writes through it"
                )
            batch_id = self._inputs[-1].collection.notes.get("batch", -1) + 1
        delta_part = self.target.stage(delta)
        if report is not None and not report.exists():
            report.replace(
                self.before_and_after(
                    self.target.read_staged(delta_part), is_applied=False
                )
            )
        for table, part in zip(
            [self._result, *self._inputs], [delta_part, *input_parts]
        ):
            table.commit(part, batch_id)
        return self.target.read_staged(delta_part)


def _get_latest_changes(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], old_value_agg: str
) -> DataFrame:
    """Return ``(*keys, seq, new, old)`` for the keys whose highest ``seq`` is in ``incoming`` and not in ``stored``.

    Both inputs have the columns ``(*keys, seq, value)``. ``old_value_agg`` is the SQL aggregate that
    computes ``old`` from a key's stored rows.
    """
    combined = stored.selectExpr("*", "TRUE AS is_old").unionByName(
        incoming.selectExpr("*", "FALSE AS is_old")
    )
    per_key = combined.groupBy(*keys).agg(
        F.expr("max(seq) AS seq"),
        F.expr("max(seq) FILTER (WHERE is_old) AS old_seq"),
        F.expr("max_by(value, seq) FILTER (WHERE NOT is_old) AS new"),
        F.expr(f"{old_value_agg} FILTER (WHERE is_old) AS old"),
    )
    return per_key.filter("NOT seq <=> old_seq").drop("old_seq")


class IncrementalProfile(IncrementalSums):
    """The value counts of a collection, maintained as its documents are upserted."""

    def __init__(self, target: Collection, key: str, fields: Sequence[str]):
        self.key, self.fields = key, list(fields)
        schema = ", ".join(
            [*(f"{quoted(name)} string" for name in (key, *fields)), "_seq bigint"]
        )
        # Documents from the initial load have a null seq, which sorts lowest when wrapped in a struct.
        documents = MergedTable.of_latest(
            target.sibling("documents"), schema, [key], "struct(_seq)"
        )
        self._documents = documents.bucketed_by(key)
        # Values that occur once are excluded from the profile, but still stored because a write may repeat them.
        counts = MergedTable.of_sums(
            target, VALUE_COUNTS, ["field", "val"], "count", shown="count > 1"
        )
        super().__init__(counts, [self._documents])

    def start_from(self, documents: Collection) -> IncrementalProfile:
        """Initialize the counts from the existing documents, unless the profile already exists."""
        if not self.target.exists():
            self._documents.replace(self._first_documents(documents))
            self._result.replace(
                profile(self._documents.changes(), self.fields, min_count=1)
            )
        return self

    def _first_documents(self, documents: Collection) -> DataFrame:
        """Read the key and the profiled fields of any stored documents. Missing fields are null."""
        stored = documents.read(None if documents.exists() else self._documents.schema)
        is_json = bodies.is_bulk_documents_schema(stored.schema)
        field_map = (
            parse_json_object(F.col("body"))
            if is_json
            else fields_to_map(stored.columns)
        )
        keyed = stored.select(
            F.col(bodies.KEY_COLUMN if is_json else quoted(self.key)).alias("id"),
            field_map.alias("members"),
        )
        field_cols = (F.col("members")[name].alias(name) for name in self.fields)
        return keyed.select(
            F.col("id").cast("string").alias(self.key),
            *field_cols,
            F.expr("bigint(NULL) AS _seq"),
        )

    def apply(
        self,
        writes: DataFrame,
        batch_id: int | None = None,
        report: Collection | None = None,
    ) -> DataFrame:
        """Apply a batch's full-document writes and return the delta of each changed count.

        The old and new values of those counts are written to ``report``, unless it already exists.
        """
        key = quoted(self.key)
        documents = self._documents.collection
        index_writes = writes.filter("op = 'index'")
        fields_sql = ", ".join(
            f"body[{literal(name)}] AS {quoted(name)}" for name in self.fields
        )
        incoming = parse_writes(index_writes, self.key).filter("reason IS NULL")
        stored = self._documents.changes(within=index_writes.select(key).distinct())
        upserts = _get_latest_changes(
            stored.selectExpr(
                f"{key} AS id",
                "_seq AS seq",
                f"struct({', '.join(map(quoted, self.fields))}) AS value",
            ),
            incoming.selectExpr(
                f"{key} AS id", "seq", f"struct({fields_sql}) AS value"
            ),
            ["id"],
            "max_by(value, struct(seq))",
        )
        documents_part = self._documents.stage(
            upserts.selectExpr(f"id AS {key}", "new.*", "seq AS _seq", "old AS _old")
        )

        new_doc_sql = f"struct({', '.join(map(quoted, self.fields))})"
        signed_docs = documents.read_staged(documents_part).selectExpr(
            f"stack(2, 1, {new_doc_sql}, -1, _old) AS (_sign, doc)"
        )
        values = unpivot_fields(
            signed_docs.select("_sign", "doc.*"), keep=["_sign"]
        ).filter("val IS NOT NULL")
        delta = (
            values.groupBy("field", "val")
            .agg(F.expr("sum(_sign) AS count"))
            .filter("count != 0")
        )
        return self._commit(delta, [documents_part], batch_id, report)


class IncrementalProduct(IncrementalSums):
    """The product of two matrices, maintained as their cells are upserted.

    Each operand is stored as deltas that sum to its cell values. The product is linear in these deltas,
    so they are multiplied without being merged first. Both operands are bucketed by the inner index,
    so a batch reads only the buckets that its cells can join with.
    """

    def __init__(self, target: Collection):
        merge_spec = MergeSpec(CELL_KEY, {"val": "sum(val)", "seq": "max(seq)"})
        a, b = (
            MergedTable(target.sibling(name), f"{CELL_SCHEMA}, seq bigint", merge_spec)
            for name in "ab"
        )
        self._a = a.bucketed_by("col_no")
        self._b = b.bucketed_by("row_no")
        super().__init__(
            MergedTable.of_sums(target, CELL_SCHEMA, CELL_KEY, "val"),
            [self._a, self._b],
        )

    def apply(
        self, a_writes: DataFrame, b_writes: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Apply a batch of valid writes to each operand and return the product's cell deltas."""
        a_part, b_part = run_in_parallel(
            self.target.spark,
            partial(_stage_cell_deltas, self._a, a_writes),
            partial(_stage_cell_deltas, self._b, b_writes),
        )
        a_delta = drop_zeros(self._a.collection.read_staged(a_part))
        b_delta = drop_zeros(self._b.collection.read_staged(b_part))
        new_b = self._b.buckets_of(a_delta.selectExpr("col_no AS row_no")).unionByName(
            b_delta
        )
        delta_terms = terms(a_delta, new_b)
        if b_part.figures["changed"]:
            delta_terms = delta_terms.union(
                terms(
                    self._a.buckets_of(b_delta.selectExpr("row_no AS col_no")), b_delta
                )
            )
        return self._commit(sum_cells(delta_terms), [a_part, b_part], batch_id)


def _stage_cell_deltas(operand: MergedTable, writes: DataFrame) -> Part:
    """Stage the deltas between the latest writes and the operand's stored cell values."""
    columns = (*CELL_KEY, "seq", "val AS value")
    stored = operand.changes(within=writes.select(*CELL_KEY).distinct())
    changes = _get_latest_changes(
        stored.selectExpr(*columns), writes.selectExpr(*columns), CELL_KEY, "sum(value)"
    )
    return operand.stage(
        changes.selectExpr(*CELL_KEY, "new - nvl(old, 0) AS val", "seq"),
        changed="count_if(val != 0)",
    )
