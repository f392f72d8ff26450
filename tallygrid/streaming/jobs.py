"""Streaming jobs that each keep one stored table up to date.

Rows may be redelivered or arrive days late and are not dropped for that reason, so there are no watermarks:
every result is an aggregate that does not depend on arrival order. Each job exposes ``start``, which
returns its running queries, and ``read``, which returns the table as of the last completed batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygrid.functions.sql import quoted
from tallygrid.operators import documents, jobs, runs, text
from tallygrid.operators.incremental import IncrementalProduct, IncrementalProfile
from tallygrid.operators.matrix import union_with_label, filter_valid_writes
from tallygrid.session import checkpoint
from tallygrid.sources.collection import Collection
from tallygrid.sources.merged_table import MergedTable, append_once
from tallygrid.streaming import feeds


class UpsertTable:
    """A table in which each batch upserts or deletes rows by key."""

    def __init__(self, target: Collection, schema: str, keys: Sequence[str]):
        self.target = target
        columns = f"{schema}, _batch bigint, _kept boolean"
        # Within a batch, an upsert takes precedence over a delete of the same key.
        self._table = MergedTable.of_latest(
            target, columns, keys, "2 * _batch + int(_kept)", alive="_kept"
        )

    def read(self, within: DataFrame | None = None) -> DataFrame:
        return self._table.read(within)

    def update(
        self, upserts: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Write a batch. A replayed batch is still computed, so that Spark saves its state, but is not committed."""
        changes = upserts.selectExpr("*", "TRUE AS _kept")
        if deleted is not None:
            changes = changes.unionByName(deleted.selectExpr("*", "FALSE AS _kept"))
        self._table.add(changes.selectExpr("*", f"{batch_id}L AS _batch"), batch_id)


class WordCounts(UpsertTable):
    """Running word counts over a stream of text lines."""

    def __init__(self, target: Collection):
        super().__init__(target, "word string, count bigint", ["word"])

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            feeds.start(text.word_counts(lines), self.target, self.update, interval)
        ]


class DailyRuns(UpsertTable):
    """Run time metrics by day, matrix size and node count, from a stream of run records."""

    def __init__(self, target: Collection):
        schema = "run_day date, n bigint, nodes bigint, runs bigint, mean_sec double, max_sec double"
        super().__init__(target, schema, ["run_day", "n", "nodes"])

    def start(
        self, records: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            feeds.start(
                runs.compute_daily_metrics(records), self.target, self.update, interval
            )
        ]


class Documents(UpsertTable):
    """A document collection maintained from a stream of full-document writes and partial updates.

    An update that arrives before its document is buffered in the streaming state and applied once
    the document exists. Skipped writes go to the collection's quarantine.
    """

    def __init__(self, target: Collection, key: str, fields: Sequence[str]):
        columns = ", ".join(f"{quoted(name)} string" for name in (key, *fields))
        super().__init__(target, f"{columns}, last_seq bigint", [key])
        self.key, self.fields = key, fields

    def start(
        self, writes: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        parsed = documents.parse_writes(writes, self.key)
        quarantine = self.target.quarantine
        upserts = (
            documents.compact_writes(parsed, self.key, self.fields)
            .filter("is_whole")
            .drop("is_whole")
        )
        return [
            feeds.start(upserts, self.target, self.update, interval),
            feeds.start(
                documents.get_skipped_writes(parsed),
                quarantine,
                partial(append_once, quarantine),
                interval,
            ),
        ]


class ProgressBoard(UpsertTable):
    """Progress of registered jobs, from a stream of patches. Patches for unregistered jobs are quarantined."""

    def __init__(self, target: Collection):
        columns = "current_step bigint, percent bigint, status_text string, result_name string, last_seq bigint"
        super().__init__(target, f"job_id string, {columns}", ["job_id"])

    def start(
        self, patches: DataFrame, records: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        quarantine = self.target.quarantine

        def upsert_progress(compacted_patches: DataFrame, batch_id: int) -> None:
            # A join may skip an input that cannot match, but the streaming state must be computed in full.
            self.update(
                jobs.get_job_progress(records, checkpoint(compacted_patches)), batch_id
            )

        def quarantine_orphans(batch_df: DataFrame, batch_id: int) -> None:
            append_once(
                quarantine, jobs.find_orphan_patches(records, batch_df), batch_id
            )

        return [
            feeds.start(
                jobs.compact_patches(patches), self.target, upsert_progress, interval
            ),
            feeds.start(patches, quarantine, quarantine_orphans, interval),
        ]


class JobActivity(UpsertTable):
    """Activity sessions per job, from a stream of patches. A late patch can merge two sessions.

    Telling duplicates from late patches keeps every ``seq`` in state, so run this job with ``ROCKSDB_STATE_SETTINGS``.
    """

    def __init__(
        self, target: Collection, pause_seconds: int = jobs.SESSION_GAP_SECONDS
    ):
        schema = "job_id string, first_at timestamp, last_at timestamp, patches bigint, max_step bigint"
        super().__init__(target, schema, ["job_id", "first_at"])
        self._table = self._table.bucketed_by("job_id")
        self.pause_seconds = pause_seconds

    def start(
        self, patches: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        timestamped = patches.filter("patched_at IS NOT NULL").select(
            "seq", "job_id", "patched_at", "current_step"
        )
        return [
            feeds.start(
                timestamped.dropDuplicates(["seq"]), self.target, self._extend, interval
            )
        ]

    def _extend(self, patches: DataFrame, batch_id: int) -> None:
        windows = checkpoint(
            jobs.aggregate_activity_windows(patches, self.pause_seconds)
        )
        existing = self.read(within=windows.select("job_id").distinct())
        self.update(
            jobs.merge_sessions(existing.unionByName(windows), self.pause_seconds),
            batch_id,
            deleted=existing,
        )


class ValueProfile(IncrementalProfile):
    """A collection's value profile, maintained from a stream of full-document writes."""

    def start(
        self, writes: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [feeds.start(writes, self.target, self.apply, interval)]


class Product(IncrementalProduct):
    """A matrix product maintained from streams of cell writes to both operands."""

    def start(
        self,
        a_writes: DataFrame,
        b_writes: DataFrame,
        n_cols: int,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start a single query over both write logs so that their batches are applied sequentially."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(
                batch_df.filter("side = 'A'"), batch_df.filter("side = 'B'"), batch_id
            )

        writes_by_side = {
            "A": filter_valid_writes(a_writes),
            "B": filter_valid_writes(b_writes, n_cols=n_cols),
        }
        return [
            feeds.start(
                union_with_label("side", writes_by_side),
                self.target,
                apply_batch,
                interval,
            )
        ]
