"""Status log for background jobs: a record, progress patches and a state per job.

Each entry is one small JSON file, so it is written without a Spark job and is visible immediately. Each job
has its own folders, so querying specific jobs reads only their files. Entries are read back as the three
tables used by :mod:`tallygrid.operators.jobs`.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from tallygrid.operators.ordering import get_latest_per_key
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.files import Folder, safe_name
from tallygrid.sources.tables import SCHEMAS

TOTAL_STEPS = 100


class JobLog:
    """An append-only log of job status. Table readers return the given ``job_ids``, or all jobs if none are given."""

    def __init__(self, store: Store, name: str = "jobs"):
        self._spark = store.spark
        self._folder = Folder(store.spark, store.path(name))

    def register(self, job_id: str) -> None:
        """Write the job's record. Registering a job again keeps its original record and start time."""
        record = {
            "current_step": 0,
            "total_steps": TOTAL_STEPS,
            "status_text": "pending",
            "start_time": _now(),
        }
        self._folder.publish_json(
            _entry_pattern("records", job_id).format(1), {"job_id": job_id, **record}
        )

    def patch(self, job_id: str, **fields: Any) -> None:
        """Update any of ``current_step``, ``status_text`` and ``result_name``; omitted fields keep their values."""
        self._log("patches", job_id, {"patched_at": _now(), **fields})

    def set_state(
        self, job_id: str, task_state: str, error_text: str | None = None
    ) -> None:
        self._log(
            "states", job_id, {"task_state": task_state, "error_text": error_text}
        )

    def state(self, job_id: str) -> str | None:
        return self._last_entry("states", job_id)[1].get("task_state")

    def records(self, *job_ids: str) -> DataFrame:
        return self._read("records", SCHEMAS["job_records"], job_ids)

    def patches(self, *job_ids: str) -> DataFrame:
        return self._read("patches", SCHEMAS["job_patches"], job_ids)

    def states(self, *job_ids: str) -> DataFrame:
        history_df = self._read(
            "states", f"seq bigint, {SCHEMAS['job_states']}", job_ids
        )
        return get_latest_per_key(
            history_df, ["job_id"], "seq", ["task_state", "error_text"]
        )

    def _read(self, table: str, schema: str, job_ids: Sequence[str]) -> DataFrame:
        names = {f"{table}/{safe_name(job_id)}" for job_id in job_ids} or {table}
        folders = [
            f"{self._folder.path}/{name}"
            for name in sorted(names)
            if self._folder.has(name)
        ]
        log_collection = Collection(
            self._spark, self._folder.path, "json", {"recursiveFileLookup": "true"}
        )
        return log_collection.read_parts(folders, schema)

    def _last_entry(self, table: str, job_id: str) -> tuple[int, dict[str, Any]]:
        pattern = _entry_pattern(table, job_id)
        number = self._folder.last_number(pattern)
        return number, self._folder.read_json(pattern.format(number)) if number else {}

    def _log(self, table: str, job_id: str, fields: dict[str, Any]) -> None:
        number, last_entry = self._last_entry(table, job_id)
        # The timestamp keeps seq distinct across jobs; the previous seq + 1 keeps it strictly increasing within a job.
        entry = {
            "seq": max(time.time_ns(), last_entry.get("seq", 0) + 1),
            "job_id": job_id,
            **fields,
        }
        if not self._folder.publish_json(
            _entry_pattern(table, job_id).format(number + 1), entry
        ):
            raise RuntimeError(f"another process is reporting on job {job_id!r}")


def _entry_pattern(table: str, job_id: str) -> str:
    return f"{table}/{safe_name(job_id)}/{{:06d}}.json"


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()
