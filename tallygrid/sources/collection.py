"""Named, versioned datasets with atomic commits.

Spark's ``overwrite`` mode deletes a folder before it writes, and its ``append`` mode can leave
partial output behind. A collection therefore has Spark write each batch of rows to a new
folder, a *part*, and then publishes a small manifest that lists the active parts::

    <collection>/_parts/<id>/part-*.parquet
    <collection>/_versions/00000001.json

Readers see the latest manifest, so a failed job has no visible effect and a job can overwrite the
collection it reads from. Files are never deleted; see :meth:`Collection.unused_parts`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.functions.sql import create_literal_df, quoted
from tallygrid.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    observe_metrics,
    new_scratch_path,
)
from tallygrid.sources.files import Folder, safe_name
from tallygrid.sources.sharding import SHARD_COLUMN, Sharding

_VERSION_FILE_TEMPLATE = "_versions/{:08d}.json"
# Matches folder names that are not hidden, allow no path traversal and have no file system or glob metacharacters.
_SAFE_FOLDER_PATTERN = re.compile(r"(?![._~])[^\x00-\x1f\\:%*?\[\]{}]+")
_MAX_NAME_BYTES = 160


@dataclass(frozen=True)
class Part:
    """A staged batch of rows, invisible to readers until it is committed."""

    location: str
    schema: StructType
    figures: Mapping[str, Any] = field(default_factory=dict)
    sharding: Sharding | None = None


@dataclass(frozen=True)
class MergeSpec:
    """How a collection that stores changes is read as one row per key.

    ``folds`` gives the SQL aggregate of each other column; folding its own results must change
    nothing. Folded rows that fail ``alive`` count as deleted. Those that fail ``shown``, and columns
    that begin with an underscore, are kept for bookkeeping but hidden from readers.
    """

    keys: Sequence[str]
    folds: Mapping[str, str]
    alive: str = "TRUE"
    shown: str = "TRUE"

    def fold(self, changes_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(agg_sql).alias(name) for name, agg_sql in self.folds.items()
        ]
        return changes_df.groupBy(*map(quoted, self.keys)).agg(*agg_exprs)

    def view(self, changes_df: DataFrame) -> DataFrame:
        hidden_columns = [name for name in self.folds if name.startswith("_")]
        return (
            self.fold(changes_df)
            .filter(self.alive)
            .filter(self.shown)
            .drop(*hidden_columns)
        )


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a collection. ``notes`` holds metadata committed atomically with the rows.

    For a sharded part, ``parts`` lists each shard's folder so that shards can be replaced independently.
    """

    number: int = 0
    parts: Sequence[str] = ()
    schema: Mapping[str, Any] | None = None
    folding: Mapping[str, Any] | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    sharding: Mapping[str, Any] | None = None


class Collection:
    """A dataset stored at ``path`` in any Spark file format. A plain file or folder can also be read as one."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.format = format
        self.options = dict(options or {})
        self._last_seen = Version()

    def sibling(self, suffix: str) -> Collection:
        """Return the Parquet collection at ``<path>-<suffix>``."""
        return Collection(self.spark, f"{self.path}-{suffix}")

    @property
    def quarantine(self) -> Collection:
        """The collection that holds input rejected by the jobs that write to this one."""
        return self.sibling("rejected")

    def version(self) -> Version:
        cached = self._last_seen
        number = self.folder.last_number(_VERSION_FILE_TEMPLATE, cached.number)
        if number == 0:
            return Version(parts=[self.path] if any(self.folder.names()) else [])
        if number != cached.number:
            cached = self._last_seen = Version(
                **self.folder.read_json(_VERSION_FILE_TEMPLATE.format(number))
            )
        return cached

    @property
    def notes(self) -> Mapping[str, Any]:
        return self.version().notes

    def exists(self) -> bool:
        return bool(self.version().parts)

    def locations(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [self.resolve(part) for part in self.version().parts]

    def unused_parts(self) -> list[str]:
        """List folders left by old versions and failed jobs. Safe to delete if no job runs and no clone needs them."""
        in_use = set(self.version().parts)
        parents_in_use = {folder.rpartition("/")[0] for folder in in_use}
        unused = []
        for part in (f"_parts/{name}" for name in self.folder.names("_parts")):
            unused += (
                set(self._shard_folders(part) if part in parents_in_use else [part])
                - in_use
            )
        return sorted(map(self.resolve, unused))

    def bytes_in(self, part: str) -> int:
        return Folder(self.spark, self.resolve(part)).size()

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the current version. If ``schema`` is given, a collection that was never written reads as empty."""
        version = self.version()
        if not version.folding:
            return self.read_parts(version.parts, schema or self.schema_of(version))
        merged_df = MergeSpec(**version.folding).view(
            self.read_parts(version.parts, self.schema_of(version))
        )
        return merged_df.to(StructType.fromDDL(schema)) if schema else merged_df

    def read_parts(self, parts: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the given parts as stored, without merging by key."""
        if not parts:
            return create_literal_df(self.spark, [], schema).limit(0)
        reader = (
            self.spark.read.format(self.format).options(**self.options).schema(schema)
        )
        locations = [self.resolve(part) for part in parts]
        # Disable partition discovery so that shard folders do not become a column.
        if any("/_parts/" in location for location in locations):
            reader = reader.option("recursiveFileLookup", "true")
        return reader.load(locations)

    def read_staged(self, part: Part) -> DataFrame:
        return self.read_parts(self._folders_of(part) or [part.location], part.schema)

    def new_location(self) -> str:
        """Return a unique relative path for a new part; see :meth:`resolve`."""
        return f"_parts/{uuid.uuid4().hex}"

    def stage(
        self,
        rows: DataFrame,
        shards: int | None = None,
        key: Sequence[str] = (),
        figures: Mapping[str, str] | None = None,
        unstored: Sequence[str] = (),
    ) -> Part:
        """Write ``rows`` without committing them, collecting the SQL aggregates in ``figures`` as metrics.

        Shards are folders of rows hash-partitioned by ``key``; see :class:`Sharding`. Columns in
        ``unstored`` are used only for the metrics and are not written.
        """
        location = self.new_location()
        sharding = None if shards is None else Sharding(list(key), shards)
        observed_df, get_metrics = observe_metrics(
            sharding.spread(rows) if sharding else rows, figures or {}
        )
        writer = (
            sharding.writer(observed_df.drop(*unstored))
            if sharding
            else observed_df.drop(*unstored).write
        )
        writer.format(self.format).options(
            **NO_SUCCESS_MARKER_OPTIONS | self.options
        ).save(self.resolve(location))
        return Part(location, rows.drop(*unstored).schema, get_metrics(), sharding)

    def commit(
        self,
        part: Part,
        keep: int | None = 0,
        folding: MergeSpec | None = None,
        **notes: Any,
    ) -> None:
        """Commit ``part`` on top of the first ``keep`` current parts; ``None`` keeps them all.

        Existing notes describe existing rows, so they carry over only if at least one part is kept.
        """
        base_version = self.version()
        while not self.commit_after(
            base_version, part, base_version.parts[:keep], folding, **notes
        ):
            base_version = self.version()

    def commit_after(
        self,
        base: Version,
        part: Part,
        kept_parts: Sequence[str],
        folding: MergeSpec | None = None,
        **notes: Any,
    ) -> bool:
        """Commit ``part`` on top of the ``kept_parts`` of ``base``. Return False if a newer version already exists."""
        if kept_parts and base.folding and not folding:
            raise ValueError(
                f"{self.path} stores changes by key; plain rows cannot be appended to it"
            )
        sharding = part.sharding and asdict(part.sharding)
        return self._publish(
            Version(
                number=base.number + 1,
                parts=[*kept_parts, *self._folders_of(part)] or [part.location],
                schema=(
                    _merge_schemas(self.schema_of(base), part.schema)
                    if kept_parts
                    else part.schema
                ).jsonValue(),
                folding=folding and asdict(folding),
                notes={**base.notes, **notes} if kept_parts else notes,
                sharding=(
                    sharding if not kept_parts or sharding == base.sharding else None
                ),
            )
        )

    def replace(
        self,
        rows: DataFrame,
        shards: int | None = None,
        key: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        self.commit(self.stage(rows, shards, key), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self.commit(self.stage(rows), keep=None, **notes)

    def clone_from(self, source: Collection, schema: str | None = None) -> Collection:
        """Overwrite this collection with a clone of ``source``, shallow if possible. Later writes don't affect it."""
        source_df = source.read(schema)
        if source.format != self.format or source.version().folding:
            self.replace(source_df)
            return self
        manifest = {
            "parts": source.locations(),
            "schema": source_df.schema.jsonValue(),
            "sharding": source.version().sharding,
        }
        while not self._publish(Version(self.version().number + 1, **manifest)):
            continue
        return self

    def schema_of(self, version: Version) -> StructType:
        if not version.parts:
            raise FileNotFoundError(f"no collection at {self.path}")
        if version.schema:
            return StructType.fromJson(version.schema)
        return self.spark.read.load(self.path, self.format, **self.options).schema

    def resolve(self, part: str) -> str:
        """Return the full path of a part."""
        return f"{self.path}/{part}" if part.startswith("_parts/") else part

    def _publish(self, version: Version) -> bool:
        is_published = self.folder.publish_json(
            _VERSION_FILE_TEMPLATE.format(version.number), asdict(version)
        )
        if is_published:
            self._last_seen = version
        return is_published

    def _folders_of(self, part: Part) -> list[str]:
        return (
            self._shard_folders(part.location)
            if part.sharding and part.sharding.count > 1
            else [part.location]
        )

    def _shard_folders(self, part: str) -> list[str]:
        return [
            f"{part}/{name}"
            for name in Folder(self.spark, self.resolve(part)).names(
                prefix=f"{SHARD_COLUMN}="
            )
        ]


def _merge_schemas(existing_schema: StructType, new_schema: StructType) -> StructType:
    """Append new columns to the existing schema. Raise TypeError if a column changes type."""
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing_schema
    }
    for column in new_schema:
        new_type = column.dataType.simpleString()
        if existing_types.get(column.name, new_type) != new_type:
            raise TypeError(
                f"column {column.name} is stored as {existing_types[column.name]}, not as {new_type}"
            )
    return StructType(
        [
            *existing_schema,
            *(column for column in new_schema if column.name not in existing_types),
        ]
    )


def _encode_folder_name(name: str) -> str:
    is_safe = len(name.encode()) <= _MAX_NAME_BYTES and all(
        map(_SAFE_FOLDER_PATTERN.fullmatch, name.split("/"))
    )
    return name if is_safe else f"~{safe_name(name)}"


@dataclass(frozen=True)
class Store:
    """A folder of collections, addressed by names such as ``passengers/value-counts``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Resolve a name to a path. Absolute paths and URLs are returned unchanged."""
        return name if name.startswith("/") or ":/" in name else self.inside(name)

    def inside(self, name: str) -> str:
        """Map any name to a path under the store root, hashing components that are not safe folder names."""
        parent, slash, basename = name.rpartition("/")
        return "/".join(
            [
                self.root.rstrip("/"),
                *map(_encode_folder_name, [parent, basename] if slash else [basename]),
            ]
        )

    def collection(
        self, name: str, format: str = "parquet", **options: str
    ) -> Collection:
        return Collection(self.spark, self.path(name), format, options)
