"""Read and rewrite a collection by key, pruning the shards that cannot contain the keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.parsing import parse_json_object
from tallygrid.functions.sql import create_literal_df, quoted
from tallygrid.operators import bodies
from tallygrid.operators.documents import STORE_ID, fields_to_map
from tallygrid.operators.matrix import CELL_KEY
from tallygrid.operators.skew import fits_broadcast
from tallygrid.session import materialize_with_metrics
from tallygrid.sources.collection import Collection, Part
from tallygrid.sources.sharding import Sharding, parse_shard_id

# Up to this many ids are pushed down to the file reader as literals so that it can use its Bloom filters.
_MAX_PUSHDOWN_IDS = 1000


class KeyedCollection:
    """A snapshot of a collection, accessed by its shard key or by any other unique columns.

    If the key is not the shard key, the whole collection is treated as a single shard.
    """

    def __init__(self, collection: Collection, key: str | Sequence[str] | None = None):
        self.collection = collection
        self.version = collection.version()
        stored_schema = (
            collection.read().schema
            if self.version.folding
            else collection.schema_of(self.version)
        )
        self.schema = stored_schema.toNullable()
        self._layout = (
            Sharding(**self.version.sharding)
            if self.version.sharding
            else Sharding([], 1)
        )
        self.key = (
            [key]
            if isinstance(key, str)
            else list(key or self._layout.key or _infer_key_columns(self.schema.names))
        )
        if not self.key or not set(self.key) <= set(self.schema.names):
            raise ValueError(
                f"name the key of {collection.path} among its columns {self.schema.names}"
            )
        self._by_key = (
            self._layout
            if self.key == list(self._layout.key)
            else Sharding(self.key, 1)
        )

    @property
    def id(self) -> Column:
        """An ``id`` struct of any DataFrame's key columns, cast to the stored types."""
        key_columns = (
            F.col(quoted(name)).try_cast(self.schema[name].dataType).alias(name)
            for name in self.key
        )
        return F.struct(*key_columns).alias("id")

    def fields(self) -> Column:
        """Return a stored document's data fields as a map of strings."""
        if bodies.is_bulk_documents_schema(self.schema):
            return parse_json_object(F.col("body"))
        return fields_to_map(
            [
                name
                for name in self.schema.names
                if not (name == STORE_ID and self.key == [STORE_ID])
            ]
        )

    def shards_figure(self, condition: str = "TRUE") -> str:
        """Return a SQL aggregate that collects the shards of the ``id`` values in rows matching ``condition``."""
        return f"collect_set(IF({condition}, {self._by_key.number('id')}, NULL))"

    def read(self, shards: Iterable[int]) -> DataFrame:
        """Read the documents in the given shards without listing any other folders."""
        if self.version.folding:
            return (
                self.collection.read()
                if self._folders(shards)
                else self.collection.read().limit(0)
            )
        return self.collection.read_parts(self._folders(shards), self.schema.toDDL())

    def stage(self, documents_df: DataFrame) -> Part:
        return self.collection.stage(documents_df, self._layout.count, self._layout.key)

    def replace(self, shards: Iterable[int], part: Part, **notes: Any) -> None:
        """Commit ``part`` in place of the given shards, preserving the other shards' files and existing notes."""
        replaced_folders = set(self._folders(shards))
        kept_parts = [
            folder for folder in self.version.parts if folder not in replaced_folders
        ]
        if not self.collection.commit_after(
            self.version, part, kept_parts, **{**self.version.notes, **notes}
        ):
            raise RuntimeError(
                f"another job changed {self.collection.path} meanwhile; run this one again"
            )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, found, doc)`` for each distinct key that contains no nulls; ``doc`` is the stored row."""
        key_names = [quoted(name) for name in self.key]
        distinct_keys_df = (
            keys_df.dropna(subset=key_names)
            .select(F.concat_ws("-", *key_names).alias("doc_id"), self.id)
            .distinct()
        )
        lookup_df, metrics = materialize_with_metrics(
            distinct_keys_df, shards=self.shards_figure(), ids="count(*)"
        )
        stored_df = self.read(metrics["shards"])
        if metrics["ids"] <= _MAX_PUSHDOWN_IDS:
            for name, values in zip(
                key_names, zip(*lookup_df.select("id.*").collect())
            ):
                stored_df = stored_df.filter(F.col(name).isin(list(values)))
        stored_df = stored_df.select(self.id, F.struct("*").alias("doc"))
        if fits_broadcast(lookup_df):
            stored_df = stored_df.join(F.broadcast(lookup_df), "id", "left_semi")
        return lookup_df.join(stored_df, "id", "left").selectExpr(
            "doc_id", "doc IS NOT NULL AS found", "doc"
        )

    def fetch_ids(self, ids: Iterable[str]) -> DataFrame:
        """Call :meth:`fetch` for a few string ids. Composite keys are hyphen-separated, as in ``12-3``."""
        keys = [
            dict(zip(self.key, doc_id.split("-", len(self.key) - 1))) for doc_id in ids
        ]
        if any(len(key) < len(self.key) for key in keys):
            raise ValueError(
                f"an id in {self.collection.path} looks like {'-'.join(self.key)}"
            )
        schema = ", ".join(f"{quoted(name)} string" for name in self.key)
        return self.fetch(create_literal_df(self.collection.spark, keys, schema))

    def _folders(self, shards: Iterable[int]) -> list[str]:
        shard_ids = set(shards)
        if not shard_ids or self._by_key.count == 1:
            return list(self.version.parts) if shard_ids else []
        shard_ids.add(None)
        return [
            folder
            for folder in self.version.parts
            if parse_shard_id(folder) in shard_ids
        ]


def _infer_key_columns(columns: Sequence[str]) -> Sequence[str]:
    return next(
        (
            key
            for key in ([STORE_ID], [bodies.KEY_COLUMN], CELL_KEY)
            if set(key) <= set(columns)
        ),
        (),
    )


def read_fields(source: Collection, as_columns: bool = False) -> DataFrame:
    """Read the data fields of any collection's documents, excluding the store's id and version.

    JSON bodies are parsed on read. ``as_columns`` requires an extra pass to discover their field names.
    """
    documents_df = source.read()
    if bodies.is_bulk_documents_schema(documents_df.schema):
        return (
            bodies.parse_bodies_to_columns(documents_df)
            if as_columns
            else bodies.parse_bodies_to_map(documents_df)
        )
    sharding = source.version().sharding
    return (
        documents_df.drop(STORE_ID)
        if sharding and list(sharding["key"]) == [STORE_ID]
        else documents_df
    )
