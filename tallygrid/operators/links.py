"""Partition and cache a matrix once for repeated matrix-vector multiplication.

Links are rows ``(source, target, ...)`` and a vector has one row per index ``idx``. An iteration
shuffles or broadcasts only the vector; the links stay in their cached partitions and are recomputed
from their lineage if an executor is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.skew import (
    get_broadcast_threshold,
    plan_lookup_tiling,
    choose_partition_count,
)
from tallygrid.session import (
    cached,
    checkpoint,
    force_evaluation,
    materialize,
    observe_metrics,
    run_in_parallel,
)

_WORD_BYTES = 8
# Five standard errors of approx_count_distinct.
_ESTIMATE_MARGIN = 1.25
# Approximate maximum number of vector indices packed into one row.
_BLOCK_SOURCES = 2**18
_TILE = ["_from", "_to"]
_SOURCE = ["_from", "source"]


@dataclass(frozen=True)
class RoutingTables:
    """Tables that route vector values from each source block to the link blocks that need them.

    ``places(_from, source, place)`` holds each source's position in its block. ``bundles(_from, routes)`` lists the
    positions needed by a few destination blocks ``_to`` per row. Values are shuffled as ``number_type``, without indices.
    """

    blocks: int
    places: DataFrame
    bundles: DataFrame
    number_type: str

    def deal(self, vector: DataFrame, value_cols: list[str]) -> DataFrame:
        """Partition the vector by source block, returning ``(_from, source, numbers)``."""
        values_sql = ", ".join(
            f"CAST({name} AS {self.number_type})" for name in value_cols
        )
        with_block_id = vector.selectExpr(
            f"{_block_id_sql('source', self.blocks)} AS _from",
            "source",
            f"array({values_sql}) AS numbers",
        )
        return with_block_id.filter(
            "source IS NOT NULL AND _from IS NOT NULL"
        ).repartitionById(self.blocks, "_from")

    def deliver(
        self, partitioned_vector: DataFrame, value_cols: list[str]
    ) -> DataFrame:
        """Shuffle vector values to their destination blocks, returning ``(_from, _to, *value_cols)``.

        Each value column is an array ordered by source, with null for a source missing from the vector.
        """
        with_positions = self.places.join(
            partitioned_vector.hint("shuffle_hash"), _SOURCE, "left"
        )
        fields_sql = ", ".join(
            f"numbers[{i}] AS {name}" for i, name in enumerate(value_cols)
        )
        packed = with_positions.groupBy("_from").agg(
            F.expr(f"sort_array(collect_list(struct(place, {fields_sql}))) AS entries")
        )
        packed = packed.selectExpr(
            "_from", *(f"entries.{name} AS {name}" for name in value_cols)
        )
        route_values_sql = ", ".join(
            f"transform(route.places, place -> {name}[place]) AS {name}"
            for name in value_cols
        )
        routed = self.bundles.join(packed.hint("merge"), "_from").selectExpr(
            "_from",
            f"inline_outer(transform(routes, route -> struct(route._to AS _to, {route_values_sql})))",
        )
        return routed.repartitionById(self.blocks, "_to")


@dataclass(frozen=True)
class Links:
    rows: DataFrame
    routes: RoutingTables | None = None
    has_hot_targets: bool = False

    def __enter__(self) -> Links:
        return self

    def __exit__(self, *error) -> None:
        if self.routes:
            self.routes.bundles.unpersist()
            self.routes.places.unpersist()
        self.rows.unpersist()

    def gather(self, vector: DataFrame, *aggregates: str) -> DataFrame:
        """Compute the next vector by joining links to ``vector`` on source and applying SQL aggregates per target."""

        def aggregate_by_target(joined: DataFrame, *partition_cols: str) -> DataFrame:
            return (
                joined.groupBy(*partition_cols, F.expr("target AS idx"))
                .agg(*map(F.expr, aggregates))
                .drop(*partition_cols)
            )

        source_vector = vector.withColumnRenamed("idx", "source")
        value_cols = vector.drop("idx").columns
        if self.routes is None:
            return aggregate_by_target(
                self.rows.join(F.broadcast(source_vector), "source")
            )
        partitioned_vector = self.routes.deal(source_vector, value_cols)
        joined = self.rows.filter("_hot = 0").join(
            self.routes.deliver(partitioned_vector, value_cols).hint("merge"), _TILE
        )
        joined = joined.withColumns(
            {name: F.expr(f"{name}[_slot]") for name in value_cols}
        ).filter(f"{value_cols[0]} IS NOT NULL")
        if not self.has_hot_targets:
            return aggregate_by_target(joined, "_to")
        colocated_vector = partitioned_vector.withColumnRenamed("_from", "_to").hint(
            "shuffle_hash"
        )
        hot_links = self.rows.filter("_hot = 1").join(
            colocated_vector, ["_to", "source"]
        )
        hot_links = hot_links.withColumns(
            {name: F.col("numbers")[i] for i, name in enumerate(value_cols)}
        )
        return aggregate_by_target(joined, "_to").union(aggregate_by_target(hot_links))

    def keep(
        self, vector: DataFrame, *unstored: str, **figures: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a vector without the ``unstored`` columns and compute SQL aggregates in the same pass.

        A checkpoint starts faster, but it is written and read row by row, so a large vector is saved as a table.
        """
        observed, get_metrics = observe_metrics(vector, figures)
        return (materialize if self.routes else checkpoint)(
            observed.drop(*unstored)
        ), get_metrics()


def lay_out(
    links: DataFrame,
    n_sources: int,
    tasks: int,
    width: int = 1,
    number_type: str = "double",
) -> Links:
    """Partition and cache ``links`` for vectors of ``n_sources`` rows with ``width`` values each.

    Use the result in a ``with`` block to unpersist it on exit.

    Links are partitioned by target, so summing them needs no shuffle. A vector is broadcast if its copies for all
    tasks fit within the broadcast threshold; no target can then have more links than the vector has rows. For a larger
    vector, each link block receives only the values it needs, once and as ``number_type``. The links of a hot
    target stay in their source blocks, each of which contributes one partial sum.
    """
    if tasks * n_sources * (width + 1) * _WORD_BYTES <= get_broadcast_threshold(
        links.sparkSession
    ):
        return Links(_kept(links.repartition(tasks, "target")))
    n_blocks = tasks * max(math.ceil(n_sources / _BLOCK_SOURCES / tasks), 1)
    skew_plan = plan_lookup_tiling(links, ["target"]) if n_blocks > 1 else None
    is_hot = skew_plan.is_hot if skew_plan else "FALSE"
    source_block_sql = _block_id_sql("source", n_blocks)
    dest_block_sql = (
        f"IF({is_hot}, {source_block_sql}, {_block_id_sql('target', n_blocks)})"
    )
    with_block_ids = links.selectExpr(
        "*",
        f"int({is_hot}) AS _hot",
        f"{source_block_sql} AS _from",
        f"{dest_block_sql} AS _to",
    )
    slot = F.expr(
        "dense_rank() OVER (PARTITION BY _from, _to ORDER BY source NULLS LAST) - 1"
    )
    rows = _kept(
        with_block_ids.repartitionById(n_blocks, "_to").withColumn("_slot", slot)
    )
    return Links(
        rows,
        _build_routing_tables(rows, n_blocks, number_type),
        bool(skew_plan and skew_plan.slices),
    )


def _build_routing_tables(
    rows: DataFrame, n_blocks: int, number_type: str
) -> RoutingTables:
    sources_per_tile = (
        rows.filter("source IS NOT NULL")
        .groupBy(*_TILE)
        .agg(F.collect_set("source").alias("sources"))
    )
    with cached(sources_per_tile.repartitionById(n_blocks, "_from")) as cached_sources:
        required_sources = cached_sources.select(
            *_TILE, F.explode("sources").alias("source")
        )
        position = F.expr("row_number() OVER (PARTITION BY _from ORDER BY source) - 1")
        positions = _kept(
            required_sources.select(*_SOURCE).distinct().withColumn("place", position)
        )
        tiles = required_sources.join(positions.hint("shuffle_hash"), _SOURCE).groupBy(
            *_TILE
        )
        # A block's values are copied once per bundle, so size each bundle to send about one block's worth.
        bundle_id = F.expr(
            f"sum(size(places)) OVER (PARTITION BY _from ORDER BY _to) div {_BLOCK_SOURCES}"
        )
        routes = tiles.agg(
            F.expr("sort_array(collect_list(place)) AS places")
        ).withColumn("bundle", bundle_id)
        bundles = routes.groupBy("_from", "bundle").agg(
            F.expr("collect_list(struct(_to, places)) AS routes")
        )
        return RoutingTables(
            n_blocks, positions, _kept(bundles.drop("bundle")), number_type
        )


def _block_id_sql(index: str, n_blocks: int) -> str:
    return f"int(pmod(xxhash64(bigint({index})), {n_blocks}))"


def _kept(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` eagerly, since Spark relies on the partitioning of cached data only once it is computed."""
    force_evaluation(rows.persist())
    return rows


def partition_bidirectional_links(
    cells: DataFrame, width: int = 1, number_type: str = "double"
) -> list[Links]:
    """Partition and cache the links for multiplying a vector by the matrix and by its transpose."""

    def partition_links(links: DataFrame) -> Links:
        (approx_source_count,) = links.selectExpr(
            "approx_count_distinct(source)"
        ).first()
        return lay_out(
            links,
            math.ceil(_ESTIMATE_MARGIN * approx_source_count),
            choose_partition_count(cells),
            width,
            number_type,
        )

    return run_in_parallel(
        cells.sparkSession,
        partial(partition_links, build_links_to_rows(cells)),
        partial(partition_links, build_links_to_columns(cells)),
    )


def build_links_to_rows(cells: DataFrame) -> DataFrame:
    """Build the links for multiplying the matrix by a vector indexed by its columns."""
    return cells.selectExpr(
        "col_no AS source", "row_no AS target", "double(val) AS weight"
    )


def build_links_to_columns(cells: DataFrame) -> DataFrame:
    """Build the links for multiplying the transpose by a vector indexed by the matrix's rows."""
    return cells.selectExpr(
        "row_no AS source", "col_no AS target", "double(val) AS weight"
    )


def indices(cells: DataFrame) -> DataFrame:
    """Return every distinct ``idx`` that occurs as a row or column index."""
    return cells.selectExpr("explode(array(row_no, col_no)) AS idx").distinct()
