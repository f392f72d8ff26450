"""Graph algorithms on a square adjacency matrix, where each cell is an edge from its row to its column."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.sql import literal
from tallygrid.operators.links import indices, lay_out
from tallygrid.operators.matrix import CELL_KEY, normalize_rows
from tallygrid.operators.products import count_terms_per_inner_index, sum_cells, terms
from tallygrid.operators.skew import (
    fits_broadcast,
    lookup_join,
    materialize_unless_small,
    spread_join,
    choose_partition_count,
)
from tallygrid.session import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
    run_in_parallel,
)

log = logging.getLogger(__name__)

# Joining a broadcast table of representatives needs no shuffle, so small graphs take more steps per pass.
_SMALL_GRAPH_STEPS = 4
# A search is in its tail phase when the frontier is less than this fraction of the visited nodes.
_TAIL_FRACTION = 0.25
# A search may store as many paths as the graph has edges, or this many, whichever is greater.
_MIN_CAPACITY = 100_000
_HUB_RATIO = 32
_ROUNDING_MARGIN = 1e-6
# Transition probabilities are stored in single precision, so no non-zero value is below 2 ** -150.
_MAX_NEGATIVE_EXPONENT = 150
# Absorbed rows are split off whenever the number of changed cells has dropped by this factor.
_CONVERGENCE_FACTOR = 64


def compute_pagerank(
    cells: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as ``(idx, score)``, weighting edges by their row-normalized absolute values.

    Scores sum to 1, so a single sum gives the mass that an iteration does not propagate along edges
    (the teleport probability and the scores of dangling nodes). That mass is redistributed uniformly.
    """
    inflows, metrics = checkpoint_with_metrics(
        indices(cells).selectExpr("idx", "0D AS inflow"), nodes="count(*)"
    )
    num_nodes, propagated_mass = max(metrics["nodes"], 1), 0.0
    # Add zero-weight self-loops to retain nodes with no incoming edges.
    edges = (
        normalize_rows(cells)
        .selectExpr(
            "row_no AS source",
            "col_no AS target",
            f"val * {literal(damping)} AS weight",
        )
        .union(inflows.selectExpr("idx", "idx", "0D"))
    )

    def compute_scores() -> DataFrame:
        return inflows.selectExpr(
            "idx", f"inflow + {literal((1 - propagated_mass) / num_nodes)} AS score"
        )

    with lay_out(edges, num_nodes, choose_partition_count(cells)) as graph:
        for _ in range(iterations):
            inflows, metrics = graph.keep(
                graph.gather(compute_scores(), "sum(weight * score) AS inflow"),
                passed="sum(inflow)",
            )
            propagated_mass = metrics["passed"] or 0.0
    return compute_scores()


def find_connected_components(cells: DataFrame) -> DataFrame:
    """Return connected components as ``(idx, group_id, group_size)``, each identified by its smallest index.

    Each pass contracts neighbouring nodes and keeps only the edges between the remaining nodes (Bögeholz,
    Brand and Todor, 2020). The graph shrinks by a constant factor per pass regardless of its shape, so
    even long chains need few passes.
    """
    edges, mappings = cells.select(*CELL_KEY), []
    while True:
        mappings.append(_find_local_representatives(edges, salt=len(mappings)))
        source_relabelled = _relabel_indices(edges, "row_no", mappings[-1])
        contracted = _relabel_indices(
            source_relabelled, "col_no", mappings[-1], costly=True
        ).filter("row_no != col_no")
        undirected = contracted.selectExpr(
            "least(row_no, col_no) AS row_no", "greatest(row_no, col_no) AS col_no"
        )
        edges, metrics = materialize_with_metrics(
            undirected.distinct(), remaining="count(*)"
        )
        log.debug("pass %d leaves %d links", len(mappings), metrics["remaining"])
        if not metrics["remaining"]:
            break
    representatives = _compose_mappings(mappings)
    components = materialize_unless_small(
        representatives.groupBy("leader").agg(
            F.expr("min(idx) AS group_id"), F.expr("count(*) AS group_size")
        )
    )
    return lookup_join(representatives, components, ["leader"]).drop("leader")


def _find_local_representatives(edges: DataFrame, salt: int) -> DataFrame:
    """Return ``(idx, leader)`` by following the neighbour with the lowest hash for a few steps.

    The walk soon alternates between two nodes. Of the last two visited, the one with the lower hash
    becomes the representative (``leader``).
    """
    neighbours = edges.selectExpr(
        "stack(2, row_no, col_no, col_no, row_no) AS (idx, other)"
    )
    next_hop = materialize(
        neighbours.groupBy("idx").agg(
            F.expr(f"min_by(other, xxhash64({salt}, other)) AS leader")
        )
    )
    walk = next_hop
    for _ in range(_SMALL_GRAPH_STEPS if fits_broadcast(next_hop) else 1):
        walk = _relabel_indices(
            walk.selectExpr("idx", "leader", "leader AS previous"), "leader", next_hop
        )
    representative_sql = (
        f"IF(xxhash64({salt}, leader) < xxhash64({salt}, previous), leader, previous)"
    )
    return materialize(walk.selectExpr("idx", f"{representative_sql} AS leader"))


def _compose_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Map each node to its final representative.

    The mappings shrink with each pass, so large ones are composed in reverse order.
    """
    representatives, *remaining = mappings
    for mapping in (
        remaining
        if all(map(fits_broadcast, remaining))
        else [_compose_mappings(remaining)]
    ):
        representatives = _relabel_indices(representatives, "leader", mapping)
    return materialize(representatives) if remaining else representatives


def _relabel_indices(
    df: DataFrame, column: str, mapping: DataFrame, costly: bool = False
) -> DataFrame:
    """Replace each index in ``column`` with its representative in ``mapping``, if it has one."""
    joined = lookup_join(df, mapping.toDF(column, "_new"), [column], "left", costly)
    return joined.selectExpr(
        *(
            f"nvl(_new, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def find_densest_column(cells: DataFrame) -> DataFrame:
    """Return the ``idx`` of the column with the most cells (the lowest on a tie), or no rows for an empty matrix."""
    return (
        cells.groupBy("col_no")
        .count()
        .orderBy(F.desc("count"), "col_no")
        .limit(1)
        .selectExpr("col_no AS idx")
    )


def find_shortest_paths(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(idx, hops, next_idx)`` for every node that can reach one of ``targets(idx)``.

    ``next_idx`` is the lowest-numbered next hop on a shortest path. This is a breadth-first search that
    drops the outgoing edges of visited nodes. Once the frontier is small, the remaining paths are also
    self-joined (path doubling), so long chains are not traversed one hop at a time.
    """
    frontiers = [
        materialize(targets.selectExpr("idx", "0 AS hops", "bigint(NULL) AS next_idx"))
    ]
    edges = cells.filter("row_no != col_no").selectExpr(
        *CELL_KEY, "1 AS length", "col_no AS next_idx"
    )
    paths = edges
    stride = 1
    max_paths = max(edges.count(), _MIN_CAPACITY)
    frontier_sizes = [1]
    while frontier_sizes[-1]:
        remaining_paths = lookup_join(
            paths, frontiers[-1].selectExpr("idx AS row_no"), ["row_no"], "left_anti"
        )
        is_tail = frontier_sizes[-1] < _TAIL_FRACTION * sum(frontier_sizes)
        (frontier, count), (paths, stride) = run_in_parallel(
            cells.sparkSession,
            partial(_expand_frontier, remaining_paths, frontiers[-1]),
            partial(
                _materialize_next_paths,
                remaining_paths,
                stride,
                max_paths if is_tail else 0,
            ),
        )
        log.debug("reached %d indices; the stride is now %d", count, stride)
        frontiers.append(frontier)
        frontier_sizes.append(count)
    return reduce(DataFrame.union, frontiers)


def _expand_frontier(ways: DataFrame, frontier: DataFrame) -> tuple[DataFrame, int]:
    """Return the nodes with a path in ``ways`` to the frontier, each with its shortest path, and their count."""
    candidates = lookup_join(
        ways, frontier.selectExpr("idx AS col_no", "hops"), ["col_no"]
    )
    shortest = candidates.groupBy("row_no").agg(
        F.expr("min(struct(hops + length AS hops, next_idx)) AS best")
    )
    next_frontier, metrics = materialize_with_metrics(
        shortest.selectExpr("row_no AS idx", "best.*"), indices="count(*)"
    )
    return next_frontier, metrics["indices"]


def _materialize_next_paths(
    ways: DataFrame, stride: int, room: int
) -> tuple[DataFrame, int]:
    """Materialize the paths in ``ways``, doubling ``stride`` if the result is guaranteed to fit in ``room`` rows."""
    if room:
        longest_paths = ways.filter(f"length = {stride}")
        sizes = (
            count_terms_per_inner_index(longest_paths, ways)
            .selectExpr("double(terms) AS size")
            .union(ways.selectExpr("1D"))
        )
        if sizes.selectExpr("nvl(sum(size), 0)").first()[0] <= room:
            return materialize(_extend_paths(ways, longest_paths)), 2 * stride
    return materialize(ways), stride


def _extend_paths(ways: DataFrame, longest_paths: DataFrame) -> DataFrame:
    """Return the shortest path per node pair, from ``ways`` or from ``longest_paths`` extended by a path in ``ways``."""
    suffixes = ways.selectExpr("row_no AS via", "col_no", "length AS more")
    extended = spread_join(
        longest_paths.withColumnRenamed("col_no", "via"), suffixes, ["via"]
    ).filter("row_no != col_no")
    candidates = ways.unionByName(
        extended.selectExpr(*CELL_KEY, "length + more AS length", "next_idx")
    )
    return (
        candidates.groupBy(*CELL_KEY)
        .agg(F.expr("min(struct(length, next_idx)) AS best"))
        .select(*CELL_KEY, "best.*")
    )


def find_markov_clusters(
    cells: DataFrame,
    inflation: float = 2.0,
    prune_ratio: float = 0.1,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Return ``(idx, cluster_id, cluster_size)`` using Markov clustering (van Dongen, 2000).

    The symmetrized absolute values define the flow matrix of transition probabilities. Each iteration squares
    the matrix (expansion), raises its values to the power ``inflation``, and prunes those below ``prune_ratio``
    times their row's maximum. Once no probability changes by more than ``tolerance``, each node is clustered
    with the target of its largest flow. Raises ``RuntimeError`` if the flow does not converge.

    Most nodes converge early and are split off, so the cost of later iterations depends only on the active rows.
    """
    flow, metrics = materialize_with_metrics(
        _initialize_flow(cells), widest="max(width)", changing="count(*)"
    )
    absorbed_parts = []
    changes_at_split = metrics["changing"]
    for _ in range(max_iterations):
        parts = (
            _split_by_hub_adjacency(flow)
            if (metrics["widest"] or 0) > _HUB_RATIO
            else {False: flow}
        )
        updated_parts = (
            _compute_next_flow(rows, flow, has_hubs, inflation, prune_ratio)
            for has_hubs, rows in parts.items()
        )
        next_flow, metrics = materialize_with_metrics(
            reduce(DataFrame.unionByName, updated_parts),
            widest="max(width)",
            change="max(abs(val - previous))",
            changing="count_if(val != previous)",
        )
        flow = next_flow.filter("val > 0")
        log.debug(
            "the flow changed by %s; its widest row has %s cells",
            metrics["change"],
            metrics["widest"],
        )
        if (metrics["change"] or 0.0) <= tolerance:
            strongest_edges = flow.groupBy("row_no").agg(
                F.expr("min(struct(-val, col_no)).col_no AS col_no")
            )
            edges = materialize(
                reduce(DataFrame.union, absorbed_parts, strongest_edges)
            )
            return find_connected_components(edges).toDF(
                "idx", "cluster_id", "cluster_size"
            )
        if metrics["changing"] * _CONVERGENCE_FACTOR <= changes_at_split:
            (flow, absorbed), changes_at_split = (
                _split_absorbed_rows(flow.drop("previous")),
                metrics["changing"],
            )
            absorbed_parts.append(absorbed)
    raise RuntimeError(f"the flow has not settled after {max_iterations} iterations")


def _split_by_hub_adjacency(flow: DataFrame) -> dict[bool, DataFrame]:
    """Split ``flow`` by whether a row is wide or points to a hub, so only those rows incur the cost of skew handling."""
    wide_rows = materialize(
        flow.filter(f"width > {_HUB_RATIO}").select("row_no", "width").distinct()
    )
    to_hubs = lookup_join(
        flow, wide_rows.toDF("col_no", "hub_width"), ["col_no"]
    ).filter(f"hub_width > {_HUB_RATIO} * width")
    hub_adjacent = materialize(
        wide_rows.select("row_no").union(to_hubs.select("row_no")).distinct()
    )
    flagged = materialize(
        lookup_join(
            flow, hub_adjacent.withColumn("is_near", F.lit(True)), ["row_no"], "left"
        )
    )
    return {
        True: flagged.filter("is_near").drop("is_near"),
        False: flagged.filter("is_near IS NULL").drop("is_near"),
    }


def _compute_next_flow(
    rows: DataFrame,
    flow: DataFrame,
    has_hubs: bool,
    inflation: float,
    prune_ratio: float,
) -> DataFrame:
    """Expand, inflate and prune the given ``rows`` of ``flow``, keeping cells with a non-zero ``val`` or ``previous``."""
    if has_hubs:
        expanded = _expand_flow(flow, has_hubs, prune_ratio ** (1 / inflation), rows)
        with_previous = expanded.selectExpr(*CELL_KEY, "val", "0D AS previous").union(
            rows.selectExpr(*CELL_KEY, "0D", "val")
        )
    else:
        with_previous = _expand_short_rows(rows, flow)
    inflated = with_previous.groupBy(*CELL_KEY).agg(
        F.pow(F.sum("val"), inflation).alias("val"), F.sum("previous").alias("previous")
    )
    pruned = _with_row_aggregates(inflated, has_hubs, top="max(val)").withColumn(
        "val", F.expr(f"IF(val >= top * {literal(prune_ratio)}, val, 0)")
    )
    return _normalize_flow(
        pruned.filter("val > 0 OR previous > 0").drop("top"), has_hubs
    )


def _expand_short_rows(rows: DataFrame, flow: DataFrame) -> DataFrame:
    """Return the terms of short, hub-free ``rows`` times ``flow``, and their cells as ``previous``, partitioned by row.

    Second-hop edges are shuffled as arrays, in the single precision that the probabilities already have,
    and are exploded into terms only after repartitioning by row.
    """
    short_rows = flow.filter(f"width <= {_HUB_RATIO**2}").selectExpr(
        "row_no AS via", "col_no", "float(val) AS val"
    )
    adjacency_lists = (
        short_rows.repartition("via")
        .groupBy("via")
        .agg(F.expr("collect_list(struct(col_no, val)) AS ways"))
    )
    joined = lookup_join(
        rows.selectExpr("row_no", "col_no AS via", "val AS share"),
        adjacency_lists,
        ["via"],
    )
    by_row = joined.selectExpr(
        "row_no", "via", "share", "ways.col_no AS ends", "ways.val AS shares"
    ).repartition("row_no")
    return by_row.selectExpr(
        "*", "posexplode(array_append(ends, via)) AS (way, col_no)"
    ).selectExpr(
        *CELL_KEY,
        "share * nvl(get(shares, way), 0) AS val",
        "IF(way = size(ends), share, 0) AS previous",
    )


def _split_absorbed_rows(flow: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the part of ``flow`` that later iterations need, and the cells of the absorbed rows.

    A sink has only a self-loop, and an absorbed row sends all of its flow to one sink, so neither can change again.
    They are retained only if they are reachable from an active row.
    """
    sinks = flow.filter("width = 1 AND row_no = col_no").selectExpr(
        "col_no", "TRUE AS to_sink"
    )
    flagged = materialize(lookup_join(flow, sinks, ["col_no"], "left"))
    is_absorbed = F.expr("width = 1 AND to_sink IS NOT NULL")
    active = flagged.filter(~is_absorbed).select(*CELL_KEY, "val", "width")
    absorbed = flagged.filter(is_absorbed).select(*CELL_KEY)
    reachable = absorbed.join(
        active.selectExpr("col_no AS row_no").distinct(), "row_no", "left_semi"
    )
    with_sinks = reachable.selectExpr(
        "explode(array(row_no, col_no)) AS idx", "col_no", "1D", "1L"
    ).distinct()
    return materialize(active.union(with_sinks)), absorbed


def _initialize_flow(cells: DataFrame) -> DataFrame:
    """Compute the initial transition probabilities for every edge of each node.

    An edge's weight is the sum of its normalized weights at both endpoints (Satuluri and Parthasarathy, 2009),
    which keeps a heavy column from absorbing its neighbours' clusters. Each node also gets a self-loop with
    its maximum edge weight to prevent oscillation.
    """
    symmetrize_sql = "stack(2, row_no, col_no, col_no, row_no) AS (row_no, col_no)"
    normalized = normalize_rows(
        cells.filter("row_no != col_no").selectExpr(symmetrize_sql, "val")
    )
    edges = materialize(sum_cells(normalized.selectExpr(symmetrize_sql, "val")))
    incident_weights = edges.select("row_no", "val").union(
        cells.filter("row_no = col_no").selectExpr("row_no", "NULL")
    )
    self_loops = (
        incident_weights.groupBy("row_no")
        .agg(F.expr("nvl(max(val), 1) AS loop"))
        .select("row_no", "row_no", "loop")
    )
    return _normalize_flow(edges.union(self_loops), has_hubs=True)


def _expand_flow(
    flow: DataFrame, has_hubs: bool, min_ratio: float, rows: DataFrame | None = None
) -> DataFrame:
    """Return terms that sum to the squared flow, omitting cells provably below ``min_ratio`` times their row's maximum.

    A node is a hub for a given row if its own row is more than ``_HUB_RATIO`` times as wide. Instead of fanning out
    over all edges of its hubs, a row looks up their contributions to the cells that could survive pruning. Those
    cells are exact, and a hub's term count is roughly linear in its degree rather than quadratic. ``_HUB_RATIO``
    affects only performance, never the result. Pass ``rows`` to expand only a subset of the rows of ``flow``.
    """
    transitions = flow.select(*CELL_KEY, "val")
    rows = flow if rows is None else rows
    if not has_hubs:
        return terms(rows, transitions)
    wide_rows = flow.filter(f"width > {_HUB_RATIO}")
    hubs = wide_rows.groupBy(
        F.expr("row_no AS col_no"), F.expr("width AS hub_width")
    ).agg(F.max("val").alias("hub_top"))
    with_hub_stats = materialize(
        lookup_join(rows, materialize(hubs), ["col_no"], "left")
    )
    is_hub = F.expr(f"nvl(hub_width > {_HUB_RATIO} * width, FALSE)")
    direct_flow = materialize(
        sum_cells(terms(with_hub_stats.filter(~is_hub), transitions))
    )
    to_hubs = with_hub_stats.filter(is_hub).selectExpr(
        "row_no", "col_no AS hub", "val AS to_hub", "hub_top"
    )
    from_hubs = wide_rows.selectExpr("row_no AS hub", "col_no", "val")
    bounds = _compute_pruning_bounds(direct_flow, to_hubs, min_ratio)
    direct_flow = materialize(
        lookup_join(direct_flow, bounds, ["row_no"])
        .filter("val >= least")
        .select(*CELL_KEY, "val")
    )
    thresholds = bounds.filter("floor IS NOT NULL").drop("least")
    hub_paths = spread_join(
        _find_candidate_cells(direct_flow, to_hubs, from_hubs, thresholds),
        to_hubs.drop("hub_top"),
        ["row_no"],
    )
    hub_flow = lookup_join(hub_paths, from_hubs, ["hub", "col_no"], costly=True)
    return direct_flow.union(hub_flow.selectExpr(*CELL_KEY, "to_hub * val"))


def _compute_pruning_bounds(
    direct_flow: DataFrame, to_hubs: DataFrame, min_ratio: float
) -> DataFrame:
    """Return ``(row_no, floor, least)``, the thresholds for reaching ``min_ratio`` times a row's largest known flow.

    A cell reachable only through hubs needs a hub edge of at least ``floor``. A cell with direct flow below ``least``
    is pruned regardless of hub contributions; a row with a hub edge above its ``floor`` has no such cell.
    """
    known_flow = to_hubs.selectExpr(
        "row_no", "to_hub", "hub_top", "to_hub * hub_top AS reached"
    )
    by_row = known_flow.union(
        direct_flow.selectExpr("row_no", "NULL", "NULL", "val")
    ).groupBy("row_no")
    cutoff_sql = f"{literal(min_ratio * (1 - _ROUNDING_MARGIN))} * max(reached)"
    floor_sql = f"{cutoff_sql} / sum(to_hub) AS floor"
    least_sql = f"{cutoff_sql} - nvl(sum(to_hub) * max(hub_top), 0) AS least"
    return materialize(by_row.agg(F.expr(floor_sql), F.expr(least_sql)))


def _find_candidate_cells(
    direct_flow: DataFrame,
    to_hubs: DataFrame,
    from_hubs: DataFrame,
    thresholds: DataFrame,
) -> DataFrame:
    """For rows that point to hubs, return the cells reached directly or through a hub edge of at least ``floor``."""
    # Include the binary order of magnitude in the join key so that a row never matches edges far below its threshold.
    magnitude_sql = f"int(least(-log2({{}}), {_MAX_NEGATIVE_EXPONENT}))".format
    probes = lookup_join(to_hubs, thresholds, ["row_no"]).filter("hub_top >= floor")
    magnitude_range_sql = f"explode(sequence({magnitude_sql('hub_top')}, {magnitude_sql('floor')})) AS magnitude"
    hub_candidates = spread_join(
        materialize_unless_small(
            probes.selectExpr("row_no", "hub", "floor", magnitude_range_sql)
        ),
        from_hubs.selectExpr("*", f"{magnitude_sql('val')} AS magnitude"),
        ["hub", "magnitude"],
    )
    direct_candidates = lookup_join(direct_flow, thresholds, ["row_no"], "left_semi")
    return materialize(
        hub_candidates.filter("val >= floor")
        .select(*CELL_KEY)
        .union(direct_candidates.select(*CELL_KEY))
        .distinct()
    )


def _normalize_flow(flow: DataFrame, has_hubs: bool) -> DataFrame:
    """Normalize each row to sum to 1 and add ``width``, its number of non-zero cells.

    Rounding masks differences caused by floating-point summation order, so that equal flows stay equal.
    """
    totals = _with_row_aggregates(
        flow, has_hubs, total="sum(val)", width="count_if(val > 0)"
    )
    return totals.withColumn("val", F.expr("double(float(val / total))")).drop("total")


def _with_row_aggregates(
    flow: DataFrame, has_hubs: bool, **aggregates: str
) -> DataFrame:
    """Add per-row aggregates to each cell, using a window if all rows are short and a join if some may be very wide."""
    if not has_hubs:
        return flow.withColumns(
            {
                name: F.expr(f"{sql} OVER (PARTITION BY row_no)")
                for name, sql in aggregates.items()
            }
        )
    flow = materialize(flow)
    row_aggregates = flow.groupBy("row_no").agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return lookup_join(flow, row_aggregates, ["row_no"])
