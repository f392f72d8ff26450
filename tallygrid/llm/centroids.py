"""Subtree sums over a forest of parent edges, using centroid decomposition.

Aggregating children into parents takes one pass per level of the forest. Instead, this module splits each component
at its centroid, the deepest node whose subtree holds more than half of the component's weight. The centroid's subtree
is summed once, and that total is added to every node on the path from the centroid to the component's root. Each
remaining component has at most half the weight, so the number of passes is logarithmic for any forest.
A value is added to an ancestor exactly once: the first time a centroid lies on the path between them.

Components too large for one task are split with joins. The rest finish the same recursion locally within a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.workers import ship_library
from tallygrid.operators.skew import lookup_join
from tallygrid.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

TASK_NODES = 2**18

# Components up to this size are not worth a distributed pass, however small the forest is.
_FEW_NODES = 2**10


def compute_subtree_sums(
    forest: DataFrame,
    steps: DataFrame,
    values: Sequence[str],
    task_nodes: int = TASK_NODES,
) -> DataFrame:
    """Return ``forest`` with each integer column in ``values`` replaced by its subtree sum, including the node itself.

    A node is identified by its ``depth`` and one ``path`` that passes through it from a root. ``parent_path``
    identifies its parent in the same way. ``steps(path, depth, label, parent_label)`` lists the paths, which share a
    binary label wherever they share a node. A node's ``tree`` is the label of its root. ``weight`` is the subtree
    sum of any positive node sizes and only affects where the forest is split. ``tree`` and ``weight`` are dropped
    from the result. Components larger than ``task_nodes``, or than one task's share of the nodes, are split before
    being assigned to a task.
    """
    spark = forest.sparkSession
    ship_library(spark)
    node_count = forest.count()
    max_nodes = min(
        task_nodes, max(node_count // get_shuffle_partitions(spark), _FEW_NODES)
    )
    pending = forest.withColumnRenamed("tree", "component").withColumns(
        {_total_column_name(name): F.expr("0L") for name in values}
    )
    small_components = []
    while True:
        sizes = pending.groupBy("component").agg(
            F.count("*").alias("nodes"), F.max("weight").alias("whole_weight")
        )
        oversized, metrics = materialize_with_metrics(
            sizes.filter(F.col("nodes") > max_nodes).drop("nodes"),
            components="count(*)",
        )
        if not metrics["components"]:
            break
        small_components.append(
            lookup_join(
                pending, oversized.select("component"), ["component"], "left_anti"
            )
        )
        pending = _split(
            lookup_join(pending, oversized, ["component"]), steps, values
        ).select(pending.columns)

    groups = reduce(DataFrame.unionByName, small_components, pending).withColumn(
        "group", F.pmod(F.xxhash64("component"), F.lit(node_count // max_nodes + 1))
    )
    schema = forest.drop("tree", "weight").schema
    return groups.groupBy("group").applyInArrow(
        lambda group: _finalize_components(group, values).select(schema.names), schema
    )


def _total_column_name(column: str) -> str:
    return f"total_{column}"


def _split(nodes: DataFrame, steps: DataFrame, values: Sequence[str]) -> DataFrame:
    """Split each component into its centroid, one subtree per child of the centroid, and the remaining nodes."""
    on_path = F.expr("2 * weight > whole_weight")
    min_weight_nodes = (
        nodes.filter(on_path)
        .groupBy("component")
        .agg(F.expr("min(struct(weight, path, depth)) AS centroid"))
    )
    centroids = materialize(min_weight_nodes.selectExpr("component", "centroid.*"))
    cuts = materialize(
        lookup_join(steps, centroids, ["path", "depth"]).selectExpr(
            "component",
            "label AS cut_label",
            "depth AS cut_depth",
            "weight AS cut_weight",
        )
    )
    # A node belongs to the subtree of whichever child of the centroid its path passes through.
    child_steps = lookup_join(
        steps,
        cuts.selectExpr("cut_label AS parent_label", "component"),
        ["parent_label"],
    )
    branches = materialize(
        child_steps.selectExpr("component", "path", "label AS branch")
    )
    assigned = lookup_join(
        lookup_join(nodes, cuts, ["component"]), branches, ["component", "path"], "left"
    )
    subcomponent = F.when(F.expr("depth > cut_depth"), F.col("branch")).when(
        on_path & F.expr("depth = cut_depth"), F.col("cut_label")
    )
    assigned = materialize(
        assigned.withColumn("piece", subcomponent).drop("branch", "cut_label")
    )

    centroid_subtrees = assigned.filter("piece IS NOT NULL").groupBy("component")
    sums = materialize(
        centroid_subtrees.agg(*(F.sum(name).alias(f"under_{name}") for name in values))
    )
    updates = {
        "component": F.coalesce("piece", "component"),
        "weight": F.when(
            on_path & F.isnull("piece"), F.expr("weight - cut_weight")
        ).otherwise(F.col("weight")),
    }
    for name in values:
        # The centroid becomes a single-node component that adds its own value later, so avoid double counting.
        increment = F.expr(f"under_{name} - nvl2(piece, {name}, 0)")
        updates[_total_column_name(name)] = F.col(_total_column_name(name)) + F.when(
            on_path, increment
        ).otherwise(0)
    return lookup_join(assigned, sums, ["component"]).withColumns(updates)


def _finalize_components(nodes: pa.Table, values: Sequence[str]) -> pa.Table:
    """Compute subtree sums within complete components and add the totals from earlier splits."""
    node_values = np.column_stack([nodes[name].to_numpy() for name in values])
    sums = compute_centroid_sums(
        _find_parent_indices(nodes), nodes["weight"].to_numpy(), node_values
    )
    for name, local_sums in zip(values, sums.T):
        nodes = nodes.drop_columns(name).append_column(
            name, [local_sums + nodes[_total_column_name(name)].to_numpy()]
        )
    return nodes


def _find_parent_indices(nodes: pa.Table) -> np.ndarray:
    """Return the row index of each node's parent, or -1 if the parent is not in the same component."""
    rows = np.arange(len(nodes))
    depths = nodes["depth"].to_numpy()
    join_keys = ["component", "path", "depth"]
    parent_refs = pa.table(
        [nodes["component"], nodes["parent_path"], depths - 1, rows],
        [*join_keys, "child"],
    )
    edges = parent_refs.join(
        nodes.select(join_keys).append_column("parent", [rows]),
        join_keys,
        join_type="inner",
        use_threads=False,
    )
    parents = np.full(len(nodes), -1)
    parents[edges["child"].to_numpy()] = edges["parent"].to_numpy()
    return parents


def compute_centroid_sums(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree sums per column of ``values``, splitting all components in each pass. Roots have parent -1."""
    sums = np.zeros_like(values)
    rows = np.arange(len(parents))
    while len(rows):
        roots = _find_component_roots(parents)
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents >= 0)]] = False
        centroid_by_root = np.empty_like(roots)
        centroid_by_root[roots[is_centroid]] = np.flatnonzero(is_centroid)
        centroids = centroid_by_root[roots]

        in_subtree = (
            _find_component_roots(np.where(is_centroid, -1, parents)) == centroids
        )
        totals = np.zeros((len(rows), values.shape[1]), values.dtype)
        np.add.at(totals, centroids[in_subtree], values[rows[in_subtree]])
        sums[rows[on_path]] += totals[centroids[on_path]]

        keep_mask = ~is_centroid
        new_indices = np.append(np.where(keep_mask, np.cumsum(keep_mask) - 1, -1), -1)
        weights = (weights - on_path * weights[centroids])[keep_mask]
        rows = rows[keep_mask]
        parents = new_indices[parents[keep_mask]]
    return sums


def _find_component_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's component by pointer jumping."""
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(ancestors := roots[roots], roots):
        roots = ancestors
    return roots
