"""Test parallel consistent hashing against a sequential reference, and check that resharding moves few keys."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pytest

from tallygrid.llm.sharding import HashRing, assign_shards
from tallygrid.session import with_settings
from tests.llm.corpora import CLASHING_NAMES, with_clashing_columns
from tests.support import get_executed_plan

NUM_ROWS = 5000


@pytest.fixture
def docs(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "'one text for all' AS text"
    )


def walked(docs, ring: HashRing, slack: float) -> list[tuple]:
    """Assign rows to shards sequentially in ring order and return ``(doc_id, (shard, slot))`` for each."""
    capacities = ring.capacities(docs.count(), slack)
    loads = Counter()
    assignments = []
    for key_hash, doc_id in sorted(
        docs.selectExpr("xxhash64(doc_id)", "doc_id").collect()
    ):
        start = bisect_left(ring.nodes, (key_hash, 0))
        shard = next(
            shard
            for _, shard in ring.nodes[start:] + ring.nodes
            if loads[shard] < capacities[shard]
        )
        assignments.append((doc_id, (shard, loads[shard])))
        loads[shard] += 1
    return assignments


def test_shard_assignments_match_sequential_reference(docs):
    expected = dict(walked(docs, HashRing(7, 3), 0.05))
    assert max(Counter(shard for shard, _ in expected.values()).values()) == 750

    assigned_df = assign_shards(
        with_clashing_columns(docs).selectExpr("*", "'old' AS shard"),
        7,
        0.05,
        virtual_nodes=3,
    )
    assert assigned_df.columns == ["doc_id", "text", *CLASHING_NAMES, "shard", "slot"]
    assert {
        row.doc_id: (row.shard, row.slot) for row in assigned_df.collect()
    } == expected


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 2.0), (0.25, 1.3)])
def test_adding_a_shard_moves_a_bounded_fraction_of_keys(docs, slack, most_moved):
    before, after = (
        dict(assign_shards(docs, num_shards, slack).select("doc_id", "shard").collect())
        for num_shards in (16, 17)
    )
    assert (
        sum(before[doc_id] != after[doc_id] for doc_id in before)
        <= most_moved * NUM_ROWS / 17
    )


def test_plan_has_one_ring_lookup_and_one_shuffle(docs):
    plan = get_executed_plan(assign_shards(docs, 3, virtual_nodes=2))
    assert plan.count("aggregate(") == plan.count("Exchange hashpartitioning") == 1


def test_skewed_keys_are_spread_across_partitions_and_match_reference(spark):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    skewed_id_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS doc_id"
    docs = session.range(3 * NUM_ROWS).selectExpr(
        skewed_id_expr, "'one text for all' AS text"
    )
    rows = (
        assign_shards(docs, 7, virtual_nodes=3)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter((row.doc_id, (row.shard, row.slot)) for row in rows) == Counter(
        walked(docs, HashRing(7, 3), 0)
    )
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 2
