"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallygrid.operators import ordering, profiling, skew
from tallygrid.sources.tables import read_table
from tests.support import data_dir, get_executed_plan, collect_sorted, settings

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, size: int, id_column: str):
    """Return a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(size).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"id AS {id_column}"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(unbroadcast, how):
    df = make_skewed_df(unbroadcast, 600, "left").union(
        unbroadcast.sql("SELECT NULL, -1")
    )
    lookup_df = unbroadcast.range(0, 600, 2).selectExpr("id AS key", "-id AS right")
    assert collect_sorted(
        skew.lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key(unbroadcast):
    df = make_skewed_df(unbroadcast, 300_000, "left")
    lookup_df = unbroadcast.range(300_000).toDF("key")
    with settings(unbroadcast, FIXED_PARTITIONS):
        assert largest_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
        assert (
            largest_partition_fraction(skew.lookup_join(df, lookup_df, ["key"])) < 0.1
        )


@pytest.mark.parametrize("sizes", [(900, 900), (9000, 6), (6, 9000)])
def test_many_to_many_join_distributes_hot_key_and_emits_each_pair_once(
    unbroadcast, sizes
):
    left_df = make_skewed_df(unbroadcast, sizes[0], "left")
    right_df = make_skewed_df(unbroadcast, sizes[1], "right")
    with settings(unbroadcast, FIXED_PARTITIONS):
        joined_df = skew.spread_join(left_df, right_df, ["key"])
        assert largest_partition_fraction(joined_df) < 0.15
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(key, left, right))")
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == left_df.join(right_df, "key").selectExpr(*checksum_exprs).first()
    )


def test_lookup_join_broadcasts_only_below_threshold(spark):
    df = make_skewed_df(spark, 3 * 10**6, "left")
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.lookup_join(df, spark.range(10).toDF("key"), ["key"])
    )
    assert "Broadcast" not in get_executed_plan(
        skew.lookup_join(df, spark.range(10**10).toDF("key"), ["key"])
    )


def test_positions_are_consecutive_across_partitions(spark):
    with settings(spark, FIXED_PARTITIONS):
        numbered_df = ordering.with_position(
            make_skewed_df(spark, 3000, "id"), [F.desc("key"), "id"]
        )
    assert largest_partition_fraction(numbered_df) < 0.1
    expected = sorted(
        ((0 if n % 3 == 0 else n, n) for n in range(3000)),
        key=lambda row: (-row[0], row[1]),
    )
    assert list(map(tuple, numbered_df.collect())) == [
        (*row, position) for position, row in enumerate(expected, 1)
    ]


def test_running_aggregates_match_plain_window_and_distribute_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL ELSE id % 50 END AS key",
        "id * id * id AS seq",
        "nullif(hash(id) % 9, 0) AS val",
    )
    window_clause = "OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with settings(spark, FIXED_PARTITIONS):
        result_df = ordering.with_running_aggregates(
            df, ["key"], "seq", total=("sum", "val"), low=("min", "val")
        )
        assert largest_partition_fraction(result_df) < 0.15
    assert collect_sorted(result_df) == collect_sorted(
        df.selectExpr("*", f"sum(val) {window_clause}", f"min(val) {window_clause}")
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        ordering.get_top_n_per_key(make_skewed_df(spark, 100, "id"), ["key"], ["id"], 3)
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_profile_uses_one_column_pruned_scan_and_one_shuffle(spark):
    plan = get_executed_plan(
        profiling.profile(
            read_table(spark, data_dir("sf0.001"), "passengers"), ["sex", "age"]
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert (
        "partial_count" in plan and "ReadSchema: struct<sex:string,age:string>" in plan
    )


@pytest.mark.parametrize("key", ["binary(string({}))", "named_struct('part', {})"])
def test_lookup_join_supports_binary_and_struct_hot_keys(unbroadcast, key):
    df = unbroadcast.range(900).selectExpr(
        "id", f"{key.format('greatest(id, 400)')} AS key"
    )
    lookup_df = unbroadcast.range(400, 402).selectExpr(f"{key.format('id')} AS key")
    assert collect_sorted(skew.lookup_join(df, lookup_df, ["key"]).select("id")) == [
        (row_id,) for row_id in range(402)
    ]
