"""Tests for keyed writes, patches and lookups with arbitrary fields and shard pruning. Malformed bodies are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime

import duckdb
import pytest

from tallygrid.operators import merging, profiling
from tallygrid.operators.documents import MAX_COLUMNS, OTHER_FIELDS
from tallygrid.plans import documents, loading
from tallygrid.sources import merged_table
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.csv_files import CsvFiles
from tallygrid.sources.keyed import KeyedCollection
from tests.support import (
    list_data_files,
    make_df,
    get_executed_plan,
    collect_sorted,
    count_scanned_rows,
    settings,
    shuffles_of,
    stopping,
)

WRITE_SCHEMA = "seq bigint, op string, id string, body_json string"


def replay_log(initial_docs: dict[str, dict], log) -> dict[str, dict]:
    """Apply a log of valid writes sequentially and return the resulting documents."""
    docs = {key: dict(fields) for key, fields in initial_docs.items()}
    for _, op, key, body_json in sorted(set(log)):
        updates = {
            name: value
            for name, value in json.loads(body_json).items()
            if value is not None
        }
        if op == "index" or key in docs:
            docs[key] = {**(docs[key] if op == "update" else {}), **updates, "id": key}
    return docs


def collect_fields(collection: Collection) -> dict[str, dict]:
    fetched = documents.fetch_fields(
        collection, collection.read().select("id"), "id"
    ).collect()
    return {row.doc_id: dict(zip(row.fields, row.vals)) for row in fetched}


def make_skewed_log(field_names: list[str], num_writes: int) -> list[tuple]:
    """Generate a write log in which one hot key receives about a third of the writes."""
    rng, log = random.Random(0), []
    for seq in range(num_writes):
        body = {
            name: rng.choice(["", "v", str(seq), None])
            for name in rng.sample(field_names, 3)
        }
        key = "k0" if seq % 3 == 0 else f"k{rng.randrange(30)}"
        log.append(
            (seq, "index" if rng.random() < 0.1 else "update", key, json.dumps(body))
        )
    return log


@pytest.mark.parametrize("names", [MAX_COLUMNS, MAX_COLUMNS + 1, 5000])
def test_writes_preserve_all_fields_at_and_above_column_limit(
    unbroadcast, tmp_path, names
):
    header = ["id", *(f"c{n}" for n in range(names - 1))]
    initial_docs = {
        f"k{n}": {**dict.fromkeys(header, "old"), "id": f"k{n}"}
        for n in range(0, 40, 2)
    }
    lines = [
        (1, record_no, ",".join(cells))
        for record_no, cells in enumerate(
            [header, *(doc.values() for doc in initial_docs.values())]
        )
    ]
    target = Store(unbroadcast, str(tmp_path)).collection("docs")
    records = make_df(
        unbroadcast, lines, "file_id bigint, record_no bigint, csv_text string"
    )
    loading.load_csv(CsvFiles.of_records(records), target, "id", shards=3)
    edge_cases = [
        (900, "index", "k32", json.dumps({"c0": "w", header[-1]: "z"})),
        (901, "update", "k34", '{"C0": "case"}'),
    ]
    log = [
        *make_skewed_log(header, 300),
        *edge_cases,
        (902, "index", "wide", json.dumps(initial_docs["k0"])),
    ]
    documents.write(target, make_df(unbroadcast, log + log[:50], WRITE_SCHEMA))
    assert collect_fields(target) == replay_log(initial_docs, log)


def test_profiles_match_for_column_and_map_fields(spark):
    rng = random.Random(0)
    names = ["id", "a", "b", "c.d"]
    docs = [
        (str(n), *rng.choices(["7", "7.5", "X", "x ", "", None], k=3))
        for n in range(200)
    ]
    flat_df = make_df(spark, docs, ", ".join(f"`{name}` string" for name in names))
    map_expr = "map_filter(map('id', id, 'b', b, 'c.d', `c.d`), (name, val) -> val IS NOT NULL)"
    map_df = flat_df.selectExpr("a", f"{map_expr} AS {OTHER_FIELDS}")
    for profile_fn in (
        profiling.top_values_by_field,
        profiling.summarize_fields,
        profiling.summarize_numbers,
        profiling.spelling_variants,
        profiling.estimate_cardinalities,
        lambda df: profiling.value_counts(df, "c.d"),
        lambda df: profiling.profile_segments(df, "b"),
        lambda df: profiling.compute_field_dependencies(df, ["a", "c.d"]),
        lambda df: profiling.profile_sample(df, "id", one_in=2),
    ):
        assert (
            collect_sorted(profile_fn(map_df))
            == collect_sorted(profile_fn(flat_df))
            != []
        )


def test_replay_is_independent_of_arrival_order(spark, store):
    log = make_skewed_log(["a", "b", "c", "d", "e"], 200)
    target = store.collection("docs")
    initial_docs = {f"k{n}": {"id": f"k{n}", "a": "old"} for n in range(1, 30, 2)}
    target.replace(
        make_df(spark, initial_docs.values(), "id string, a string"), 2, ["id"]
    )
    unordered_writes = random.Random(1).sample(log + log[:40], len(log) + 40)
    for end in (80, 160, 240):
        documents.replay(
            target, make_df(spark, unordered_writes[end - 80 : end], WRITE_SCHEMA)
        )
    assert collect_fields(target) == replay_log(initial_docs, log)
    assert len(target.sibling("journal").locations()) == 3


@pytest.fixture
def sharded(spark, store):
    collection = store.collection("docs")
    collection.replace(
        spark.range(0, 20_000, 2, 8).selectExpr("string(id) AS id", "id AS number"),
        64,
        ["id"],
    )
    return collection


def test_point_lookup_reads_one_shard_and_bloom_filter_skips_missing_id(spark, sharded):
    keyed = KeyedCollection(sharded)
    assert len(list_data_files(sharded)) == 64
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hit_df = keyed.fetch_ids(["5000"])
        miss_df = keyed.fetch_ids(["5001"])
        assert (collect_sorted(hit_df), collect_sorted(miss_df)) == (
            [("5000", True, ("5000", 5000))],
            [("5001", False, None)],
        )
        assert (
            count_scanned_rows(miss_df) < 3 < count_scanned_rows(hit_df) < 10_000 / 32
        )
    (shard_file,) = [path for path in hit_df.inputFiles() if "_shard=" in path]
    assert "EqualTo(id,5000)" in get_executed_plan(hit_df)
    bloom_filter_query = f"SELECT bloom_filter_length FROM parquet_metadata('{shard_file.removeprefix('file://')}')"
    assert 0 < duckdb.sql(bloom_filter_query).fetchall()[0][0] < 5000
    bulk_df = keyed.fetch(spark.range(3000).selectExpr("string(id) AS id"))
    assert collect_sorted(bulk_df.select("doc_id", "found")) == sorted(
        (str(n), n % 2 == 0) for n in range(3000)
    )


def test_small_batch_shuffles_only_matching_stored_ids(spark, sharded):
    writes = [
        ({"id": "2"}, 1, "update", None, False),
        ({"id": "3"}, 2, "index", None, False),
    ]
    writes_df = make_df(
        spark,
        writes,
        "id struct<id: string>, seq long, op string, reason string, created boolean",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        histories = merging.summarize_key_histories(
            writes_df, sharded.read().select(KeyedCollection(sharded).id)
        )
        assert collect_sorted(histories) == [
            (("2",), None, None, True),
            (("3",), 2, 2, False),
        ]
        assert max(row_count for _, row_count in shuffles_of(histories)) == 2


def test_batch_rewrites_only_affected_shards_and_is_idempotent(spark, sharded):
    files_before = set(list_data_files(sharded))
    log = [
        (1, "update", "2", '{"number": -1, "new": [1.50]}'),
        (2, "index", "3", "{}"),
        (3, "update", "5", "{}"),
    ]
    batch = make_df(
        spark,
        [*log, (4, "update", "4", '{"number": "many"}'), (5, "index", "", "{}")],
        WRITE_SCHEMA,
    )
    with stopping(KeyedCollection, "replace"):
        documents.write(sharded, batch, batch=1)
    assert set(list_data_files(sharded)) == files_before
    for _ in range(2):
        documents.write(sharded, batch, batch=1)
    assert (
        len(files_before - set(list_data_files(sharded))) == 2
        and sharded.read().count() == 10_001
    )
    assert len([path for path in sharded.unused_parts() if "_shard=" in path]) == 2
    assert [
        row.doc
        for row in KeyedCollection(sharded)
        .fetch_ids("2345")
        .orderBy("doc_id")
        .collect()
    ] == [
        ("2", -1, {"new": "[1.50]"}),
        ("3", None, {}),
        ("4", 4, None),
        None,
    ]
    rejected = collect_sorted(sharded.quarantine.read().select("seq", "reason"))
    assert rejected == [(3, "unknown_document"), (4, "wrong_type"), (5, "no_id")]


def test_patch_with_composite_key_and_new_field_rewrites_only_affected_shard(
    spark, store
):
    target = store.collection("records")
    sold_at = datetime(2024, 3, 1, 12)
    records = spark.range(400).selectExpr(
        "int(id % 20) AS `shop.no`", "string(id div 20) AS id", "0.5D AS price"
    )
    target.replace(records, 16, ["shop.no", "id"])
    files_before = set(list_data_files(target))
    changes = [
        (3, "7", 1, 9, None),
        (3, "7", 2, None, sold_at),
        (3, "7", 0, 1, None),
        (3, "unknown", 3, 1, None),
    ]
    patches = make_df(
        spark,
        changes,
        "`shop.no` bigint, id string, at int, price int, sold timestamp_ntz",
    )
    documents.patch(target, patches, order="at")
    assert (
        len(files_before - set(list_data_files(target))) == 1
        and target.read().count() == 400
    )
    assert collect_sorted(target.read().filter("price != 0.5 OR sold IS NOT NULL")) == [
        (3, "7", 9.0, sold_at)
    ]
    assert collect_sorted(KeyedCollection(target).fetch_ids(["3-7"])) == [
        ("3-7", True, (3, "7", 9.0, sold_at))
    ]
    assert collect_sorted(target.quarantine.read()) == [
        (*change, "unknown_document") for change in changes[3:]
    ]


def test_write_is_rejected_after_concurrent_commit(spark, store):
    target = store.collection("docs")
    target.replace(spark.range(4), 2, ["id"])
    stale_snapshot = KeyedCollection(target)
    target.append(spark.range(4, 5))
    with pytest.raises(RuntimeError, match="another job"):
        stale_snapshot.replace([0], stale_snapshot.stage(stale_snapshot.read([0])))
    assert collect_sorted(KeyedCollection(target, "id").fetch_ids(["4"])) == [
        ("4", True, (4,))
    ]


def test_quarantine_compaction_preserves_rows_from_all_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_PARTS", 2)
    target = store.collection("records")
    target.replace(
        make_df(spark, [("known", "old")], "id string, state string"), 1, ["id"]
    )
    for batch_id in (1, 2, 3, 3):
        unmatched_df = make_df(
            spark, [(batch_id, "unknown", "new")], "seq bigint, id string, state string"
        )
        documents.patch(target, unmatched_df, batch=batch_id)
    assert collect_sorted(target.quarantine.read().select("seq")) == [(1,), (2,), (3,)]
    assert len(target.quarantine.locations()) <= 2


def test_quarantines_entire_invalid_patch_and_applies_valid_patches(
    unbroadcast, tmp_path
):
    target = Store(unbroadcast, str(tmp_path)).collection("records")
    records = make_df(
        unbroadcast,
        [("a", 1, "old"), ("b", 2, "old")],
        "id string, step int, reason string",
    )
    target.replace(records, 4, ["id"])
    changes = [
        (1, "a", "5", "set"),
        (2, "a", "many", "lost"),
        (None, "b", "6", None),
        (4, "c", "7", None),
    ]
    documents.patch(
        target,
        make_df(
            unbroadcast, changes, "seq bigint, id string, step string, reason string"
        ),
    )
    assert collect_sorted(target.read()) == [("a", 5, "set"), ("b", 2, "old")]
    reasons = collect_sorted(target.quarantine.read().select("id", "reason", "_reason"))
    assert reasons == [
        ("a", "lost", "wrong_type"),
        ("b", None, "no_seq"),
        ("c", None, "unknown_document"),
    ]


def test_write_log_supports_column_named_reason(spark, store):
    target = store.collection("records")
    target.replace(make_df(spark, [("a", "old")], "id string, state string"), 1, ["id"])
    log = [
        (1, "update", "a", '{"state": "new"}', "asked"),
        (2, "update", "b", "{}", "asked"),
    ]
    documents.write(target, make_df(spark, log, f"{WRITE_SCHEMA}, reason string"))
    assert collect_sorted(target.read()) == [("a", "new")]
    assert collect_sorted(target.quarantine.read().select("reason", "_reason")) == [
        ("asked", "unknown_document")
    ]
