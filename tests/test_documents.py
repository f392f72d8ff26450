"""Tests for merging writes into stored documents and refreshing their profiles. Malformed bodies are synthetic."""

from __future__ import annotations

from itertools import count

import pytest

from tallygrid.operators import documents as docs
from tallygrid.operators import profiling
from tallygrid.operators.incremental import IncrementalProfile
from tallygrid.plans import documents, profiles
from tallygrid.sources.collection import Collection
from tallygrid.sources.result_sets import ResultSets
from tests.support import make_df, collect_sorted, stopping

WRITE_SCHEMA = "seq bigint, op string, id string, body_json string"
WRITE_LOG = [
    (1, "update", "c", '{"sex": "lost"}'),
    (2, "update", "a", '{"cabin.no": "", "sex": null}'),
    (3, "index", "b", '{"sex": "x", "sex": "f"}'),
    (4, "index", "c", '{"sex": "f", "id": "other"}'),
    (5, "index", "a", '{"sex": '),
    (6, "update", "c", '{"cabin.no": 7}'),
    (7, "update", "d", "{}"),
]
EXPECTED_REPLAYED_ROWS = [("a", "m", ""), ("b", "f", None), ("c", "f", "7")]


@pytest.fixture
def stored(spark, store):
    collection = store.collection("docs")
    collection.replace(
        make_df(
            spark,
            [("a", "m", "1"), ("b", "m", "1")],
            "id string, sex string, `cabin.no` string",
        )
    )
    return collection


def test_upsert_replaces_entire_documents_and_is_idempotent(spark, stored):
    for _ in range(2):
        merged = documents.upsert(stored, make_df(spark, WRITE_LOG, WRITE_SCHEMA), "id")
        assert collect_sorted(merged) == [
            ("a", "m", "1"),
            ("b", "f", None),
            ("c", "f", None),
        ]
        assert collect_sorted(stored.quarantine.read().select("seq", "reason")) == [
            (5, "not_an_object")
        ]


def test_replay_resumes_from_last_seq_after_failure(spark, stored):
    documents.replay(stored, make_df(spark, WRITE_LOG[:3], WRITE_SCHEMA), "id")
    with stopping(
        Collection,
        "commit_after",
        when=lambda collection: collection.path == stored.path,
    ):
        documents.replay(stored, make_df(spark, WRITE_LOG[:5], WRITE_SCHEMA), "id")
    assert stored.notes["last_seq"] == 3
    for _ in range(2):
        assert (
            collect_sorted(
                documents.replay(stored, make_df(spark, WRITE_LOG, WRITE_SCHEMA), "id")
            )
            == EXPECTED_REPLAYED_ROWS
        )
    assert collect_sorted(stored.quarantine.read().select("seq", "reason")) == [
        (1, "unknown_document"),
        (5, "not_an_object"),
        (7, "unknown_document"),
    ]


def test_resolves_outcome_and_version_for_each_write(spark, stored):
    outcomes = docs.resolve_versioned_writes(
        stored.read(),
        docs.parse_writes(
            make_df(spark, WRITE_LOG + WRITE_LOG[3:4], WRITE_SCHEMA), "id"
        ),
        "id",
    )
    assert [row[2:] for row in collect_sorted(outcomes)] == [
        ("missing", None),
        ("updated", 2),
        ("replaced", 2),
        ("created", 1),
        ("rejected", None),
        ("updated", 2),
        ("missing", None),
    ]


def test_appends_value_counts_and_rejects_unknown_field(stored, store):
    target = store.collection("counts", "json")
    profiles.append_profile(stored, target)
    appended = profiles.append_value_counts(stored, target, "id")
    assert collect_sorted(appended) == [
        ("cabin.no", "1", 2),
        ("id", "a", 1),
        ("id", "b", 1),
        ("sex", "m", 2),
    ]
    with pytest.raises(ValueError, match="unknown fields"):
        profiles.append_value_counts(stored, target, "Sex")


def test_non_string_fields_are_profiled_as_strings(spark):
    df = make_df(
        spark, [(7, 7.5, "7"), (7, 7.5, None)], "`a.b` int, share double, val string"
    )
    assert collect_sorted(profiling.profile(df, min_count=1)) == [
        ("a.b", "7", 2),
        ("share", "7.5", 2),
        ("val", "7", 1),
    ]


def test_profile_batch_stores_both_result_sets_and_is_idempotent(spark, stored, store):
    profile = IncrementalProfile(
        store.collection("counts"), "id", ["sex", "cabin.no"]
    ).start_from(stored)
    results = ResultSets(store, "results")
    writes = make_df(spark, WRITE_LOG, WRITE_SCHEMA)
    changes = profiles.apply_profile_batch(profile, writes, results, "monday")
    assert collect_sorted(changes) == [
        ("cabin.no", "1", 2, 1),
        ("sex", "f", 0, 2),
        ("sex", "m", 2, 1),
    ]
    assert collect_sorted(store.collection(results.name(1)).read()) == [
        ("cabin.no", "1", 2),
        ("sex", "m", 2),
    ]
    assert collect_sorted(store.collection(results.name(2)).read()) == [("sex", "f", 2)]
    assert collect_sorted(
        profiles.apply_profile_batch(profile, writes, results, "monday")
    ) == collect_sorted(changes)
    assert profile.apply(writes).isEmpty()
    assert collect_sorted(profile.read()) == [
        ("sex", "f", 2)
    ] and results.numbers() == [1, 2]


@pytest.mark.parametrize("commits", range(5))
def test_profile_batch_retry_reports_same_changes_after_any_commit(
    spark, stored, store, commits
):
    profile = IncrementalProfile(store.collection("counts"), "id", ["sex"]).start_from(
        stored
    )
    results = ResultSets(store, "results")
    writes = make_df(spark, WRITE_LOG, WRITE_SCHEMA)
    commit_counter = count()
    with stopping(
        Collection,
        "commit",
        when=lambda _: next(commit_counter) == commits,
        afterwards=True,
    ):
        profiles.apply_profile_batch(profile, writes, results, "monday")
    assert collect_sorted(
        profiles.apply_profile_batch(profile, writes, results, "monday")
    ) == [("sex", "f", 0, 2), ("sex", "m", 2, 1)]
    assert collect_sorted(store.collection(results.name(2)).read()) == [("sex", "f", 2)]


def test_late_arriving_writes_are_applied_in_sequence_order(spark, stored):
    initial_writes = [
        (5, "index", "a", '{"sex": "new"}'),
        (6, "update", "z", '{"cabin.no": "9"}'),
    ]
    late_writes = [
        (3, "index", "a", '{"sex": "old"}'),
        (4, "index", "z", '{"sex": "f"}'),
    ]
    documents.replay(stored, make_df(spark, initial_writes, WRITE_SCHEMA), "id")
    for _ in range(2):
        replayed = documents.replay(
            stored, make_df(spark, initial_writes + late_writes, WRITE_SCHEMA), "id"
        )
        assert collect_sorted(replayed) == [
            ("a", "new", None),
            ("b", "m", "1"),
            ("z", "f", "9"),
        ]
        assert collect_sorted(stored.quarantine.read().select("seq", "reason")) == [
            (6, "unknown_document")
        ]
    assert stored.notes["last_seq"] == 6


def parse_bodies(spark, json_bodies) -> list:
    writes = make_df(
        spark,
        [(seq, "index", "a", body_json) for seq, body_json in enumerate(json_bodies)],
        WRITE_SCHEMA,
    )
    return [
        row.body for row in docs.parse_writes(writes, "id").orderBy("seq").collect()
    ]


def test_preserves_number_formatting_at_any_nesting_depth(spark):
    numbers = [
        "7.50",
        "0.0001",
        "12345678.5",
        "1e3",
        "1E+400",
        "-0",
        "0.1234567890123456789012345",
    ]
    json_bodies = [
        rf'{{"n":1, "n" : {n} , "s":"\": 1.0\\", "x": [ {n}, {{"2.0": {n}}}, true], "z":null}}'
        for n in numbers
    ]
    expected = [
        {"n": n, "s": '": 1.0\\', "x": f'[{n},{{"2.0":{n}}},true]', "z": None}
        for n in numbers
    ]
    assert parse_bodies(spark, json_bodies) == expected


def test_body_must_be_single_json_object(spark):
    invalid_bodies = [
        '{"a":"x"}] junk {}',
        '{"a":"x"}],[{"b":"y"}',
        "{},{}",
        "{},",
        "{1: 2}",
        '{"a": 01}',
        '{"a": 1.}',
        "1",
    ]
    assert parse_bodies(spark, [*invalid_bodies, " {} \n"]) == [None] * len(
        invalid_bodies
    ) + [{}]


def test_field_dependencies_distinguish_long_values_with_common_prefix(spark):
    df = make_df(
        spark,
        [("x" * 500 + suffix, suffix) for suffix in "aab"],
        "note string, kind string",
    )
    actual = collect_sorted(profiling.compute_field_dependencies(df, ["note", "kind"]))
    assert actual == [("kind", "note", 3, 3, 1.0), ("note", "kind", 3, 3, 1.0)]
