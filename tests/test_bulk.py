"""Tests for loading directories of bulk files. All action/body pairs, including malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from tallygrid.operators import bodies, profiling
from tallygrid.plans import documents, loading, product_runs, profiles
from tallygrid.plans.jobs import run_tracked_profile
from tallygrid.plans.loading import BULK_QUARANTINE, load_bulk_folder
from tallygrid.sources import bulk
from tallygrid.sources.bulk import read_bulk_folder
from tallygrid.sources.collection import Collection
from tallygrid.sources.job_log import JobLog
from tallygrid.sources.keyed import KeyedCollection
from tallygrid.sources.result_sets import ResultSets
from tests.support import (
    dense_to_cells,
    cells_to_dense,
    list_data_files,
    make_df,
    random_dense,
    collect_sorted,
    settings,
    shuffles_of,
)


def action(doc_id, index: str | None = "people", doc_type: str | None = "doc") -> str:
    return json.dumps({"index": {"_id": doc_id, "_index": index, "_type": doc_type}})


def write_files(path, **files: list[str]) -> str:
    path.mkdir()
    for name, lines in files.items():
        (path / name).write_text("\n".join(lines))
    return str(path)


def test_only_non_canonical_actions_fall_back_to_json_parser(
    spark, tmp_path, monkeypatch
):
    action_template = '{"index":{"_index":"m","_type":"e","_id":"%s"}}'
    lines = [
        line
        for raw_id in ("1-2", "", "\\u0041", "a\tb")
        for line in (action_template % raw_id, "{}")
    ]
    input_dir = write_files(tmp_path / "in", f=lines)
    columns = ("line_no", "collection", "doc_id", "reason")
    expected = [(1, "m/e", "1-2", None), (3, "m/e", "", "no_id"), (5, "m/e", "A", None)]
    assert collect_sorted(read_bulk_folder(spark, input_dir).select(*columns)) == [
        *expected,
        (7, None, None, "unknown_action"),
    ]
    monkeypatch.setattr(bulk, "is_json_object", lambda text: text == "{}")
    assert (
        collect_sorted(
            read_bulk_folder(spark, input_dir).select(*columns).dropna(subset="doc_id")
        )
        == expected[:2]
    )


def test_quarantines_invalid_pairs_and_routes_valid_pairs_by_action(
    spark, store, tmp_path
):
    first = [
        action("a"),
        '{"v": 1}',
        action("a"),
        "",
        action(None),
        "{}",
        action("a", None),
        "{}",
        "junk",
        "{}",
    ]
    second = [action("a"), ' {"v": 2.50}', action(7, "pets"), "{}", action("a ")]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        doc_counts = load_bulk_folder(
            write_files(tmp_path / "in", f1=first, f2=second), store
        )
    assert dict(doc_counts) == {"people/doc": 1, "pets/doc": 1}
    assert collect_sorted(store.collection("people/doc").read()) == [
        ("a", ' {"v": 2.50}', 2)
    ]
    assert collect_sorted(store.collection("pets/doc").read()) == [("7", "{}", 1)]
    assert collect_sorted(
        store.collection(BULK_QUARANTINE)
        .read()
        .selectExpr("right(file_id, 2)", "line_no", "reason")
    ) == [
        ("f1", 3, "not_an_object"),
        ("f1", 5, "no_id"),
        ("f1", 7, "no_index"),
        ("f1", 9, "unknown_action"),
        ("f2", 5, "not_an_object"),
    ]


def test_shuffles_only_pairs_spanning_split_boundaries(unbroadcast, tmp_path):
    pairs = [
        (2 * n + 1, action(n), json.dumps({"v": "x" * (n % 90)})) for n in range(1000)
    ]
    input_dir = write_files(
        tmp_path / "in", f=[line for _, *lines in pairs for line in lines]
    )
    with settings(
        unbroadcast,
        {
            "spark.sql.files.maxPartitionBytes": "10000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        pairs_df = read_bulk_folder(unbroadcast, input_dir).select(
            "line_no", "action_line", "body"
        )
        assert sorted(map(tuple, pairs_df.collect())) == pairs
    n_splits = (tmp_path / "in" / "f").stat().st_size // 10000 + 1
    assert 0 < max(n_rows for _, n_rows in shuffles_of(pairs_df)) <= 2 * n_splits


def test_incremental_load_upserts_and_refuses_to_overwrite_non_bulk_collections(
    spark, store, tmp_path
):
    load_bulk_folder(
        write_files(tmp_path / "one", f=[action("a"), "{}", action("b"), "{}"]), store
    )
    load_bulk_folder(write_files(tmp_path / "two", f=[action("a"), '{"v":1}']), store)
    assert collect_sorted(store.collection("people/doc").read()) == [
        ("a", '{"v":1}', 2),
        ("b", "{}", 1),
    ]
    store.collection("pets/doc").replace(spark.range(1))
    with pytest.raises(ValueError, match="would be overwritten"):
        load_bulk_folder(
            write_files(tmp_path / "three", f=[action("a", "pets"), "{}"]), store
        )


def test_arbitrary_index_and_type_names_stay_under_store_root_and_can_be_fetched(
    spark, store, tmp_path
):
    addresses = [
        ("people", "_doc"),
        ("i" * 200, "doc"),
        ("a@b", "x*y"),
        ("../up", "doc"),
        (f"{tmp_path}/out", "."),
    ]
    lines = [
        line
        for address in [*addresses, ("plain", None)]
        for line in (action("a", *address), "{}")
    ]
    names = ["/".join(address) for address in [*addresses, ("plain", "_doc")]]
    assert dict(
        load_bulk_folder(write_files(tmp_path / "in", f=lines), store)
    ) == dict.fromkeys(names, 1)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "store"]
    for name in names[:2]:
        assert KeyedCollection(store.collection(name)).fetch_ids(["a"]).first().found


def test_incremental_load_rewrites_only_affected_shards_and_is_idempotent(
    store, tmp_path
):
    initial_lines = [line for n in range(200) for line in (action(n), "{}")]
    load_bulk_folder(write_files(tmp_path / "one", f=initial_lines), store, shards=12)
    people = store.collection("people/doc")
    files_before = set(list_data_files(people))
    update_dir = write_files(tmp_path / "two", f=[action(7), '{"v": 1}'])
    for _ in range(2):
        assert dict(load_bulk_folder(update_dir, store, load_id="tuesday")) == {
            "people/doc": 200
        }
    assert (
        len(files_before) == 12
        and len(files_before - set(list_data_files(people))) == 1
    )
    assert KeyedCollection(people).fetch_ids(["7"]).first().doc == ("7", '{"v": 1}', 2)


def export_and_reload(store, export_fn, df, *address: str) -> Collection:
    files = store.collection(f"files/{address[0]}", "text")
    export_fn(df, files, *address)
    load_bulk_folder(*files.locations(), store)
    return store.collection("/".join(address[:2]))


def test_bulk_round_trip_preserves_matrix_product(spark, store):
    dense = random_dense(1, (12, 12), 0.4)
    matrix = export_and_reload(
        store, loading.export_cells, dense_to_cells(spark, dense), "m", "elem"
    )
    product_runs.run_square_product(
        matrix, matrix, 12, store, shards=3, product="square"
    )
    square = store.collection("square")
    product_runs.run_stored_rect_product(square, matrix, 12, 12, 12, store)
    assert (
        cells_to_dense(store.collection("matrix-c").read(), (12, 12))
        == dense @ dense @ dense
    ).all()
    row, col, val = square.read().first()
    assert KeyedCollection(square).fetch_ids([f"{row}-{col}"]).first().doc.val == val


def test_product_quarantines_invalid_cells_and_fails_on_invalid_matrix(store, tmp_path):
    entries = [
        '"row": 1, "col": 1, "val": 3',
        '"row": 1, "col": 9, "val": 1',
        '"row": 2, "col": 1, "val": 0.5',
    ]
    lines = [
        line
        for n, fields in enumerate(entries)
        for line in (action(n, "m"), f"{{{fields}}}")
    ]
    lines += [
        action("a"),
        '{"name": "x"}',
        action("a", "huge"),
        f'{{"row": 1, "col": 1, "val": {2**63}}}',
    ]
    load_bulk_folder(write_files(tmp_path / "in", f=lines), store)
    matrix = store.collection("m/doc")
    product = store.collection("matrix-c")
    assert (
        product_runs.run_stored_rect_product(matrix, matrix, 2, 2, 2, store).ignored
        == 4
    )
    rejected_df = product.quarantine.read().filter("operand = 'A'")
    assert collect_sorted(
        rejected_df.selectExpr(
            "reason", "get_json_object(document, '$.doc_id')", "col_no"
        )
    ) == [
        ("incomplete", "2", 1),
        ("out_of_range", None, 9),
    ]
    for name, error in (
        ("people/doc", "is no matrix"),
        ("huge/doc", "CAST_"),
        ("mistyped", "no collection"),
    ):
        with pytest.raises(Exception, match=error):
            product_runs.run_stored_rect_product(
                matrix, store.collection(name), 2, 2, 2, store
            )
    assert (
        collect_sorted(product.read()) == [(1, 1, 9)]
        and store.collection("run-log").read().count() == 1
    )


def test_bulk_round_trip_preserves_profile(spark, store):
    rows = [(str(n), ["", 'a"\n', "é", None][n % 4], n % 3, "body") for n in range(20)]
    original_df = make_df(
        spark, rows, "id string, `a.b` string, doc_version bigint, body string"
    )
    people = export_and_reload(
        store, loading.export_documents, original_df, "people", "doc", "id"
    )
    results = ResultSets(store)
    run_tracked_profile("job", people, results, JobLog(store))
    expected = collect_sorted(profiling.profile(original_df))
    assert (
        collect_sorted(profiles.append_profile(people, store.collection("counts")))
        == expected
    )
    assert collect_sorted(store.collection(results.name(1)).read()) == expected
    reloaded = export_and_reload(
        store, loading.export_documents, people.read(), "copy", "doc", "doc_id"
    )
    assert collect_sorted(reloaded.read()) == collect_sorted(people.read())


def test_infers_body_schema_and_stores_typed_columns(spark, store):
    json_bodies = [
        '{"n": 1, "x": 1, "ok": true, "mixed": "7", "Mixed": {"a": "\\":", "a": 2}}',
        f'{{"n": "first", "n": -2, "x": {2**63}, "ok": null, "mixed": 7}}',
    ]
    source = store.collection("bodies")
    source.replace(
        make_df(
            spark,
            [(str(n), body, 1) for n, body in enumerate(json_bodies)],
            bodies.BULK_DOCUMENTS_SCHEMA,
        )
    )
    assert collect_sorted(bodies.field_types(source.read())) == [
        ("Mixed", 1, 0, 0, 0, 0, 1, 0, "string"),
        ("mixed", 2, 1, 1, 0, 0, 0, 0, "string"),
        ("n", 2, 0, 2, 0, 0, 0, 0, "bigint"),
        ("ok", 1, 0, 0, 0, 1, 0, 1, "boolean"),
        ("x", 2, 0, 1, 1, 0, 0, 0, "double"),
    ]
    typed_df = loading.store_as_columns(source, store.collection("typed"), shards=2)
    assert [row.asDict() for row in typed_df.orderBy("_id").collect()] == [
        {
            "_id": "0",
            "mixed": "7",
            "n": 1,
            "x": 1.0,
            "ok": True,
            "_other_fields": {"Mixed": '{"a":"\\":","a":2}'},
        },
        {
            "_id": "1",
            "mixed": "7",
            "n": -2,
            "x": 2.0**63,
            "ok": None,
            "_other_fields": {},
        },
    ]


def test_writes_and_patches_preserve_json_types_and_increment_version(spark, store):
    target = store.collection("bodies")
    target.replace(
        make_df(
            spark,
            [(key, ' {"n": 7.50, "s": "7"}', 3) for key in "ab"],
            bodies.BULK_DOCUMENTS_SCHEMA,
        )
    )
    write_log = [
        (1, "update", "a", '{"t": "]\\"", "n": null}'),
        (2, "index", "c", '{ "z": [] }'),
        (3, "update", "d", "{}"),
    ]
    documents.write(
        target,
        make_df(
            spark,
            write_log + write_log,
            "seq bigint, op string, doc_id string, body_json string",
        ),
    )
    documents.patch(
        target, make_df(spark, [(1, "a", 5)], "seq bigint, doc_id string, step int")
    )
    assert collect_sorted(target.read()) == [
        ("a", '{"n":7.50,"s":"7","t":"]\\"","step":5}', 5),
        ("b", ' {"n": 7.50, "s": "7"}', 3),
        ("c", '{ "z": [] }', 1),
    ]


def test_duplicate_cells_are_summed_in_dense_and_sparse_operands(store, tmp_path):
    cells = {"a": [(1, 1, 2)], "b": [*((1, col, 3) for col in range(1, 6)), (1, 1, 4)]}
    lines = [
        line
        for index, entries in cells.items()
        for doc_id, cell in enumerate(entries)
        for line in (
            action(doc_id, index),
            json.dumps(dict(zip(("row", "col", "val"), cell))),
        )
    ]
    load_bulk_folder(write_files(tmp_path / "in", cells=lines), store)
    for inner_dim in (1, 1000):
        product_runs.run_stored_rect_product(
            *map(store.collection, ("a/doc", "b/doc")), 1, inner_dim, 5, store
        )
        assert cells_to_dense(store.collection("matrix-c").read(), (1, 5)).tolist() == [
            [14, 6, 6, 6, 6]
        ]
