"""Tests that collection writes are atomic, tolerate job failures and never delete files."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallygrid.functions.sql import create_literal_df
from tallygrid.plans.loading import copy_documents, export_cells, export_documents
from tallygrid.session import new_scratch_path, get_checkpoint_dir, run_in_parallel
from tallygrid.sources import merged_table
from tallygrid.sources.bulk import read_bulk
from tallygrid.sources.collection import Collection
from tallygrid.sources.merged_table import MergedTable
from tests.support import (
    inject_failure,
    list_data_files,
    make_df,
    collect_sorted,
    write_rows,
)


def test_replace_overwrites_rows_and_append_adds_rows(spark, store):
    target = store.collection("numbers")
    target.replace(spark.range(3))
    target.append(spark.range(1))
    assert collect_sorted(target.read()) == [(0,), (0,), (1,), (2,)]
    target.replace(target.read().filter("id > 0"))
    assert collect_sorted(store.collection("numbers").read()) == [(1,), (2,)]
    assert len(target.unused_parts()) == 2


@pytest.mark.parametrize("write", [Collection.replace, Collection.append])
def test_failed_write_leaves_collection_unchanged(spark, store, write):
    target = store.collection("numbers")
    target.replace(spark.range(2), step="first")
    with pytest.raises(Exception, match="stopped"):
        write(
            target,
            inject_failure(spark.range(100, numPartitions=4), "id = 99"),
            step="second",
        )
    assert (collect_sorted(target.read()), target.notes) == (
        [(0,), (1,)],
        {"step": "first"},
    )


def test_append_preserves_metadata_and_replace_resets_it(spark, store):
    target = store.collection("numbers")
    target.replace(spark.range(1), last_seq=5)
    target.append(spark.range(1), batch=1)
    assert target.notes == {"last_seq": 5, "batch": 1}
    target.replace(spark.range(1))
    assert target.notes == {}


def test_concurrent_appends_are_all_committed(spark, store):
    run_in_parallel(
        spark,
        *(
            partial(store.collection("numbers").append, spark.range(n, n + 1, 1, 1))
            for n in range(6)
        ),
    )
    assert collect_sorted(store.collection("numbers").read()) == [
        (n,) for n in range(6)
    ]


def test_append_keeps_plain_parquet_adds_columns_and_rejects_type_changes(spark, store):
    write_rows(Path(store.path("plain")) / "old.parquet", [(1,)], "id bigint")
    target = store.collection("plain")
    target.append(make_df(spark, [(2, "x")], "id bigint, extra string"))
    assert collect_sorted(target.read()) == [(1, None), (2, "x")]
    with pytest.raises(TypeError, match="stored as bigint"):
        target.append(make_df(spark, [("3",)], "id string"))


def test_reading_missing_collection_raises_unless_schema_is_given(store):
    with pytest.raises(FileNotFoundError):
        store.collection("nothing").read()
    assert store.collection("nothing").read("id bigint").isEmpty()


def test_modifying_clone_does_not_affect_source(spark, store):
    source = store.collection("source")
    source.replace(spark.range(2), shards=2)
    source.append(spark.range(2, 3))
    clone = store.collection("clone").clone_from(source)
    assert clone.read().count() == 3
    clone.replace(spark.range(1))
    assert source.read().count() == 3


def test_copy_shards_by_key_and_preserves_sibling_collections(spark, store):
    source = store.collection("a/docs")
    sibling = store.collection("b/other")
    target = store.collection("b/docs", "json")
    documents = [(str(n), [None, "", "7.50", 'a"\\\n'][n % 4]) for n in range(40)]
    source.replace(make_df(spark, documents, "id string, `a.b` string"))
    sibling.replace(spark.range(1))
    for _ in range(2):
        assert collect_sorted(copy_documents(source, target, 4, "id")) == sorted(
            documents
        )
    assert len({path.parent for path in list_data_files(target)}) == 4
    assert {"id": "0"} in [
        json.loads(line)
        for path in list_data_files(target)
        for line in path.read_text().splitlines()
    ]
    assert sibling.read().count() == 1


def test_copy_is_not_committed_on_document_count_mismatch(spark, store):
    source = store.collection("docs")
    target = store.collection("copy", "text")
    source.replace(make_df(spark, [("two\nlines",)], "value string"))
    with pytest.raises(RuntimeError, match="1 documents, but the copy has 2"):
        copy_documents(source, target, 1)
    assert not target.exists()


def test_bulk_export_keeps_line_pairs_together_and_is_idempotent(spark, store):
    target = store.collection("bulk", "text")
    cells = spark.range(1, 5004, numPartitions=1).selectExpr(
        "id AS row_no", "3L AS col_no", "-4L AS val"
    )
    for _ in range(2):
        export_cells(cells, target, "matrix-a")
    contents = [path.read_text() for path in list_data_files(target)]
    assert [text.count("\n") for text in contents] == [10002, 4] and all(
        text.endswith("}\n") for text in contents
    )
    assert contents[1].splitlines()[:2] == [
        '{"index":{"_index":"matrix-a","_type":"elem","_id":"5002-3"}}',
        '{"row":5002,"col":3,"val":-4}',
    ]


def test_bulk_ids_with_special_characters_round_trip(spark, store):
    ids = sorted(['a"b', "[x]", "\\", "", "é\n", '"_id":"'])
    target = store.collection("bulk", "text")
    export_documents(
        make_df(spark, [(key,) for key in ids], "id string"),
        target,
        "docs",
        "doc",
        "id",
    )
    assert collect_sorted(read_bulk(target).select("doc_id")) == [(key,) for key in ids]


def test_merged_table_skips_duplicate_batches_and_compacts(spark, store, monkeypatch):
    monkeypatch.setattr(merged_table, "MAX_PARTS", 2)
    table = MergedTable.of_sums(
        store.collection("sums"), "key bigint, n bigint", ["key"], "n"
    )
    table.add(spark.range(5000, numPartitions=1).selectExpr("id AS key", "1L AS n"), 0)
    for batch_id, change in [(1, (0, -1)), (1, (0, -1)), (2, (1, 5)), (3, (1, 5))]:
        table.add(make_df(spark, [change], table.schema), batch_id)
    assert collect_sorted(table.read(within=spark.range(3).toDF("key"))) == [
        (1, 11),
        (2, 1),
    ]
    assert len(table.collection.locations()) == 2
    table.add(
        spark.range(2, 9000, numPartitions=1).selectExpr(
            "id AS key", "IF(id < 5000, -1L, 0L) AS n"
        ),
        4,
    )
    assert collect_sorted(table.changes()) == [(1, 11)]


def test_collection_readers_merge_changes_on_read(spark, store):
    table = MergedTable.of_latest(
        store.collection("latest"), "key bigint, val string, _at bigint", ["key"], "_at"
    )
    table.add(make_df(spark, [(1, "old", 0), (2, "kept", 0)], table.schema), 0)
    table.add(make_df(spark, [(1, None, 1)], table.schema), 1)
    reader = store.collection("latest")
    assert (
        collect_sorted(reader.read())
        == collect_sorted(store.collection("clone").clone_from(reader).read())
        == [(1, None), (2, "kept")]
    )
    assert reader.read("val string, other int").columns == ["val", "other"]
    with pytest.raises(ValueError, match="stores changes"):
        reader.append(spark.range(1))


def test_create_literal_df_preserves_values(spark):
    row = {
        "text": "it's \\ ${x} é\n",
        "low": -(2**63),
        "wide": 10**30,
        "share": 1e-300,
        "points": [1.5],
        "none": None,
    }
    schema = "text string, low bigint, wide decimal(38,0), share double, points array<double>, none int"
    assert create_literal_df(spark, [row], schema).first().asDict() == row


def _make_stub_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_checkpoint_dir_and_cluster_requires_it():
    assert new_scratch_path(
        _make_stub_session("yarn", "hdfs:///shared/"), "store"
    ).startswith("hdfs:///shared/tallygrid/store-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_make_stub_session("yarn", None))
