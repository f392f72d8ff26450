"""End-to-end CLI tests, from raw input files to stored results."""

from __future__ import annotations

import json

import pytest

from tallygrid.cli import main
from tallygrid.sources.tables import document_writes_schema
from tests.support import (
    data_dir,
    cells_to_dense,
    list_data_files,
    collect_sorted,
    write_rows,
)


@pytest.fixture
def command(store, capsys):
    def run_cli(*args) -> str:
        main(["--store", store.root, *map(str, args)])
        return capsys.readouterr().out

    return run_cli


def test_loads_copies_profiles_and_exports_documents(command, store, tmp_path):
    (tmp_path / "in.csv").write_text("Id,Sex\n1,male\n2,male\n3,female\n")
    assert "total_docs" in command(
        "load-csv", tmp_path / "in.csv", "docs", "--key", "Id"
    )
    command(
        "copy",
        "docs",
        "moved",
        "--target-format",
        "json",
        "--target-option",
        "compression=gzip",
        "--shards",
        2,
    )
    command("profile", "moved", "counts", "--source-format", "json")
    assert collect_sorted(store.collection("counts").read()) == [("sex", "male", 2)]
    assert "passenger-results-1/value-counts" in command(
        "tracked-profile", "job-1", "docs"
    )
    assert "SUCCESS" in command("job-status")
    assert json.loads(
        command(
            "export-bulk", "docs", "bulk", "--key", "id", "--address", "people/person"
        )
    )


def test_generates_multiplies_and_verifies_matrices_and_charts_scaling(command):
    command("generate", "a", 20, 20, 0.2, "--seed", 1)
    command("generate", "b", 20, 20, 0.2, "--seed", 2)
    assert (
        json.loads(command("multiply-square", "a", "b", 20, "--nodes", 3))["nodes"] == 3
    )
    assert "agree" in command("verify-product", "a", "b", "matrix-c")
    for name, side in (("a", "left"), ("b", "right")):
        command("lay-out", name, side, "--side", side, "--buckets", 2)
    command(
        "multiply-square",
        "left",
        "right",
        20,
        "--nodes",
        3,
        "--product",
        "from-buckets",
    )
    assert "agree" in command("verify-product", "a", "b", "from-buckets")
    with pytest.raises(SystemExit, match="checksums differ"):
        command("verify-product", "b", "a", "matrix-c")
    assert "3 nodes" in command("scaling-chart")


def test_multiply_rect_writes_sharded_product(command, store):
    command("generate", "a", 15, 5, 1, "--seed", 1, "--shards", 2)
    command("generate", "b", 5, 10, 1, "--seed", 2)
    assert (
        json.loads(command("multiply-rect", "a", "b", 15, 5, 10, "--shards", 3))["c_ct"]
        > 0
    )
    shapes = {"a": (15, 5), "b": (5, 10), "matrix-c": (15, 10)}
    a, b, c = (
        cells_to_dense(store.collection(name).read(), shape)
        for name, shape in shapes.items()
    )
    assert (a @ b == c).all()
    assert [
        len({path.parent for path in list_data_files(store.collection(name))})
        for name in shapes
    ] == [2, 1, 3]


def test_exports_and_reloads_matrix_and_fetches_cells_by_id(command, store):
    command("random-rect", 4, 3, 2, 1, 1)
    row, col, val = store.collection("matrix-a").read().first()
    (export_dir,) = json.loads(
        command("export-matrix", "matrix-a", "files", "--address", "copy/elem")
    )
    assert json.loads(command("load-bulk", export_dir)) == {
        "copy/elem": store.collection("matrix-a").read().count()
    }
    results_by_id = {
        result["doc_id"]: result
        for result in json.loads(command("get", "copy/elem", f"{row}-{col}", "9-9"))
    }
    assert json.loads(results_by_id[f"{row}-{col}"]["body"]) == {
        "row": row,
        "col": col,
        "val": val,
    }
    assert not results_by_id["9-9"]["found"]
    assert command("field-types", "copy/elem").count("bigint") == 3
    command("to-columns", "copy/elem", "typed")
    assert json.loads(command("get", "typed", f"{row}-{col}"))[0]["val"] == val
    assert json.loads(command("get", "matrix-a", f"{row}-{col}"))[0]["val"] == val


@pytest.mark.parametrize(
    "words", [("multiply-square", "a", "b"), ("multiply-rect", "a", "b", 15, 5)]
)
def test_multiply_exits_on_missing_dimension(command, words):
    with pytest.raises(SystemExit):
        command(*words)


def test_lists_and_runs_named_queries(command, store):
    assert "\nword_ranking: Every word" in command("queries")
    command("query", "peek_documents", data_dir("sf0.001"), "--into", "peeked")
    assert store.collection("peeked").read().count() == 2


def test_write_patch_and_get_on_sharded_collection(command, tmp_path):
    (tmp_path / "in.csv").write_text(f"Id,Sex\n1,male\n2,male\n3,{'x' * 100}\n")
    command(
        "load-csv",
        tmp_path / "in.csv",
        "docs",
        "--key",
        "Id",
        "--shards",
        4,
        "--max-record-bytes",
        50,
    )
    write_rows(
        tmp_path / "log",
        [(1, None, "update", "1", '{"deck": "B"}')],
        document_writes_schema("id"),
    )
    write_rows(
        tmp_path / "patches",
        [(1, "1", "female", 30)],
        "seq bigint, id string, sex string, age int",
    )
    command("write", tmp_path / "log", "docs", "--batch", 1)
    command("patch", tmp_path / "patches", "docs", "--batch", 2)
    assert json.loads(command("get", "docs", 1, 3)) == [
        {
            "doc_id": "1",
            "found": True,
            "id": "1",
            "sex": "female",
            "_other_fields": {"deck": "B", "age": "30"},
        },
        {"doc_id": "3", "found": False},
    ]
