"""Tests for loading directories of CSV files. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from tallygrid.operators import profiling
from tallygrid.plans import loading
from tallygrid.sources import csv_files, text_files
from tallygrid.sources.bulk import documents_to_bulk_pairs
from tallygrid.sources.csv_files import read_csv_files
from tests import csv_by_hand
from tests.support import make_df, recorded_plans, collect_sorted, settings, shuffles_of

FIRST_FILE = '''PassengerId,Sex,Name,Deck,Fare
1,male,"Ames, Bo",,7.5
2,female,"Cole, ""Di""",B,7.50
3,male,"Eng, Fu",,7.5
4,female,"Gray, Hal",C,12
4,male,"Gray, Ike",B,12
'''

SECOND_FILE = 'sex,PASSENGERID,Cabin.No\r\n"two\r\nlines",1,\r\nfe"male,5\r\nshort,6\r\n\r\nx,7,y,z\r\n"cut\r\noff,8'


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(FIRST_FILE)
    return tmp_path / "csv"


def test_uses_per_file_headers_and_quarantines_bad_records(folder, store):
    (folder / "b.csv").write_bytes(SECOND_FILE.encode())
    (folder / "c.csv").write_text("PassengerId,Sex\n")
    target = store.collection("passengers")
    documents = loading.load_csv_folder(str(folder), target, "PassengerId", shards=2)
    assert collect_sorted(
        documents.select("passengerid", "sex", "name", "deck", "`cabin.no`")
    ) == [
        ("1", "two\r\nlines", None, None, ""),
        ("2", "female", 'Cole, "Di"', "B", None),
        ("3", "male", "Eng, Fu", "", None),
        ("4", "male", "Gray, Ike", "B", None),
        ("6", "short", None, None, None),
    ]
    assert collect_sorted(
        target.quarantine.read().selectExpr(
            "right(file_id, 5)", "line_no", "text", "reason"
        )
    ) == [
        ("b.csv", 4, 'fe"male,5', "malformed"),
        ("b.csv", 6, "", "no_id"),
        ("b.csv", 7, "x,7,y,z", "too_long"),
        ("b.csv", 8, '"cut', "malformed"),
        ("b.csv", 9, "off,8", "malformed"),
    ]
    assert target.notes["lines"] == {
        "header": 3,
        "loaded": 6,
        "replaced": 2,
        "quarantined": 5,
    }


def test_reassembles_multiline_records_across_file_splits(spark, tmp_path):
    rng = random.Random(1)
    tokens = ["a", "bc", '"', '""', ",", ',"', "\n", "\r\n", "\\", " "]
    input_rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(300)
    ]
    input_rows[100][1] = "plain\n" * 400
    with open(tmp_path / "records.csv", "w", newline="") as file:
        csv.writer(file).writerows(input_rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records = (
            read_csv_files(spark, str(tmp_path)).records.orderBy("record_no").collect()
        )
    parsed = [
        list(csv.reader(io.StringIO(record.csv_text, newline=""))) for record in records
    ]
    assert parsed == [[row] for row in input_rows]


def test_long_quoted_field_is_not_truncated(tmp_path, store):
    (tmp_path / "long.csv").write_text('id,text\n1,"' + 'a""b,' * 100_000 + '"\n')
    documents = loading.load_csv_folder(
        str(tmp_path / "long.csv"), store.collection("docs"), "id"
    )
    assert collect_sorted(documents) == [("1", 'a"b,' * 100_000)]


def test_restart_after_load_resumes_from_stored_collection(
    spark, folder, store, monkeypatch
):
    documents = store.collection("docs")
    counts = store.collection("counts")
    records = read_csv_files(spark, str(folder)).records
    with monkeypatch.context() as patched:
        patched.setattr(loading.profiling, "profile", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loading.load_then_profile(
                records, documents, counts, "passengerid", "monday"
            )
    assert collect_sorted(
        loading.load_then_profile(None, documents, counts, "passengerid", "monday")
    ) == [
        (1, "sex", "male", 3),
        (2, "deck", "", 2),
        (3, "deck", "B", 2),
        (4, "fare", "7.5", 2),
    ]


@pytest.mark.parametrize("max_stretch", [text_files.MAX_STRETCH_BYTES, 60])
def test_messy_files_match_reference_loader_and_line_counts_reconcile(
    spark, tmp_path, store, monkeypatch, max_stretch
):
    monkeypatch.setattr(text_files, "MAX_STRETCH_BYTES", max_stretch)
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 2 * max_stretch)
    cr_csv = "passengerid,note\r" + '1,"a\rb"\r' * 20
    files = csv_by_hand.make_messy_files() | {
        90: f"\n{cr_csv}",
        91: f"{cr_csv}\n",
        92: f'{cr_csv}2,"c\r\n\nd"\n',
    }
    (tmp_path / "in").mkdir()
    for file_no, content in files.items():
        (tmp_path / "in" / f"{file_no:02}").write_bytes(content.encode())
    target = store.collection("docs")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        loaded_df = loading.load_csv_folder(
            str(tmp_path / "in"), target, "PassengerId", bare_quotes=True, origin="at"
        )

    expected_docs, expected_rejected, line_count = csv_by_hand.load(
        files, "passengerid"
    )
    docs_by_origin = {
        (int(row.at.file_id[-2:]), row.at.record_no): row.asDict()
        for row in loaded_df.collect()
    }
    actual_docs = {
        origin: {k: v for k, v in doc.items() if isinstance(v, str)}
        for origin, doc in docs_by_origin.items()
    }
    assert actual_docs == expected_docs
    assert (
        collect_sorted(
            target.quarantine.read().selectExpr(
                "int(right(file_id, 2))", "line_no", "text"
            )
        )
        == expected_rejected
    )
    assert sum(target.notes["lines"].values()) == line_count


def test_lines_between_unmatched_quotes_are_not_concatenated(spark, tmp_path):
    lines = [
        "id,x",
        '1,"open',
        *["2,plain"] * 1000,
        '3,"again',
        '4,"long',
        *["text"] * 100,
        'cell"',
        "5,fine",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    files = read_csv_files(spark, str(tmp_path), max_record_bytes=400)
    expected = [(1, 1, "id,x"), (2, 1002, None), (1004, 102, None), (1106, 1, "5,fine")]
    assert collect_sorted(files.records.drop("file_id")) == expected
    rejected = (
        files.lines_of(files.records.selectExpr("*", "'other' AS reason"))
        .orderBy("line_no")
        .collect()
    )
    assert [row.text for row in rejected] == lines
    assert [row.reason for row in rejected] == [
        "other",
        *["malformed"] * 1002,
        *["too_large"] * 102,
        "other",
    ]


def test_record_size_limit_is_optional_and_also_applies_to_single_lines(
    tmp_path, store
):
    (tmp_path / "a.csv").write_text(
        f'id,x\n1,"{"a" * 60}\n{"b" * 60}"\n2,{"c" * 200}\n3,d\n'
    )
    target = store.collection("docs")
    assert loading.load_csv_folder(str(tmp_path / "a.csv"), target, "id").count() == 3
    loading.load_csv_folder(
        str(tmp_path / "a.csv"), target, "id", shards=9, max_record_bytes=100
    )
    assert collect_sorted(target.quarantine.read().select("line_no", "reason")) == [
        (n, "too_large") for n in (2, 3, 4)
    ]
    assert target.notes["lines"] == {
        "header": 1,
        "loaded": 1,
        "replaced": 0,
        "quarantined": 3,
    }


@pytest.mark.parametrize(
    ("cell", "broadcast"),
    [('"one line"', "-1"), ('"two\nlines"', "-1"), ('"two\nlines"', "10m")],
)
def test_record_boundary_detection_does_not_shuffle_text(
    spark, tmp_path, cell, broadcast
):
    for name in "ab":
        (tmp_path / name).write_text(f"7,{cell}\n" * 50)
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast,
    }
    with settings(spark, conf), recorded_plans(spark, shuffles_of) as plans:
        assert len(read_csv_files(spark, str(tmp_path)).records.collect()) == 100
    assert not {"raw", "raws", "buf"} & {
        name for plan in plans for columns, _ in plan for name in columns
    }


def test_loads_profiles_and_exports_thousands_of_distinct_fields(spark, store):
    fields_by_file = {
        file_id: [f"f{file_id}-{i}" for i in range(10)] for file_id in range(500)
    }
    records = [
        (file_id, record_no, text)
        for file_id, fields in fields_by_file.items()
        for record_no, text in enumerate(
            [
                ",".join(["id", *fields, fields[0]]),
                f"a{file_id},x{',v' * 10}",
                f"b{file_id}{',v' * 10}",
            ]
        )
    ]
    documents = store.collection("docs")
    counts = store.collection("counts")
    records = make_df(
        spark, records, "file_id bigint, record_no bigint, csv_text string"
    )
    loading.load_then_profile(records, documents, counts, "id", "monday")
    assert collect_sorted(counts.read()) == sorted(
        (name, "v", 2) for fields in fields_by_file.values() for name in fields
    )
    assert collect_sorted(profiling.value_counts(documents.read(), "f499-9")) == [
        ("f499-9", "v", 2)
    ]
    exported = documents_to_bulk_pairs(
        documents.read().filter("id = 'a7'"), "index", "type", "id"
    ).first()
    assert json.loads(exported.body_line) == {
        "id": "a7",
        **dict.fromkeys(fields_by_file[7], "v"),
    }
