"""Tests for tokenization, text statistics and text file I/O."""

from __future__ import annotations

import sys
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tallygrid.operators import text
from tallygrid.plans.text import (
    report_text_folder,
    store_word_matrix,
    store_word_ranking,
)
from tallygrid.sources.matrices import read_matrix
from tests.support import (
    cells_to_dense,
    list_data_files,
    make_df,
    collect_sorted,
    settings,
)

LINE_SCHEMA = "file_id bigint, line_text string"


def test_report_counts_blank_lines_and_preserves_case_and_punctuation(spark, tmp_path):
    (tmp_path / "a.txt").write_text("to be or\n\n  not to\tbe \n")
    (tmp_path / "b.txt").write_text("To be.")
    (tmp_path / "empty.txt").write_text("")
    ranking = [("be", 2), ("to", 2), ("To", 1), ("be.", 1), ("not", 1), ("or", 1)]
    assert collect_sorted(report_text_folder(spark, str(tmp_path))) == [
        ("chars", 0, None, 26),
        ("lines", 0, None, 4),
        *(
            ("word", position, *word_count)
            for position, word_count in enumerate(ranking, 1)
        ),
    ]


def test_tokenize_matches_python_str_split(spark):
    unicode_text = "x".join(
        chr(code) for code in range(sys.maxunicode // 8) if not 0xD800 <= code <= 0xDFFF
    )
    rows = text.tokenize(make_df(spark, [(1, unicode_text)], LINE_SCHEMA)).collect()
    assert [row.word for row in rows] == unicode_text.split()


def test_word_ranking_is_written_in_position_order(spark, store):
    lines_df = spark.range(2000).selectExpr("concat('w', id % 700) AS line_text")
    target = store.collection("ranking")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        store_word_ranking(lines_df, target)
    assert len(list_data_files(target)) > 1
    positions = [
        pos
        for path in list_data_files(target)
        for pos in pq.read_table(path)["position"].to_pylist()
    ]
    assert positions == list(range(1, 701))


def test_word_matrix_is_stored_with_shape_and_labels(spark, store):
    target = store.collection("words")
    store_word_matrix(
        make_df(spark, [(30, "b a b"), (10, "b"), (40, " ")], LINE_SCHEMA), target
    )
    matrix = read_matrix(target)
    assert cells_to_dense(matrix.cells, (matrix.n_rows, matrix.n_cols)).tolist() == [
        [0, 1],
        [1, 2],
        [0, 0],
    ]
    assert collect_sorted(target.sibling("row-labels").read()) == [
        (10, 1),
        (30, 2),
        (40, 3),
    ]
    assert collect_sorted(target.sibling("column-labels").read()) == [
        ("a", 1),
        ("b", 2),
    ]


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_frequent_pairs_match_brute_force_for_small_and_large_vocabularies(
    request, session
):
    spark = request.getfixturevalue(session)
    lines = [
        " ".join(f"w{n * step % 211}" for n in range(length))
        for step in range(1, 9)
        for length in (3, 9, 150)
    ]
    pair_counts = Counter(
        pair for line in lines for pair in combinations(sorted(set(line.split())), 2)
    )
    pairs_df = text.find_frequent_pairs(
        make_df(spark, [(1, line) for line in lines], LINE_SCHEMA), one_in=4
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 6
    )


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 10 = 0 THEN 'common' WHEN id % 25 = 1 THEN 'rare' ELSE string(id) END"
    ((word, estimate, total),) = text.find_heavy_hitters(
        spark.range(100_000).selectExpr(f"{word_expr} AS line_text"), 10
    ).collect()
    assert (word, total) == (
        "common",
        100_000,
    ) and 10_000 <= estimate <= 10_000 + total / 30
