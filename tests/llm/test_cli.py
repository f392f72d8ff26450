"""End-to-end tests for the corpus CLI commands, from input table to output directory."""

from __future__ import annotations

import pytest

from tallygrid.llm.cli import main
from tallygrid.llm.pieces import resolve_tokenizer_file
from tallygrid.llm.url_filter import RULES_SCHEMA
from tests.llm.corpora import TURN_SCHEMA, generate_prose, write_corpus
from tests.support import collect_sorted, write_rows


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("remove-repeats --window 5", 3),
        ("drop-contaminated --benchmark {folder}/benchmark.parquet", 2),
        ("clean", 2),
        ("encode --ranks {vocabulary}.tiktoken", 3),
        ("mask-pii", 3),
        ("token-shards --tokenizer {vocabulary}.json", 1),
        ("mask-secrets --ledger {folder}/ledger", 3),
        ("shard --shards 2 --slack 0.5", 3),
        ("spelling-variants --min-count 1", 1000),
    ],
)
def test_command_writes_expected_row_count(spark, tmp_path, command, rows):
    folder = write_corpus(
        tmp_path,
        enumerate([generate_prose(1, 60), generate_prose(2, 40_000), None]),
        [(1, generate_prose(1, 20))],
    )
    name, *options = command.format(
        folder=folder, vocabulary=resolve_tokenizer_file("byte_bpe_50k")
    ).split()
    main([name, f"{folder}/documents.parquet", f"{folder}/result", *options])
    assert spark.read.parquet(f"{folder}/result").count() == rows


def test_prefix_trie_and_filter_urls_write_expected_rows(spark, tmp_path):
    # The chat turns and hosts are synthetic.
    write_rows(
        tmp_path / "chats",
        [(conv_id, 0, "user", "hello there") for conv_id in (1, 2)],
        TURN_SCHEMA,
    )
    main(["prefix-trie", f"{tmp_path}/chats", f"{tmp_path}/trie"])
    nodes_df = spark.read.parquet(f"{tmp_path}/trie")
    assert collect_sorted(nodes_df.select("text", "saved_tokens")) == [
        (None, 2),
        ("hello there", 2),
    ]

    pages = [
        (f"http://{host}.example/", host == "spam")
        for host in ("fine", "listed", "spam")
        for _ in range(20)
    ]
    write_rows(tmp_path / "pages", pages, "url string, bad boolean")
    write_rows(tmp_path / "rules", [("block", "listed.example", "")], RULES_SCHEMA)
    main(
        f"filter-urls {tmp_path}/pages {tmp_path}/kept --rules {tmp_path}/rules --outcomes {tmp_path}/pages".split()
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/kept")) == pages[:20]
