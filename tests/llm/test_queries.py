"""Test each corpus query against brute force on the provided data, edge cases (broadcasts disabled) and empty input."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import pytest

from tallygrid.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_items,
    generate_prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import recorded_plans

LEADING_COLUMNS = {
    "substring_dedup": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "simhash_near_dedup": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "benchmark_decontamination": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    "quality_rules": (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean,lost_chars:bigint"
    ),
    "bpe_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "personal_data": (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    "wavelet_token_shards": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "secret_scan": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
}
JVM_ONLY = (
    "benchmark_decontamination",
    "quality_rules",
    "personal_data",
    "secret_scan",
)


@pytest.fixture(params=["given", "odd", "empty"])
def case(request, spark, unbroadcast, corpora):
    corpus_dir = corpora[request.param]
    return (
        unbroadcast if request.param == "odd" else spark,
        corpus_dir,
        read_stored_rows(corpus_dir, "documents", "doc_id", "text"),
    )


def query_duckdb_rows(corpus_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_query_matches_brute_force(case, name):
    session, corpus_dir, docs = case
    with recorded_plans(session) as plans:
        result_df = getattr(queries, name)(session, corpus_dir)
        result_df = result_df.select(
            result_df.columns[: LEADING_COLUMNS[name].count(":")]
        )
        rows = result_df.collect()
    forbidden_nodes = (
        "Cartesian",
        "NestedLoop",
        *(("Python", "Arrow", "Pandas") if name in JVM_ONLY else ()),
    )
    assert not [node for node in forbidden_nodes if node in "".join(plans)]
    assert result_df.schema.simpleString() == f"struct<{LEADING_COLUMNS[name]}>"
    extra_args = (
        [read_stored_rows(corpus_dir, "benchmark", "item_id", "text")]
        if name == "benchmark_decontamination"
        else []
    )
    assert Counter(map(tuple, rows)) == Counter(
        getattr(brute_force, name)(docs, *extra_args)
    )
    if hasattr(queries_sql, name.upper()):
        assert Counter(map(tuple, rows)) == Counter(
            query_duckdb_rows(corpus_dir, getattr(queries_sql, name.upper()))
        )


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_processes_megabyte_text_without_truncation(spark, tmp_path, name):
    # The trailing email address and credential are synthetic.
    lines = [generate_prose(seed, 2000) for seed in range(100, 200)]
    docs = [
        (
            1,
            "\n".join(
                [
                    *lines,
                    lines[0][:900],
                    generate_prose(90, 25),
                    "a@b.example token=madeup",
                ]
            ),
        )
    ]
    items = make_edge_case_items()
    rows = getattr(queries, name)(spark, write_corpus(tmp_path, docs, items)).collect()
    (expected,) = getattr(brute_force, name)(
        docs, *([items] if name == "benchmark_decontamination" else [])
    )
    assert [row[: len(expected)] for row in rows] == [expected]


def test_every_document_gets_a_toxicity_score(case):
    session, corpus_dir, docs = case
    rows = queries.toxicity_scores(session, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in docs)
    for doc_id, held_out, score, predicted in rows:
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        assert held_out is (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        )


def test_assigns_all_documents_to_balanced_shards_with_contiguous_slots(case):
    session, corpus_dir, docs = case
    rows = queries.ring_sharding(session, corpus_dir).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert Counter(row[:3] for row in rows) == Counter(
        (id_, len(raw) + 1, zlib.crc32(raw)) for id_, raw in encoded_docs
    )
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(docs)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(row.law == "rows" and row.grown_shard is None for row in rows)
    if len(ids := [doc_id for doc_id, _ in docs]) == len(set(ids)):
        assert {
            row.doc_id: (row.shard, row.slot) for row in rows
        } == brute_force.assign_ring_shards(ids)
