"""Test the wavelet matrix against plain arrays, and shard files against their input token IDs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.library_tokenizer import LibraryTokenizer
from tallygrid.llm.pieces import resolve_tokenizer_file
from tallygrid.llm.token_shards import write_token_shards
from tallygrid.llm.wavelet import WaveletMatrix
from tests import support
from tests.llm.brute_force import library_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def tokenizer():
    return LibraryTokenizer(resolve_tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 100_000])
@pytest.mark.parametrize("alphabet", [1, 3, 50_257, 200_000])
def test_access_rank_and_select_match_plain_array(length, alphabet):
    ids = np.random.default_rng(length).integers(0, alphabet, length)
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all() and (
        matrix.access(np.arange(0, length, 7)) == ids[::7]
    ).all()
    for token in {-1, 0, alphabet - 1, alphabet, 2**40, *ids[:3].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == (ids == token).sum()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=EDGE_CASE_TEXTS | st.lists(st.text()))
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_tokenizer_incompatible_with_word_caching():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        LibraryTokenizer(resolve_tokenizer_file("word_bpe_49k.json"))


def test_multiple_shards_are_queried_as_one_sequence(spark, tokenizer, tmp_path):
    texts = [generate_prose(seed, seed % 30) for seed in range(120)]
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with support.settings(spark, small_batch_conf):
        docs = with_clashing_columns(make_docs_df(spark, texts))
        shards = write_token_shards(
            docs, str(tmp_path / "shards"), tokenizer, end_id=50256, shard_tokens=200
        )
    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "shards").glob("part-*")
    ]
    assert len(file_metadata) > 8
    assert {
        (metadata.num_rows, metadata.row_group(0).column(0).compression)
        for metadata in file_metadata
    } == {(1, "ZSTD")}

    ids = [[*library_ids(text), 50256] for text in texts]
    tokens = [
        (token, doc_id, offset)
        for doc_id, doc_tokens in enumerate(ids)
        for offset, token in enumerate(doc_tokens)
    ]
    tokens = [(position, *token) for position, token in enumerate(tokens)]
    assert collect_sorted(shards.documents()) == [
        (doc_id, position, ids[doc_id])
        for position, _, doc_id, offset in tokens
        if offset == 0
    ]
    assert collect_sorted(shards.tokens_between(150, 900)) == tokens[150:900]
    assert (
        len(shards.tokens_between(500, 501).inputFiles()) == 1
        and not shards.tokens_between(10**9, 10**10).collect()
    )
    assert collect_sorted(shards.occurrences(13)) == [
        row for row in tokens if row[1] == 13
    ]
    counts = Counter(row[1] for row in tokens)
    assert collect_sorted(shards.counts([50256, 13, 1])) == [
        (1, 0),
        (13, counts[13]),
        (50256, 120),
    ]


def test_documents_with_null_ids_are_spread_across_partitions(
    spark, tokenizer, tmp_path
):
    docs = spark.range(800).selectExpr(
        "bigint(NULL) AS doc_id", "concat('text ', id) AS text"
    )
    with support.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_token_shards(docs, str(tmp_path / "shards"), tokenizer)
    docs_per_shard = [
        len(ids) for ids in pq.read_table(tmp_path / "shards")["doc_ids"].to_pylist()
    ]
    assert sum(docs_per_shard) == 800 and max(docs_per_shard) < 200
