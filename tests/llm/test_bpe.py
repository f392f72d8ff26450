"""Test the pre-tokenizer against the reference regex and the BPE codec against ``tiktoken``."""

from __future__ import annotations

import random
import string
import tracemalloc
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm import pieces
from tallygrid.llm.arrays import byte_slices, flatten_bytes
from tallygrid.llm.bpe import Vocabulary, read_ranks
from tallygrid.llm.corpus import load_bpe_codec
from tallygrid.llm.pair_merging import PairMerger
from tallygrid.llm.pretokenizer import code_point_classes, find_piece_offsets
from tests.llm.brute_force import SPLIT_PATTERN, tiktoken_encoding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_clashing_columns,
)

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@cache
def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> Vocabulary:
    return Vocabulary(read_ranks(pieces.resolve_tokenizer_file(name)))


def assert_matches_tiktoken(texts: list[str], *name: str) -> None:
    ids = vocabulary(*name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        tiktoken_encoding(*name).encode_ordinary(text) for text in texts
    ]
    assert vocabulary(*name).decode(ids).to_pylist() == [
        text.encode() for text in texts
    ]


@many_examples
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_splits_match_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    actual = byte_slices(
        data, find_piece_offsets(data, offsets, code_point_classes())
    ).cast(pa.string())
    assert actual.to_pylist() == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@many_examples
@given(texts=EDGE_CASE_TEXTS | st.lists(st.text()))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    assert_matches_tiktoken(texts, name)


def test_very_long_pieces_match_tiktoken():
    assert_matches_tiktoken(
        [
            "a" * 100_001,
            "=" * 65,
            " " * 5000 + "x",
            generate_prose(1, 4000).replace(" ", "").replace(".", ""),
        ]
    )


def repetitive(letters: str) -> st.SearchStrategy[str]:
    """Return a strategy for texts made of a few short patterns, each repeated many times."""
    repeated_pattern = st.builds(
        str.__mul__, st.text(letters, min_size=1, max_size=5), st.integers(1, 90)
    )
    return st.lists(repeated_pattern, min_size=1, max_size=6).map("".join)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@many_examples
@given(
    texts=st.lists(st.one_of(*map(repetitive, ("aneÃÂ世界", "-=*_.", "019", " \n\t"))))
)
def test_windowed_merge_of_long_pieces_matches_tiktoken(name, texts):
    assert_matches_tiktoken(texts, name)


@settings(many_examples, max_examples=100)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), min_size=3, max_size=30, unique=True
    ),
    repetitive("ab"),
)
def test_windowed_merge_handles_any_rank_order(tokens, text):
    all_tokens = [*(bytes([value]) for value in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    reference = tiktoken.Encoding(
        "any order", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert PairMerger(ranks)([text.encode()])[0].tolist() == reference.encode_ordinary(
        text
    )


def test_last_byte_can_change_all_preceding_tokens():
    # Each adjacent pair has higher merge priority than the previous one, so bytes merge from right to left.
    pairs = [bytes([value, value + 1]) for value in reversed(range(255))]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *pairs]
        )
    }
    ids, _ = PairMerger(ranks)([bytes(range(255))])
    assert ids.tolist() == [
        0,
        *(ranks[bytes([value, value + 1])] for value in range(1, 255, 2)),
    ]


def test_merging_long_piece_has_bounded_peak_memory():
    merge = PairMerger(
        read_ranks(pieces.resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    )
    long_piece = "".join(
        random.Random(0).choices(string.ascii_lowercase, k=400_000)
    ).encode()
    tracemalloc.start()
    try:
        merge([long_piece])
        assert tracemalloc.get_traced_memory()[1] < 30 * len(long_piece)
    finally:
        tracemalloc.stop()


def test_full_cache_and_hash_collisions_do_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 5000)
    monkeypatch.setattr(pieces, "_SLOT_BITS", 4)
    small_cache_vocab = vocabulary.__wrapped__()
    for text in (generate_prose(seed, 100) for seed in range(8)):
        assert small_cache_vocab.encode(pa.array([text])).to_pylist() == [
            tiktoken_encoding().encode_ordinary(text)
        ]


def test_offsets_mark_token_boundaries_in_decoded_text(spark):
    codec = load_bpe_codec(spark)
    texts = ["Grüße, 世界! It's 42.", None, ""]
    rows = (
        codec.decode(codec.encode(with_clashing_columns(make_docs_df(spark, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    for row in rows:
        tokens = [
            row.decoded[start:end]
            for start, end in zip(row.offsets, [*row.offsets[1:], None])
        ]
        assert tokens == tiktoken_encoding().decode_tokens_bytes(row.ids)
