"""Test spelling variant grouping against brute force. All words and misspellings are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrid.llm import spelling
from tallygrid.llm.edits import EncodedWords
from tests.llm import brute_force
from tests.llm.corpora import (
    DOC_SCHEMA,
    make_edge_case_docs,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df, recorded_plans, collect_sorted

VOCABULARY_SCHEMA = "word string, n bigint"


@given(st.lists(st.text("ab\x00é😀", min_size=1, max_size=6), min_size=1, max_size=5))
def test_edit_hash_matches_hash_of_edited_word(words):
    encoded = EncodedWords(pa.array(words))
    alphabet = "é😀a\x00b"
    actual = Counter()
    for edits in [
        encoded.deletions(),
        *encoded.replacements(np.array([*map(ord, alphabet)], np.uint32)),
    ]:
        edit_positions = [
            (words[word_index], pos)
            for word_index, pos in zip(
                encoded.owners[edits.spots], encoded.places[edits.spots]
            )
        ]
        edited_words = [
            word[:pos] + edits.letter + word[pos + 1 :] for word, pos in edit_positions
        ]
        assert (
            EncodedWords(pa.array(edited_words, pa.string())).hashes.tolist()
            == edits.hashes.tolist()
        )
        assert [
            len(edited_word) for edited_word in edited_words
        ] == edits.lengths.tolist()
        actual.update(edited_words)
    expected = Counter()
    for word in words:
        replacements = [["", *alphabet[: alphabet.index(letter)]] for letter in word]
        expected.update(
            {
                word[:pos] + letter + word[pos + 1 :]
                for pos in range(len(word))
                for letter in replacements[pos]
            }
        )
    assert actual == expected


@pytest.mark.parametrize("max_bytes", [spelling.MAX_BROADCAST_BYTES, 1200])
def test_dense_vocabulary_matches_brute_force_regardless_of_broadcast_limit(
    unbroadcast, monkeypatch, max_bytes
):
    rng = random.Random(0)
    broadcast_sizes = []
    original_broadcast = unbroadcast.sparkContext.broadcast
    counts = {
        "".join(rng.choices("abé😀\uffff", k=rng.randint(1, 7))): 3 ** rng.randrange(12)
        for _ in range(3000)
    }
    monkeypatch.setattr(
        unbroadcast.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(value.blocks.nbytes)
        or original_broadcast(value),
    )
    grouped_df = spelling.group_variants(
        make_df(unbroadcast, counts.items(), VOCABULARY_SCHEMA),
        max_broadcast_bytes=max_bytes,
    )
    assert collect_sorted(grouped_df) == brute_force.spelling_groups(counts)
    assert max(broadcast_sizes) <= max_bytes and (len(broadcast_sizes) > 1) == (
        max_bytes == 1200
    )


def test_resolves_variants_to_root_form_and_handles_edge_cases(spark):
    chain = [("x" * length, 5**length) for length in range(1, 12)]
    ties = [
        ("colour", 2),
        ("colour", 3),
        ("colouz", 25),
        ("color", 25),
        ("almost", 5),
        ("almosts", 24),
    ]
    invalid_rows = [(None, 5), ("", 9), ("colours", None), ("colou", 0)]
    long_words = [("ab" * 50_000, 1), ("ab" * 50_000 + "c", 5)]
    vocabulary_df = make_df(
        spark, chain + ties + invalid_rows + long_words, VOCABULARY_SCHEMA
    ).withColumn("form", F.lit("clash"))
    actual = {
        row.word: tuple(row)[1:]
        for row in spelling.group_variants(vocabulary_df).collect()
    }
    assert actual["x"] == ("xx", "x" * 11, 5, 1, 25) and actual["x" * 11] == (
        None,
        "x" * 11,
        5**11,
        1,
        None,
    )
    assert actual["colour"] == ("color", "color", 5, 2, 25) and actual["almost"] == (
        None,
        "almost",
        5,
        1,
        None,
    )
    assert (
        actual[long_words[0][0]] == (long_words[1][0], long_words[1][0], 1, 1, 5)
        and len(actual) == 18
    )


def test_filter_false_positives_are_rare_and_removed_by_join(spark):
    rng = random.Random(1)
    vocabulary_df = make_df(
        spark,
        [("".join(rng.choices("abcdefghijklmnopqrstu", k=12)), 1) for _ in range(5000)],
        VOCABULARY_SCHEMA,
    )
    num_probes = 5000 * 12 * 10
    with recorded_plans(spark) as plans:
        assert (
            0
            < spelling.find_candidate_edits(vocabulary_df).count()
            < 0.005 * num_probes
        )
        assert not spelling.find_similar_word_pairs(vocabulary_df).collect()
    assert "Cartesian" not in "".join(plans) and "NestedLoop" not in "".join(plans)


@pytest.mark.parametrize(
    "docs",
    [[*make_edge_case_docs(), (99, f"ÉCOLE×ÿĀabcde {generate_prose(3, 200_000)}")], []],
    ids=["odd", "empty"],
)
def test_builds_vocabulary_from_full_texts(spark, docs):
    words_df = spelling.extract_words(
        with_clashing_columns(make_df(spark, docs, DOC_SCHEMA)).withColumn(
            "word", F.lit("clash")
        ),
        4,
    )
    counts = Counter(
        token
        for _, text in docs
        for token in brute_force.extract_alpha_tokens(text)
        if len(token) >= 4
    )
    grouped_df = spelling.group_variants(
        spelling.count_words(words_df, min_length=4, min_count=1)
    )
    assert collect_sorted(grouped_df) == brute_force.spelling_groups(counts)
