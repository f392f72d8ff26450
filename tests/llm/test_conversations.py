"""Test the prefix trie against the brute-force reference. All chat turns are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrid.llm import centroids, conversations
from tallygrid.llm.conversations import PrefixTrie, number_turns
from tallygrid.llm.digests import compute_id_digests
from tallygrid.llm.queries import trie_report
from tests.llm import brute_force
from tests.llm.corpora import TURN_SCHEMA, make_edge_case_turns, with_clashing_columns
from tests.support import make_df, collect_sorted


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(1, 50), st.integers(-9, 9)),
        min_size=1,
        max_size=80,
    )
)
def test_centroid_sums_match_bottom_up_aggregation(nodes):
    parents = np.array(
        [
            max(row - offset, -1) if offset else -1
            for row, (offset, _, _) in enumerate(nodes)
        ]
    )
    node_values = np.array(nodes)[:, 1:]
    expected = node_values.copy()
    for row in np.flatnonzero(parents >= 0)[::-1]:
        expected[parents[row]] += expected[row]
    assert (
        centroids.compute_centroid_sums(parents, expected[:, 0], node_values)
        == expected
    ).all()


@given(st.lists(st.text("aé \x08\t\x0b\r\x0e\x1f\x85\xa0", max_size=8)))
def test_word_counts_split_on_ascii_whitespace_only(texts):
    counts = conversations.word_counts(pa.array(["cut off", *texts], pa.string())[1:])
    assert counts.to_pylist() == [len(text.encode().split()) for text in texts]


def test_small_trie_has_expected_nodes(spark):
    chats = {
        7: ["hi", "how are you", "fine"],
        3: ["hi", "how are you"],
        9: ["hi", "go away"],
        5: ["bye"],
    }
    turns_df = make_df(
        spark,
        [
            (conv_id, i, "user", text)
            for conv_id in chats
            for i, text in enumerate(chats[conv_id])
        ],
        TURN_SCHEMA,
    )
    assert collect_sorted(
        PrefixTrie.of(number_turns(turns_df)).with_texts(turns_df).drop("role")
    ) == [
        (3, 0, None, 4, 2, 3, 5, None),
        (3, 1, 3, 3, 2, 2, 5, "hi"),
        (3, 2, 3, 2, 1, 1, 3, "how are you"),
        (5, 1, 3, 1, 0, 1, 0, "bye"),
        (7, 3, 3, 1, 0, 1, 0, "fine"),
        (9, 2, 3, 1, 0, 1, 0, "go away"),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_turns(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_inputs_match_brute_force(spark, rows):
    turns_df = with_clashing_columns(make_df(spark, rows, TURN_SCHEMA)).withColumns(
        {"depth": F.lit("x"), "count": F.lit("x")}
    )
    actual_df = trie_report(PrefixTrie.of(number_turns(turns_df)))
    assert collect_sorted(actual_df) == brute_force.trie_report(
        brute_force.group_conversations(rows)
    )


def test_join_based_splits_match_brute_force_in_logarithmic_passes(
    unbroadcast, monkeypatch
):
    rng = random.Random(0)
    split_calls = []
    original_split = centroids._split
    chats = {
        conv_id: [
            ("user", rng.choice(["a", "a", "a", "b c"]))
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(150)
    }
    chats[-1] = chats[200] = [("user", "a")] * 300
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    monkeypatch.setattr(conversations, "_TURNS_PER_RANGE", 7)
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    trie = PrefixTrie.of(
        number_turns(make_df(unbroadcast, rows, TURN_SCHEMA)), task_nodes=50
    )
    assert collect_sorted(trie_report(trie)) == brute_force.trie_report(chats)
    assert 3 <= len(split_calls) <= np.log2((len(rows) + len(chats)) / 50) + 1


def test_id_digest_covers_all_ranges_in_sorted_order(spark):
    ids_by_label = {b"many": list(range(-300, 300, 3)), b"one": [2**63 - 1]}
    members_df = make_df(
        spark,
        [(label, n) for label in ids_by_label for n in ids_by_label[label][::-1]],
        "label binary, id bigint",
    )
    expected = [
        (label, brute_force.sha256(",".join(map(str, ids))))
        for label, ids in ids_by_label.items()
    ]
    assert collect_sorted(compute_id_digests(members_df, range_bits=4)) == expected
