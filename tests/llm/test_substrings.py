"""Test suffix trees and their prefix partitioning against brute-force n-gram counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm import substrings, suffix_routing
from tallygrid.llm.arrays import TokenizedTexts, run_offsets
from tallygrid.llm.suffix_routing import (
    PLACE,
    RoutingPlan,
    SuffixBatch,
    iter_bundle_groups,
)
from tallygrid.llm.suffix_trees import AnchoredWindows, find_maximal_repeats
from tallygrid.llm.workers import ship_library
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, generate_prose, with_clashing_columns
from tests.support import collect_sorted


def make_skewed_texts() -> list[str]:
    """Generate texts where a third are identical and the rest embed a shared phrase in random small-vocabulary text."""
    rng = random.Random(0)

    def sample_words(count: int) -> str:
        return " ".join(rng.choices("abcdefgh", [20, 4, 1, 1, 1, 1, 1, 1], k=count))

    return [generate_prose(0, 40)] * 200 + [
        f"{sample_words(30)} a very common phrase of seven words {sample_words(30)}"
        for _ in range(400)
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab"]), min_size=12, max_size=40),
        min_size=1,
    ),
    st.integers(1, 12),
)
def test_single_suffix_tree_finds_same_repeated_positions_as_brute_force(texts, window):
    words = TokenizedTexts.of(pa.array(map(" ".join, texts)))
    windows = AnchoredWindows(words, window)
    offsets = run_offsets(windows.anchors)
    starts = windows.starts[offsets[:-1]]
    ends = windows.starts[offsets[1:] - 1] + window
    contexts = TokenizedTexts.of(pa.array(words.passages(starts, ends)))
    repeats = zip(
        *find_maximal_repeats(contexts, windows.anchors[offsets[:-1]] - starts, window)
    )
    actual = {
        starts[context] + pos
        for context, start, end in repeats
        for pos in range(start, end)
    }

    counts = Counter(
        ngram for text in texts for ngram in brute_force.word_ngrams(text, window)
    )
    repeated_positions = [
        brute_force.find_repeated_positions(text, window, counts) for text in texts
    ]
    assert actual == {
        text_start + pos
        for text_start, positions in zip(words.first, repeated_positions)
        for pos in positions
    }


@pytest.mark.parametrize("max_overfull", [substrings.MAX_OVERFULL, 5])
def test_small_groups_and_skewed_prefixes_do_not_change_results(
    spark, monkeypatch, max_overfull
):
    monkeypatch.setattr(substrings, "MAX_OVERFULL", max_overfull)
    texts = make_skewed_texts()
    deduplicated_df = substrings.remove_repeats(
        make_docs_df(spark, texts), window=12, group_suffixes=64
    )
    result_df = deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256)"
    )
    assert collect_sorted(result_df) == brute_force.substring_dedup(
        list(enumerate(texts)), 12
    )


def test_multi_stage_suffix_routing_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_routing, "MAX_ADDRESSES", 2)
    assert RoutingPlan.of(100, 64, 8).spans == [4, 2, 1]
    texts = make_skewed_texts()
    deduplicated_df = substrings.remove_repeats(
        make_docs_df(spark, texts), window=12, group_suffixes=64
    )
    result_df = deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256)"
    )
    assert collect_sorted(result_df) == brute_force.substring_dedup(
        list(enumerate(texts)), 12
    )


@pytest.mark.parametrize("groups", [8, 4000])
def test_block_count_is_independent_of_group_count(spark, groups):
    def ids_to_suffix_batches(batches):
        for batch in batches:
            locations = np.zeros(len(batch), PLACE)
            locations["group"] = batch["id"].to_numpy() % groups
            yield SuffixBatch(
                locations, batch["id"].cast(pa.string()).cast(pa.large_binary())
            )

    ship_library(spark)
    routing_plan = RoutingPlan.of(groups, 8000 // groups, 8)
    blocks = routing_plan.deliver(
        spark.range(8000, numPartitions=2), ids_to_suffix_batches
    ).toArrow()
    assert len(blocks) == 2 * 8
    ids_by_group = {
        group: sorted(map(int, suffixes.contexts.to_pylist()))
        for group, suffixes in iter_bundle_groups(blocks.to_batches())
    }
    assert ids_by_group == {
        group: list(range(group, 8000, groups)) for group in range(groups)
    }


@pytest.mark.parametrize("groups", [200, 10**4, 10**6, 10**8])
def test_task_count_scales_with_data_while_load_and_fan_out_stay_bounded(groups):
    routing_plan = RoutingPlan.of(groups, 2**15, 200)
    assert groups * 2**15 / routing_plan.tasks <= 2 * suffix_routing.HELD_SUFFIXES
    widths = [routing_plan.bundles, *routing_plan.spans]
    assert all(
        width <= next_width * suffix_routing.MAX_ADDRESSES
        for width, next_width in zip(widths, routing_plan.spans)
    )
    assert routing_plan.spans[-1] == 1


def test_longer_prefixes_keep_groups_near_target_size(spark):
    texts = make_skewed_texts()
    plan = substrings.plan_prefixes(
        substrings.with_row_keys(make_docs_df(spark, texts)), 12, 64
    )
    windows = AnchoredWindows(TokenizedTexts.of(pa.array(texts)), 12)
    groups = plan.groups_of(windows)
    suffix_groups = groups[run_offsets(windows.anchors, groups)[:-1]]
    assert np.bincount(suffix_groups[suffix_groups >= 0]).max() <= 4 * 64
    assert (groups[: 200 * (40 - 11)] < 0).all()


def test_repeat_requires_full_window_and_is_reported_as_single_span(spark):
    short_text = generate_prose(1, 34)
    long_text = generate_prose(2, 60)
    docs = with_clashing_columns(
        make_docs_df(
            spark, [f"{short_text} x {long_text} y", f"z\n{long_text}\t{short_text}"]
        )
    )
    assert collect_sorted(substrings.remove_repeats(docs)) == [
        (0, f"{short_text} x y", 96, 60, [(35, 95)]),
        (1, f"z {short_text}", 95, 60, [(1, 61)]),
    ]
