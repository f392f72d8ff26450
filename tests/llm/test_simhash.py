"""Test the Gray-order index against all-pairs comparison, and check which document deduplication retains."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallygrid.llm import gray_index, simhash
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    DOC_SCHEMA,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted


def make_clustered_fingerprints() -> list[int]:
    """Generate random fingerprints, near-duplicate chains and a dense cluster (about a third) varying in ten bits."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints += [fingerprints[5] ^ rng.getrandbits(10) << 17 for _ in range(500)]
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize(("max_distance", "page_size"), [(2, 16), (3, 4096), (0, 100)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, page_size
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = collect_sorted(
        gray_index.find_spanning_edges(fingerprints_df, max_distance, page_size)
    )
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.near_duplicate_components(fingerprints, max_distance)


def test_close_pairs_between_two_pages_match_brute_force():
    fingerprints = np.array(make_clustered_fingerprints())
    left = fingerprints[::2]
    right = fingerprints[:-77]
    block_mask = 0xFFFF
    actual = [
        pair
        for indices in gray_index.find_close_pairs(left, right, block_mask, 2)
        for pair in zip(*indices)
    ]
    differing_bits = left[:, None] ^ right
    is_close = (np.bitwise_count(differing_bits.view(np.uint64)) <= 2) & (
        differing_bits & block_mask == 0
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_close)))


def test_keeps_one_row_with_min_id_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1, 3000)
    other_text = generate_prose(2, 50)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (None, text),
        (9, other_text),
        (9, other_text),
        (5, None),
        (6, " "),
        (None, "alone"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_clashing_columns(make_df(spark, rows, DOC_SCHEMA))
    )
    expected = [(None, "alone"), (3, f"{text} more"), (5, None), (9, other_text)]
    assert collect_sorted(deduplicated_df) == [
        (*row, *CLASHING_NAMES) for row in expected
    ]
