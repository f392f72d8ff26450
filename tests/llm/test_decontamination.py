"""Test that winnowing finds every shared n-gram, regardless of benchmark item length or join strategy."""

from __future__ import annotations

import random

import pytest

from tallygrid.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    DOC_SCHEMA,
    ITEM_SCHEMA,
    make_docs_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df, get_executed_plan, collect_sorted


@pytest.mark.parametrize(("broadcasts", "shortest"), [(True, 5), (False, 4)])
def test_finds_all_matches_in_texts_with_many_duplicate_hashes(
    spark, unbroadcast, broadcasts, shortest
):
    rng = random.Random(0)
    session = spark if broadcasts else unbroadcast
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)] + [
        "c",
        "c d",
        "a " * 30,
        "d e ff",
    ]
    items = [
        (size, " ".join(rng.choices("AB", k=size)))
        for size in (shortest, 7, 9, 10, 11, 40)
    ]
    items += [(1, "c"), (None, "c d"), (2, "a " * 12), (3, "d e ff")]
    result_df = find_contamination(
        make_docs_df(session, texts), make_df(session, items, ITEM_SCHEMA)
    )
    expected = brute_force.benchmark_decontamination(list(enumerate(texts)), items)
    assert collect_sorted(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)")
    ) == [row[:4] for row in expected]
    assert ("Broadcast" in get_executed_plan(result_df)) == broadcasts


def test_drops_rows_with_ten_word_overlap_but_not_nine(spark):
    item_words = generate_prose(1, 30).split()
    contaminated = f"x {' '.join(item_words[5:15])} y"
    near_miss = f"x {' '.join(item_words[5:14])} y"
    docs = with_clashing_columns(
        make_df(
            spark,
            [(1, contaminated), (1, near_miss), (None, contaminated), (None, None)],
            DOC_SCHEMA,
        )
    )
    items = make_df(spark, [(7, " ".join(item_words))], ITEM_SCHEMA)
    assert collect_sorted(drop_contaminated(docs, items)) == [
        (None, None, *CLASHING_NAMES),
        (1, near_miss, *CLASHING_NAMES),
    ]
    assert collect_sorted(find_contamination(docs, items))[-1] == (
        1,
        12,
        10,
        list(range(1, 11)),
        [7],
    )
