"""Test PII validation, context scoring and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random

from tallygrid.llm import pii, queries
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, with_clashing_columns, write_corpus
from tests.support import get_executed_plan, collect_sorted


def findings(spark, texts: list[str]) -> list[list[tuple]]:
    rows = (
        pii.find_pii(with_clashing_columns(make_docs_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, row.text[start:end], score) for kind, start, end, score in row.spans]
        for row in rows
    ]


def test_linear_time_patterns_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "_",
        "-",
        "+",
        " ",
        "(",
        "0",
        "00",
        "1.",
        "255",
        "256.",
        "4111 ",
        "b.c",
        "😀",
        "\n",
        "٣",
    ]
    docs = list(enumerate("".join(rng.choices(fragments, k=150)) for _ in range(1500)))
    extra_fragments = [
        "GB82 WEST 1234 5698 7654 3",
        "2",
        "078-05-1120",
        "(202) 555-0100",
        "SSN",
        "call",
        "and " * 9,
        " ",
        " ",
    ]
    docs += enumerate(
        ("".join(rng.choices(extra_fragments, k=40)) for _ in range(300)), len(docs)
    )
    expected = brute_force.personal_data(docs)
    assert all(
        any(f"{kind}:" in row[-1] for row in expected)
        for kind in ("iban", "ssn", "local_phone")
    )
    assert all(any(row[col_index] for row in expected) for col_index in range(1, 5))
    assert (
        collect_sorted(queries.personal_data(spark, write_corpus(tmp_path, docs)))
        == expected
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    card = "4111 1111 1111 1111"
    iban = "GB82 WEST 1234 5698 7654 32"
    cases = {
        card: [("card", card, 0.7)],
        "4111 1111 1111 1112": [],
        f"my Visa: {card}": [("card", card, 1.0)],
        f"{card} is a sample": [("card", card, 0.55)],
        f"visa{' ' * 40}{card}": [("card", card, 0.7)],
        f"to {iban}.": [("iban", iban, 0.85)],
        iban.replace("82", "83"): [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "call (202) 555-0100": [("local_phone", "(202) 555-0100", 0.7)],
    }
    assert findings(spark, list(cases)) == list(cases.values())


def test_iban_match_uses_country_specific_length(spark):
    belgian = "BE68 5390 0754 7034"
    norwegian = "NO9386011117947"
    texts = [
        f"{belgian} BIC GKCCBEBB",
        f"{norwegian} EUR 20",
        f"{belgian} {belgian}",
        f"{norwegian}7",
    ]
    actual = [
        [match for kind, match, _ in spans if kind == "iban"]
        for spans in findings(spark, texts)
    ]
    assert actual == [[belgian], [norwegian], [belgian, belgian], []]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "\ufeff😀 a@b.example\ufeff or 192.0.2.1@c.example, é",
        "192.0.2.7",
        "nothing",
        "",
        None,
    ]
    redacted_df = pii.redact_pii(make_docs_df(spark, texts))
    expected = ["\ufeff😀 [EMAIL]\ufeff or [EMAIL], é", "[IP]", *texts[2:]]
    assert collect_sorted(redacted_df.drop("spans")) == list(
        enumerate(expected)
    ) and "Exchange" not in get_executed_plan(redacted_df)


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "é 192.0.2.1 " * 30_000,
    ]
    result_df = pii.redact_pii(make_docs_df(spark, texts)).selectExpr(
        "doc_id", "size(spans)", "text"
    )
    assert [row[1:] for row in collect_sorted(result_df)] == [
        *((0, text) for text in texts[:3]),
        (1, "[EMAIL]"),
        (30_000, "é [IP] " * 30_000),
    ]
