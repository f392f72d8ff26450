"""Test line-level filters and document-level quality checks on the cleaned text."""

from __future__ import annotations

from tallygrid.llm.corpus import read_corpus_table
from tallygrid.llm.quality import QualityRules, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, generate_prose, with_clashing_columns
from tests.support import data_dir, get_executed_plan, collect_sorted


def test_rules_remove_matching_lines_and_preserve_line_order(spark):
    valid_lines = [
        generate_prose(1, 40),
        "",
        "She said “no.”",
        f"{generate_prose(2, 60)} Read the privacy policy. And then",
    ]
    navigation = ["Home | News | About us.", "» Next page"]
    boilerplate = ["All Rights Reserved."]
    punctuation = ["a heading without an end", "buy### now$$$ today.***"]
    text = "\n".join(
        [*navigation, *valid_lines[:2], *boilerplate, *valid_lines[2:], *punctuation]
    )
    cleaned_df = apply_quality_rules(with_clashing_columns(make_docs_df(spark, [text])))
    (row,) = cleaned_df.collect()
    assert (row.text, tuple(row.removed_lines), row.kept) == (
        "\n".join(valid_lines),
        (2, 1, 2),
        True,
    )
    assert row.lost_chars == len("".join(navigation + boilerplate + punctuation))
    assert "Exchange" not in get_executed_plan(cleaned_df)


def test_removes_multilingual_boilerplate_and_navigation_but_keeps_similar_sentences(
    spark,
):
    notices = [
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "© 2024 Kobami.",
    ]
    notices += [
        "Released under the MIT License.",
        "Nächste Seite.",
        "Accueil | Produits | Contact.",
        "Leer más…",
    ]
    notices += ["Mehr: https://www.example.org/kobami/nuso."]
    sentences = [
        "The prisoner was released under the new amnesty law.",
        "He read the privacy policy.",
        "Yes.",
        "Yes.",
    ]
    valid_lines = [
        *sentences,
        generate_prose(1, 80),
        "Die Firma hat sich alle Rechte vorbehalten, die ihr zustehen.",
    ]
    text = "\n".join(
        ["Kobami Nuso.", *valid_lines[:4], *notices, *valid_lines[4:], "Kobami Nuso."]
    )
    assert (
        apply_quality_rules(make_docs_df(spark, [text])).first().text
        == "\n".join(valid_lines)
        == brute_force.clean_text(text)[0]
    )
    no_blocklists_df = apply_quality_rules(
        make_docs_df(spark, [text]),
        QualityRules(boilerplate_phrases=(), navigation_labels=()),
    )
    assert no_blocklists_df.first().removed_lines.boilerplate == 4


def test_rejects_documents_just_past_each_threshold(spark):
    body = generate_prose(1, 60)
    distinct_words = [f"w{i}." for i in range(50)]
    texts = [f"{body}\n{'x' * (len(body) + extra)}" for extra in (1, 2)]
    texts += [" ".join(distinct_words), " ".join(distinct_words[1:])]
    texts += [" ".join(distinct_words + ["la"] * repeats) for repeats in (50, 51)]
    rows = collect_sorted(
        apply_quality_rules(make_docs_df(spark, texts)).select(
            "doc_id", "base_failed", "kept"
        )
    )
    assert [row[1:] for row in rows] == [
        (False, True),
        (False, False),
        *[(False, True), (True, False)] * 2,
    ]


def test_line_rules_agree_with_quality_labels(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rows = (
        apply_quality_rules(docs)
        .join(labels, "doc_id")
        .select("quality", "base_failed", "kept")
        .collect()
    )
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == label and not row.base_failed]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.5 * len(low_quality_kept)
