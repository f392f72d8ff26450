"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallygrid.llm.corpus import read_corpus_table
from tallygrid.session import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    DOC_SCHEMA,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted


def detect_secret_kinds(docs) -> list[set[str]]:
    """Return the kinds of secret detected in each text. A bare hex string scores too low to be redacted."""
    return [
        {span.partition(":")[0] for span in row[-1].split(",") if span}
        for row in brute_force.secret_scan(docs)
    ]


@pytest.mark.parametrize("dataset", ["given", "odd"])
def test_each_stage_transforms_rows_and_preserves_schema(spark, corpora, dataset):
    corpus_dir = corpora[dataset]
    stage_dfs = [
        with_clashing_columns(read_corpus_table(spark, corpus_dir, "documents"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, deduplicated, decontaminated, redacted = (
        collect_sorted(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    components = brute_force.near_duplicate_components(
        [brute_force.simhash(text) for _, text in non_toxic], 2
    )
    assert sorted(
        min(components[brute_force.simhash(text)]) for _, text in deduplicated
    ) == sorted({*map(min, components.values())})
    contamination = brute_force.benchmark_decontamination(
        deduplicated, read_stored_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    assert decontaminated == [
        doc for doc, row in zip(deduplicated, contamination) if not row[-1]
    ] and len(decontaminated) < len(deduplicated)
    has_secrets = [
        bool(kinds - {"hex"}) for kinds in detect_secret_kinds(decontaminated)
    ]
    assert (
        any(has_secrets)
        and [
            before != after
            for before, after in zip(decontaminated, redacted, strict=True)
        ]
        == has_secrets
    )
    assert detect_secret_kinds(redacted) == [
        kinds if kinds == {"hex"} else set()
        for kinds in detect_secret_kinds(decontaminated)
    ]
    decoded = {
        (doc_id, brute_force.tiktoken_encoding().decode(ids))
        for doc_id, _, ids in stage_dfs[-1].collect()
    }
    assert decoded == {(doc_id, text or "") for doc_id, text in redacted}

    if dataset == "given":
        non_toxic_by_id = dict(non_toxic)
        labels = read_stored_rows(corpus_dir, "labels", "doc_id", "toxic")
        assert sum(
            (doc_id in non_toxic_by_id) != toxic for doc_id, toxic in labels
        ) > 0.95 * len(labels)
        assert stage_dfs[-2].filter("n_chars != length(text)").isEmpty()


def test_later_stages_preserve_duplicate_rows_and_do_not_truncate_long_text(
    spark, corpora
):
    # The credential is synthetic.
    long_text = generate_prose(1, 200_000)
    docs = make_df(
        spark,
        [(1, "fine"), (2, "a tiny item")] * 2 + [(3, f"{long_text} token=madeup")],
        DOC_SCHEMA,
    )
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs = materialize(stage(spark, docs, corpora["odd"]))
    decoded = [
        (doc_id, brute_force.tiktoken_encoding().decode(ids))
        for doc_id, _, ids in collect_sorted(docs)
    ]
    assert decoded == [(1, "fine"), (1, "fine"), (3, f"{long_text} [ASSIGN]")]


def test_empty_corpus_returns_empty_result(spark, corpora):
    tokens_df = corpus_pipeline.run(spark, corpora["empty"])
    assert tokens_df.columns == ["doc_id", "n_tokens", "ids"] and tokens_df.isEmpty()
