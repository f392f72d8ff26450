"""Test that incremental secret scanning avoids rescans without losing findings. All credentials are synthetic."""

from __future__ import annotations

import json
import random
from dataclasses import replace

from tallygrid.llm import queries
from tallygrid.llm.secret_rules import SECRET_RULES
from tallygrid.llm.secret_scan import SecretScanner
from tallygrid.sources.collection import Collection
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_docs_df,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import make_df, recorded_plans, collect_sorted, settings, stopping

DOC_VERSION_SCHEMA = "doc_id bigint, revision int, text string"
ASSIGN, ACCESS = SECRET_RULES[:2]
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def test_rules_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "AKIA",
        "X0" * 4,
        "0af" * 4,
        "Token",
        "apikey",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "v",
        "😀",
        "\n",
    ]
    docs = list(enumerate("".join(rng.choices(fragments, k=80)) for _ in range(500)))
    expected = brute_force.secret_scan(docs)
    assert all(any(row[col_index] for row in expected) for col_index in range(1, 4))
    assert (
        collect_sorted(queries.secret_scan(spark, write_corpus(tmp_path, docs)))
        == expected
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, store):
    history = [(1, 1, "token = abcdef"), (1, 2, "fixed"), (2, 1, "token = abcdef")]
    ledger = store.collection("ledger")
    updated_df = make_df(
        spark, [*history, (3, 1, "fixed"), (3, 2, ACCESS_KEY)], DOC_VERSION_SCHEMA
    )
    with stopping(Collection, "commit"):
        SecretScanner(ledger, [ASSIGN]).update(
            make_df(spark, history, DOC_VERSION_SCHEMA)
        )
    assert (
        SecretScanner(ledger, [ASSIGN]).update(
            make_df(spark, history, DOC_VERSION_SCHEMA)
        )
        == 2
    )
    two_rule_scanner = SecretScanner(ledger, [ASSIGN, ACCESS])
    assert [
        two_rule_scanner.update(updated_df),
        two_rule_scanner.update(updated_df),
    ] == [2 + 2, 0]
    assign_spans = [("assign", 0, 14, 0.7)]
    assert [row[2] for row in collect_sorted(two_rule_scanner.scan(updated_df))] == [
        assign_spans,
        [],
        assign_spans,
        [],
        [("access", 0, 20, 0.95)],
    ]

    stricter_scanner = SecretScanner(ledger, [replace(ASSIGN, min_length=8), ACCESS])
    assert stricter_scanner.update(updated_df) == 3
    assert collect_sorted(stricter_scanner.findings().select("spans.kind")) == [
        (["access"],)
    ]


def test_small_incremental_scan_does_not_shuffle_history(spark, store):
    history_df = make_docs_df(spark, [generate_prose(seed, 200) for seed in range(500)])
    scanner = SecretScanner(store.collection("ledger"), [ASSIGN])
    scanner.update(history_df.filter("doc_id > 0"))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), recorded_plans(spark) as plans:
        assert scanner.update(history_df) == 1
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]


def test_redacts_each_secret_kind_and_preserves_other_columns(spark, store):
    dashes = "-" * 5
    secrets = {
        "assign": f"password: {'0a' * 20}",
        "access": ACCESS_KEY,
        "hex": "0a" * 12,
        "private_key": f"{dashes}BEGIN EC PRIVATE KEY{dashes}\nbWFkZSB1cA==\n{dashes}END EC PRIVATE KEY{dashes}",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
    }
    texts = [
        *(f"é {secret} é" for secret in secrets.values()),
        "ftp://me:madeup@host.example/",
        None,
    ]
    expected = [
        *(f"é [{kind.upper()}] é" for kind in secrets),
        "ftp://[URL_PASSWORD]@host.example/",
        None,
    ]
    redacted_df = SecretScanner(store.collection("ledger")).redact(
        with_clashing_columns(make_docs_df(spark, texts)), None, 0
    )
    assert collect_sorted(redacted_df) == [
        (*row, *CLASHING_NAMES) for row in enumerate(expected)
    ]


def test_fully_redacts_keys_and_passwords_but_preserves_commit_hashes(spark, store):
    begin, end = (
        f"{'-' * 5}{marker} RSA PRIVATE KEY{'-' * 5}" for marker in ("BEGIN", "END")
    )
    body = "\n".join(["bWFkZS91cCBrZXk+" * 4] * 3 + ["dXA="])
    cases = {
        f"a {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}\n{end} b": "a [PRIVATE_KEY] b",
        json.dumps({"key": f"{begin}\n{body}\n{end}"}): '{"key": "[PRIVATE_KEY]"}',
        json.dumps({"key": f"{begin}\n{body}"}): '{"key": "[PRIVATE_KEY]"}',
        f"{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}\nThe text goes on.": "[PRIVATE_KEY]\nThe text goes on.",
        "password = hunter2!xYz#99 next": "[ASSIGN] next",
        "secret: 'a b c d' next": "[ASSIGN_VALUE] next",
        f"Authorization: Bearer {'0a' * 20}": "Authorization: Bearer [BEARER_TOKEN]",
        f"commit {'0a' * 20}": f"commit {'0a' * 20}",
    }
    redacted_df = SecretScanner(store.collection("ledger")).redact(
        make_docs_df(spark, cases)
    )
    assert collect_sorted(redacted_df) == list(enumerate(cases.values()))


def test_deduplicates_identical_revisions_before_scanning(spark, unbroadcast, store):
    revisions = [(1, revision, "token = abcdef") for revision in range(1000)]
    initial_scanner = SecretScanner(store.collection("ledger"), [ASSIGN])
    assert (
        initial_scanner.due(make_df(spark, revisions, DOC_VERSION_SCHEMA)).count() == 1
    )
    initial_scanner.update(make_docs_df(spark, ["seen"]))
    for session in (spark, unbroadcast):
        resumed_scanner = SecretScanner(
            Collection(session, initial_scanner.ledger.path), [ASSIGN]
        )
        assert (
            resumed_scanner.due(
                make_df(session, [*revisions, (2, 0, "seen")], DOC_VERSION_SCHEMA)
            ).count()
            == 1
        )
