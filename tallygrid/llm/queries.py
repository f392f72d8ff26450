"""Queries that run each corpus operator on a directory of tables and report per-document counts and digests.

The digests allow two runs or implementations to be compared row by row without transferring texts or token ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import decontamination, pii, quality, sharding, simhash, substrings
from tallygrid.llm.conversations import PrefixTrie
from tallygrid.llm.corpus import (
    TOXIC_FROM,
    is_held_out,
    load_bpe_codec,
    read_corpus_table,
    train_toxicity_model,
)
from tallygrid.llm.digests import compute_id_digests
from tallygrid.llm.library_tokenizer import LibraryTokenizer
from tallygrid.llm.pieces import resolve_tokenizer_file
from tallygrid.llm.secret_scan import SecretScanner
from tallygrid.llm.token_shards import write_token_shards
from tallygrid.session import new_temporary_path
from tallygrid.sources.collection import Collection

SHARDS = 16


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words and return word counts and a digest of each remaining text."""
    deduped_df = substrings.remove_repeats(_read_texts(spark, data_dir), window=35)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its component, linking at Hamming distance <= 2."""
    groups_df = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark_df, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the labels of the 25% holdout set."""
    scores_df = train_toxicity_model(spark, data_dir).score(
        _read_texts(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules after line-level cleaning, with the underlying metrics."""
    return quality.apply_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
        *(
            F.col("removed_lines")[rule].alias(f"n_{rule}_lines")
            for rule in quality.LINE_RULES
        ),
        F.sha2("text", 256).alias("cleaned_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    encoded_df = load_bpe_codec(spark).round_trip(_read_texts(spark, data_dir))
    return encoded_df.selectExpr(
        "doc_id",
        "length(id_bytes) div 4 AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: email and IP addresses, and card, phone and account numbers."""
    return _span_report(
        pii.find_pii(_read_texts(spark, data_dir)), ["email", "ip", "card", "phone"]
    )


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's offset, token count and checksum."""
    tokenizer = LibraryTokenizer(resolve_tokenizer_file("byte_bpe_50k.json"))
    shards = write_token_shards(
        _read_texts(spark, data_dir),
        new_temporary_path(spark, "token-shards"),
        tokenizer,
        end_id=0,
    )
    stored_df = shards.documents(as_bytes=True)
    return stored_df.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document, starting from an empty scan ledger."""
    scanner = SecretScanner(
        Collection(spark, new_temporary_path(spark, "secret-ledger"))
    )
    return _span_report(
        scanner.scan(_read_texts(spark, data_dir)), ["assign", "access", "hex"]
    )


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards whose row counts differ by at most one, and read back each document's shard and slot."""
    stored_df = sharding.write_shards(
        _read_texts(spark, data_dir), new_temporary_path(spark, "shards"), SHARDS
    )
    return stored_df.selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the nodes of a conversation trie, each with a digest of the ids of the conversations that end there."""
    digests_df = compute_id_digests(
        trie.ends.selectExpr("label", "conv_id AS id")
    ).join(trie.labels, "label")
    nodes_df = trie.nodes.join(digests_df.drop("label"), ["conv_id", "depth"], "left")
    return nodes_df.selectExpr(
        *trie.nodes.columns, "nvl(sha256, sha2('', 256)) AS ends_sha256"
    )


def _span_report(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the spans of ``base_kinds``, plus all ``spans`` serialized as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return found.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
