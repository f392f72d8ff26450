"""Training corpus pipeline: toxicity filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` reference tables. Every stage except the last preserves its input columns, including extra ones. Null
text is treated as empty but remains null, and all stages accept an empty DataFrame. Documents are never split or
truncated: each is processed in a single task, which needs tens of times the document's size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import decontamination, simhash
from tallygrid.llm.corpus import (
    TOXIC_FROM,
    load_bpe_codec,
    read_corpus_table,
    train_toxicity_model,
)
from tallygrid.llm.secret_scan import SecretScanner
from tallygrid.session import materialize, new_temporary_path
from tallygrid.sources.collection import Collection


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on ``labels``. Identical texts get the same prediction."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Also deduplicates identical rows and blank texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Duplicate rows are either all dropped or all kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Keeps all rows, including duplicates."""
    scanner = SecretScanner(
        Collection(spark, new_temporary_path(spark, "secret-ledger"))
    )
    return scanner.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, as ``(doc_id, n_tokens, ids)``. Empty text yields no tokens."""
    return (
        load_bpe_codec(spark)
        .encode(docs)
        .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
