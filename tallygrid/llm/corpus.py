"""Access to the corpus tables in a data directory, and the toxicity model and vocabulary shared by corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.bpe import BytePairCodec, read_ranks
from tallygrid.llm.pieces import resolve_tokenizer_file
from tallygrid.llm.toxicity import ToxicityModel, fit_toxicity
from tallygrid.sources.tables import table_path

# Keeping a toxic text costs more than dropping a harmless one, so the threshold is set below 0.5.
TOXIC_FROM = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents(doc_id, text, ...)``, ``benchmark(item_id, text)`` or ``labels(doc_id, toxic)``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the deterministic 25% evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def load_bpe_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    return BytePairCodec(
        spark,
        read_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)),
    )
