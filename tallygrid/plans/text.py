"""Jobs that count and rank the words in text files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators import text
from tallygrid.session import run_in_parallel
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.tables import read_table
from tallygrid.sources.text_files import read_lines

log = logging.getLogger(__name__)


def report_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, character count and ten most frequent words for a directory of UTF-8 text files."""
    return text.build_text_report(read_lines(spark, folder))


def store_word_ranking(lines: DataFrame, target: Collection) -> DataFrame:
    """Overwrite ``target`` with the full word frequency ranking, with files and rows sorted by rank."""
    target.replace(text.rank_words(lines))
    return target.read()


def store_word_matrix(lines: DataFrame, target: Collection) -> DataFrame:
    """Overwrite ``target`` with the document-term matrix and its shape, and write the labels to sibling collections."""
    cells, files, words = text.build_document_term_matrix(lines)
    row_labels = target.sibling("row-labels")
    col_labels = target.sibling("column-labels")
    size_metric = {"size": "count(*)"}
    staged_matrix, staged_rows, staged_cols = run_in_parallel(
        target.spark,
        lambda: target.stage(cells),
        lambda: row_labels.stage(files, figures=size_metric),
        lambda: col_labels.stage(words, figures=size_metric),
    )
    row_labels.commit(staged_rows)
    col_labels.commit(staged_cols)
    target.commit(
        staged_matrix,
        n_rows=staged_rows.figures["size"],
        n_cols=staged_cols.figures["size"],
    )
    log.info(
        "%s: %d files x %d words",
        target.path,
        staged_rows.figures["size"],
        staged_cols.figures["size"],
    )
    return target.read()


def word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word with its count and global frequency rank."""
    return store_word_ranking(
        read_table(spark, data_dir, "text_lines"),
        Store.scratch(spark).collection("word-ranking"),
    )


def text_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, character and word statistics for each text file."""
    return text.compute_file_stats(read_table(spark, data_dir, "text_lines"))


def word_file_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return per-file word counts as a sparse matrix that multiplication jobs can use as an operand."""
    return store_word_matrix(
        read_table(spark, data_dir, "text_lines"),
        Store.scratch(spark).collection("word-matrix"),
    )


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs that co-occur in at least 0.1% of all lines."""
    return text.find_frequent_pairs(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words that make up at least 0.1% of the text) without counting the full vocabulary."""
    return text.find_heavy_hitters(read_table(spark, data_dir, "text_lines"))
