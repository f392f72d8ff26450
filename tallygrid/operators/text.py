"""Line, character and word statistics of text given as ``(file_id, line_text)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.text import has_word, words
from tallygrid.operators.ordering import get_top_n, with_position
from tallygrid.operators.skew import (
    group_by_partition_bucket,
    lookup_join,
    choose_partition_count,
)
from tallygrid.session import materialize, materialize_with_metrics, run_in_parallel

# Lines with more than this many frequent words are sliced and repartitioned before pair generation.
_SLICE_WORDS = 64


def tokenize(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one ``(*keep_cols, word)`` row per word occurrence."""
    return lines.select(*keep_cols, F.explode(words("line_text")).alias("word"))


def word_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count word occurrences, returning ``(*group_cols, word, count)``. Supports streaming input."""
    return tokenize(lines, *group_cols).groupBy(*group_cols, "word").count()


def compute_text_stats(lines: DataFrame) -> DataFrame:
    """Return one row with the line count (``lines``) and the total length in code points (``chars``)."""
    return lines.selectExpr(
        "count(*) AS lines", "nvl(sum(length(line_text)), 0) AS chars"
    )


def get_top_words(lines: DataFrame, count: int = 10) -> DataFrame:
    return get_top_n(word_counts(lines), [F.desc("count"), "word"], count)


def build_text_report(lines: DataFrame, count: int = 10) -> DataFrame:
    """Report the line count, character count and most frequent words as ``(metric, position, word, count)``."""
    totals = compute_text_stats(lines).unpivot(
        [], ["lines", "chars"], "metric", "count"
    )
    top_words = get_top_words(lines, count).selectExpr(
        "'word' AS metric", "position", "word", "count"
    )
    return totals.selectExpr(
        "metric", "0 AS position", "string(NULL) AS word", "count"
    ).union(top_words)


def rank_words(lines: DataFrame) -> DataFrame:
    """Rank the whole vocabulary by descending frequency, returning ``(word, count, position)``."""
    return with_position(word_counts(lines), [F.desc("count"), "word"])


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute line, character and word statistics per file, including its most frequent word."""
    line_stats = lines.groupBy("file_id").agg(
        F.expr("count(*) AS line_count"),
        F.count_if(~has_word("line_text")).alias("blank_lines"),
        F.expr("sum(length(line_text)) AS char_count"),
        F.expr("bigint(max(length(line_text))) AS longest_line"),
    )
    word_stats = (
        word_counts(lines, "file_id")
        .groupBy("file_id")
        .agg(
            F.expr("sum(count) AS words"),
            F.expr("count(*) AS kinds"),
            F.expr("min(struct(-count, word)).word AS top_word"),
        )
    )
    return line_stats.join(word_stats, "file_id", "left").selectExpr(
        *line_stats.columns,
        "nvl(words, 0) AS word_count",
        "nvl(kinds, 0) AS distinct_words",
        "top_word",
    )


def build_document_term_matrix(
    lines: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build a sparse matrix of word counts per file and return its labelled cells, row labels and column labels.

    Files and words are numbered from 1 in ascending order; a file without words still gets a row number.
    """
    counts = materialize(word_counts(lines, "file_id"))
    files, vocabulary = run_in_parallel(
        lines.sparkSession,
        lambda: with_position(
            lines.select("file_id").distinct(), ["file_id"], "row_no"
        ),
        lambda: with_position(counts.select("word").distinct(), ["word"], "col_no"),
    )
    cells = lookup_join(
        lookup_join(counts, files, ["file_id"]), vocabulary, ["word"], costly=True
    )
    return (
        cells.selectExpr("row_no", "col_no", "count AS val", "file_id", "word"),
        files,
        vocabulary,
    )


def find_frequent_pairs(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``(left_word, right_word, line_count)`` for pairs in at least two lines and ``1 / one_in`` of all lines.

    By the Apriori property (Agrawal and Srikant, 1994), a pair is no more frequent than either word, so only
    frequent words are paired; their number is at most ``one_in`` times the average word count per line.
    The input is scanned once. Lines are deduplicated before pairing, and long lines are sliced across tasks.
    """
    distinct_lines = lines.groupBy("line_text").count()
    distinct_words = F.array_distinct(words("line_text")).alias("words")
    word_sets, metrics = materialize_with_metrics(
        distinct_lines.select(
            F.monotonically_increasing_id().alias("line"), "count", distinct_words
        ),
        lines="nvl(sum(count), 0)",
    )
    min_support = max(2, -(-metrics["lines"] // one_in))
    occurrences = word_sets.selectExpr("line", "count", "explode(words) AS word")
    frequent_words = materialize(
        occurrences.groupBy("word")
        .agg(F.sum("count").alias("lines"))
        .filter(f"lines >= {min_support}")
    )
    grouped = lookup_join(occurrences, frequent_words.select("word"), ["word"]).groupBy(
        "line", "count"
    )
    pruned_lines = materialize(
        grouped.agg(F.expr("sort_array(collect_list(word)) AS words")).drop("line")
    )

    short_lines, long_lines = (
        pruned_lines.filter(f"size(words) {op} {_SLICE_WORDS}") for op in ("<=", ">")
    )
    slices = long_lines.selectExpr(
        "*", f"explode(sequence(0, size(words), {_SLICE_WORDS})) AS start"
    )
    repartitioned = slices.repartition(choose_partition_count(lines), "words", "start")
    pairs = (
        short_lines.selectExpr("*", "0 AS start", "words AS lefts")
        .union(
            repartitioned.selectExpr("*", f"slice(words, start + 1, {_SLICE_WORDS})")
        )
        .selectExpr("*", "posexplode_outer(lefts) AS (place, left_word)")
        .selectExpr(
            "left_word",
            "explode(slice(words, start + place + 2, size(words))) AS right_word",
            "count",
        )
    )
    pair_counts = pairs.groupBy("left_word", "right_word").agg(
        F.expr("sum(count) AS line_count")
    )
    return pair_counts.filter(f"line_count >= {min_support}")


def find_heavy_hitters(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``(word, count_estimate, total_words)`` for every word with at least ``1 / one_in`` of all occurrences.

    A single pass builds a fixed-size frequent-items sketch per task, and the sketches are merged in two
    stages. Estimates never undercount, and they overcount by less than a third of the reporting threshold.
    """
    max_items_tracked = 12 * one_in
    sketches = group_by_partition_bucket(tokenize(lines)).agg(
        F.expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS words"),
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(words) AS total_words"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total_words"
    )
    return estimates.filter(f"count * {one_in} >= total_words").selectExpr(
        "item AS word", "count AS count_estimate", "total_words"
    )
