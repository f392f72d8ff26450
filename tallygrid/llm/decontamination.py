"""Finds benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of the short word runs inside any window, only the one with the lowest hash is kept as a fingerprint. Equal
windows keep the same run, so every occurrence of a benchmark window shares a fingerprint with it, although
most runs are never looked up. Each hit is extended to whole windows, which are compared word for word.

Everything is a built-in expression. Texts are not shuffled as long as the benchmark can be broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.sql import let
from tallygrid.llm.columns import (
    packed_ngram_hashes,
    mark_hash,
    unpack_position,
    positions,
    row_key,
    sanitized_text,
    exclude_keys,
)
from tallygrid.operators.skew import get_broadcast_threshold, spread_join
from tallygrid.session import materialize_with_metrics

# A word is a run of ASCII letters, digits and characters beyond ASCII.
SEPARATOR_PATTERN = r"[\p{ASCII}&&\P{Alnum}]"
NGRAM_SIZE = 4
# A benchmark whose windows take more bytes than this is joined by a shuffle, as any is with broadcasts off.
MAX_BROADCAST_BYTES = 2**27

_ROW_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``(doc_id, n_words, n_hit, hit_words, item_ids)`` for each row of ``docs`` against ``benchmark(item_id, text)``.

    A to Z are lower-cased. Any ``window`` consecutive words of an item form a window, and so does a whole
    shorter item. ``hit_words`` are the positions of the words inside an occurrence of a window, and
    ``item_ids`` are the items whose windows occur; both are sorted.

    A null text has no words, and an item without words matches nothing. An item with a null id hits words
    but is not listed. Repeated rows of ``docs`` are repeated in the result, while repeated items count once.
    Other columns are ignored, and either table may be empty. A text of any length is searched whole, in linear
    time, by one task that holds it some tens of times over.
    """
    hits = _find_window_matches(docs, benchmark, window, max_broadcast_bytes).groupBy(
        "key"
    )
    per_doc = hits.agg(
        F.expr("collect_set(struct(start, width)) AS spans"),
        F.expr("collect_set(item_id) AS items"),
    )
    covered = "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.start + span.width - 1))))"
    per_doc = per_doc.selectExpr(
        "key", f"sort_array({covered}) AS hit_words", "sort_array(items) AS item_ids"
    )
    sizes = docs.select(
        row_key().alias("key"), F.size(_split(sanitized_text())).alias("n_words")
    )
    return sizes.join(per_doc, "key", "left").selectExpr(
        "key.doc_id",
        "bigint(n_words) AS n_words",
        "bigint(nvl(array_size(hit_words), 0)) AS n_hit",
        "nvl(hit_words, array()) AS hit_words",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`find_contamination` hits no word."""
    return exclude_keys(
        docs,
        _find_window_matches(docs, benchmark, window, MAX_BROADCAST_BYTES)
        .select("key")
        .distinct(),
    )


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATOR_PATTERN), "")


def _tokenize() -> Column:
    return _split(
        F.translate(sanitized_text(), string.ascii_uppercase, string.ascii_lowercase)
    )


def _window_min_hashes(words: Column, width: int) -> Column:
    """For each window of ``width`` words, the mark of its fingerprint."""
    gram = min(NGRAM_SIZE, width)
    choices = width - gram + 1

    def lowest(marks: Column) -> Column:
        starts = positions(F.size(marks) - choices + 1)
        return F.transform(
            starts,
            lambda start: F.least(*(marks[start + step] for step in range(choices))),
        )

    return (
        let(packed_ngram_hashes(words, gram), lowest)
        if choices > 1
        else packed_ngram_hashes(words, gram)
    )


def _build_benchmark_windows(items: DataFrame, span: int) -> DataFrame:
    """``(item_id, width, gram, fingerprint, lead, passage)`` per window; ``lead`` words come before its fingerprint.

    The fingerprint is that of the window's first ``span`` words. An item that is shorter than a word run
    has its longest word instead, which is likely to be its rarest.
    """
    words, width = F.col("words"), F.col("width")
    lengths = F.transform(words, lambda word: F.octet_length(word))
    longest = F.slice(
        packed_ngram_hashes(words, 1),
        F.array_position(lengths, F.array_max(lengths)).cast("int"),
        1,
    )
    marks = F.when(width < span, longest).otherwise(
        F.slice(_window_min_hashes(words, span), 1, F.size(words) - width + 1)
    )
    return items.select("*", F.posexplode(marks).alias("start", "mark")).select(
        "item_id",
        "width",
        F.when(width < span, 1).otherwise(min(NGRAM_SIZE, span)).alias("gram"),
        mark_hash(F.col("mark")).alias("fingerprint"),
        (unpack_position(F.col("mark")) - F.col("start")).alias("lead"),
        F.array_join(F.slice(words, F.col("start") + 1, width), " ").alias("passage"),
    )


def _compute_doc_fingerprints(
    docs: DataFrame, spans: Sequence[int], window: int
) -> DataFrame:
    """``(key, gram, fingerprint, at, first, nearby)``: the fingerprints of ``docs`` for runs of each of ``spans``.

    A fingerprint starts at word ``at``. ``nearby`` are the words from ``first`` on that its windows can reach.
    """
    words = F.col("words")

    def winnowed(span: int) -> Column:
        marks = (
            F.array_distinct(_window_min_hashes(words, span))
            if span > NGRAM_SIZE
            else packed_ngram_hashes(words, span)
        )
        return F.struct(
            F.lit(min(NGRAM_SIZE, span)).alias("gram"), marks.alias("marks")
        )

    return (
        docs.select(
            F.inline(
                F.array(F.struct(row_key().alias("key"), _tokenize().alias("words")))
            )
        )
        .select("key", words, F.inline(F.array(*map(winnowed, spans))))
        .select("key", words, "gram", F.explode("marks").alias("mark"))
        .withColumns(
            {
                "fingerprint": mark_hash(F.col("mark")),
                "at": unpack_position(F.col("mark")),
            }
        )
        .withColumn("first", F.expr(f"greatest(at - {window - 1}, 0)"))
        .withColumn("nearby", F.expr(f"slice(words, first + 1, at + {window} - first)"))
        .drop("words", "mark")
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """``(key, start, width, item_id)``: every place at which a window of an item occurs in a document.

    One winnowing, for the narrowest window that holds a word run, serves all wider windows too.
    """
    items = benchmark.select("item_id", F.explode(F.array(_tokenize())).alias("words"))
    items, widths = materialize_with_metrics(
        items.withColumn("width", F.least(F.size("words"), F.lit(window))).filter(
            "width > 0"
        ),
        span=f"nvl(min(IF(width >= {NGRAM_SIZE}, width, NULL)), {window})",
        least=f"nvl(min(width), {window})",
    )
    windows, figures = materialize_with_metrics(
        _build_benchmark_windows(items, widths["span"]).distinct(),
        size=f"sum(octet_length(concat_ws(' ', passage, string(item_id))) + {_ROW_OVERHEAD_BYTES}L)",
    )

    def meet(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
        is_small = (
            get_broadcast_threshold(docs.sparkSession) >= 0
            and (figures["size"] or 0) <= max_broadcast_bytes
        )
        return (
            rows.join(F.broadcast(table), on)
            if is_small
            else spread_join(rows, table, on)
        )

    spans = (
        [widths["span"]] if widths["least"] == widths["span"] else [widths["span"], 1]
    )
    reaches = windows.groupBy("gram", "fingerprint").agg(
        F.collect_set(F.struct("lead", "width")).alias("reaches")
    )
    extended = (
        meet(
            _compute_doc_fingerprints(docs, spans, window),
            reaches,
            ["gram", "fingerprint"],
        )
        .select("*", F.inline("reaches"))
        .withColumn("start", F.expr("at - lead"))
        .filter("start >= 0")
        .withColumn(
            "passage",
            F.expr(
                "array_join(slice(nearby, greatest(start - first, 0) + 1, width), ' ')"
            ),
        )
        .select("key", "start", "width", "passage")
    )
    return meet(
        extended, windows.select("width", "passage", "item_id"), ["width", "passage"]
    ).drop("passage")
