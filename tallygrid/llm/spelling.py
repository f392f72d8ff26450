"""Group a corpus's spelling variants under their common forms, using Bloom filters to prune candidate edits.

Two words are *neighbours* if their edit distance is 1 (one inserted, deleted or replaced code point). Each word's
edits are probed against broadcast Bloom filters of the vocabulary, one filter per word length. Only the edits that
pass are built as strings and shuffled, and a join with the vocabulary removes the false positives. Bloom filters
have no false negatives, so no pair is lost.

A word has at most one neighbour per edit, regardless of its frequency, so that join has no hot key.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.sql import create_literal_df
from tallygrid.llm.arrays import chunk_slices
from tallygrid.llm.bloom import BloomFilterLayout, BloomFilterSegment
from tallygrid.llm.columns import select_id_and_text
from tallygrid.llm.edits import EncodedWords
from tallygrid.llm.workers import ship_library
from tallygrid.operators.skew import lookup_join
from tallygrid.session import materialize, materialize_with_metrics

# The ASCII letters and the upper quarter of Latin-1.
LETTER = r"[A-Za-z\u00C0-\u00FF]"
# Filters larger than this are broadcast and probed one segment at a time.
MAX_BROADCAST_BYTES = 2**26

_BYTES_PER_CHUNK = 2**18
_EDIT_SCHEMA = "word string, n bigint, place bigint, letter string"


def extract_words(
    docs: DataFrame, min_length: int = 6, letter_pattern: str = LETTER
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` letters, with A-Z lower-cased.

    Null or empty texts yield no words. Duplicate rows and null ids are kept, and other columns are ignored.
    Each text, regardless of length, is processed by a single task that needs about ten times its size in memory.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    words = select_id_and_text(docs).select("doc_id", F.explode(matches).alias("word"))
    word = F.col("word")
    lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", F.when(word.rlike("[A-Z]"), lowercased).otherwise(word)
    )


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return ``(word, n)`` for words with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # Folding the length check into the count predicate evaluates it once per distinct word instead of once per row.
    return counts.filter(
        F.when(F.length("word") >= min_length, F.col("n")) >= min_count
    )


def group_variants(
    vocabulary: DataFrame,
    ratio: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in ``vocabulary(word, n)``.

    ``n_near`` is the word's neighbour count. Its most frequent neighbour, with ties broken by code-point order, is
    its ``form`` if it occurs at least ``ratio`` times as often; otherwise ``form`` and ``form_n`` are null. Following
    forms transitively gives the ``root``, which is the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null or empty word or without a positive count are skipped,
    other columns are ignored, and empty input gives empty output. Time per word is linear in its length.
    """
    if ratio < 2:
        raise ValueError(
            f"a form must be at least twice as common as its variants, not {ratio} times"
        )
    by_word = vocabulary.selectExpr(
        "make_valid_utf8(word) AS word", "bigint(n) AS n"
    ).groupBy("word")
    words = materialize(
        by_word.agg(F.expr("sum(IF(n > 0 AND word != '', n, 0)) AS n")).filter("n > 0")
    )
    pairs = find_similar_word_pairs(words, max_broadcast_bytes)
    edges = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbours = edges.groupBy("word").agg(
        F.expr("count(*) AS n_near"), F.expr("min((-other_n AS lack, other)) AS best")
    )
    has_form = f"-best.lack div {ratio} >= n"
    with_forms = materialize(
        words.join(neighbours, "word", "left").selectExpr(
            "word",
            f"IF({has_form}, best.other, NULL) AS form",
            "n",
            "nvl(n_near, 0) AS n_near",
            f"IF({has_form}, -best.lack, NULL) AS form_n",
        )
    )
    variants = with_forms.filter("form IS NOT NULL")
    canonical = with_forms.filter("form IS NULL")
    with_roots = lookup_join(
        variants, _resolve_root_forms(variants).toDF("form", "root"), ["form"], "left"
    )
    return with_roots.unionByName(canonical, allowMissingColumns=True).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    words: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once per pair of neighbours in ``words(word, n)``. Words must be unique."""
    edited_word = F.expr(
        "overlay(word PLACING letter FROM int(place) + 1 FOR 1) AS other"
    )
    candidates = find_candidate_edits(words, max_broadcast_bytes).select(
        "word", "n", edited_word
    )
    return candidates.join(words.toDF("other", "other_n"), "other").select(
        "word", "n", "other", "other_n"
    )


def find_candidate_edits(
    words: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``(word, n, place, letter)`` for edits that pass the Bloom filters. An empty letter means a deletion.

    Insertions are covered by the other word's deletions, and a letter is replaced only by more frequent ones, so
    common letters produce few edits. The driver collects one count per length and per letter, plus the filters.
    """
    spark = words.sparkSession
    ship_library(spark)
    layout = BloomFilterLayout.for_words(
        dict(words.groupBy(F.length("word")).count().collect())
    )
    letter_counts = (
        words.select(F.explode(F.split("word", "")).alias("letter"))
        .groupBy("letter")
        .count()
        .collect()
    )
    alphabet = np.array(
        [
            ord(letter)
            for letter, _ in sorted(letter_counts, key=lambda x: (-x[1], x[0]))
        ],
        np.uint32,
    )
    edit_dfs = []
    for block_range in layout.stretches(max_broadcast_bytes):
        min_length, max_length = layout.lengths_in(block_range)
        segment = _build_filter_segment(
            words.filter(F.length("word").between(min_length, max_length)),
            layout,
            block_range,
        )
        filters = spark.sparkContext.broadcast(segment)
        probe_words = words.filter(F.length("word").between(min_length, max_length + 1))
        edit_dfs.append(
            materialize(
                probe_words.mapInArrow(
                    partial(_probe_filters, filters=filters, alphabet=alphabet),
                    _EDIT_SCHEMA,
                )
            )
        )
        filters.unpersist()
    return (
        reduce(DataFrame.union, edit_dfs)
        if edit_dfs
        else create_literal_df(spark, [], _EDIT_SCHEMA)
    )


def _iter_word_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, EncodedWords]]:
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["word"]).to_numpy(), _BYTES_PER_CHUNK
        ):
            yield batch[row_slice], EncodedWords(batch["word"][row_slice])


def _build_filter_segment(
    words: DataFrame, layout: BloomFilterLayout, block_range: range
) -> BloomFilterSegment:
    """Build one filter segment. Bits are merged on the executors, so at most one row per block is collected."""

    def locate_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, encoded in _iter_word_chunks(batches):
            blocks, bits = layout.locate(encoded.lengths, encoded.hashes)
            yield pa.record_batch({"block": blocks, "bits": bits.view(np.int64)})

    bitmasks = words.select("word").mapInArrow(locate_bits, "block bigint, bits bigint")
    in_segment = bitmasks.filter(
        F.col("block").between(block_range[0], block_range[-1])
    )
    merged = in_segment.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(len(block_range), "u8")
    blocks[merged["block"].to_numpy() - block_range.start] = (
        merged["bits"].to_numpy().view(np.uint64)
    )
    return BloomFilterSegment(layout, block_range.start, blocks)


def _probe_filters(
    batches: Iterable[pa.RecordBatch],
    filters: Broadcast[BloomFilterSegment],
    alphabet: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for chunk, encoded in _iter_word_chunks(batches):
        for edits in chain([encoded.deletions()], encoded.replacements(alphabet)):
            hits = edits.spots[filters.value.may_hold(edits.lengths, edits.hashes)]
            for hit_slice in chunk_slices(encoded.lengths[encoded.owners[hits]]):
                candidates = chunk.take(encoded.owners[hits[hit_slice]]).append_column(
                    "place", encoded.places[hits[hit_slice]]
                )
                yield candidates.append_column(
                    "letter", pa.repeat(edits.letter, len(candidates))
                )


def _resolve_root_forms(variants: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for the forms that are themselves variants of another form.

    Uses pointer jumping, so each iteration doubles the number of links followed. Counts at least double along
    every link, so six iterations reach any root.
    """
    forms = variants.selectExpr("form AS word").distinct()
    links = variants.selectExpr("word", "form AS root").join(forms, "word", "left_semi")
    links, metrics = materialize_with_metrics(links, moved="count(*)")
    while metrics["moved"]:
        next_links, metrics = materialize_with_metrics(
            lookup_join(links, links.toDF("root", "beyond"), ["root"], "left"),
            moved="count(beyond)",
        )
        links = next_links.selectExpr("word", "nvl(beyond, root) AS root")
    return links
