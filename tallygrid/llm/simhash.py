"""Near-duplicate detection by SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so a group of duplicates takes one index entry regardless of
its size. The search shuffles only ids and fingerprints, never texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import TokenizedTexts, concat_ranges, iter_row_chunks
from tallygrid.llm.columns import row_key, sanitized_text
from tallygrid.llm.gray_index import find_spanning_edges
from tallygrid.llm.workers import ship_library
from tallygrid.operators.graph import find_connected_components
from tallygrid.operators.matrix import CELL_KEY
from tallygrid.operators.skew import lookup_join
from tallygrid.session import materialize

HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs_df``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. See :func:`compute_fingerprints` for the fingerprint; null or blank text has fingerprint 0,
    which is linked like any other. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output. Each text, however long, is
    hashed in linear time by a single task using a few tens of times its size in memory.
    """
    fingerprints_df = _fingerprint_documents(docs_df, shingle_words)
    classes_df = _classes(fingerprints_df, max_distance)
    linked_df = classes_df.filter("group_size > 1")
    component_ids_df = materialize(
        linked_df.groupBy("group_id").agg(
            F.min("first.key.doc_id").alias("component_id")
        )
    )
    components_df = (
        lookup_join(
            linked_df.select("fingerprint", "group_id"), component_ids_df, ["group_id"]
        )
        .select("fingerprint", "component_id")
        .union(
            classes_df.filter("group_size = 1 AND copies > 1").select(
                "fingerprint", "first.key.doc_id"
            )
        )
    )
    joined_df = lookup_join(
        fingerprints_df.select("key.doc_id", "fingerprint"),
        materialize(components_df),
        ["fingerprint"],
        "left",
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "nvl(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row of ``docs_df``, with all its columns, per component of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    classes_df = _classes(_fingerprint_documents(docs_df, shingle_words), max_distance)
    canonical_keys_df = (
        classes_df.groupBy("group_id")
        .agg(F.min("first").alias("first"))
        .select("first.key")
    )
    keyed_df = docs_df.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.join(canonical_keys_df, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in over half of its shingles' XXH64 hashes, as a signed integer.

    ASCII letters are lowercased, and a shingle is ``shingle_words`` words joined by spaces. Duplicate shingles each
    count. A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = words.passages(
        starts, np.minimum(starts + shingle_words, words.first[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _fingerprint_documents(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    ship_library(docs_df.sparkSession)
    texts_df = docs_df.select(row_key().alias("key"), sanitized_text().alias("text"))
    schema = "key struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint"
    return materialize(
        texts_df.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches):
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "fingerprint": compute_fingerprints(chunk["text"], shingle_words),
            }
        )


def _classes(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint with its canonical row key (``first``), row count (``copies``) and component."""
    canonical_key = F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first")
    classes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            canonical_key, F.count("*").alias("copies")
        )
    )
    edges_df = materialize(
        find_spanning_edges(classes_df.select("fingerprint"), max_distance).toDF(
            *CELL_KEY
        )
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "idx", "fingerprint"
    )
    singleton_defaults = {
        "group_id": F.expr("nvl(group_id, fingerprint)"),
        "group_size": F.expr("nvl(group_size, 1)"),
    }
    return materialize(
        classes_df.join(components_df, "fingerprint", "left").withColumns(
            singleton_defaults
        )
    )
