"""Substring deduplication with prefix-partitioned suffix trees (after Mansour et al., 2011).

1. Count suffixes by prefix. A prefix with too many suffixes for a task's memory is *overfull* and is
   split into longer ones, so prefixes are short for rare words and long for common phrases.
2. Shuffle each suffix to its prefix's group, where a task builds the group's subtree over the actual words.
   The subtree's deep internal nodes are the maximal repeats.
3. Join the repeats back to their documents and remove them.

The trees are sparse: they hold one suffix per anchor (see :class:`AnchoredWindows`). This finds every repeat at
least a window long while shuffling three copies of the text. Using all suffixes would take one per word of a window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import (
    TokenizedTexts,
    byte_slices,
    list_offsets,
    lengths_to_offsets,
    iter_row_chunks,
    run_offsets,
)
from tallygrid.llm.columns import select_id_and_text
from tallygrid.llm.suffix_routing import (
    PLACE,
    RoutingPlan,
    SuffixBatch,
    iter_bundle_groups,
)
from tallygrid.llm.suffix_trees import (
    AnchoredWindows,
    find_maximal_repeats,
    prefix_lengths,
)
from tallygrid.llm.workers import ship_library
from tallygrid.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Maximum number of prefixes in the broadcast plan, at eight bytes each.
MAX_OVERFULL = 2**20

# Group sizes are estimated from a hash-based sample of about this many suffixes per group.
_PROBES_PER_GROUP = 128
_REPEATS = "id_key bigint, text_key int, start int, end int"
_TRIMMED = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class PrefixPlan:
    """Assigns each suffix to a group by its shortest prefix, among ``lengths``, that is not ``overfull``."""

    window: int
    groups: int
    lengths: list[int]
    overfull: np.ndarray

    def groups_of(self, windows: AnchoredWindows) -> np.ndarray:
        """Return the group id of each window, or -1 if the entire window is overfull.

        Such a window is a deep node above all subtrees. Its fingerprint identifies it as a repeat, so
        its words need not be shuffled, however many copies there are.
        """
        group_ids = np.empty(len(windows.starts), np.int64)
        pending = np.arange(len(windows.starts))
        for length in self.lengths:
            prefixes = windows.prefixes(pending, length)
            group_ids[pending] = (prefixes >> 16) % self.groups
            if not len(self.overfull):
                return group_ids
            pending = pending[
                self.overfull.take(
                    np.searchsorted(self.overfull, prefixes), mode="clip"
                )
                == prefixes
            ]
        group_ids[pending] = -1
        return group_ids


def remove_repeats(
    docs: DataFrame, window: int = 35, group_suffixes: int = 2**15
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in ``docs``.

    Returns ``(doc_id, text, n_words, n_removed, removed)`` for each input row: the remaining words joined by
    spaces, and the removed spans as word positions with exclusive ends. All occurrences are removed, including
    the first. A group has about ``group_suffixes`` suffixes, which affects memory use but not the result.

    A null text has no words. Duplicate rows count as repeats, null ids are kept, other columns are ignored,
    and empty input gives empty output. Each text, regardless of length, is read by a single task that needs
    tens of times its size in memory; its suffixes are then distributed like any others.
    """
    spark = docs.sparkSession
    keyed_docs = with_row_keys(docs)
    ship_library(spark)
    plan = plan_prefixes(keyed_docs, window, group_suffixes)
    routing_plan = RoutingPlan.of(
        plan.groups, group_suffixes, get_shuffle_partitions(spark)
    )

    def find_bundle_repeats(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_group_repeats(group_id, suffixes, window)
            for group_id, suffixes in iter_bundle_groups(blocks)
        )

    repeats = materialize(
        routing_plan.deliver(
            keyed_docs, partial(_iter_suffixes, plan=spark.sparkContext.broadcast(plan))
        )
        .groupBy("address")
        .applyInArrow(find_bundle_repeats, _REPEATS)
        .groupBy("id_key", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )
    return keyed_docs.join(repeats, ["id_key", "text_key"], "left").mapInArrow(
        _strip_repeats, _TRIMMED
    )


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Select ids and texts and add join keys that match repeats to rows even if ids are null or duplicated."""
    return select_id_and_text(docs).selectExpr(
        "*", "nvl(doc_id, 0) AS id_key", "hash(text) AS text_key"
    )


def plan_prefixes(
    keyed_docs: DataFrame, window: int, group_suffixes: int
) -> PrefixPlan:
    """Find the overfull prefixes, those with over half a group's suffixes, in one pass over all texts.

    If there are more than ``MAX_OVERFULL``, the minimum prefix length is raised so the short ones can be dropped.
    """
    stride = max(group_suffixes // _PROBES_PER_GROUP, 1)
    samples = keyed_docs.mapInArrow(
        partial(_sample_prefixes, window=window, stride=stride),
        "length int, prefix bigint",
    )
    counts = samples.groupBy("length", "prefix").count()
    counts, metrics = materialize_with_metrics(
        counts, total="sum(IF(length = 1, count, 0))"
    )
    n_samples = metrics["total"] or 0
    n_groups = max(
        n_samples * stride // group_suffixes + 1,
        get_shuffle_partitions(keyed_docs.sparkSession),
    )
    overfull = counts.filter(F.col("count") > max(n_samples / n_groups / 2, 1))

    lengths, counts_by_length = prefix_lengths(window), dict(
        overfull.groupBy("length").count().collect()
    )
    while (
        len(lengths) > 1
        and sum(counts_by_length.get(length, 0) for length in lengths) > MAX_OVERFULL
    ):
        lengths = lengths[1:]
    top_prefixes = (
        overfull.filter(F.col("length") >= lengths[0])
        .orderBy(F.desc("count"))
        .limit(MAX_OVERFULL)
    )
    return PrefixPlan(
        window,
        n_groups,
        lengths,
        np.sort(top_prefixes.select("prefix").toArrow()["prefix"].to_numpy()),
    )


def _sample_prefixes(
    batches: Iterable[pa.RecordBatch], window: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield the prefixes of the suffixes at every ``stride``-th word, starting from a hashed offset in each text."""
    for chunk in iter_row_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        windows = AnchoredWindows(words, window)
        offsets = (
            chunk["id_key"].to_numpy() % stride
            + chunk["text_key"].to_numpy()
            - words.first[:-1]
        )
        sampled = np.flatnonzero(
            (windows.anchors + np.repeat(offsets, words.counts)[windows.anchors])
            % stride
            == 0
        )
        first_per_anchor = sampled[run_offsets(windows.anchors[sampled])[:-1]]
        for length in prefix_lengths(window):
            prefixes = windows.prefixes(
                sampled if length == window else first_per_anchor, length
            )
            yield pa.record_batch(
                {"length": np.full(len(prefixes), length, np.int32), "prefix": prefixes}
            )


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], plan: Broadcast[PrefixPlan]
) -> Iterator[SuffixBatch]:
    return (
        _extract_suffixes(chunk, plan.value, TaskContext.get().partitionId())
        for chunk in iter_row_chunks(batches)
    )


def _extract_suffixes(
    chunk: pa.RecordBatch, plan: PrefixPlan, partition_id: int
) -> SuffixBatch:
    """Return the location and words of each run of windows that share an anchor and a group.

    Overfull windows need not be co-located, so they go to one negative group per ``partition_id``, without words.
    """
    words = TokenizedTexts.of(chunk["text"])
    windows = AnchoredWindows(words, plan.window)
    group_ids = plan.groups_of(windows)
    runs = run_offsets(windows.anchors, group_ids)
    starts = windows.starts[runs[:-1]]
    ends = windows.starts[runs[1:] - 1] + plan.window
    rows = np.searchsorted(words.first, starts, side="right") - 1
    is_overfull = group_ids[runs[:-1]] < 0
    locations = np.empty(len(starts), PLACE)
    locations["id_key"], locations["text_key"] = (
        chunk["id_key"].to_numpy()[rows],
        chunk["text_key"].to_numpy()[rows],
    )
    locations["group"] = np.where(is_overfull, -1 - partition_id, group_ids[runs[:-1]])
    locations["start"], locations["length"] = starts - words.first[rows], ends - starts
    locations["lead"] = windows.anchors[runs[:-1]] - starts
    return SuffixBatch(
        locations,
        pa.array(
            words.passages(starts, ends), pa.large_binary(), mask=is_overfull
        ).fill_null(b""),
    )


def _find_group_repeats(
    group_id: int, suffixes: SuffixBatch, window: int
) -> pa.RecordBatch:
    """Return the repeats among one group's suffixes, as word positions in their documents."""
    locations = suffixes.places
    if group_id < 0:
        starts, ends = 0, locations["length"]
    else:
        indices, starts, ends = find_maximal_repeats(
            TokenizedTexts.of(suffixes.contexts), locations["lead"], window
        )
        locations = locations[indices]
    keys = {
        name: np.ascontiguousarray(locations[name]) for name in ("id_key", "text_key")
    }
    bounds = {
        "start": np.int32(locations["start"] + starts),
        "end": np.int32(locations["start"] + ends),
    }
    return pa.record_batch(keys | bounds)


def _strip_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        is_repeat = _repeat_mask(words, chunk["repeats"])
        widths = np.diff(words.bounds)
        cleaned_texts = byte_slices(
            words.data[np.repeat(~is_repeat, widths)],
            lengths_to_offsets(widths * ~is_repeat)[words.first],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.ascii_rtrim(cleaned_texts.cast(pa.string()), " "),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(is_repeat)[words.first]),
                "removed": _extract_covered_spans(words, is_repeat),
            }
        )


def _repeat_mask(words: TokenizedTexts, repeats: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words covered by their text's ``repeats``, which may overlap."""
    text_starts = np.repeat(words.first[:-1], np.diff(list_offsets(repeats)))
    start_counts, end_counts = (
        np.bincount(text_starts + bound.to_numpy(), minlength=words.first[-1] + 1)
        for bound in repeats.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _extract_covered_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    """Return each text's maximal spans of words for which ``mask`` is true."""
    text_starts = np.repeat(words.first[:-1], words.counts)
    runs = run_offsets(mask, text_starts)
    starts = runs[:-1][mask[runs[:-1]]]
    ends = runs[1:][mask[runs[:-1]]]
    bounds = [
        (bound - text_starts[starts]).astype(np.int32) for bound in (starts, ends)
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.first),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
