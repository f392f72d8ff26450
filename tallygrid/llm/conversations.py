"""Builds a prefix trie over conversations to find shared turns and count the tokens that prefix sharing would save.

Each turn's text is reduced map-side to a digest and a word count. A prefix's label is a 128-bit cumulative hash
of its turns' digests, so identical prefixes are grouped by a regular aggregation, and partial aggregation reduces a
widely shared first turn to one row per task before the shuffle. Subtree metrics use centroid decomposition
(:mod:`tallygrid.llm.centroids`), so deep tries need no more passes than wide ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import flatten_bytes, text_chunk_slices
from tallygrid.llm.centroids import TASK_NODES, compute_subtree_sums
from tallygrid.llm.workers import ship_library
from tallygrid.operators.ordering import with_position, with_running_aggregates
from tallygrid.operators.skew import lookup_join, materialize_unless_small
from tallygrid.session import materialize

# Labels for conversations with more turns than this are computed across multiple tasks.
_TURNS_PER_RANGE = 2**12
_HALVES = ("high", "low")


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return ``(conv_id, depth, content, n_tokens)`` for each row of ``conversations(conv_id, turn, role, text)``.

    ``depth`` numbers a conversation's turns from 1, ordered by ``turn`` (nulls first) with ties broken by role and
    then text. Each conversation also gets a root row at depth 0 with no text. ``content`` is a digest of role and
    text, and ``n_tokens`` is the text's word count.

    A null role or text is treated as empty, duplicate rows count as separate turns, and rows with a null ``conv_id``
    are dropped. Other columns are ignored. Each text is read in full by a single task, which needs about ten times
    the text's size in memory. A text is shuffled only when it is needed as a tiebreaker.
    """
    ship_library(conversations.sparkSession)
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id"), "turn").alias(
            "slot"
        ),
        F.spark_partition_id().alias("task"),
        *_role_and_text(),
    )
    duplicate_keys = materialize(turns.groupBy("slot").count().filter("count > 1"))
    hashed_turns = lookup_join(turns, duplicate_keys, ["slot"], "left").select(
        "slot.*",
        F.when(F.isnotnull("count"), F.struct("role", "text", "task")).alias("tie"),
        _content_hash(),
        F.arrow_udf(word_counts, "bigint")("text").alias("n_tokens"),
    )
    ranked = materialize(
        with_position(materialize(hashed_turns), ["conv_id", "turn", "tie"]).drop(
            "turn", "tie"
        )
    )
    starts = materialize_unless_small(
        ranked.groupBy("conv_id").agg(F.expr("min(position) - 1 AS start"))
    )
    numbered = lookup_join(ranked, starts, ["conv_id"])
    return numbered.selectExpr(
        "conv_id", "position - start AS depth", "content", "n_tokens"
    ).union(starts.selectExpr("conv_id", "0L", "X''", "0L"))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    A node is keyed by ``conv_id`` (its smallest member id) and ``depth``. ``nodes`` also has ``parent_conv_id``
    (null for the root), ``n_convs`` (member count), ``n_children`` and two subtree sums that include the node
    itself: ``n_leaves`` (leaf count) and ``saved_tokens`` (the sum of ``(n_convs - 1) * n_tokens``).
    ``labels`` maps each node to its binary ``label``, and ``ends`` maps each conversation to its last node's label.
    """

    nodes: DataFrame
    labels: DataFrame
    ends: DataFrame
    turns: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, task_nodes: int = TASK_NODES) -> PrefixTrie:
        """Build the trie from :func:`number_turns` output. A conversation with only a depth-0 row ends at the root.

        Empty input produces no nodes. ``task_nodes`` affects how the work is distributed, but not the result.
        """
        steps = materialize(_build_paths(turns))
        prefixes = materialize(
            steps.groupBy("label", "parent_label", "depth", "n_tokens").agg(
                F.min("path").alias("path"),
                F.count("*").alias("n_convs"),
                F.sum("steps_left").alias("weight"),
            )
        )
        child_counts = prefixes.groupBy(F.col("parent_label").alias("label")).agg(
            F.count("*").alias("n_children")
        )
        parents = prefixes.selectExpr("label AS parent_label", "path AS parent_path")
        edges = lookup_join(prefixes, parents, ["parent_label"], "left").join(
            child_counts, "label", "left"
        )
        forest = edges.select(
            _label(*(_share(half, F.expr("0L"), F.lit(b"")) for half in _HALVES)).alias(
                "tree"
            ),
            "weight",
            "path",
            "depth",
            "parent_path",
            "n_convs",
            F.expr("nvl(n_children, 0) AS n_children"),
            F.expr("nvl2(n_children, 0L, 1L) AS n_leaves"),
            F.expr("(n_convs - 1) * n_tokens AS saved_tokens"),
        )
        subtree_sums = compute_subtree_sums(
            materialize(forest), steps, ["n_leaves", "saved_tokens"], task_nodes
        )
        return cls(
            nodes=subtree_sums.withColumnsRenamed(
                {"path": "conv_id", "parent_path": "parent_conv_id"}
            ),
            labels=prefixes.selectExpr("path AS conv_id", "depth", "label"),
            ends=steps.filter("steps_left = 1").selectExpr("path AS conv_id", "label"),
            turns=turns,
        )

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of each node's last turn. Both are null for the root."""
        texts = (
            conversations.select(*_role_and_text())
            .select("*", _content_hash())
            .dropDuplicates(["content"])
        )
        nodes_with_digests = self.nodes.join(
            self.turns.select("conv_id", "depth", "content"), ["conv_id", "depth"]
        )
        return lookup_join(
            nodes_with_digests, texts, ["content"], "left", costly=True
        ).drop("content")


def word_counts(texts: pa.Array) -> pa.Array:
    """Count the words in each text, delimited by ASCII whitespace. ``texts`` must not contain nulls.

    Counting the bytes that start a word avoids allocating a string per word, as a regular expression would.
    """
    counts = np.zeros(len(texts), np.int64)
    for chunk in text_chunk_slices(texts):
        data, offsets = flatten_bytes(texts[chunk])
        is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        follows_boundary = np.concatenate([[True], is_whitespace])
        follows_boundary[offsets] = True
        counts[chunk] = np.diff(
            np.searchsorted(
                np.flatnonzero(follows_boundary[:-1] & ~is_whitespace), offsets
            )
        )
    return pa.array(counts)


def _role_and_text() -> list[Column]:
    return [
        F.expr(f"nvl(make_valid_utf8(string({name})), '') AS {name}")
        for name in ("role", "text")
    ]


def _content_hash() -> Column:
    return F.expr(
        "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS content"
    )


def _share(half: str, depth: Column, content: Column) -> Column:
    """Return the 64-bit hash that a turn contributes to one half of each prefix label from its depth onward."""
    return F.xxhash64(F.lit(half), depth, content)


def _label(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low))))


def _build_paths(turns: DataFrame) -> DataFrame:
    """Return each conversation's path from the root as ``(path, depth, n_tokens, label, parent_label, steps_left)``.

    Summing ``steps_left`` over a node's members counts the steps in its subtree, giving its weight without a traversal.
    """
    steps = turns.selectExpr(
        "conv_id AS path", "bigint(depth) AS depth", "content", "n_tokens"
    )
    lengths = materialize(steps.groupBy("path").agg(F.max("depth").alias("length")))
    turn_hashes = lookup_join(steps, lengths, ["path"]).select(
        "path",
        "depth",
        "n_tokens",
        F.expr("length - depth + 1 AS steps_left"),
        *(
            _share(half, F.col("depth"), F.col("content")).alias(f"own_{half}")
            for half in _HALVES
        ),
    )
    xor_aggs = {half: ("bit_xor", f"own_{half}") for half in _HALVES}
    prefix_hashes = with_running_aggregates(
        turn_hashes,
        ["path"],
        "depth",
        F.expr(f"depth div {_TURNS_PER_RANGE}"),
        **xor_aggs,
    )
    return prefix_hashes.select(
        "path",
        "depth",
        "n_tokens",
        _label(*(F.expr(f"nvl({half}, 0) ^ own_{half}") for half in _HALVES)).alias(
            "label"
        ),
        _label(*map(F.col, _HALVES)).alias("parent_label"),
        "steps_left",
    )
