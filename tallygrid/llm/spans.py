"""Find and redact text spans with built-in Spark expressions. Offsets are in code points, and ends are exclusive."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrid.functions.sql import let
from tallygrid.llm.columns import positions, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

# Scores a match given the text before and after it, up to the adjacent matches. A null score drops the match.
Scorer = Callable[[Column, Column, Column], Column]

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_scored_matches(
    text: Column, kind: str, pattern: str, scorer: Scorer, condition: Column
) -> Column:
    """Score the leftmost non-overlapping matches of ``pattern`` for :func:`located`; return null if there are none.

    The pattern is evaluated only where ``condition`` is true, and it must not match the empty string.
    """

    def build_result(matches: Column, gaps: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            matches.alias("matches"),
            gaps.alias("gaps"),
            F.transform(
                matches,
                lambda match, i: scorer(match, gaps[i], gaps[i + 1]).cast("double"),
            ).alias("scores"),
        )

    def build_result_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: build_result(matches, gaps)),
        )

    return F.when(
        condition,
        let(F.regexp_extract_all(text, F.lit(pattern), 0), build_result_if_matched),
    )


def located(search_results: Sequence[Column]) -> Column:
    """Convert :func:`find_scored_matches` results to a single array of spans, dropping matches with a null score.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the matches and gaps.
    """

    def to_spans(result: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                result["kind"],
                end - F.length(result["matches"][i]),
                end,
                result["scores"][i],
            )

        lengths = F.transform(
            result["matches"],
            lambda match, i: F.length(result["gaps"][i]) + F.length(match),
        )
        return F.transform(prefix_scan(lengths, operator.add), build_span)

    spans = F.flatten(
        F.transform(F.array_compact(F.array(*search_results)), to_spans)
    ).cast(SPANS_TYPE)
    return F.filter(spans, lambda span: span["score"].isNotNull())


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort ``spans`` by start offset, breaking ties by the order of ``kinds``."""

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(list(kinds)), span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    ``spans`` must be sorted by start offset. Overlapping spans are merged into one placeholder with the first span's
    kind. The text is sliced as fixed-width UTF-32, so seeking to an offset does not require a scan.
    """

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def build_segment(i: Column) -> Column:
            span = F.get(spans, i)
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap_length = (
                F.coalesce(span["start"] * 4, F.length(utf32_bytes)) - start * 4
            )
            gap_bytes = F.substring(
                utf32_bytes, (start * 4 + 1).cast("int"), gap_length.cast("int")
            )
            placeholder = F.when(
                gap_length >= 0, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            )
            return F.concat_ws(
                "",
                F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), gap_bytes), "UTF-32"),
                placeholder,
            )

        return F.array_join(
            F.transform(positions(F.size(spans) + 1), build_segment), ""
        )

    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    running_max_ends = prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))
    redacted = let(
        encoded,
        lambda utf32_bytes: let(
            running_max_ends, lambda ends: build_redacted_text(utf32_bytes, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
