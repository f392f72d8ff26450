"""Line- and document-level quality filtering using built-in Spark expressions, without a shuffle.

Line-level rules run first, and failing lines are removed. A document is then rejected if too much of its
text was removed, or if the original text was too short or too repetitive. The rules follow
those published for C4 (Raffel et al., 2020), Gopher (Rae et al., 2021) and RefinedWeb (Penedo et al., 2023).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.sql import let
from tallygrid.llm.columns import (
    packed_ngram_hashes,
    select_id_and_text,
    mark_hash,
    unpack_position,
)

# In Java regexes, whitespace is the space plus the five control characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Terminal punctuation, including any closing quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|\z)|[。！？]"""
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•](?=\s|\z)"
# Link and button labels matched against whole lines, in English, German, French and Spanish.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "share this",
    "startseite",
    "menü",
    "suche",
    "anmelden",
    "nächste seite",
    "vorherige seite",
    "weiterlesen",
    "nach oben",
    "accueil",
    "rechercher",
    "se connecter",
    "page suivante",
    "page précédente",
    "lire la suite",
    "haut de page",
    "inicio",
    "menú",
    "buscar",
    "iniciar sesión",
    "página siguiente",
    "página anterior",
    "leer más",
    "volver arriba",
)
# Phrases from legal notices, consent banners and placeholder text, in the same languages.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "enable javascript",
    "our newsletter",
    "alle rechte vorbehalten",
    "lizenziert unter",
    "nutzungsbedingungen",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "sous licence",
    "mentions légales",
    "politique de confidentialité",
    "utilise des cookies",
    "todos los derechos reservados",
    "bajo licencia",
    "aviso legal",
    "política de privacidad",
    "utiliza cookies",
    "lorem ipsum",
    "dolor sit amet",
)
# Language-independent signals: a copyright mark with a year, a web or mailto link, and a licence name.
COPYRIGHT_PATTERN = (
    r"(?i)(?:©|\(c\)|copyright) *+(?:19|20)[0-9]{2}\b|©[^©]{1,40}\b(?:19|20)[0-9]{2}\b"
)
LINK_PATTERN = r"(?:https?://|www\.|mailto:)\S++"
LICENCE_PATTERN = (
    r"\b(?:(?:MIT|BSD|Apache|Public)[ -](?i:licen[cs]e|lizenz)|(?i:licence|licencia) (?:MIT|BSD|Apache)"
    r"|[AL]?GPL|CC[ -]BY|CC0)"
)
# The weight of each boilerplate signal. A line is removed if its total reaches ``min_boilerplate_weight``.
BOILERPLATE_WEIGHTS = {
    "copyright": 3,
    "mostly_links": 3,
    "only_phrases": 3,
    "repeated": 2,
    "licence": 2,
    "at_edge": 1,
    "phrase": 1,
    "second_phrase": 1,
}
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules, followed by those for the document-level rules.

    A line's boilerplate score is the sum of the ``BOILERPLATE_WEIGHTS`` of its signals. ``at_edge`` applies to the
    first and last ``edge_lines`` lines. ``mostly_links`` and ``only_phrases`` apply when links or phrases cover the
    given percentage of the line. A listed phrase inside a sentence is not enough on its own to remove a line.
    """

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    max_menu_entry_chars: int = 30
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    min_boilerplate_weight: int = 3
    edge_lines: int = 2
    link_percent: int = 50
    phrase_percent: int = 75
    max_symbol_percent: int = 10
    max_lost_percent: int = 50
    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the cleaned ``text``, a ``kept`` flag and the underlying quality metrics for each row of ``docs``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` describe the original text, as do
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
      n-grams of ``repeat_window`` words). ``base_failed`` depends only on these metrics.
    - ``removed_lines`` counts the lines that each rule removed, and ``lost_chars`` counts their code points.

    Null text is treated as empty and fails as too short. A metric equal to its threshold passes. Rows are evaluated
    independently, so null ids, duplicate rows and empty DataFrames are preserved. Other columns are ignored. Each
    text, however long, is processed by a single task, which sorts its lines and n-grams and needs tens of times
    the text's size in memory.
    """
    text, words, lines, failed_lines = (
        F.col(name) for name in ("text", "words", "lines", "failed")
    )
    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        _evaluate_lines(text, rules).alias("lines"),
    )
    parsed_docs = select_id_and_text(docs).select(
        "doc_id", text, F.inline(F.array(words_and_lines))
    )
    nonblank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            nonblank_lines,
            lambda nonblank: F.size(nonblank) - F.size(F.array_distinct(nonblank)),
        ),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "n_chars": F.length(text),
        "lost_chars": F.length(F.concat_ws("", failed_lines["text"])),
    }
    # The generator blocks predicate pushdown, so filtering on ``kept`` does not recompute any metric.
    doc_metrics = parsed_docs.withColumn(
        "failed", F.filter(lines, lambda line: line["failed"].isNotNull())
    ).select(
        "doc_id",
        F.array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["text"], "\n"
        ).alias("text"),
        F.inline(
            F.array(
                F.struct(
                    *(
                        count.cast("bigint").alias(name)
                        for name, count in counts.items()
                    )
                )
            )
        ),
        F.struct(
            *(
                _count_occurrences(failed_lines["failed"], rule).alias(rule)
                for rule in LINE_RULES
            )
        ).alias("removed_lines"),
    )
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    kept_expr = (
        f"NOT base_failed AND 100 * lost_chars <= {rules.max_lost_percent} * n_chars"
    )
    return doc_metrics.withColumn("base_failed", F.expr(base_failed_expr)).withColumn(
        "kept", F.expr(kept_expr)
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    """Return each line's ``text`` and the first rule it ``failed``. Duplicate lines are detected by sorting."""

    def evaluate_sorted_lines(sorted_lines: Column) -> Column:
        def evaluate_line(line: Column, idx: Column) -> Column:
            adjacent_matches = (
                F.get(sorted_lines, idx + offset)["text"].eqNullSafe(line["text"])
                for offset in (-1, 1)
            )
            at_edge = (line["at"] < rules.edge_lines) | (
                line["at"] >= F.size(sorted_lines) - rules.edge_lines
            )
            failed_rule = _first_failed_rule(
                line["text"], reduce(or_, adjacent_matches), at_edge, rules
            )
            return F.struct(
                line["at"].alias("at"),
                line["text"].alias("text"),
                failed_rule.alias("failed"),
            )

        return F.sort_array(F.transform(sorted_lines, evaluate_line))

    indexed_lines = F.transform(
        F.split(text, "\n"),
        lambda line, idx: F.struct(line.alias("text"), idx.alias("at")),
    )
    return let(F.sort_array(indexed_lines), evaluate_sorted_lines)


def _first_failed_rule(
    line: Column, is_duplicate: Column, at_edge: Column, rules: QualityRules
) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null. Blank lines always pass."""
    length = F.length(line)
    num_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN))
    is_menu = (num_separators > 1) & (
        length
        <= rules.max_menu_entry_chars * (num_separators + F.lit(1).cast("bigint"))
    )
    is_label = line.rlike(
        rf"\A\P{{L}}*+{_alternation_pattern(rules.navigation_labels)}\P{{L}}*+\z"
    )
    is_boilerplate = (
        _boilerplate_score(line, is_duplicate, at_edge, rules)
        >= rules.min_boilerplate_weight
    )
    is_symbol_heavy = F.regexp_count(
        line, F.lit(SYMBOL_PATTERN)
    ) * 100.0 > length * float(rules.max_symbol_percent)
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | is_label, "navigation")
        .when((length <= rules.max_boilerplate_chars) & is_boilerplate, "boilerplate")
        .when(is_symbol_heavy | ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
    )


def _boilerplate_score(
    line: Column, is_duplicate: Column, at_edge: Column, rules: QualityRules
) -> Column:
    def meets_coverage(matches: Column, min_percent: int) -> Column:
        return 100 * F.length(F.concat_ws("", matches)) >= min_percent * F.length(line)

    def compute_score(phrases: Column) -> Column:
        signals = {
            "copyright": line.rlike(COPYRIGHT_PATTERN),
            "mostly_links": meets_coverage(
                F.regexp_extract_all(line, F.lit(LINK_PATTERN), 0), rules.link_percent
            ),
            "only_phrases": meets_coverage(phrases, rules.phrase_percent),
            "repeated": is_duplicate,
            "licence": line.rlike(LICENCE_PATTERN),
            "at_edge": at_edge,
            "phrase": F.size(phrases) > 0,
            "second_phrase": F.size(phrases) > 1,
        }
        return reduce(
            add,
            (
                signals[name].cast("int") * weight
                for name, weight in BOILERPLATE_WEIGHTS.items()
            ),
        )

    return let(
        F.regexp_extract_all(
            line,
            F.lit(rf"(?<!\p{{L}}){_alternation_pattern(rules.boilerplate_phrases)}"),
            0,
        ),
        compute_score,
    )


def _alternation_pattern(phrases: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(values) - F.size(F.array_remove(values, target))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by n-grams of ``window`` words that occur more than once.

    A cheap sort on hashes narrows the n-grams to a few candidates; sorting those by text rules out hash collisions.
    """

    def resolve_ngram(packed_hash: Column) -> Column:
        start = unpack_position(packed_hash)
        return F.struct(
            F.concat_ws(
                " ", *(words[start + offset] for offset in range(window))
            ).alias("run"),
            start.alias("at"),
        )

    candidates = _find_duplicates_by_key(packed_ngram_hashes(words, window), mark_hash)
    starts = _find_duplicates_by_key(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["run"]
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    starts, lambda start: F.sequence(start, start + (window - 1))
                )
            )
        )
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of ``values`` whose ``key`` is not unique. The values must sort by their key first."""

    def select_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, idx: Column) -> Column:
            return (key(F.get(sorted_values, idx - 1)) == key(value)) | (
                key(F.get(sorted_values, idx + 1)) == key(value)
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), select_duplicates)
