"""Finds personal data, in built-in expressions and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and words nearby raise or
lower the score. The patterns never backtrack far, so the time is linear in the text whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.sql import let
from tallygrid.llm.columns import total, sanitized_text
from tallygrid.llm.spans import sort_spans, located, redact_spans, find_scored_matches

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.15
# Words that suggest that a value is made up or identifies a thing instead of a person.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "fake",
    "version",
    "isbn",
    "serial",
    "order",
)
# The countries of the ISO 13616 registry, by the number of characters in their IBANs.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit rule of payment cards: from the right, every second digit counts as its double's digit sum."""

    def worth(digit: Column, at: Column) -> Column:
        doubled = digit * (at % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return (
        total(F.transform(F.split(F.reverse(digits), "").cast("array<int>"), worth))
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """The check of an IBAN: with its first four characters moved to the end and A as 10, it leaves 1 modulo 97."""

    def remainder(so_far: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (so_far * F.when(value > 9, 100).otherwise(10) + value) % 97

    turned = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(turned, ""), F.lit(0), remainder) == 1


def _iban_pattern() -> str:
    """An IBAN ends at its country's length, so that a word such as "BIC" after it is not taken for its last group."""
    forms = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return f"(?=[A-Z][A-Z][0-9])(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_ssn(match: Column) -> Column:
    """No part of a US social security number is all zeros, and the areas 666 and 900 to 999 are not issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Every match contains ``literal``, which spares most texts the search."""

    kind: str
    pattern: str
    score: float
    supporting_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = F.isnotnull
    literal: str = ""

    def scored(self, match: Column, before: Column, after: Column) -> Column:
        nearby = F.concat_ws(
            " ",
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )

        def mentions(words: Sequence[str]) -> Column:
            return nearby.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

        adjusted = (
            mentions(self.supporting_words) * CONTEXT_BOOST
            - mentions(NEGATIVE_CONTEXT_WORDS) * CONTEXT_PENALTY
            + self.score
        )
        return F.when(self.is_valid(match), F.least(F.round(adjusted, 2), F.lit(1.0)))


_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "call", "fax")

# A validated span of the first five kinds reaches the default threshold in any context. The others need support.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("email", "mail", "contact", "write"),
        literal="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "server", "client"),
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.7,
        ("card", "credit", "debit", "visa", "payment"),
        _is_card,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_WORDS, _is_phone, literal="+"
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.85,
        ("iban", "account", "bank", "transfer"),
        passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        _is_ssn,
        literal="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
        0.4,
        _PHONE_WORDS,
        literal="-",
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """The spans ``(kind, start, end, score)`` of ``text`` that score at least ``min_score``, in text order.

    Spans of one kind never overlap. A match that fails its validator is dropped without trying parts of it.
    Context reaches ``CONTEXT_CHARS`` to either side, but not past the next match of the same kind.
    """
    searches = [
        find_scored_matches(
            text, one.kind, one.pattern, one.scored, text.contains(one.literal)
        )
        for one in recognizers
    ]
    likely = F.filter(located(searches), lambda span: span["score"] >= min_score)
    return sort_spans(likely, [one.kind for one in recognizers])


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """``docs`` with the column ``spans``, new or replaced, as :func:`pii_spans` finds them in each whole text.

    A null or empty text has no spans. Spans with equal starts come in the order of ``recognizers``. Rows are
    searched one by one, so null ids, repeated rows, other columns and empty tables stay as they are.
    """
    return docs.withColumn(
        "spans",
        let(sanitized_text(), lambda text: pii_spans(text, recognizers, min_score)),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """The result of :func:`find_pii` with each span of ``text`` replaced by its kind, as in ``[EMAIL]``."""
    return find_pii(docs, recognizers, min_score).withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"))
    )
