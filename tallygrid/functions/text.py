"""Text tokenization and normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by Unicode White_Space characters and the information separators U+001C to U+001F.
WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]++"


def words(text: Column | str) -> Column:
    """Split text into words without normalization, preserving order, case and punctuation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(WORD_PATTERN))


def lower_case(text: Column | str) -> Column:
    """Lowercase text using locale-independent Unicode rules. An ASCII fast path avoids loading the Unicode tables."""
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    unicode_lower = F.lower(F.collate(text, "UNICODE")).cast(
        "string collate UTF8_BINARY"
    )
    return F.when(F.length(text) == F.octet_length(text), ascii_lower).otherwise(
        unicode_lower
    )


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))
