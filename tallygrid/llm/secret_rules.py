"""Secret detection rules: regexes for credential assignments, bare keys and the token formats of public services."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrid.llm.spans import find_scored_matches


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports matches of ``pattern`` whose group ``value_group`` has at least ``min_length`` characters.

    Every match must contain ``literal``, a prefilter that skips the regex for most texts. Values that match
    ``unless`` are excluded.
    """

    kind: str
    pattern: str
    confidence: float
    literal: str = ""
    value_group: int = 0
    min_length: int = 1
    unless: str | None = None

    @property
    def version(self) -> str:
        """An id derived from all of the rule's fields, so that editing a rule always triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def search(self, text: Column, condition: Column) -> Column:
        def score_match(match: Column, _before: Column, _after: Column) -> Column:
            value = (
                F.regexp_extract(match, self.pattern, self.value_group)
                if self.value_group
                else match
            )
            has_min_length = F.length(value) >= self.min_length
            return F.when(
                (
                    has_min_length & ~value.rlike(self.unless)
                    if self.unless
                    else has_min_length
                ),
                self.confidence,
            )

        return find_scored_matches(
            text,
            self.kind,
            self.pattern,
            score_match,
            condition & text.contains(self.literal),
        )


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+"""
_KEY_MARKER = r"-----{} [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----".format
# The next line of a private key: a header or base64 data. Line breaks and slashes may be escaped, as in JSON.
_KEY_LINE_PATTERN = (
    r"(?:\s|\\++[nr])*+(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
    r"""|(?:[A-Za-z0-9+/=]|\\/){16,}+|[A-Za-z0-9+/=]++(?![^\r\n\\"']))"""
)

SECRET_RULES = (
    SecretRule(
        "assign",
        rf"""{_ASSIGNMENT_PATTERN}["']?([A-Za-z0-9+/_.=-]+)""",
        0.7,
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 0.95, "AKIA"),
    # Low confidence, because most long hex strings are commit ids or checksums.
    SecretRule("hex", r"[0-9a-f]{24,}", 0.4),
    # Match the full assigned value when it has special characters or spaces; "assign" matches at most a prefix.
    SecretRule(
        "assign_value",
        rf"""{_ASSIGNMENT_PATTERN}("[^"\n]++"|'[^'\n]++'|\S++)""",
        0.7,
        value_group=2,
        min_length=6,
        unless=r"""\A["']?[A-Za-z0-9+/_.=-]*+["',;)\]}]*+\z""",
    ),
    # Match through the END marker or, if the key is truncated, through its last base64 line.
    SecretRule(
        "private_key",
        rf"{_KEY_MARKER('BEGIN')}(?:(?:[^-]++|-(?!----))*+{_KEY_MARKER('END')}|(?:{_KEY_LINE_PATTERN})*+)",
        1.0,
        "PRIVATE KEY",
    ),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}", 0.95, "_"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0.95, "xox"),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", 0.8, ".eyJ"
    ),
    SecretRule("bearer_token", r"(?<=Bearer )[\w.~+/-]{20,}+=*+", 0.8, "Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", 0.8, "://"),
)
