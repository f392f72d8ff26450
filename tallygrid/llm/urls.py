"""Column expressions for parsing URLs."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-level labels under which countries register names, as in co.uk and com.au.
COUNTRY_REGISTRIES = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)
# Domains whose subdomains belong to unrelated owners.
SHARED_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "wordpress.com",
)

_IP_ADDRESS_PATTERN = r"\A(?:[0-9.]*+|\[.*)\z"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(_extract_first_group(url, r"://([^/?#]*+)"))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty without ``://``."""
    return _extract_first_group(url, r"://[^/?#]*+([^?#]*+)")


def extract_hostname(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")


def read_suffix_list(path: str | Path) -> list[str]:
    """Read rules in Public Suffix List format, returning internationalized names in both Unicode and Punycode."""
    lines = (
        line.split() for line in Path(path).read_text("utf-8").lower().splitlines()
    )
    rules = {words[0] for words in lines if words and not words[0].startswith("//")}
    return sorted(rules | set(map(_to_punycode, rules)))


def extract_public_suffix(
    hostname: Column, suffix_rules: Sequence[str] = SHARED_SUFFIXES
) -> Column:
    """Return the longest match in ``suffix_rules``, else a country registry, else the last label; empty for IP addresses.

    A wildcard rule like ``*.ck`` makes every name directly under ``ck`` a suffix; ``!www.ck`` is an exception rule.
    """
    suffix = F.when(hostname.rlike(_IP_ADDRESS_PATTERN), "")
    for names, num_name_labels, num_suffix_labels in _group_suffix_rules(suffix_rules):
        candidate = F.substring_index(hostname, ".", -num_name_labels)
        matches = (
            candidate.isin(names) & (candidate != hostname)
            if num_suffix_labels > num_name_labels
            else candidate.isin(names)
        )
        suffix = suffix.when(
            matches, F.substring_index(hostname, ".", -num_suffix_labels)
        )
    last_two_labels = F.substring_index(hostname, ".", -2)
    is_registry = last_two_labels.rlike(
        rf"\A(?:{'|'.join(COUNTRY_REGISTRIES)})\.[a-z]{{2}}\z"
    )
    return suffix.when(is_registry, last_two_labels).otherwise(
        F.substring_index(hostname, ".", -1)
    )


def extract_registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the public suffix plus one more label, or the hostname itself if it has no suffix."""
    num_labels = F.size(F.split(suffix, r"\.")) + 1
    return F.when(suffix == "", hostname).otherwise(
        F.call_function("substring_index", hostname, F.lit("."), -num_labels)
    )


def _group_suffix_rules(
    suffix_rules: Sequence[str],
) -> Iterator[tuple[list[str], int, int]]:
    """Yield (names, name label count, suffix label count) per rule type and length: exceptions first, then longest first."""
    groups: dict[tuple[bool, int, int], list[str]] = {}
    for rule in suffix_rules:
        name = rule.removeprefix("!").removeprefix("*.")
        is_exception = rule.startswith("!")
        groups.setdefault(
            (is_exception, rule.count(".") + 1 - is_exception, name.count(".") + 1), []
        ).append(name)
    for (is_exception, num_suffix_labels, num_name_labels), names in sorted(
        groups.items(), reverse=True
    ):
        # Skip single-label rules, since a top-level domain is a suffix by default.
        if is_exception or num_suffix_labels > 1:
            yield names, num_name_labels, num_suffix_labels


def _to_punycode(rule: str) -> str:
    labels = rule.removeprefix("!").split(".")
    encoded = (
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in labels
    )
    return "!" * rule.startswith("!") + ".".join(encoded)


def _extract_first_group(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
