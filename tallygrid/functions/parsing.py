"""Strict parsing of CSV records and JSON objects.

Spark's built-in readers repair malformed quoting, ignore trailing text after a JSON value and reformat JSON numbers.
Loaders must not do any of that, so these expressions validate the input and preserve its original text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygrid.functions.sql import let

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
QUOTED_TEXT = r'(?:[^"]++|"")*+'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the text before the next number outside a string, then the number itself. Assumes valid JSON.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
# Matches nested and numeric members, except plain integers, which the parser already preserves verbatim.
_ROUNDED_OR_NESTED_MEMBER = r'"\s*+:\s*+(?!(?:0|-?[1-9][0-9]{0,17}+)\s*+[,}])[-0-9\[{]'
# Captures either a key with its colon or the closing quote of a string value. Assumes valid JSON.
_NAME_OR_STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|"(?:[^"\\]++|\\.)*+(")'

# "integer" covers integers that fit in 64 bits, "number" all other numbers, and "nested" arrays and objects.
JSON_KINDS = ("string", "integer", "number", "boolean", "nested", "null")


def cell_pattern(bare_quotes: bool) -> str:
    """Return the regex for one CSV cell.

    RFC 4180 forbids quotes in unquoted cells; ``bare_quotes`` allows them after the first character.
    """
    return f'"{QUOTED_TEXT}"|' + ('(?!")[^,]*+' if bare_quotes else '[^",]*+')


def split_raw_cells(record: str, bare_quotes: bool = False) -> Column:
    """Split a CSV record into cells, preserving quotes and stopping at the first quoting error."""
    return F.regexp_extract_all(
        F.expr(f"concat({record}, ',')"), F.lit(rf"\G({cell_pattern(bare_quotes)}),"), 1
    )


def has_valid_quoting(record: str, cells: str) -> Column:
    """Check whether the cells from :func:`split_raw_cells` cover the entire record."""
    is_fully_parsed = f"size({cells}) > 0 AND octet_length(concat_ws(',', {cells})) = octet_length({record})"
    return F.expr(f"{record} IS NOT NULL AND {is_fully_parsed}")


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape doubled quotes. Unquoted cells are unchanged."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def is_json_object(text: Column) -> Column:
    return _parse_members(text).isNotNull()


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` into a map of strings, or return null if it is not exactly one JSON object.

    Values other than strings and nulls are returned as compact JSON, with numbers preserved
    verbatim. For duplicate keys, the last value is kept.
    """

    def preserve_numbers(members: Column) -> Column:
        return F.when(
            members.isNotNull() & text.rlike(_ROUNDED_OR_NESTED_MEMBER),
            _unrounded(text),
        ).otherwise(members)

    return let(let(_parse_members(text), preserve_numbers), _deduplicate_members)


def parse_json_types(text: Column) -> Column:
    """Like :func:`parse_json_object`, but map each key to its value's type from ``JSON_KINDS``."""

    def infer_type(_: Column, value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(F.left(value, F.lit(1)).isin("[", "{"), "nested")
            .when(value.try_cast("bigint").isNotNull(), "integer")
            .otherwise("number")
        )

    # The parser returns the same value for 7 and "7", so blank out string values first.
    blanked_members = F.from_json(
        F.regexp_replace(text, _NAME_OR_STRING, "$1$2$2"), "map<string,string>"
    )
    return F.when(
        is_json_object(text),
        F.transform_values(let(blanked_members, _deduplicate_members), infer_type),
    )


def parse_raw_json_members(text: Column) -> Column:
    """Like :func:`parse_json_object`, but JSON-encode strings so the map round-trips through :func:`to_json_object`."""

    def encode_value(_: Column, value: Column, json_type: Column) -> Column:
        return F.when(json_type == "string", to_json_string(value)).otherwise(value)

    return F.map_zip_with(parse_json_object(text), parse_json_types(text), encode_value)


def to_json_object(members: Column) -> Column:
    """Serialize a map from :func:`parse_raw_json_members` as a JSON object."""

    def serialize_entry(entry: Column) -> Column:
        return F.concat(
            to_json_string(entry["key"]),
            F.lit(":"),
            F.coalesce(entry["value"], F.lit("null")),
        )

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(F.map_entries(members), serialize_entry), ","),
        F.lit("}"),
    )


def to_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _parse_members(text: Column) -> Column:
    """Parse a JSON object with Spark's parser, preserving member order and duplicate keys.

    The text is wrapped in an array, followed by a sentinel object containing the text's hash. The text
    cannot contain its own hash, so the sentinel parses as the second element only if the text is exactly one value.
    The hash must not be used as a key: the parser copies its entire symbol table for each new key.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    return let(
        F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON),
        lambda values: F.when(
            (F.size(values) == 2) & (F.get(values, 1)["seal"] == sentinel),
            F.get(values, 0),
        ),
    )


def _unrounded(text: Column) -> Column:
    """Parse a valid JSON object, preserving numbers verbatim by temporarily quoting them between markers."""
    start_marker, end_marker = (
        F.concat(F.lit(bracket), F.xxhash64(text).cast("string"), F.lit(bracket))
        for bracket in "<>"
    )
    prefix = F.concat(F.lit('"'), start_marker)
    suffix = F.concat(end_marker, F.lit('"'))
    marked_json = F.regexp_replace(
        text, F.lit(_NEXT_NUMBER), F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix)
    )

    def strip_markers(_: Column, value: Column) -> Column:
        return reduce(F.replace, (prefix, suffix, start_marker, end_marker), value)

    return F.transform_values(
        F.from_json(marked_json, "map<string,string>"), strip_markers
    )


def _deduplicate_members(members: Column) -> Column:
    keys = F.map_keys(members)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(
            F.map_values(members), -F.array_position(F.reverse(keys), key).cast("int")
        )

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.when(F.size(distinct_keys) < F.size(keys), deduplicated).otherwise(members)
