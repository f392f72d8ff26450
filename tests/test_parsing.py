"""Tests for strict JSON parsing and its fast paths. The malformed inputs are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallygrid.functions import parsing
from tests.support import make_df


def parse_json_members(spark, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parsing.parse_json_object(F.col("text"))).collect())


def test_object_of_strings_and_plain_integers_is_parsed_once(spark, monkeypatch):
    monkeypatch.setattr(
        parsing, "_unrounded", lambda text: F.create_map(F.lit("parsed twice"), text)
    )
    expected = {
        '{"a": 0 ,"b":"c","d":-999999999999999999}': {
            "a": "0",
            "b": "c",
            "d": "-999999999999999999",
        }
    }
    assert parse_json_members(spark, expected) == expected


def test_preserves_number_literals_and_requires_single_valid_object(spark):
    expected = {
        f'{{"a":1,"b":{number}}}': {"a": "1", "b": number}
        for number in ("-0", "10.50", "1E2", "9" * 30)
    }
    expected |= dict.fromkeys(
        ['{"a":01}', '{},{"seal":"1"}]', '{},{"seal":null}]', "{},{}", '{"a":"', "{} x"]
    )
    expected['{"seal":"1"}'] = {"seal": "1"}
    assert parse_json_members(spark, expected) == expected
