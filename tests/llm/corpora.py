"""Small test corpora. All texts, addresses, numbers and credentials here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, write_rows

DOC_SCHEMA = "doc_id bigint, text string"
ITEM_SCHEMA = "item_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, toxic int"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Column names that the operators also use internally.
CLASHING_NAMES = (
    "key",
    "row",
    "words",
    "spans",
    "score",
    "features",
    "fingerprint",
    "blob",
    "rank",
    "_tile",
    "a.b",
)

# Lists of texts built from pre-tokenizer edge cases: contractions, whitespace variants and non-Latin scripts.
_TEXT_FRAGMENTS = [
    *"'stmdrvelS  \n\t1.,!é字٣😀\x00\x1c\x85\xa0\u2003\u3000—\u0301",
    "'re",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = ("ba", "ko", "mi", "nu", "ré", "so", "tü", "vi", "la", "pe")
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + "." * (i % 9 == 8)
        for i in range(num_words)
    )
    return " ".join(tokens).rstrip(".") + "."


def make_edge_case_items() -> list[tuple]:
    return [
        (2, generate_prose(90, 25)),
        (10, generate_prose(90, 25)),
        (10, generate_prose(91, 10)),
        (3, "Tiny ITEM"),
        (4, "?!"),
        (5, None),
    ]


def make_edge_case_docs() -> list[tuple]:
    passage = generate_prose(1, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "two words",
        "tiny, item\x00\u00a0\u0085\u2028\ufeff😀 it's we'll 'd ''s <|endoftext|>  \n\n x",
        f"{generate_prose(2, 40)} {passage}\n{generate_prose(3, 5)}",
        f"{passage}\t\t{generate_prose(4, 70)}",
        f"{generate_prose(5, 36)} {generate_prose(5, 36)}",
        "la " * 400,
        "same line.\nother line.\nsame line.\n\n \n \nsame line.\r\n",
        f"{generate_prose(6, 30)} {generate_prose(90, 25).upper()} {generate_prose(90, 25)} {generate_prose(91, 10)}",
        "😀 a@b.example_c@d.example 10.0.0.256.1 192.0.2.001.7 4111-1111-1111-1111, +1 (202) 555-0100 +4111111111111111",
        f"😀 TOKEN = 'abc' Api_Key: \"{'0a' * 13}\" AKIA{'X' * 15} AKIAAKIA{'7' * 12} secret=token=abcdef",
        "7" * 6000 + " " + "x" * 5000 + "@" + "1 " * 3000,
        generate_prose(7, 30_000),
    ]
    duplicates = [
        (50, generate_prose(8, 80)),
        (50, generate_prose(8, 80)),
        (50, generate_prose(9, 80)),
        (None, generate_prose(10, 80)),
        (None, None),
    ]
    duplicates += [
        (
            100 + i % 20,
            f"{generate_prose(91, 10)} token=madeup {generate_prose(11, 40)}",
        )
        for i in range(40)
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (-(2**63), "lowest id"),
        (2**63 - 1, generate_prose(8, 80)),
    ]


def make_edge_case_turns() -> list[tuple]:
    """Build synthetic chat turns with nulls, ties, duplicates, gaps, a very long text and many copies of one chat."""
    nulls = [
        (0, None, None, None),
        (0, 5, "user", "a\tb\u00a0c"),
        (1, -9, "", ""),
        (1, 7, "user", "a\tb\u00a0c"),
    ]
    ties = [
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        (2, 1, "bot", "z"),
        (2, 1, "user", "a"),
    ]
    ordered = [
        (3, i, *turn)
        for i, turn in enumerate(
            [("bot", "z"), ("user", "a"), ("user", "a"), ("user", "c")]
        )
    ]
    ambiguous_keys = [
        (4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
        (None, 0, "user", "of no conversation"),
    ]
    long_turns = [
        (conv_id, 0, "user", generate_prose(1, 200_000)) for conv_id in (6, 2**63 - 1)
    ]
    duplicates = [
        (conv_id, i, "user", f"turn {i}") for conv_id in range(21, 90) for i in range(2)
    ]
    return [*nulls, *ties, *ordered, *ambiguous_keys, *long_turns, *duplicates]


def write_corpus(
    folder: Path, docs: Iterable = (), items: Iterable = (), labels: Iterable = ()
) -> str:
    for name, rows, schema in (
        ("documents", docs, DOC_SCHEMA),
        ("benchmark", items, ITEM_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
    ):
        write_rows(folder / f"{name}.parquet", rows, schema)
    return str(folder)


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), DOC_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))
