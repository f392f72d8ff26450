"""Command-line interface for the corpus operators: ``python -m tallygrid.llm <command> SOURCE TARGET``.

The source is a Parquet table with ``doc_id`` and ``text``, unless a command specifies other columns. The target is
an output directory that must not already exist.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygrid.llm import (
    decontamination,
    pii,
    quality,
    sharding,
    simhash,
    spelling,
    substrings,
)
from tallygrid.llm.bpe import BytePairCodec, read_ranks
from tallygrid.llm.conversations import PrefixTrie, number_turns
from tallygrid.llm.corpus import TOXIC_FROM
from tallygrid.llm.library_tokenizer import LibraryTokenizer
from tallygrid.llm.reputation import fit_reputation
from tallygrid.llm.secret_scan import SecretScanner
from tallygrid.llm.token_shards import write_token_shards
from tallygrid.llm.toxicity import fit_toxicity
from tallygrid.llm.url_filter import UrlFilter
from tallygrid.llm.urls import SHARED_SUFFIXES, read_suffix_list
from tallygrid.session import build_session
from tallygrid.sources.collection import Collection

Arguments = argparse.Namespace


def remove_repeats(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove every passage that occurs more than once."""
    return substrings.remove_repeats(docs, args.window)


def drop_near_duplicates(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, max_distance=args.max_distance)


def drop_contaminated(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop the documents that share a passage with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window
    )


def drop_toxic(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document that scores as toxic."""
    return fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels)).drop_toxic(
        docs, args.threshold
    )


def clean(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove navigation, boilerplate and noise lines, and drop the documents that fail the quality rules."""
    return quality.apply_quality_rules(docs).filter("kept").select("doc_id", "text")


def encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Encode each text as byte-level BPE token ids with their offsets."""
    return BytePairCodec(docs.sparkSession, read_ranks(args.ranks)).encode(docs)


def mask_pii(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace personally identifiable information (PII) with placeholders."""
    return pii.redact_pii(docs, min_score=args.min_score)


def token_shards(docs: DataFrame, args: Arguments) -> None:
    """Write the token ids of all texts as searchable shards."""
    write_token_shards(docs, args.target, LibraryTokenizer(args.tokenizer), args.end_id)


def mask_secrets(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace secrets with placeholders, scanning only content not yet recorded in the ledger."""
    return SecretScanner(Collection(docs.sparkSession, args.ledger)).redact(
        docs, min_score=args.min_score
    )


def shard(docs: DataFrame, args: Arguments) -> None:
    """Partition the documents into shards of bounded size."""
    sharding.write_shards(docs, args.target, args.shards, args.slack)


def spelling_variants(docs: DataFrame, args: Arguments) -> DataFrame:
    """List the vocabulary, mapping each likely misspelling to its more frequent form."""
    words = spelling.extract_words(docs, args.min_length)
    return spelling.group_variants(
        spelling.count_words(words, args.min_length, args.min_count), args.ratio
    )


def prefix_trie(conversations: DataFrame, args: Arguments) -> DataFrame:
    """Build a prefix trie from conversations (conv_id, turn, role, text) and report tokens saved by prefix sharing."""
    return PrefixTrie.of(number_turns(conversations)).with_texts(conversations)


def filter_urls(pages: DataFrame, args: Arguments) -> DataFrame:
    """Drop pages (url) that are blocked by a rule (verdict, host, path) or whose host has bad outcomes (url, bad)."""
    rules, outcomes = map(pages.sparkSession.read.parquet, (args.rules, args.outcomes))
    suffixes = (
        read_suffix_list(args.suffix_list) if args.suffix_list else SHARED_SUFFIXES
    )
    return UrlFilter(
        rules, fit_reputation(outcomes, suffixes), args.max_bad_rate, args.confidence
    ).drop_blocked(pages)


# Options and defaults for each command. A default of None marks a required path.
_OPTIONS = {
    remove_repeats: {"window": 35},
    drop_near_duplicates: {"max-distance": 2},
    drop_contaminated: {"benchmark": None, "window": 10},
    drop_toxic: {"labels": None, "threshold": TOXIC_FROM},
    clean: {},
    encode: {"ranks": None},
    mask_pii: {"min-score": 0.5},
    token_shards: {"tokenizer": None, "end-id": 0},
    mask_secrets: {"ledger": None, "min-score": 0.5},
    shard: {"shards": 16, "slack": 0.0},
    spelling_variants: {"min-length": 6, "min-count": 5, "ratio": 5},
    prefix_trie: {},
    filter_urls: {
        "rules": None,
        "outcomes": None,
        "max-bad-rate": 0.5,
        "confidence": 0.95,
        "suffix-list": "",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallygrid.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _OPTIONS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "source", help="a Parquet table, by default with doc_id and text"
        )
        subparser.add_argument("target", help="a new folder for the result")
        for name, default in options.items():
            if default is None:
                subparser.add_argument(f"--{name}", required=True, metavar="PATH")
            else:
                subparser.add_argument(
                    f"--{name}",
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"tallygrid {args.command}", args.master)
    result = args.run(spark.read.parquet(args.source), args)
    if result is not None:
        result.write.parquet(args.target)
