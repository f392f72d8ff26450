"""Column expressions and DataFrame helpers shared by the corpus operators. Everything runs in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.sql import let
from tallygrid.operators.skew import lookup_join, materialize_unless_small

_POSITION_BITS = 32


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)``, so other columns are pruned and cannot collide with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )


def row_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )


def exclude_keys(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`row_key` matches a ``key`` in ``excluded``, preserving all columns."""
    keyed = docs.select(
        row_key().alias("key"),
        F.xxhash64("doc_id").alias("salt"),
        F.struct("*").alias("row"),
    )
    return lookup_join(
        keyed, materialize_unless_small(excluded.select("key")), ["key"], "left_anti"
    ).select("row.*")


def positions(count: Column) -> Column:
    """Return the array ``0, 1, ..., count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array_repeat(F.lit(0), 0)
    )


def packed_ngram_hashes(words: Column, ngram_size: int) -> Column:
    """Return one bigint per word n-gram, with its hash in the upper 32 bits and its position in the lower 32.

    The packed values therefore sort by hash, then by position.
    """

    def pack_ngram(position: Column) -> Column:
        ngram_hash = F.hash(*(words[position + offset] for offset in range(ngram_size)))
        return F.shiftleft(ngram_hash.cast("bigint"), _POSITION_BITS).bitwiseOR(
            position
        )

    return F.transform(positions(F.size(words) - ngram_size + 1), pack_ngram)


def mark_hash(mark: Column) -> Column:
    return F.shiftright(mark, _POSITION_BITS)


def unpack_position(mark: Column) -> Column:
    return mark.bitwiseAND(2**_POSITION_BITS - 1).cast("int")


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of non-negative ``numbers`` using an associative ``combine`` function.

    Appending to an array copies it, so the input is processed in blocks of about sqrt(n) elements.
    """
    zero = F.lit(0).cast("bigint")

    def scan_from(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = scan_from(
            F.transform(blocks, lambda block: F.aggregate(block, zero, combine)), zero
        )
        scanned = F.zip_with(
            blocks,
            block_prefixes,
            lambda block, prefix: F.slice(scan_from(block, prefix), 2, F.size(block)),
        )
        return F.flatten(F.slice(scanned, 1, F.size(blocks)))

    def split_into_blocks(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        return F.transform(
            positions(block_size),
            lambda index: F.slice(values, index * block_size + 1, block_size),
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
