"""Line-based reads and ordered writes of plain text files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrid.operators.skew import estimate_size_bytes, choose_partition_count
from tallygrid.session import materialize
from tallygrid.sources.buckets import materialize_bucketed
from tallygrid.sources.collection import Collection

SPLIT = ["file_id", "split"]
# A file with this many consecutive bytes without an LF is split on CR instead.
MAX_STRETCH_BYTES = 2**25

_BYTE_ORDER_MARK_BYTES = 3
# Half the typical input split size, so that few splits share a bucket.
_BUCKET_BYTES = 2**26
_LINE = r"[^\r\n]*+(?:\r\n?|\n)"
_SKIP_LINES_FROM = "mapreduce.input.linerecordreader.line.maxlength"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_id, line_text)`` for every line of the UTF-8 files in a folder, including blank lines."""
    return spark.read.text(folder).selectExpr(
        "_metadata.file_path AS file_id", "value AS line_text"
    )


@dataclass(frozen=True)
class SplitLines:
    """A folder's lines ``(file_id, split, place, raw)`` by input split, plus one summary row per split.

    Lines end in LF, CRLF or CR. Concatenating the ``raw`` values of consecutive lines reproduces them with
    their original line endings. Spark drops the separator it splits on, so files are read with a single
    known separator and the resulting chunks are split further here.

    ``place`` increases within a split. The lines are materialized once, because a second scan might use different
    split boundaries, and bucketed by split, so that per-split work needs no shuffle. Only the summaries are
    shuffled, to compute each split's first and last line numbers, ``from_line`` and ``to_line``.
    """

    lines: DataFrame
    splits: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        marked: Callable[[DataFrame], DataFrame] = lambda lines: lines,
        summary: Sequence[Column] = (),
    ) -> SplitLines:
        """Read a folder's lines. ``marked`` may add columns to them, and ``summary`` adds per-split aggregates."""
        cr_files = _find_files_with_overlong_lines(spark, folder)
        is_cr_file = F.col("file_id").isin(cr_files)
        lines = _split_into_lines(
            _read_chunks(spark, folder, "\n").filter(~is_cr_file), _LINE
        )
        if cr_files:
            # An LF at the start of a chunk is the second half of a CRLF.
            lines = lines.union(
                _split_into_lines(
                    _read_chunks(spark, folder, "\r").filter(is_cr_file),
                    rf"(?:\A\n)?+{_LINE}",
                )
            )
        indexed = lines.withColumn("place", F.monotonically_increasing_id())
        indexed = indexed.withColumn(
            "after_feed", is_cr_file & F.col("raw").startswith("\n")
        )
        text_df = spark.read.text(folder)
        lines = materialize_bucketed(
            marked(indexed),
            SPLIT,
            max(
                estimate_size_bytes(text_df) // _BUCKET_BYTES,
                choose_partition_count(text_df),
            ),
        )

        # At the start of a file, however, a leading LF terminates a blank line that was not read.
        aggregates = (
            "count(*) AS rows",
            "min(place) AS first",
            "int(split = 0 AND min_by(after_feed, place)) AS blank",
        )
        splits = lines.groupBy(*SPLIT).agg(*map(F.expr, aggregates), *summary)
        cumulative_lines = F.sum(F.expr("rows + blank")).over(
            Window.partitionBy("file_id").orderBy("split")
        )
        offsets = {
            "from_line": F.expr("to_line - rows - blank + 1"),
            "shift": F.expr("to_line - rows - first + 1"),
        }
        splits = (
            splits.withColumn("to_line", cumulative_lines)
            .withColumns(offsets)
            .drop("rows", "first")
        )
        if cr_files:
            # The CR appended to the last chunk adds an extra line if the file ends in LF.
            line_counts = (
                read_lines(spark, folder)
                .filter(is_cr_file)
                .groupBy("file_id")
                .agg(F.count("*").alias("last_line"))
            )
            splits = splits.join(line_counts, "file_id", "left")
        return cls(lines.drop("after_feed"), materialize(splits))

    def numbered(self) -> DataFrame:
        """Return the lines with a 1-based ``line_no`` per file and their split's summary columns."""
        lines = self.lines.join(self.splits, SPLIT, "left").withColumn(
            "line_no", F.expr("place + shift")
        )
        if "last_line" in lines.columns:
            leading_blanks = self.splits.filter("blank = 1").selectExpr(
                "*", "1L AS line_no", "'' AS raw"
            )
            lines = lines.filter("nvl(line_no <= last_line, TRUE)").unionByName(
                leading_blanks, allowMissingColumns=True
            )
        return lines.drop("place", "shift", "blank", "last_line")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's lines as ``(file_id, split, raw, to_line, from_line, line_no)``; see :class:`SplitLines`."""
    return SplitLines.read(spark, folder).numbered()


def strip_line_endings(column: Column | str = "raw") -> Column:
    return F.btrim(column, F.lit("\r\n"))


def write_lines_in_order(
    rows: DataFrame, line_col: str, order: str, target: Collection
) -> None:
    """Overwrite ``target`` with text files whose lines are sorted by ``order`` when read in file name order."""
    if target.format != "text":
        raise ValueError(f"lines need a text collection, not a {target.format} one")
    target.replace(rows.orderBy(order).select(line_col))


def _read_chunks(
    spark: SparkSession, folder: str, separator: str, **options: int
) -> DataFrame:
    return (
        spark.read.options(**options)
        .text(folder, lineSep=separator)
        .select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_block_start").alias("split"),
            F.concat("value", F.lit(separator)).alias("stretch"),
        )
    )


def _find_files_with_overlong_lines(spark: SparkSession, folder: str) -> list[str]:
    """Return the large files that lose bytes when the reader skips overlong lines.

    This collects at most one path per ``MAX_STRETCH_BYTES`` of input, a subset of the listing Spark already holds.
    """
    chunks = _read_chunks(spark, folder, "\n", **{_SKIP_LINES_FROM: MAX_STRETCH_BYTES})
    large_files = chunks.filter(F.col("file_size") > MAX_STRETCH_BYTES).groupBy(
        "file_id", "file_size"
    )
    bytes_read = large_files.agg(F.sum(F.octet_length("stretch")).alias("seen"))
    return [
        row.file_id
        for row in bytes_read.filter(
            f"seen + {_BYTE_ORDER_MARK_BYTES} < file_size"
        ).collect()
    ]


def _split_into_lines(chunks: DataFrame, line_pattern: str) -> DataFrame:
    return chunks.select(
        *SPLIT,
        F.explode(F.regexp_extract_all("stretch", F.lit(line_pattern), 0)).alias("raw"),
    )
