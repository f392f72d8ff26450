"""Split CSV files into records in parallel, even within a single file.

A quoted field can contain line breaks, so Spark's multi-line CSV reader assigns each file to a single
task. This module reads files as splittable lines instead. Whether a line ends inside quotes depends
only on its text and on whether it started inside quotes: it preserves, toggles or unconditionally sets
that quote state. The same is true of a whole split. Each split therefore reports its end state for both
start states, and these summaries alone determine the start state of every split.

Lines are then assembled into records locally within each split. Only records that span a split or chunk
boundary are shuffled. A folder that contains a large file without line feeds is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallygrid.functions.parsing import QUOTED_TEXT, cell_pattern
from tallygrid.functions.sql import literal
from tallygrid.operators.skew import repartition_small_input
from tallygrid.session import materialize, materialize_with_metrics
from tallygrid.sources.text_files import SPLIT, SplitLines, strip_line_endings

RECORD = ["file_id", "record_no"]
# Until a record is validated, its lines are only collected in chunks of about this size.
PIECE_BYTES = 2**22

# A quote opens a quoted field only at the start of a field, so a stray quote corrupts only its own record.
_TO_OPEN_CELL = rf'(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
_OPEN_FROM_OUTSIDE = rf"\A{_TO_OPEN_CELL}"
_OPEN_FROM_INSIDE = rf'\A{QUOTED_TEXT}(?:\z|"[^,]*+,{_TO_OPEN_CELL})'
_SETS = "open_from_outside = open_from_inside"
_FLIPS = "open_from_outside AND NOT open_from_inside"
_PIECE = (*RECORD, "line_no", "raws", "line_count", "sound", "bytes")


@dataclass(frozen=True)
class CsvFiles:
    """CSV ``records(file_id, record_no, line_count, csv_text)`` and the lines of any ``unloadable`` records.

    ``file_id`` is the file path, so files are ordered by name, and ``record_no`` is the line number on
    which a record starts. ``csv_text`` is null for a record whose lines were not assembled.
    """

    records: DataFrame
    bare_quotes: bool = False
    unloadable: DataFrame | None = None

    @classmethod
    def of_records(cls, records_df: DataFrame) -> CsvFiles:
        """Wrap input already split into ``(file_id, record_no, csv_text)``. Each record counts as one line."""
        return cls(records_df.selectExpr(*RECORD, "1L AS line_count", "csv_text"))

    def spread_records(self) -> DataFrame:
        """Return the records partitioned for parallel parsing. Those read from files keep their split partitioning."""
        return (
            repartition_small_input(self.records, *RECORD)
            if self.unloadable is None
            else self.records
        )

    def lines_of(self, rejected_df: DataFrame) -> DataFrame:
        """Return ``(file_id, record_no, line_no, text, reason)`` for each line of the records in ``rejected_df``.

        Unloadable records are always included, with their original rejection reason.
        """
        if self.unloadable is None:
            return rejected_df.selectExpr(
                *RECORD, "record_no AS line_no", "csv_text AS text", "reason"
            )
        lines = rejected_df.select(
            "*", F.posexplode(F.split("csv_text", r"\r\n?|\n")).alias("within", "text")
        )
        return lines.selectExpr(
            *RECORD, "record_no + within AS line_no", "text", "reason"
        ).union(self.unloadable)


def read_csv_files(
    spark: SparkSession,
    folder: str,
    bare_quotes: bool = False,
    max_record_bytes: int | None = None,
) -> CsvFiles:
    """Read the CSV files in a folder, assigning every line to exactly one record.

    Multi-line records are first validated line by line and marked ``malformed`` if their quoting is invalid, so an
    unclosed quote never collects a whole file into one row. Records over ``max_record_bytes``, if set, are ``too_large``.
    """
    last_set = F.expr(
        f"max(IF({_SETS}, 2 * place + int(open_from_outside), NULL)) AS last_set"
    )
    scan = SplitLines.read(
        spark,
        folder,
        _with_quote_transitions,
        [last_set, F.expr("bool_or(open_from_outside) AS opens")],
    )
    if scan.splits.filter("opens").isEmpty():
        single_line_exprs = (
            "line_no",
            "line_no",
            "array(raw)",
            "1L",
            "TRUE",
            "octet_length(raw)",
        )
        complete_df = (
            scan.numbered().selectExpr("file_id", *single_line_exprs).toDF(*_PIECE)
        )
        partial_df = None
    else:
        lines = replace(scan, splits=materialize(_with_start_states(scan))).numbered()
        chunks_df, metrics = materialize_with_metrics(
            _pieces(lines, bare_quotes), cut="count_if(NOT (opens AND closes))"
        )
        complete_df = chunks_df.filter("opens AND closes").select(*_PIECE)
        partial_df = (
            _validate_split_records(chunks_df.filter("NOT (opens AND closes)"))
            if metrics["cut"]
            else None
        )
    return _assemble_records(complete_df, partial_df, bare_quotes, max_record_bytes)


def _assemble_records(
    complete_df: DataFrame,
    cut: DataFrame | None,
    bare_quotes: bool,
    max_record_bytes: int | None,
) -> CsvFiles:
    """Concatenate the lines of valid records: single-chunk ones in ``complete_df``, multi-chunk ones in ``cut``."""
    reason = F.expr(
        f"CASE WHEN NOT sound THEN 'malformed' WHEN bytes > {literal(max_record_bytes)} THEN 'too_large' END"
    )
    valid_df = complete_df.filter(reason.isNull()).select(*RECORD, "line_count", "raws")
    invalid_df = complete_df.filter(reason.isNotNull())
    if cut is not None:
        sorted_lines = F.expr(
            "flatten(sort_array(collect_list(struct(line_no, raws))).raws) AS raws"
        )
        valid_df = valid_df.union(
            materialize(
                cut.filter(reason.isNull())
                .groupBy(*RECORD, "line_count")
                .agg(sorted_lines)
            )
        )
        invalid_df = invalid_df.union(cut.filter(reason.isNotNull()))
    records_df = valid_df.select(
        *RECORD,
        "line_count",
        strip_line_endings(F.array_join("raws", "")).alias("csv_text"),
    )
    records_df = records_df.union(
        invalid_df.filter("line_no = record_no").selectExpr(
            *RECORD, "line_count", "NULL"
        )
    )
    lines = invalid_df.select("*", F.posexplode("raws").alias("within", "raw"))
    return CsvFiles(
        records_df,
        bare_quotes,
        lines.select(*RECORD, F.expr("line_no + within"), strip_line_endings(), reason),
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes, for both start states (outside and inside quotes)."""
    text = strip_line_endings()
    has_quote = F.col("raw").contains('"')
    return lines.withColumns(
        {
            "open_from_outside": has_quote & text.rlike(_OPEN_FROM_OUTSIDE),
            "open_from_inside": ~has_quote | text.rlike(_OPEN_FROM_INSIDE),
        }
    )


def _with_quote_states(rows: DataFrame, order: WindowSpec, start: Column) -> DataFrame:
    """Flag whether each line or split ``continues`` a quoted field, given the window's initial state ``start``."""
    preceding_window = order.rowsBetween(Window.unboundedPreceding, -1)
    flips_df = rows.withColumn(
        "flips", F.count_if(F.expr(_FLIPS)).over(preceding_window)
    )
    # The quote state is the last one set unconditionally, toggled once for each flip since.
    base_state = F.last(
        F.expr(f"IF({_SETS}, int(open_from_outside) - flips, NULL)"), ignorenulls=True
    ).over(preceding_window)
    return flips_df.withColumn(
        "continues",
        (F.coalesce(base_state, start.cast("int")) + F.col("flips")) % 2 == 1,
    )


def _with_start_states(scan: SplitLines) -> DataFrame:
    """Return the split summaries, flagging whether each split ``starts_inside`` quotes. Reads no line text."""
    flips_df = (
        scan.lines.filter(_FLIPS)
        .join(scan.splits, SPLIT)
        .filter("2 * place > nvl(last_set, -1)")
    )
    splits_df = scan.splits.join(
        flips_df.groupBy(*SPLIT).agg(F.count("*").alias("last_flips")), SPLIT, "left"
    )
    transitions = {
        name: F.expr(f"(nvl(last_set, {start_state}) + nvl(last_flips, 0)) % 2 = 1")
        for start_state, name in enumerate(("open_from_outside", "open_from_inside"))
    }
    states_df = _with_quote_states(
        splits_df.withColumns(transitions),
        Window.partitionBy("file_id").orderBy("split"),
        F.lit(0),
    )
    return states_df.select(
        *scan.splits.columns, F.col("continues").alias("starts_inside")
    )


def _pieces(lines: DataFrame, bare_quotes: bool) -> DataFrame:
    """Group each split's lines into chunks by record. A chunk that ``opens`` and ``closes`` is a complete record."""
    split_window = Window.partitionBy(*SPLIT).orderBy("line_no")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    annotated_df = _with_quote_states(
        lines, split_window, F.col("starts_inside")
    ).withColumns(
        {
            "left_open": F.expr(
                "nvl(IF(continues, open_from_inside, open_from_outside), FALSE)"
            ),
            "record_no": F.max(F.expr("IF(continues, NULL, line_no)")).over(
                running_window
            ),
            "piece_no": F.floor(
                F.sum(F.octet_length("raw")).over(running_window) / PIECE_BYTES
            ),
        }
    )
    cell_regex = f"(?:{cell_pattern(bare_quotes)})"
    balanced_line = F.concat_ws(
        "",
        F.when(F.col("continues"), '"'),
        strip_line_endings(),
        F.when(F.col("left_open"), '"'),
    )
    # Single-line records are validated later, during parsing.
    is_valid = F.expr("NOT (continues OR left_open)") | balanced_line.rlike(
        rf"\A(?:{cell_regex},)*+{cell_regex}\z"
    )
    return annotated_df.groupBy(*SPLIT, "record_no", "piece_no").agg(
        F.expr("min(line_no) AS line_no"),
        F.expr("sort_array(collect_list(struct(line_no, raw))).raw AS raws"),
        F.expr("count(*) AS line_count"),
        F.bool_and(is_valid).alias("sound"),
        F.expr("sum(octet_length(raw)) AS bytes"),
        F.expr("NOT bool_and(continues) AS opens"),
        F.expr("NOT bool_and(left_open) AS closes"),
    )


def _validate_split_records(chunks_df: DataFrame) -> DataFrame:
    """Give each partial chunk its record's start line, line count, validity and size, computed without the text."""
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    record_window = Window.partitionBy(*RECORD)
    metadata_df = chunks_df.drop("raws").withColumn(
        "record_no", F.max("record_no").over(file_window)
    )
    stats_df = metadata_df.withColumns(
        {
            "line_count": F.sum("line_count").over(record_window),
            "sound": F.bool_and("sound").over(record_window)
            & F.bool_or("closes").over(record_window),
            "bytes": F.sum("bytes").over(record_window),
        }
    )
    return (
        chunks_df.select("file_id", "line_no", "raws")
        .join(materialize(stats_df), ["file_id", "line_no"])
        .select(*_PIECE)
    )
