"""Keys and human-readable labels for cells, sizes, densities and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations above these thresholds are displayed in minutes and hours, respectively.
MINUTES_THRESHOLD_SECONDS = 120
HOURS_THRESHOLD_SECONDS = 3600
# Inclusive thresholds for formatting sizes, squared sizes and densities in scientific notation.
SIZE_SCI_NOTATION_MIN = 10_000
AREA_SCI_NOTATION_MIN = 1_000_000
DENSITY_SCI_NOTATION_MAX = 0.0001


def cell_id(row: str = "row_no", col: str = "col_no") -> Column:
    """Build the key of a matrix cell, e.g. ``12-3``."""
    return F.concat_ws("-", row, col)


def format_dense_row(cells: str) -> Column:
    """Format a dense row as comma-separated values with a trailing comma."""
    return F.expr(f"concat(array_join({cells}, ','), ',')")


def format_series_label(nodes: str) -> Column:
    return F.expr(f"concat({nodes}, IF({nodes} = 1, ' node', ' nodes'))")


def format_axis_tick(value: str) -> Column:
    """Format in compact scientific notation with two significant digits: 1690 as ``1.7e+3``, 2000 as ``2e+3``."""
    scientific = F.expr(f"nvl2({value}, format_string('%.1e', {value}), NULL)")
    return F.regexp_replace(scientific, r"(?:\.0)?e([+-])0?(?=\d)", "e$1")


def duration_unit(seconds: str) -> Column:
    return F.expr(f"""CASE WHEN {seconds} > {HOURS_THRESHOLD_SECONDS} THEN 'hours'
                 WHEN {seconds} > {MINUTES_THRESHOLD_SECONDS} THEN 'minutes'
                 WHEN {seconds} IS NOT NULL THEN 'seconds' END""")


def convert_seconds(seconds: str, unit: str) -> Column:
    return F.expr(
        f"{seconds} / CASE {unit} WHEN 'hours' THEN 3600 WHEN 'minutes' THEN 60 ELSE 1 END"
    )


def duration_label(duration: str, unit: str) -> Column:
    """Format a duration with one or two decimal places and its unit, e.g. ``2.46 minutes`` or ``120.0 seconds``."""
    return F.expr(
        f"concat(regexp_replace(format_string('%.2f', {duration}), '0$', ''), ' ', {unit})"
    )


def format_size_label(size: str) -> Column:
    """Format a matrix size, e.g. ``3000`` or ``3.00e+04``."""
    return _format_integer_label(size, SIZE_SCI_NOTATION_MIN, digits=3)


def format_area_label(area: str) -> Column:
    """Format a squared matrix size, e.g. ``90000`` or ``9e+08``."""
    return _format_integer_label(area, AREA_SCI_NOTATION_MIN, digits=1)


def _format_integer_label(value: str, sci_notation_min: int, digits: int) -> Column:
    """Format an integer, rounding on its decimal digits because a double loses precision on large integers."""
    rounded = f"string((bigint(left(string({value}), {digits + 1})) + 5) div 10)"
    fraction = (
        f"concat('.', substring({rounded}, 2, {digits - 1}))" if digits > 1 else "''"
    )
    exponent = f"length(string({value})) - 1 + length({rounded}) - {digits}"
    return F.expr(f"""IF({value} >= {sci_notation_min},
               format_string('%s%se+%02d', left({rounded}, 1), {fraction}, {exponent}),
               string({value}))""")


def format_density_label(density: str) -> Column:
    """Format small densities like ``5.17e-05`` and others as plain decimals with up to 12 significant digits."""
    scientific = f"format_string('%.11e', {density})"
    integer_digits = f"rpad(replace(left({scientific}, 13), '.', ''), int(substring({scientific}, 15)) + 1, '0')"
    return F.expr(
        f"""CASE WHEN {density} <= {DENSITY_SCI_NOTATION_MAX}D THEN format_string('%.2e', {density})
                 WHEN {density} < 1e11 THEN regexp_replace(format_string('%.12g', {density}), '([.][0-9]+?)0+$', '$1')
                 WHEN {density} >= 1e11 THEN {integer_digits} END"""
    )
