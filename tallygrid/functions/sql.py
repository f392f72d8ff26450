"""Safe embedding of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PLAIN_TEXT = re.compile(r"[\w ./-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Render a Python scalar or list of scalars as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L" if -(2**63) <= value < 2**63 else f"{value}BD"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    return f"array({', '.join(literal(item) for item in value)})"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression on every reference inside a higher-order function's lambda, and the
    optimizer may also inline a named column's expression there.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run record, from SQL literals so that no Python worker is needed."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        f"struct({', '.join(literal(row.get(field.name)) for field in fields)})"
        for row in rows
    ]
    fields_ddl = ", ".join(
        f"{quoted(field.name)}: {field.dataType.simpleString()}" for field in fields
    )
    return spark.sql(
        f"SELECT inline(CAST(array({', '.join(structs)}) AS array<struct<{fields_ddl}>>))"
    )
