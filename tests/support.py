"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrid.session import new_scratch_path
from tallygrid.sources.collection import Collection
from tallygrid.sources.tables import CELL_SCHEMA, SCHEMAS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, rows: Iterable[tuple | Mapping], schema: str) -> None:
    """Write tuples or dicts to a single Parquet file. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(dataset_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every table in ``SCHEMAS`` and return the directory path. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(dataset_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(dataset_dir)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | Mapping], schema: str
) -> DataFrame:
    """Create a Parquet-backed DataFrame so that Spark has size statistics, as it does for real input."""
    path = Path(new_scratch_path(spark, "test").removeprefix("file:")) / "rows.parquet"
    write_rows(path, rows, schema)
    return spark.read.schema(schema).parquet(str(path))


def dense_to_cells(spark: SparkSession, dense) -> DataFrame:
    dense = np.asarray(dense)
    return make_df(
        spark,
        [
            (int(i) + 1, int(j) + 1, int(dense[i, j]))
            for i, j in zip(*np.nonzero(dense))
        ],
        CELL_SCHEMA,
    )


def cells_to_dense(cells_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Convert sparse cells to a dense array, asserting that there are no zero values or duplicate coordinates."""
    rows = cells_df.select("row_no", "col_no", "val").collect()
    dense = np.zeros(shape, dtype=type(rows[0].val) if rows else int)
    for row_no, col_no, val in rows:
        dense[row_no - 1, col_no - 1] = val
    assert np.count_nonzero(dense) == len(rows)
    return dense


def random_dense(seed: int, shape: tuple[int, int], density: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(-10, 10, shape) * (rng.random(shape) < density)


def collect_sorted(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, result.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def query_duckdb(dataset_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _flatten_table(table: pa.Table) -> pa.Table:
    """If there is one list column, explode it and flatten structs. If there are several, convert them to strings."""
    list_columns = [
        field.name for field in table.schema if pa.types.is_list(field.type)
    ]
    if len(list_columns) != 1:
        stringified = {
            name: pa.array(map(repr, table[name].to_pylist()), pa.string())
            for name in list_columns
        }
        return pa.table(
            {name: stringified.get(name, table[name]) for name in table.column_names}
        )
    (name,) = list_columns
    element_indices = [
        (row, pos) for row, items in enumerate(table[name]) for pos in range(len(items))
    ]
    exploded = table.drop_columns(name).take(
        pa.array([row for row, _ in element_indices], pa.int64())
    )
    exploded = exploded.append_column(
        "place", pa.array([pos for _, pos in element_indices], pa.int64())
    )
    return exploded.append_column(
        name, table[name].combine_chunks().flatten()
    ).flatten()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Flatten the table, cast timestamps to integers and sort by all columns, floating-point columns last."""
    table = _flatten_table(table)
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.shape == expected.shape
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.type == right.type, f"{name} is {left.type}, expected {right.type}"
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} has nulls in other rows"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not left.equals(right):
            mismatch_index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(result: DataFrame) -> int:
    """Execute a shuffle-free plan and return the total number of rows output by its file scans."""
    result.collect()
    scans = result._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def shuffles_of(result: DataFrame) -> list[tuple[list[str], int]]:
    """Return each shuffle's column names and number of records written so far. Requires AQE to be disabled."""
    shuffles = []
    nodes = [result._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return shuffles


def _get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().sparkPlan().toString()


@contextmanager
def recorded_plans(
    spark: SparkSession, describe: Callable[[DataFrame], Any] = _get_physical_plan
) -> Iterator[list]:
    """Record the physical plan of every DataFrame that the block writes, checkpoints or collects in ``spark``."""
    plans, df_class = [], type(spark.range(0))

    def wrap_action(action: Callable) -> Callable:
        def wrapper(rows: DataFrame, *args, **kwargs):
            if rows.sparkSession is spark:
                plans.append(describe(rows))
            return action(rows, *args, **kwargs)

        return wrapper

    actions = {
        name: wrap_action(getattr(df_class, name))
        for name in ("checkpoint", "collect", "toArrow")
    }
    with mock.patch.multiple(
        df_class, write=property(wrap_action(df_class.write.fget)), **actions
    ):
        yield plans


def list_data_files(collection: Collection) -> list[Path]:
    """Return the collection's current data files, sorted by path."""
    return sorted(
        path
        for location in collection.locations()
        for path in Path(location.removeprefix("file:")).rglob("part-*")
    )


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def inject_failure(rows: DataFrame, condition: str) -> DataFrame:
    """Return a DataFrame that fails with the message ``stopped`` when it evaluates a row matching ``condition``."""
    return rows.where(f"IF({condition}, raise_error('stopped'), TRUE)")


@contextmanager
def stopping(
    owner: type, method: str, when: Callable = lambda _: True, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure before or right after a method call on a matching instance, and assert that the block raises."""
    original = getattr(owner, method)

    def failing_method(self, *args, **kwargs):
        if not when(self):
            return original(self, *args, **kwargs)
        if afterwards:
            original(self, *args, **kwargs)
        raise InterruptedError("stopped")

    with mock.patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="stopped"
    ):
        yield
