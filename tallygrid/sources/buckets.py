"""Bucketed matrices and scratch tables, which Spark can join and aggregate without a shuffle.

Spark stores bucketing metadata only in a catalog. This module records it in the collection's metadata instead and
registers the files in the session catalog just long enough to write them or plan a read, so no persistent metastore
is needed. Other readers see an ordinary collection of cells.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators.bucketed import BucketedCells, overfull
from tallygrid.operators.matrix import CELL_KEY, SparseMatrix
from tallygrid.session import (
    NO_SUCCESS_MARKER_OPTIONS,
    new_temporary_path,
    run_in_parallel,
)
from tallygrid.sources.collection import Collection, Part


def write_bucketed(
    matrix: SparseMatrix, target: Collection, bucket_col: str, num_buckets: int
) -> None:
    """Overwrite ``target`` with the matrix, bucketed by ``bucket_col`` with one file per bucket.

    Bucket a left operand by ``col_no`` and a right operand by ``row_no``.
    ``num_buckets`` sets the number of tasks in later multiplications that use the matrix.
    """
    if bucket_col not in CELL_KEY or num_buckets < 1:
        raise ValueError(
            f"a matrix needs at least one bucket of row_no or col_no, not {num_buckets} of {bucket_col}"
        )
    cells = matrix.cells.selectExpr(
        *(f"bigint({name}) AS {name}" for name in CELL_KEY), "val"
    )
    skewed_keys = overfull(cells.groupBy(bucket_col).count(), num_buckets)
    part = Part(target.new_location(), cells.schema)
    is_skewed = F.col(bucket_col).isin(skewed_keys)
    part_dir = target.resolve(part.location)

    def write_buckets() -> None:
        writer = (
            cells.filter(~is_skewed)
            .repartition(num_buckets, bucket_col)
            .write.bucketBy(num_buckets, bucket_col)
            .sortBy(bucket_col)
        )
        with _temporary_table_name(target.spark) as table:
            writer.saveAsTable(table, "parquet", path=f"{part_dir}/light")

    run_in_parallel(
        target.spark,
        write_buckets,
        lambda: cells.filter(is_skewed).write.parquet(f"{part_dir}/heavy"),
    )
    layout = {"index": bucket_col, "buckets": num_buckets, "heavy_indices": skewed_keys}
    target.commit(
        part,
        n_rows=matrix.n_rows,
        n_cols=matrix.n_cols,
        bucketed=[part.location],
        layout=layout,
    )


def read_bucketed(source: Collection) -> BucketedCells | None:
    """Return the cells and bucket layout, or ``None`` unless ``source`` is unmodified :func:`write_bucketed` output."""
    version, spark = source.version(), source.spark
    if version.notes.get("bucketed") != list(version.parts):
        return None
    (part_dir,), layout, schema_ddl = (
        source.locations(),
        version.notes["layout"],
        source.read().schema.toDDL(),
    )
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"""CREATE TABLE {table} ({schema_ddl}) USING parquet LOCATION {{folder}}
                CLUSTERED BY ({layout["index"]}) SORTED BY ({layout["index"]}) INTO {layout["buckets"]} BUCKETS""",
            folder=f"{part_dir}/light",
        )
        bucketed_df = spark.table(table)
    return BucketedCells(
        **layout,
        light=bucketed_df,
        heavy=spark.read.schema(schema_ddl).parquet(f"{part_dir}/heavy"),
    )


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Write ``df`` as a bucketed scratch table, so windows, aggregations and joins on ``keys`` need no shuffle.

    The write does not shuffle either: each task writes one file per bucket it has rows for. Use this when
    each input partition contains few keys, a property that cannot otherwise be declared to the planner.
    """
    spark = df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.options(**NO_SUCCESS_MARKER_OPTIONS).bucketBy(
        min(num_buckets, max_buckets), *keys
    )
    with _temporary_table_name(spark) as table:
        writer.saveAsTable(table, "parquet", path=new_temporary_path(spark, "buckets"))
        return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its data files in place."""
    table = f"tallygrid_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
