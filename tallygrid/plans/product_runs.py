"""Jobs that load or generate matrices, multiply them, store the product and log the run."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.labels import cell_id
from tallygrid.functions.sql import literal
from tallygrid.operators import blocks, matrix
from tallygrid.operators.bucketed import (
    BucketedCells,
    bucketed_product,
    can_bucket_join,
)
from tallygrid.operators.matrix import MatrixStats, SparseMatrix
from tallygrid.operators.products import count_terms_per_inner_index, multiply
from tallygrid.operators.skew import (
    Tiling,
    measure_join,
    choose_partition_count_for_rows,
)
from tallygrid.plans import operands
from tallygrid.session import (
    iter_parallel_results,
    get_shuffle_partitions,
    run_in_parallel,
)
from tallygrid.sources.buckets import read_bucketed, write_bucketed
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.matrices import read_entries, read_matrix, store_matrix
from tallygrid.sources.random_matrix import VALUE_RANGE, random_matrix, sweep_density
from tallygrid.sources.run_log import (
    RUN_RECORD_SCHEMA,
    log_run,
    compute_product_metrics,
    compute_timing_metrics,
)
from tallygrid.sources.tables import read_table, table_collection
from tallygrid.sources.text_files import write_lines_in_order

log = logging.getLogger(__name__)

# One and three times each power of ten, from 100 to 300,000,000.
SWEEP_SIZES = tuple(factor * 10**power for power in range(2, 9) for factor in (1, 3))

RUN_LOG = "run-log"
OPERANDS = ("matrix-a", "matrix-b")
PRODUCT = "matrix-c"
_GENERATED_AT_ONCE = 8
_OPERAND_FIGURES = {
    "cell_count": ("sum", "1L"),
    "square_sum": ("sum", "double(val) * val"),
    "last_row": ("max", "row_no"),
    "last_col": ("max", "col_no"),
}
_DENSITIES = ("a_den", "b_den", "c_den", "d", "rel_den")
_MEASURES = (
    "a_ct",
    "b_ct",
    "c_ct",
    *_DENSITIES,
    "a_norm",
    "b_norm",
    "c_norm",
    "ab_norm",
    "g",
)


@dataclass(frozen=True)
class ProductRun:
    """Result of a multiplication: statistics for A, B and C, the run record and the invalid entry count."""

    a: MatrixStats
    b: MatrixStats
    c: MatrixStats
    record: dict[str, Any]
    ignored: int = 0


@dataclass(frozen=True)
class StoredOperands:
    """Two stored matrices with their measured dimensions, statistics and skewed join keys.

    ``entries`` and ``is_cell`` (the SQL predicate for a valid entry) are keyed by side, ``a`` or ``b``.
    """

    sources: Mapping[str, Collection]
    entries: Mapping[str, DataFrame]
    is_cell: Mapping[str, str]
    figures: Mapping[str, Any]
    tiling: Tiling | None
    bucketed: tuple[BucketedCells, BucketedCells] | None

    @classmethod
    def inspect(
        cls, a: Collection, b: Collection, shape: tuple[int | None, ...] = (None,) * 3
    ) -> StoredOperands:
        """Profile two collections of cells or cell documents, ignoring entries outside ``shape`` if given."""
        sources = {"a": a, "b": b}
        valid_predicates = {}
        aggregates = {}
        for side, side_predicate, sizes in (
            ("a", "is_left", shape[:2]),
            ("b", "NOT is_left", shape[1:]),
        ):
            _check_stored_shape(sources[side], *sizes)
            valid_predicates[side] = f"{matrix.in_bounds_sql(*sizes)} AND val != 0"
            aggregates[f"{side}_ignored"] = (
                "sum",
                f"IF(NOT ({side_predicate}) OR {valid_predicates[side]}, 0L, 1L)",
            )
            for name, (agg_func, value) in _OPERAND_FIGURES.items():
                aggregates[f"{side}_{name}"] = (
                    agg_func,
                    f"IF({side_predicate} AND {valid_predicates[side]}, {value}, 0)",
                )
        left, right = run_in_parallel(
            a.spark, partial(read_entries, a), partial(read_entries, b)
        )
        bucketed = _get_cobucketed_operands(a, b)
        join_inputs = left.selectExpr("*", "col_no AS inner_no"), right.selectExpr(
            "*", "row_no AS inner_no"
        )
        tiling, metrics = measure_join(
            *join_inputs, None if bucketed else ["inner_no"], **aggregates
        )
        metrics = {name: value or 0 for name, value in metrics.items()}
        return cls(
            sources,
            {"a": left, "b": right},
            valid_predicates,
            metrics,
            tiling,
            bucketed,
        )

    @property
    def largest_index(self) -> int:
        return max(
            self.figures[f"{side}_last_{axis}"]
            for side in "ab"
            for axis in ("row", "col")
        )

    @property
    def ignored(self) -> int:
        return self.figures["a_ignored"] + self.figures["b_ignored"]

    def shaped(
        self, side: str, n_rows: int, n_cols: int
    ) -> tuple[SparseMatrix, MatrixStats]:
        """Return operand ``a`` or ``b`` with the given shape, and its statistics. Raise if a cell is out of bounds."""
        metrics = {name: self.figures[f"{side}_{name}"] for name in _OPERAND_FIGURES}
        operand = SparseMatrix(
            self.entries[side].filter(self.is_cell[side]).drop("document"),
            n_rows,
            n_cols,
        )
        for index, size in (
            (metrics["last_row"], n_rows),
            (metrics["last_col"], n_cols),
        ):
            if index > size:
                raise ValueError(
                    f"{self.sources[side].path} has index {index}, which does not fit size {size}"
                )
        return operand, MatrixStats.from_figures(n_rows, n_cols, metrics)

    def ignored_entries(self) -> DataFrame:
        """Return ``(operand, row_no, col_no, val, document, reason)`` for incomplete, zero or out-of-range entries."""
        reason_expr = """CASE WHEN row_no IS NULL OR col_no IS NULL OR val IS NULL THEN 'incomplete'
                         WHEN val = 0 THEN 'zero' ELSE 'out_of_range' END AS reason"""
        invalid_dfs = {
            side.upper(): df.filter(
                f"{self.figures[f'{side}_ignored'] > 0} AND ({self.is_cell[side]}) IS NOT TRUE"
            )
            for side, df in self.entries.items()
        }
        return matrix.union_with_label("operand", invalid_dfs).selectExpr(
            "*", reason_expr
        )


def _check_stored_shape(
    source: Collection, n_rows: int | None, n_cols: int | None
) -> None:
    stored_shape = [source.notes.get(name, 0) for name in ("n_rows", "n_cols")]
    if n_rows is not None and (stored_shape[0] > n_rows or stored_shape[1] > n_cols):
        raise ValueError(
            f"{source.path} is {stored_shape[0]} x {stored_shape[1]}, which does not fit size {n_rows} x {n_cols}"
        )


def _get_cobucketed_operands(
    a: Collection, b: Collection
) -> tuple[BucketedCells, BucketedCells] | None:
    left, right = read_bucketed(a), read_bucketed(b)
    return (left, right) if left and right and can_bucket_join(left, right) else None


def _store_product(
    a: tuple[SparseMatrix, MatrixStats],
    b: tuple[SparseMatrix, MatrixStats],
    target: Collection,
    square: bool,
    shards: int | None = None,
    stored: StoredOperands | None = None,
) -> ProductRun:
    """Overwrite ``target`` with A times B. The returned run record has no ID or timing metrics yet."""
    (left, a_stats), (right, b_stats) = a, b
    if stored and stored.bucketed and not stored.ignored:
        product = SparseMatrix(
            bucketed_product(*stored.bucketed), left.n_rows, right.n_cols
        )
    else:
        product = multiply(
            left, right, stored and stored.tiling, b_stats.density or 0.0
        )
    grid = blocks.Grid.for_product(
        left.n_rows, left.n_cols, right.n_cols, a_stats.cell_count + b_stats.cell_count
    )
    mean_load_df = blocks.compute_mean_load(
        blocks.count_tile_cells(left.cells, right.cells, grid), grid
    )
    c_stats, mean_load_row = run_in_parallel(
        target.spark, lambda: store_matrix(product, target, shards), mean_load_df.first
    )
    for name, stats in zip("ABC", (a_stats, b_stats, c_stats)):
        log.info("%s: %s", name, stats)
    record = (
        compute_product_metrics(a_stats, b_stats, c_stats, grid, square)
        | mean_load_row.asDict()
    )
    return ProductRun(a_stats, b_stats, c_stats, record)


def _finalize_run(
    run: ProductRun,
    store: Store,
    nodes: int,
    start_time: float,
    dense: bool,
    product: str = PRODUCT,
) -> ProductRun:
    """Export the product as text rows if ``dense`` is set, then append the run record to the store's run log."""
    if dense:
        export_dense(
            read_matrix(store.collection(product)),
            store.collection(f"{product}-dense", "text"),
        )
    return replace(
        run,
        record=log_run(
            store.collection(RUN_LOG),
            run.record | compute_timing_metrics(nodes, start_time),
        ),
    )


def _multiply_stored(
    stored: StoredOperands,
    shape: tuple[int, int, int],
    target: Collection,
    square: bool,
    shards: int | None,
) -> ProductRun:
    m, n, p = shape
    log.info(
        "ignored %d entries with an index outside the shape or a null or zero value",
        stored.ignored,
    )
    run = _store_product(
        stored.shaped("a", m, n),
        stored.shaped("b", n, p),
        target,
        square,
        shards,
        stored,
    )
    return replace(run, ignored=stored.ignored)


def run_square_product(
    a: Collection,
    b: Collection,
    n: int,
    store: Store,
    nodes: int = 1,
    shards: int | None = None,
    product: str = PRODUCT,
) -> ProductRun:
    """Multiply two stored n x n matrices, overwrite the ``product`` collection and log the run."""
    start_time = time.monotonic()
    matrix.check_sizes(n)
    run = _multiply_stored(
        StoredOperands.inspect(a, b), (n, n, n), store.collection(product), True, shards
    )
    return _finalize_run(run, store, nodes, start_time, dense=False)


def run_stored_rect_product(
    a: Collection,
    b: Collection,
    m: int,
    n: int,
    p: int,
    store: Store,
    nodes: int = 1,
    shards: int | None = None,
    product: str = PRODUCT,
    dense: bool = True,
) -> ProductRun:
    """Multiply stored m x n and n x p matrices, overwrite the ``product`` collection and log the run.

    Each operand is a table of cells or any collection of documents with ``row``, ``col`` and ``val`` fields,
    such as a bulk-loaded one. The product's quarantine is overwritten with the incomplete, zero and
    out-of-range entries. If ``dense`` is set, the product is also exported as text rows.
    """
    start_time = time.monotonic()
    target = store.collection(product)
    matrix.check_sizes(m, n, p)
    stored = StoredOperands.inspect(a, b, (m, n, p))
    run, staged_rejects = run_in_parallel(
        store.spark,
        partial(_multiply_stored, stored, (m, n, p), target, False, shards),
        partial(target.quarantine.stage, stored.ignored_entries()),
    )
    target.quarantine.commit(staged_rejects)
    return _finalize_run(run, store, nodes, start_time, dense, product)


def write_bucketed_operand(
    source: Collection, target: Collection, side: str, buckets: int
) -> None:
    """Overwrite ``target`` with a stored matrix, bucketed for reuse as the ``left`` or ``right`` operand.

    A left and a right operand with the same bucket count can be multiplied without shuffling either input.
    """
    cells_df = matrix.filter_valid_cells(read_entries(source))
    metadata = source.notes
    shape_df = cells_df.selectExpr(
        "nvl(max(row_no), 0) AS n_rows", "nvl(max(col_no), 0) AS n_cols"
    )
    shape = metadata if "n_rows" in metadata else shape_df.first()
    bucket_col = {"left": "col_no", "right": "row_no"}[side]
    write_bucketed(
        SparseMatrix(cells_df, shape["n_rows"], shape["n_cols"]),
        target,
        bucket_col,
        buckets,
    )


def choose_bucket_count(left: DataFrame, right: DataFrame) -> int:
    """Choose a bucket count so each bucket's cells and terms fit in one task. ``right`` may be a union of operands."""
    spark = left.sparkSession
    (row_count,) = (
        count_terms_per_inner_index(left, right)
        .selectExpr("nvl(sum(double(terms) + a_entries + b_entries), 0)")
        .first()
    )
    return choose_partition_count_for_rows(spark, row_count) or get_shuffle_partitions(
        spark
    )


def load_matrix(
    writes: DataFrame,
    target: Collection,
    n_rows: int | None = None,
    n_cols: int | None = None,
    shards: int | None = None,
) -> MatrixStats:
    """Overwrite ``target`` with one document per cell from a write log, and its quarantine with the invalid writes.

    An omitted dimension is inferred from the largest index.
    """
    cells_df = matrix.cells_from_writes(writes, n_rows, n_cols).select(
        cell_id().alias("cell_id"), "*"
    )
    aggregates = {
        **matrix.CELL_AGGREGATES,
        "n_rows": "nvl(max(row_no), 0)",
        "n_cols": "nvl(max(col_no), 0)",
    }
    staged, _ = run_in_parallel(
        target.spark,
        lambda: target.stage(cells_df, shards, ["cell_id"], aggregates),
        lambda: target.quarantine.replace(
            matrix.find_invalid_writes(writes, n_rows, n_cols)
        ),
    )
    n_rows = staged.figures["n_rows"] if n_rows is None else n_rows
    n_cols = staged.figures["n_cols"] if n_cols is None else n_cols
    target.commit(staged, n_rows=n_rows, n_cols=n_cols)
    stats = MatrixStats.from_figures(n_rows, n_cols, staged.figures)
    log.info("%s: %s", target.path, stats)
    return stats


def run_rect_product(
    a_writes: DataFrame,
    b_writes: DataFrame,
    m: int,
    n: int,
    p: int,
    store: Store,
    nodes: int = 1,
    shards: int | None = None,
    dense: bool = True,
    product: str = PRODUCT,
) -> ProductRun:
    """Load m x n and n x p matrices from their write logs, multiply them and log the run.

    Overwrites the stored operands and product, as well as the product's text export if ``dense`` is set.
    """
    start_time = time.monotonic()
    matrix.check_sizes(m, n, p)
    a, b = map(store.collection, OPERANDS)
    a_stats, b_stats = run_in_parallel(
        store.spark,
        partial(load_matrix, a_writes, a, m, n, shards),
        partial(load_matrix, b_writes, b, n, p, shards),
    )
    loaded_operands = (read_matrix(a), a_stats), (read_matrix(b), b_stats)
    run = _store_product(
        *loaded_operands, store.collection(product), square=False, shards=shards
    )
    return _finalize_run(run, store, nodes, start_time, dense, product)


def export_dense(source: SparseMatrix, target: Collection) -> DataFrame:
    """Overwrite ``target`` with the matrix as comma-separated text rows, and return the dense rows."""
    dense_df = matrix.to_dense_rows(source)
    write_lines_in_order(dense_df, "line", "row_no", target)
    return dense_df


def generate_matrix(
    target: Collection,
    n_rows: int,
    n_cols: int,
    density: float | Fraction,
    value_range: int = VALUE_RANGE,
    seed: int | str = 42,
    shards: int | None = None,
) -> MatrixStats:
    """Overwrite ``target`` with a seeded random matrix."""
    return store_matrix(
        random_matrix(target.spark, n_rows, n_cols, density, value_range, seed),
        target,
        shards,
    )


def run_random_rect_product(
    store: Store,
    m: int,
    n: int,
    p: int,
    a_density: float | Fraction,
    b_density: float | Fraction,
    value_range: int = VALUE_RANGE,
    seed: int = 42,
    shards: int | None = None,
    nodes: int = 1,
) -> ProductRun:
    """Overwrite the stored operands with random m x n and n x p matrices, multiply them and log the run."""
    matrix.check_sizes(m, n, p)
    a, b = map(store.collection, OPERANDS)
    run_in_parallel(
        store.spark,
        partial(generate_matrix, a, m, n, a_density, value_range, f"{seed}:a", shards),
        partial(generate_matrix, b, n, p, b_density, value_range, f"{seed}:b", shards),
    )
    return run_stored_rect_product(a, b, m, n, p, store, nodes, shards)


def run_size_sweep(
    store: Store, sizes: Sequence[int] = SWEEP_SIZES, seed: int = 42, nodes: int = 1
) -> DataFrame:
    """Multiply two random square matrices of each size, log the runs and return their records.

    All operands are generated first, in parallel. The multiplications then run sequentially so that
    resource contention does not distort their timings. The run log's metadata tracks the completed sizes
    for this seed and node count, and a restart skips them.
    """
    run_log = store.collection(RUN_LOG)
    sweep_name = f"sweep-seed-{seed}-nodes-{nodes}"
    pending_sizes = [
        n for n in dict.fromkeys(sizes) if f"{sweep_name}-size-{n}" not in run_log.notes
    ]

    def generate_operand(n: int, side: str) -> tuple[SparseMatrix, MatrixStats]:
        target = store.collection(f"{sweep_name}/size-{n}/matrix-{side}")
        stats = generate_matrix(
            target, n, n, sweep_density(n), seed=f"{seed}:{n}:{side}"
        )
        return read_matrix(target), stats

    generation_jobs = [
        partial(generate_operand, n, side) for n in pending_sizes for side in "ab"
    ]
    matrices = list(
        iter_parallel_results(store.spark, *generation_jobs, at_once=_GENERATED_AT_ONCE)
    )
    for n, a, b in zip(pending_sizes, matrices[::2], matrices[1::2]):
        start_time = time.monotonic()
        run = _store_product(
            a, b, store.collection(f"{sweep_name}/size-{n}/{PRODUCT}"), square=True
        )
        log_run(
            run_log,
            run.record | compute_timing_metrics(nodes, start_time),
            name=f"{sweep_name}-size-{n}",
        )
    run_ids = [run_log.notes[f"{sweep_name}-size-{n}"] for n in sizes]
    return run_log.read(RUN_RECORD_SCHEMA).filter(
        f"array_contains({literal(run_ids)}, run_id)"
    )


def _run_square_from_tables(spark: SparkSession, data_dir: str) -> Store:
    """Run the square product at the smallest size that fits both operands."""
    store = Store.scratch(spark)
    start_time = time.monotonic()
    stored = StoredOperands.inspect(
        *(table_collection(spark, data_dir, name) for name in ("matrix_a", "matrix_b"))
    )
    run = _multiply_stored(
        stored,
        (stored.largest_index,) * 3,
        store.collection(PRODUCT),
        square=True,
        shards=None,
    )
    _finalize_run(run, store, 1, start_time, dense=False)
    return store


def _run_rect_from_tables(spark: SparkSession, data_dir: str, dense: bool) -> Store:
    store = Store.scratch(spark)
    run_rect_product(
        *operands.read_rect_writes(spark, data_dir),
        *operands.infer_rect_shape(spark, data_dir),
        store,
        dense=dense,
    )
    return store


def multiply_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the two stored square matrices, log the run metrics and read back the product."""
    return _run_square_from_tables(spark, data_dir).collection(PRODUCT).read()


def multiply_shared_operand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A times B and A times A in parallel, reusing one bucketed copy of A without shuffling it."""
    a, b = operands.read_square_operands(spark, data_dir)
    store = Store.scratch(spark)
    n = operands.infer_square_size(spark, data_dir)
    buckets = choose_bucket_count(a, a.union(b))

    def bucket_operand(table_name: str, side: str) -> Collection:
        target = store.collection(f"{table_name}-{side}")
        write_bucketed_operand(
            table_collection(spark, data_dir, table_name), target, side, buckets
        )
        return target

    def run_product(name: str, table_name: str) -> DataFrame:
        run_square_product(
            shared_left, bucket_operand(table_name, "right"), n, store, product=name
        )
        return store.collection(name).read()

    shared_left = bucket_operand("matrix_a", "left")
    right_tables = {"AB": "matrix_b", "AA": "matrix_a"}
    product_dfs = run_in_parallel(
        spark, *(partial(run_product, *args) for args in right_tables.items())
    )
    return matrix.union_with_label("product", dict(zip(right_tables, product_dfs)))


def square_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the square product and return its record from the run log."""
    run_log_df = _run_square_from_tables(spark, data_dir).collection(RUN_LOG).read()
    return run_log_df.select(
        "n", *_MEASURES, "nn", "gg", "dnn", "dnn_gg", "nodes", "elap_sec", "time_ms"
    )


def multiply_rectangular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the matrices from the write logs, store the product as cells and dense text, and return its cells."""
    return _run_rect_from_tables(spark, data_dir, dense=True).collection(PRODUCT).read()


def rect_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rectangular product and return its record from the run log."""
    return (
        _run_rect_from_tables(spark, data_dir, dense=False)
        .collection(RUN_LOG)
        .read()
        .select("m", "n", "p", *_MEASURES)
    )


def load_matrix_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the write log of the rectangular A into a new collection and return the resulting cells."""
    target = Store.scratch(spark).collection("matrix-a")
    load_matrix(read_table(spark, data_dir, "rect_a_writes"), target, shards=5)
    return target.read()


def dense_rows_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rectangular product as dense rows and return each row's values and text line."""
    m, n, p = operands.infer_rect_shape(spark, data_dir)
    a, b = operands.read_rect_operands(spark, data_dir)
    store = Store.scratch(spark)
    store_matrix(
        multiply(SparseMatrix(a, m, n), SparseMatrix(b, n, p)),
        store.collection(PRODUCT),
    )
    return export_dense(
        read_matrix(store.collection(PRODUCT)),
        store.collection(f"{PRODUCT}-dense", "text"),
    )


def generate_random_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a random matrix with the shape of the rectangular A, drawing one sample per write to A."""
    writes = read_table(spark, data_dir, "rect_a_writes").filter(matrix.in_bounds_sql())
    m, n, n_samples = writes.selectExpr(
        "nvl(max(row_no), 1)", "nvl(max(col_no), 1)", "count(DISTINCT seq)"
    ).first()
    target = Store.scratch(spark).collection("matrix-a")
    generate_matrix(target, m, n, Fraction(n_samples, m * n))
    return target.read()


def random_rect_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply two random matrices sized from the rectangular A's writes, log the run and return A, B and C."""
    writes = read_table(spark, data_dir, "rect_a_writes").filter(matrix.in_bounds_sql())
    m, n, n_samples = writes.selectExpr(
        "count(DISTINCT row_no)", "count(DISTINCT col_no)", "count(DISTINCT seq)"
    ).first()
    store = Store.scratch(spark)
    run_random_rect_product(
        store,
        m,
        n,
        operands.RECT_COLUMNS,
        Fraction(n_samples, max(m * n, 1)),
        1,
        shards=5,
    )
    matrix_dfs = {
        label: store.collection(name).read()
        for label, name in zip("ABC", (*OPERANDS, PRODUCT))
    }
    return matrix.union_with_label("matrix", matrix_dfs)


def random_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one run per sweep size to a copy of the run log, and return each with the run count for its size."""
    store = Store.scratch(spark)
    run_log = store.collection(RUN_LOG).clone_from(
        table_collection(spark, data_dir, "run_log"), RUN_RECORD_SCHEMA
    )
    new_runs_df = run_size_sweep(store).select("n", "a_ct", "b_ct", "c_ct", "g")
    return new_runs_df.join(
        run_log.read().groupBy("n").count().toDF("n", "runs_logged"), "n"
    )
