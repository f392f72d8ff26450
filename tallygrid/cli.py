"""Command-line interface. Run ``python -m tallygrid <command>`` or pass the package's ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.catalog import discover_queries
from tallygrid.operators import bodies, documents, jobs, profiling
from tallygrid.operators.matrix import filter_valid_cells
from tallygrid.plans import documents as merges
from tallygrid.plans import loading, product_runs, products, profiles, run_reports, text
from tallygrid.plans.jobs import run_tracked_profile
from tallygrid.session import build_session
from tallygrid.sources.collection import Collection, Store
from tallygrid.sources.job_log import JobLog
from tallygrid.sources.keyed import KeyedCollection
from tallygrid.sources.matrices import read_entries, read_matrix
from tallygrid.sources.random_matrix import VALUE_RANGE
from tallygrid.sources.result_sets import RESULT_PREFIX, ResultSets
from tallygrid.sources.tables import CELL_WRITE_SCHEMA, document_writes_schema
from tallygrid.streaming import feeds
from tallygrid.streaming import jobs as streams

Arguments = argparse.Namespace
Argument = tuple[str, dict]

_COMMANDS: list[tuple[Callable, Sequence[Argument]]] = []


def _arg(name: str, help: str, **kwargs) -> Argument:
    return name, {"help": help, **kwargs}


def _register_command(*arguments: Argument):
    """Register a ``(store, args)`` handler as a subcommand of the same name, using its docstring as the help text."""

    def decorator(handler: Callable) -> Callable:
        _COMMANDS.append((handler, arguments))
        return handler

    return decorator


def _collection_args(role: str) -> list[Argument]:
    return [
        _arg(role, "a collection name in the store, or an absolute path or URL"),
        _arg(f"--{role}-format", "its Spark file format", default="parquet"),
        _arg(
            f"--{role}-option",
            "a reader or writer option for it",
            action="append",
            default=[],
            metavar="KEY=VALUE",
        ),
    ]


def _get_collection(store: Store, args: Arguments, role: str) -> Collection:
    options = dict(option.split("=", 1) for option in getattr(args, f"{role}_option"))
    return store.collection(
        getattr(args, role), getattr(args, f"{role}_format"), **options
    )


def _read_cells(store: Store, args: Arguments, role: str) -> DataFrame:
    return filter_valid_cells(read_entries(_get_collection(store, args, role)))


_SOURCE = _collection_args("source")
_TARGET = _collection_args("target")
_KEY_ARG = _arg("--key", "the field that identifies a document", required=True)
_STORED_KEY_ARG = _arg(
    "--key",
    "the key's columns; by default those that the collection was stored by",
    nargs="+",
)
_BATCH_ARG = _arg(
    "--batch",
    "the batch's number, counted upward, so that a rerun applies it only once",
    type=int,
)
_PRODUCT_ARG = _arg(
    "--product",
    "the collection that the product replaces",
    default=product_runs.PRODUCT,
)
_SHARDS_ARG = _arg("--shards", "the number of shards to write", type=int, default=1)
_NODES_ARG = _arg(
    "--nodes", "the cluster size to log the run under", type=int, default=1
)
_SEED_ARG = _arg("--seed", "the seed of the random draws", type=int, default=42)
_VALUE_RANGE_ARG = _arg(
    "--value-range",
    "values lie from minus this to one below it",
    type=int,
    default=VALUE_RANGE,
)
_FEED_ARG = _arg("feed", "the folder in which Parquet files of new rows land")
_POLL_INTERVAL_ARG = _arg(
    "--every",
    "poll at this interval, such as '1 minute', instead of ending when caught up",
)


def _size_arg(name: str, description: str) -> Argument:
    return _arg(name, f"the number of {description}", type=int)


_RECT_SIZE_ARGS = (
    _size_arg("m", "rows of A"),
    _size_arg("n", "columns of A and rows of B"),
    _size_arg("p", "columns of B"),
)


@_register_command(
    _arg("folder", "a folder of headed CSV files"),
    *_TARGET,
    _KEY_ARG,
    _SHARDS_ARG,
    _arg("--bare-quotes", "accept quotes inside unquoted cells", action="store_true"),
    _arg(
        "--max-record-bytes",
        "quarantine longer records; by default there is no limit",
        type=int,
    ),
)
def load_csv(store: Store, args: Arguments):
    """Overwrite a collection with documents from CSV files, and show the first two."""
    target = _get_collection(store, args, "target")
    options = {
        "bare_quotes": args.bare_quotes,
        "max_record_bytes": args.max_record_bytes,
    }
    loaded_df = loading.load_csv_folder(
        args.folder, target, args.key, args.shards, **options
    )
    return documents.preview_documents(loaded_df, args.key.lower())


@_register_command(
    _arg("folder", "a folder of bulk-load files"),
    _SHARDS_ARG,
    _arg(
        "--load-id",
        "a name under which a stopped load can be run again without counting a write twice",
    ),
)
def load_bulk(store: Store, args: Arguments):
    """Ingest bulk-load files into the collections they specify, and print each collection's size."""
    return dict(loading.load_bulk_folder(args.folder, store, args.shards, args.load_id))


@_register_command(*_SOURCE)
def field_types(store: Store, args: Arguments):
    """Show the observed JSON types and the inferred type of each field in a bulk-loaded collection."""
    return bodies.field_types(_get_collection(store, args, "source").read()).orderBy(
        F.desc("docs"), "field"
    )


@_register_command(*_SOURCE, *_TARGET, _SHARDS_ARG)
def to_columns(store: Store, args: Arguments):
    """Copy a bulk-loaded collection into one with a typed column per field."""
    return loading.store_as_columns(
        _get_collection(store, args, "source"),
        _get_collection(store, args, "target"),
        args.shards,
    )


@_register_command(
    *_SOURCE, _arg("ids", "the ids to fetch", nargs="+"), _STORED_KEY_ARG
)
def get(store: Store, args: Arguments):
    """Print the documents with the given ids and report any ids not found. Matrix cell ids look like 12-3."""
    fetched_df = KeyedCollection(
        _get_collection(store, args, "source"), args.key
    ).fetch_ids(args.ids)
    records = [
        row.asDict(recursive=True) for row in fetched_df.orderBy("doc_id").collect()
    ]
    return [{**(record.pop("doc") or {}), **record} for record in records]


@_register_command(
    *_SOURCE, *_TARGET, _SHARDS_ARG, _arg("--key", "the field to shard by")
)
def copy(store: Store, args: Arguments):
    """Copy a collection to another location, format and shard count."""
    source = _get_collection(store, args, "source")
    target = _get_collection(store, args, "target")
    return documents.count_rows(
        loading.copy_documents(source, target, args.shards, args.key)
    )


@_register_command(
    *_SOURCE,
    _arg("target", "where the files go"),
    _KEY_ARG,
    _arg("--address", "INDEX/TYPE", required=True),
)
def export_bulk(store: Store, args: Arguments):
    """Export a collection as bulk-load files, and print the output directory."""
    target, (index, doc_type) = store.collection(
        args.target, "text"
    ), args.address.split("/")
    loading.export_documents(
        _get_collection(store, args, "source").read(), target, index, doc_type, args.key
    )
    return target.locations()


@_register_command(
    *_SOURCE,
    _arg("target", "where the files go"),
    _arg("--address", "INDEX/TYPE", required=True),
)
def export_matrix(store: Store, args: Arguments):
    """Export a stored matrix as bulk-load files keyed by position, and print the output directory."""
    target = store.collection(args.target, "text")
    cells_df = _read_cells(store, args, "source")
    loading.export_cells(cells_df, target, *args.address.split("/"))
    return target.locations()


@_register_command(
    *_SOURCE,
    *_TARGET,
    _STORED_KEY_ARG,
    _arg("--whole-only", "use only whole-document writes", action="store_true"),
)
def apply_writes(store: Store, args: Arguments):
    """Merge the source write log into the target collection, handling late and duplicate rows."""
    merge = merges.upsert if args.whole_only else merges.replay
    return documents.count_rows(
        merge(
            _get_collection(store, args, "target"),
            _read_write_log(store, args),
            args.key,
        )
    )


@_register_command(*_SOURCE, *_TARGET, _STORED_KEY_ARG, _BATCH_ARG)
def write(store: Store, args: Arguments):
    """Apply one batch of writes from the source to the target collection, rewriting only the affected shards."""
    merges.write(
        _get_collection(store, args, "target"),
        _read_write_log(store, args),
        args.key,
        args.batch,
    )


def _read_write_log(store: Store, args: Arguments) -> DataFrame:
    key_cols = KeyedCollection(_get_collection(store, args, "target"), args.key).key
    return _get_collection(store, args, "source").read(
        document_writes_schema(*key_cols)
    )


@_register_command(
    *_SOURCE,
    *_TARGET,
    _STORED_KEY_ARG,
    _arg("--fields", "the fields to set; by default all other columns", nargs="+"),
    _arg("--order", "the column that orders the patches", default="seq"),
    _BATCH_ARG,
)
def patch(store: Store, args: Arguments):
    """Apply partial updates from the source to the target's records. A null leaves the field unchanged."""
    patches_df = _get_collection(store, args, "source").read()
    merges.patch(
        _get_collection(store, args, "target"),
        patches_df,
        args.key,
        args.fields,
        args.order,
        args.batch,
    )


@_register_command(
    *_SOURCE, *_TARGET, _arg("--field", "count every value of this field only")
)
def profile(store: Store, args: Arguments):
    """Append the repeated values of every field to a results collection, and show the most frequent."""
    source = _get_collection(store, args, "source")
    target = _get_collection(store, args, "target")
    if args.field is None:
        return profiling.get_top_values(profiles.append_profile(source, target))
    return profiling.get_top_values(
        profiles.append_value_counts(source, target, args.field)
    )


@_register_command(
    _arg("job_id", "the job's id"),
    *_SOURCE,
    _arg("--prefix", "the result sets' name", default=RESULT_PREFIX),
)
def tracked_profile(store: Store, args: Arguments):
    """Run or resume a profiling job that reports its progress and writes a numbered result set."""
    run_tracked_profile(
        args.job_id,
        _get_collection(store, args, "source"),
        ResultSets(store, args.prefix),
        JobLog(store),
    )
    return job_status(store, Arguments(job_ids=[args.job_id]))


@_register_command(_arg("job_ids", "the jobs to show; all if none is given", nargs="*"))
def job_status(store: Store, args: Arguments):
    """Show the state and progress of tracked jobs."""
    job_log = JobLog(store)
    return jobs.get_job_status(
        job_log.records(*args.job_ids),
        job_log.patches(*args.job_ids),
        job_log.states(*args.job_ids),
    )


@_register_command(_arg("folder", "a folder of UTF-8 text files"))
def text_report(store: Store, args: Arguments):
    """Show the line count, character count and ten most frequent words of text files."""
    return text.report_text_folder(store.spark, args.folder)


@_register_command(
    *_TARGET,
    _size_arg("rows", "rows"),
    _size_arg("columns", "columns"),
    _arg("density", "draws per cell", type=float),
    _VALUE_RANGE_ARG,
    _SEED_ARG,
    _SHARDS_ARG,
)
def generate(store: Store, args: Arguments):
    """Overwrite a collection with a random sparse matrix."""
    target = _get_collection(store, args, "target")
    sampling_args = (args.density, args.value_range, args.seed)
    return str(
        product_runs.generate_matrix(
            target, args.rows, args.columns, *sampling_args, args.shards
        )
    )


@_register_command(*_SOURCE, *_TARGET, _SHARDS_ARG)
def load_matrix(store: Store, args: Arguments):
    """Overwrite the target collection with the matrix built from the source log of cell writes."""
    writes_df = _get_collection(store, args, "source").read(CELL_WRITE_SCHEMA)
    return str(
        product_runs.load_matrix(
            writes_df, _get_collection(store, args, "target"), shards=args.shards
        )
    )


@_register_command(
    *_SOURCE,
    *_TARGET,
    _arg(
        "--side", "which operand it will be", choices=("left", "right"), required=True
    ),
    _arg(
        "--buckets",
        "the number of buckets, which both operands must share",
        type=int,
        required=True,
    ),
)
def lay_out(store: Store, args: Arguments):
    """Copy a stored matrix, bucketed by its inner index so that it can be multiplied without shuffling it."""
    source = _get_collection(store, args, "source")
    target = _get_collection(store, args, "target")
    product_runs.write_bucketed_operand(source, target, args.side, args.buckets)


@_register_command(
    *_collection_args("a"),
    *_collection_args("b"),
    _size_arg("n", "rows and columns"),
    _NODES_ARG,
    _SHARDS_ARG,
    _PRODUCT_ARG,
)
def multiply_square(store: Store, args: Arguments):
    """Multiply two stored square matrices, store the product and log the run."""
    a = _get_collection(store, args, "a")
    b = _get_collection(store, args, "b")
    return product_runs.run_square_product(
        a, b, args.n, store, args.nodes, args.shards, args.product
    ).record


@_register_command(
    *_collection_args("a"),
    *_collection_args("b"),
    *_RECT_SIZE_ARGS,
    _NODES_ARG,
    _SHARDS_ARG,
    _PRODUCT_ARG,
)
def multiply_rect(store: Store, args: Arguments):
    """Multiply two stored matrices, or two logs of cell writes; store the product as cells and text and log the run."""
    a = _get_collection(store, args, "a")
    b = _get_collection(store, args, "b")
    run_args = (args.m, args.n, args.p, store, args.nodes, args.shards)
    num_write_logs = sum("seq" in source.read().columns for source in (a, b))
    if num_write_logs == 1:
        raise SystemExit(
            "one operand is a log of writes and the other is not; run load-matrix on it first"
        )
    if num_write_logs:
        write_logs = a.read(CELL_WRITE_SCHEMA), b.read(CELL_WRITE_SCHEMA)
        return product_runs.run_rect_product(
            *write_logs, *run_args, product=args.product
        ).record
    return product_runs.run_stored_rect_product(
        a, b, *run_args, product=args.product
    ).record


@_register_command(
    *_RECT_SIZE_ARGS,
    _arg("a_density", "draws per cell of A", type=float),
    _arg("b_density", "draws per cell of B", type=float),
    _VALUE_RANGE_ARG,
    _SEED_ARG,
    _SHARDS_ARG,
    _NODES_ARG,
)
def random_rect(store: Store, args: Arguments):
    """Generate and store two random matrices, multiply them and log the run."""
    sampling_args = (args.a_density, args.b_density, args.value_range, args.seed)
    return product_runs.run_random_rect_product(
        store, args.m, args.n, args.p, *sampling_args, args.shards, args.nodes
    ).record


@_register_command(*_SOURCE, _arg("target", "where the files go"))
def export_dense(store: Store, args: Arguments):
    """Export a stored matrix as comma-separated rows, and print the output directory."""
    target = store.collection(args.target, "text")
    product_runs.export_dense(
        read_matrix(_get_collection(store, args, "source")), target
    )
    return target.locations()


@_register_command(
    *_collection_args("a"), *_collection_args("b"), *_collection_args("product")
)
def verify_product(store: Store, args: Arguments):
    """Check a stored product against checksums of its operands; exit with an error if they differ."""
    a, b = (_read_cells(store, args, role) for role in "ab")
    verification = products.verify_product(
        a, b, _get_collection(store, args, "product")
    )
    if not verification.passed:
        raise SystemExit(f"{verification.mismatches} checksums differ")
    return "all checksums agree"


@_register_command(
    *_SOURCE,
    _arg("exponent", "the power to raise it to", type=int),
    _arg("target", "the folder of its powers"),
)
def power(store: Store, args: Arguments):
    """Raise a stored square matrix to a power, resuming from previously stored powers."""
    cells_df = _read_cells(store, args, "source")
    powers_store = Store(store.spark, store.path(args.target))
    return documents.count_rows(
        products.raise_to_power(cells_df, args.exponent, powers_store)
    )


@_register_command(
    _arg(
        "--sizes",
        "the matrix sizes",
        type=int,
        nargs="+",
        default=product_runs.SWEEP_SIZES,
    ),
    _SEED_ARG,
    _NODES_ARG,
)
def sweep(store: Store, args: Arguments):
    """Benchmark the multiplication of two random square matrices at each size, and log the runs."""
    runs_df = product_runs.run_size_sweep(store, args.sizes, args.seed, args.nodes)
    return runs_df.select("n", "a_ct", "b_ct", "c_ct", "g", "elap_sec").orderBy("n")


@_register_command()
def scaling_chart(store: Store, args: Arguments):
    """Build chart data of run time by input size from the store's run log."""
    return run_reports.write_scaling_chart(
        store.collection(product_runs.RUN_LOG).read(), store
    ).orderBy("nodes", "idx")


@_register_command(
    _arg("feed", "the folder in which new text files land"),
    *_TARGET,
    _POLL_INTERVAL_ARG,
)
def follow_words(store: Store, args: Arguments):
    """Incrementally update word counts as text files arrive."""
    lines_df = (
        store.spark.readStream.option("maxBytesPerTrigger", feeds.BATCH_BYTES)
        .text(args.feed)
        .toDF("line_text")
    )
    feeds.await_queries(
        *streams.WordCounts(_get_collection(store, args, "target")).start(
            lines_df, args.every
        )
    )


@_register_command(
    _FEED_ARG,
    *_TARGET,
    _KEY_ARG,
    _arg("--fields", "the other fields to keep", nargs="+", required=True),
    _POLL_INTERVAL_ARG,
)
def follow_writes(store: Store, args: Arguments):
    """Incrementally update a document collection as writes arrive."""
    writes_df = feeds.read_parquet_stream(
        store.spark, args.feed, document_writes_schema(args.key)
    )
    job = streams.Documents(
        _get_collection(store, args, "target"), args.key, args.fields
    )
    feeds.await_queries(*job.start(writes_df, args.every))


@_register_command(*_SOURCE)
def show(store: Store, args: Arguments):
    """Show the current rows of a collection."""
    return _get_collection(store, args, "source").read()


@_register_command(
    _arg("name", "one of the names that 'queries' lists"),
    _arg("data_dir", "the folder of input tables"),
    _arg("--into", "replace this collection by the result instead of showing it"),
)
def query(store: Store, args: Arguments):
    """Run a named query on a directory of input tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(f"no query is named {args.name}")
    result_df = queries[args.name].run(store.spark, args.data_dir)
    return store.collection(args.into).replace(result_df) if args.into else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallygrid", description="Spark jobs for documents, text and matrices."
    )
    parser.add_argument(
        "--store",
        default=".",
        help="the folder of collections; on a cluster, a shared one",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.")
    for handler, arguments in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name, kwargs in arguments:
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, named_query in discover_queries().items():
            print(f"{name}: {named_query.purpose}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallygrid").setLevel(logging.INFO)
    result = args.run(
        Store(build_session(f"tallygrid {args.command}", args.master), args.store), args
    )
    if isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif result is not None:
        print(result if isinstance(result, str) else json.dumps(result, default=str))
