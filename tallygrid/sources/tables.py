"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.sql import quoted
from tallygrid.sources.collection import Collection

PASSENGER_KEY = "passengerid"
PASSENGER_FIELDS = (
    "sex",
    "fullname",
    "age",
    "pclass",
    "deck",
    "ticket",
    "fare",
    "port",
    "survived",
    "remarks",
)

CELL_SCHEMA = "row_no bigint, col_no bigint, val bigint"
CELL_WRITE_SCHEMA = f"seq bigint, sent_at timestamp, {CELL_SCHEMA}"


def document_writes_schema(*keys: str) -> str:
    key_columns = ", ".join(f"{quoted(name)} string" for name in keys)
    return f"seq bigint, sent_at timestamp, op string, {key_columns}, body_json string"


SCHEMAS = {
    "passenger_csv": "file_id bigint, record_no bigint, csv_text string",
    "csv_file_pieces": "file_id bigint, piece_no bigint, piece_text string",
    "passengers": ", ".join(
        f"{name} string" for name in (PASSENGER_KEY, *PASSENGER_FIELDS)
    ),
    "passenger_writes": document_writes_schema(PASSENGER_KEY),
    "events": "event_id bigint, props string",
    "text_lines": "file_id bigint, line_no bigint, line_text string",
    "matrix_a": CELL_SCHEMA,
    "matrix_b": CELL_SCHEMA,
    "rect_a_writes": CELL_WRITE_SCHEMA,
    "rect_b_writes": CELL_WRITE_SCHEMA,
    # nn is the square of a 64-bit size, so it is read as a wider type than older logs use.
    "run_log": (
        "run_id bigint, time_ms bigint, nodes bigint, elap_sec double, m bigint, n bigint, p bigint, "
        "g bigint, d double, a_ct bigint, b_ct bigint, c_ct bigint, a_den double, b_den double, "
        "c_den double, rel_den double, a_norm double, b_norm double, c_norm double, ab_norm double, "
        "grp_cnt_avg bigint, nn decimal(38,0), gg bigint, dnn bigint, dnn_gg bigint"
    ),
    "job_records": "job_id string, current_step bigint, total_steps bigint, status_text string, start_time timestamp",
    "job_patches": (
        "seq bigint, job_id string, patched_at timestamp, current_step bigint, status_text string, result_name string"
    ),
    "job_states": "job_id string, task_state string, error_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_collection(spark: SparkSession, data_dir: str, name: str) -> Collection:
    """Return an input table as a collection that jobs can read from."""
    return Collection(spark, table_path(data_dir, name))
