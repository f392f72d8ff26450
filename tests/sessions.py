"""Spark sessions for the test suite."""

from __future__ import annotations

import traceback
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession

from tallygrid.catalog import discover_queries
from tallygrid.session import build_session
from tests.support import get_executed_plan, recorded_plans


@dataclass(frozen=True)
class QueryRun:
    result: pa.Table | None = None
    plan: str = ""
    error: str = ""


def local_session() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session in an unusual time zone, with auto-broadcast joins disabled to exercise large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@dataclass(frozen=True)
class QueryRuns:
    """Results by test case, plus the physical plans of every step run in the no-broadcast session."""

    by_case: dict[tuple[str, str], QueryRun]
    inner_plans: list[str]


def run_queries(
    datasets: Mapping[str, str], cases: Sequence[tuple[str, str]]
) -> QueryRuns:
    """Run ``(dataset, query name)`` cases concurrently, because a query on small data leaves most cores idle."""
    spark = local_session()
    queries = discover_queries()
    sessions = {"odd": without_broadcasts(spark)}

    def run_case(case: tuple[str, str]) -> QueryRun:
        dataset, name = case
        try:
            result_df = queries[name].run(
                sessions.get(dataset, spark), datasets[dataset]
            )
            return QueryRun(result_df.toArrow(), get_executed_plan(result_df))
        except Exception:
            return QueryRun(error=traceback.format_exc())

    with recorded_plans(sessions["odd"]) as plans, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        return QueryRuns(dict(zip(cases, pool.map(run_case, cases))), plans)
