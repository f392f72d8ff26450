"""Named query discovery for the CLI and tests."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "plans.loading",
    "plans.documents",
    "plans.profiles",
    "plans.text",
    "plans.product_runs",
    "plans.products",
    "plans.structure",
    "plans.models",
    "plans.run_reports",
    "plans.jobs",
    "streaming.backfills",
)


@dataclass(frozen=True)
class NamedQuery:
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def sql(self) -> str | None:
        """The query's reference SQL, if any. The SQL module is imported lazily."""
        return getattr(
            importlib.import_module(f"{self.run.__module__}_sql"),
            self.run.__name__.upper(),
            None,
        )


def discover_queries() -> dict[str, NamedQuery]:
    """Return all public functions in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module_name in _QUERY_MODULES:
        module = importlib.import_module(f"tallygrid.{module_name}")
        for name, member in vars(module).items():
            is_candidate = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(member).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = NamedQuery(member)
    return queries
