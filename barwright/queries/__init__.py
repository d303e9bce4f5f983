"""Predefined queries over a directory of input tables, each called as ``query(spark, data_dir)``.

A query runs an operator or a job with its default settings over whole tables. Queries that write output use
``work_dir``, by default a new directory under the session's shared directory. Where a query can be expressed in
plain SQL, a DuckDB statement of the same name is stored alongside it, and the tests check that the results match.
"""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from importlib import import_module, resources
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from barwright.session import scratch_path
from barwright.sources.folders import Location

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

# The default as-of time for these queries, fixed so that the same input always gives the same results.
SNAPSHOT_TIME = datetime(2025, 4, 2, tzinfo=UTC)


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return a query's output directory: ``work_dir`` if given, otherwise a new scratch path."""
    return str(work_dir).rstrip("/") if work_dir else scratch_path(spark, "work")


def report(spark: SparkSession, output_dir: str, name: str, **metrics: object) -> None:
    """Log a query's metrics and save them as ``<name>_report.json``."""
    log.info("%s: %s", name, metrics)
    (Location(spark, output_dir) / f"{name}_report.json").write_json(metrics)


def all_queries() -> dict[str, Query]:
    """Return every query in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB statement that produces the same rows as ``query``, or ``None`` if there is none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
