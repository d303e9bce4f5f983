"""Tests that each query with an equivalent SQL statement returns the same columns, types and rows."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from typing import NamedTuple

import pyarrow as pa
import pytest

from barwright.queries import all_queries, get_equivalent_sql
from barwright.session import overridden
from tests.support import (
    SMALL_PARTITION_SETTINGS,
    assert_same_tables,
    get_physical_plan,
    plans_run,
    run_duckdb,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
)
QUERIES_WITH_WORK_DIR = sorted(
    name for name, query in QUERIES.items() if "work_dir" in signature(query).parameters
)

# These queries round doubles to five decimals, so Spark and DuckDB may differ by one in the last digit.
ROUNDED_QUERIES = {"backfill_vwap", "upsert_vwap", "write_vwap_table"}


class QueryResult(NamedTuple):
    folder: str
    plan: str
    all_plans: list[str]
    rows: pa.Table
    rows_of_rerun: pa.Table | None


def run_query(spark, name, folder, settings, options):
    """Run a query in a new session, then rerun it if ``options`` provides a working directory."""
    session = spark.newSession()
    with overridden(session, settings):
        with plans_run(session) as plans:
            result = QUERIES[name](session, folder, **options)
            plan = get_physical_plan(result)
            rows = result.toArrow()
        rerun_rows = (
            QUERIES[name](session, folder, **options).toArrow() if options else None
        )
        return QueryResult(folder, plan, plans, rows, rerun_rows)


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    """Run the selected tests' queries concurrently in separate sessions, since small jobs are mostly idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    futures = {}
    for tables, name in dict.fromkeys(
        (params["tables"], params["name"]) for params in selected_params
    ):
        input_dir = request.getfixturevalue(f"{tables}_dir")
        settings = SMALL_PARTITION_SETTINGS if tables == "awkward" else {}
        options = (
            {"work_dir": tmp_path_factory.mktemp(name)}
            if tables == "sample" and name in QUERIES_WITH_WORK_DIR
            else {}
        )
        futures[tables, name] = pool.submit(
            run_query, spark, name, input_dir, settings, options
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started, tables, name):
    return started[tables, name].result()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(outcome, name):
    expected = run_duckdb(get_equivalent_sql(QUERIES[name]), outcome.folder)
    assert_same_tables(
        outcome.rows, expected, tolerance=1.01e-5 if name in ROUNDED_QUERIES else 1e-9
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_queries_without_sql_return_no_rows_for_empty_input(outcome):
    assert len(outcome.rows) == 0


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_physical_plan_has_no_unscalable_operators(outcome):
    assert len(outcome.rows) > 0
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        "".join(outcome.all_plans),
    )
    # Allow a single partition only for one-row results: a global aggregate or a Bloom filter subquery added by Spark.
    main_plan = outcome.plan.partition("===== Subqueries =====")[0]
    assert "SinglePartition" not in main_plan or len(outcome.rows) == 1


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_WORK_DIR)
def test_rerun_in_same_work_dir_returns_same_rows(outcome):
    assert_same_tables(outcome.rows_of_rerun, outcome.rows, tolerance=1e-6)


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize(
    ("name", "column", "scans"),
    [("daily_returns", "close", 1)],
)
def test_largest_input_has_no_redundant_scans_with_broadcast_disabled(
    outcome, column, scans
):
    scan_nodes = re.findall(
        rf"FileScan parquet \[[^\]]*\b{column}#[^\]]*\]", "".join(outcome.all_plans)
    )
    assert len([node for node in scan_nodes if "status#" not in node]) == scans
