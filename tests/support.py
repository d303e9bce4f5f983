"""Helpers for building small tables and comparing results."""

import random
from collections import defaultdict
from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.java_gateway import ensure_callback_server_started

from barwright import schemas
from barwright.functions.clock import to_instant
from barwright.session import (
    BLOCK_BARS,
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    TABLE_SHARDS,
    TASK_ROWS,
    overridden,
)
from barwright.timeframes import BAR_SECONDS

# Force small inputs through the large-scale code paths, using a non-UTC session time zone.
SMALL_PARTITION_SETTINGS = {
    BLOCK_BARS.name: 90,
    BROADCAST_BYTES.name: -1,
    HOT_KEY_ROWS.name: 20,
    TABLE_SHARDS.name: 2,
    TASK_ROWS.name: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/St_Johns",
}

_TIMEOUT_MILLISECONDS = 300_000
_DECIMALS = {
    f"decimal({precision},5)": pa.decimal128(precision, 5) for precision in (18, 19, 28)
}
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    **_DECIMALS,
}
_CONVERTERS = {
    "date": lambda value: to_instant(value).date(),
    "timestamp": to_instant,
    "double": float,
    **dict.fromkeys(_DECIMALS, lambda value: round(Decimal(str(value)), 5)),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts.

    Dates and timestamps may be strings, and prices may be any numeric type. Missing fields are null.
    """
    fields = [field.split() for field in schema.split(", ")]
    names = [name for name, _ in fields]
    rows = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=False))
        for row in rows
    ]
    columns = {}
    for name, dtype in fields:
        convert = _CONVERTERS.get(dtype, lambda value: value)
        values = [None if row.get(name) is None else convert(row[name]) for row in rows]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write_table(path, schema, rows):
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def make_df(spark, schema, rows):
    """Create a DataFrame with the rows in random order so tests cannot depend on input order."""
    return spark.createDataFrame(
        make_arrow_table(schema, random.Random(0).sample(rows, len(rows)))
    )


def make_bars_df(spark, rows, symbol="AAA", timeframe="1H"):
    """Create a DataFrame of bars for one series from (ts, open, high, low, close, volume) tuples."""
    return make_df(
        spark, schemas.BARS, [(ts, symbol, timeframe, *ohlcv) for ts, *ohlcv in rows]
    )


def make_consecutive_bars(values, symbol="AAA", timeframe="1D", start="2024-01-01"):
    """Build bar rows from OHLCV tuples, spaced one bar interval apart."""
    step = timedelta(seconds=BAR_SECONDS[timeframe])
    return [
        (to_instant(start) + i * step, symbol, timeframe, *ohlcv)
        for i, ohlcv in enumerate(values)
    ]


def make_flat_bars(closes, symbol="AAA", timeframe="1D", start="2024-01-01"):
    """Build consecutive bar rows with all OHLC prices set to the corresponding close."""
    return make_consecutive_bars(
        [(*[close] * 4, 1) for close in closes], symbol, timeframe, start
    )


def random_walk(seed, length, step=0.01):
    """Generate synthetic close prices from a geometric random walk starting near 100."""
    return (
        (100 * np.exp(np.cumsum(np.random.default_rng(seed).normal(0, step, length))))
        .round(5)
        .tolist()
    )


def records(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, optionally selecting only the given columns."""
    return [
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    ]


def read_records(data_dir, table_name):
    """Read an input table's rows as dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def group_by_series(bars, predicate=lambda bar: True):
    """Group bars matching ``predicate`` by (symbol, timeframe), sorted by timestamp."""
    series = defaultdict(list)
    for bar in sorted(filter(predicate, bars), key=lambda bar: bar["ts"]):
        series[bar["symbol"], bar["timeframe"]].append(bar)
    return series


def closed_above_zero(bar):
    """Return whether a bar has a positive close."""
    return bar["close"] is not None and bar["close"] > 0


def range_in_percent(bar):
    """Return a bar's range as a percentage of its low, or ``None`` if it lacks a high or a positive low."""
    if bar["high"] is None or bar["low"] is None or bar["low"] <= 0:
        return None
    return float((bar["high"] - bar["low"]) / bar["low"]) * 100


def list_data_files(data_dir):
    """Return the relative paths of all Parquet files under ``data_dir``. Spark never reuses a file name."""
    return {
        str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("*.parquet")
    }


def count_files_read(df):
    """Run a query and return the number of files scanned."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query_df = df.select("*")
        query_df.collect()
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return sum(
        metrics.apply("numFiles").value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a formatted string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


class _PlanListener:
    def __init__(self):
        self.plans, self.is_listening = [], True

    def onSuccess(self, action, execution, duration_ns):
        if self.is_listening:
            self.plans.append(
                execution.executedPlan()
                .toString()
                .partition("\n+- == Initial Plan ==")[0]
            )

    def onFailure(self, action, execution, error):
        pass

    class Java:
        implements = ("org.apache.spark.sql.util.QueryExecutionListener",)


@contextmanager
def plans_run(spark):
    """Capture the session's executed plans, including writes and checkpoints.

    The yielded list is complete only after the ``with`` block exits.
    """
    ensure_callback_server_started(spark.sparkContext._gateway)
    listener = _PlanListener()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty(_TIMEOUT_MILLISECONDS)
    spark._jsparkSession.listenerManager().register(listener)
    try:
        yield listener.plans
        listener_bus.waitUntilEmpty(_TIMEOUT_MILLISECONDS)
        assert listener.plans
    finally:
        # Python listeners cannot be unregistered, and clearing all listeners would also remove the Observation listener.
        listener.is_listening = False


def get_steps_below_shuffle(plan):
    """Yield the plan lines nested under a shuffle (Exchange) node."""
    exchange_indent = None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if exchange_indent is not None and indent > exchange_indent:
            yield line
        else:
            exchange_indent = indent if line[indent:].startswith("Exchange") else None


def remove_last_commit(job_dir):
    """Delete the latest commit from a streaming checkpoint so the batch is replayed.

    This simulates a crash just after the batch's output was written.
    """
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def run_duckdb(statement, data_dir):
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_has_rows(actual, expected):
    """Assert that a DataFrame contains exactly the expected tuples, ignoring row order.

    Dates and timestamps may be strings, and prices may be any numeric type.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in actual.dtypes)
    assert all(len(row) == len(actual.columns) for row in expected)
    assert_same_tables(actual.toArrow(), make_arrow_table(schema, expected))


def assert_same_tables(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order.

    Doubles may differ by ``tolerance``. Decimals are compared exactly unless ``tolerance`` exceeds 1e-5.
    """

    def get_column_types(table):
        return [
            (field.name, "instant" if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        ]

    def uses_tolerance(field):
        return pa.types.is_floating(field.type) or (
            pa.types.is_decimal(field.type) and tolerance > 1e-5
        )

    assert get_column_types(actual) == get_column_types(expected)
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending") for field in sorted(actual.schema, key=uses_tolerance)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name].cast(field.type)
        matches = pc.equal(left, right)
        if uses_tolerance(field):
            left = left.cast("double")
            right = right.cast("double")
            max_diff = pc.max_element_wise(pc.multiply(pc.abs(right), 1e-9), tolerance)
            matches = pc.less_equal(pc.abs(pc.subtract(left, right)), max_diff)
        mismatch_idx = pc.index(
            pc.coalesce(matches, pc.and_(left.is_null(), right.is_null())), False
        ).as_py()
        assert (
            mismatch_idx < 0
        ), f"got {actual.slice(mismatch_idx, 1).to_pylist()}, expected {expected.slice(mismatch_idx, 1).to_pylist()}"


def assert_same_frames(actual, expected):
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df, statement, data_dir, tolerance=1e-9):
    """Assert that a DataFrame's columns, types and rows match a DuckDB query over the tables in ``data_dir``."""
    assert_same_tables(df.toArrow(), run_duckdb(statement, data_dir), tolerance)
