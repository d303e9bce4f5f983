"""Spark session setup, tuning settings and checkpointing to shared storage."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from barwright.functions.columns import alias_columns

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer Spark session setting. Settings affect how work is partitioned, never the results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Size of the time blocks used to partition a series, in bars of that series' timeframe.
BLOCK_BARS = Setting("spark.barwright.blockBars", 4096)
# Broadcast threshold: the maximum measured size of a lookup table, in bytes.
BROADCAST_BYTES = Setting("spark.barwright.broadcastBytes", 64 * 1024 * 1024)
# Skew threshold: keys with at most this many rows are never split across tasks.
HOT_KEY_ROWS = Setting("spark.barwright.hotKeyRows", 100_000)
# Approximate maximum number of rows per sort task.
SORT_ROWS = Setting("spark.barwright.sortRows", 400_000)
# Number of shards per partition in a new table. Zero derives it from the table's symbol count.
TABLE_SHARDS = Setting("spark.barwright.tableShards", 0)
# Minimum number of narrow rows that justifies a separate task in an iterative job.
TASK_ROWS = Setting("spark.barwright.taskRows", 50_000)
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. None of them affect results."""
    builder = SparkSession.builder.appName("barwright").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's memory and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order.

    All steps finish before this returns or raises. Their Spark jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_sort_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of sort tasks for a row count, scaling it to keep task size bounded.

    Spark partitions by a fixed count and by compressed size, but bars take many times that space when sorted.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + rows // TASK_ROWS.of(spark)
    )
    return max(math.ceil(rows / SORT_ROWS.of(spark)), parallelism, 2)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="barwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate aggregates over them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, *alias_columns(aggregates)))
    return checkpointed_df, observation.get


def checkpoint_compactly(rows: DataFrame) -> DataFrame:
    """Checkpoint narrow ``rows`` and coalesce the partitions based on the row count."""
    checkpointed_df, metrics = checkpoint_and_measure(rows, count=count("*"))
    return _coalesce_by_row_count(checkpointed_df, metrics["count"])


def checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read them back coalesced by row count, for iterative joins.

    A regular checkpoint inherits the planner's size estimate, which every join multiplies. After a dozen iterations,
    planning stalls on estimates with millions of digits. A Parquet table reports its actual size.
    """
    observation = Observation()
    rows.observe(observation, count("*").alias("count")).write.parquet(path)
    return _coalesce_by_row_count(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["count"],
    )


def _coalesce_by_row_count(rows: DataFrame, row_count: int) -> DataFrame:
    return rows.coalesce(1 + row_count // TASK_ROWS.of(rows.sparkSession))
