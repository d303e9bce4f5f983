"""Streaming jobs that append live feed events to a Parquet table with exactly-once semantics."""

from abc import abstractmethod
from collections.abc import Iterator
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.columns import explode_part_indices
from barwright.operators.joins import lookup_join, filter_by_symbols
from barwright.operators.updates import find_invalid_messages
from barwright.session import SHUFFLE_PARTITIONS, runs_in_one_process
from barwright.streaming.job import StreamJob

# RocksDB keeps state on executor disks rather than the heap; changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_TOLERANCES_PER_SLOT = 8


class EventJob(StreamJob):
    """Base class for stateful append-only queries. Spark's file sink commits each batch exactly once."""

    schema: ClassVar[str]

    @abstractmethod
    def events(self, stream: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def settings(self) -> dict[str, object]:
        """Return state store settings: RocksDB on a cluster, at most one partition per core in local mode."""
        # These jobs emit nothing when the watermark advances, so state eviction can wait for the next batch.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if not runs_in_one_process(self.spark):
            return settings | _ROCKSDB_STATE_SETTINGS
        cores = self.spark.sparkContext.defaultParallelism
        return settings | {
            SHUFFLE_PARTITIONS.name: min(SHUFFLE_PARTITIONS.of(self.spark), cores)
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that appends the events to a Parquet table."""
        return (
            self.events(stream)
            .writeStream.format("parquet")
            .option("path", (self.folder / "events").path)
        )

    def result(self) -> DataFrame:
        """Read the events of all committed batches."""
        return self.spark.read.schema(self.schema).parquet(
            (self.folder / "events").path
        )


class QualityAlerts(EventJob):
    """Emits one alert per message with inconsistent or missing values.

    Duplicates can arrive arbitrarily late, so alerted IDs are never evicted from state. Valid messages are
    filtered out before deduplication and use no state.
    """

    schema = "update_id bigint, symbol string, ts timestamp, received_at timestamp, problems string"

    def events(self, stream: DataFrame) -> DataFrame:
        """Return the invalid messages, deduplicated by ``update_id``."""
        return drop_local_duplicates(find_invalid_messages(stream)).dropDuplicates(
            ["update_id"]
        )


class IndexFuturePairs(EventJob):
    """Joins each index message to its future's messages for the same minute to compute the live basis.

    Two messages match if they arrived within ``tolerance_seconds`` of each other. The feed must be ordered by
    ``received_at`` to within ``disorder_seconds``. A watermark on that column evicts messages that can no
    longer match, bounding state to a few minutes of data. Messages that arrive behind the watermark are
    dropped and reported by :meth:`run`.

    To mitigate skew, each minute's join key is salted over a ``salts`` by ``salts`` grid: an index message is
    replicated across one row and a futures message across one column. This spreads hot keys on either side, at
    the cost of storing every message ``salts`` times. Do not change ``salts`` when resuming from a checkpoint.
    """

    schema = "index_update_id bigint, future_update_id bigint, symbol string, ts timestamp, basis decimal(19,5)"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pairs: DataFrame,
        tolerance_seconds: int = 300,
        disorder_seconds: int = 60,
        salts: int = 6,
    ) -> None:
        super().__init__(spark, folder)
        self.pairs = pairs
        self.tolerance_seconds = tolerance_seconds
        self.disorder_seconds = disorder_seconds
        self.salts = salts

    def events(self, stream: DataFrame) -> DataFrame:
        """Self-join the stream and return the matched index and futures messages with their basis."""
        priced = stream.filter(col("close").isNotNull()).select(
            "update_id", "symbol", "ts", "close", "received_at"
        )
        messages = drop_local_duplicates(priced).withWatermark(
            "received_at", f"{self.disorder_seconds} seconds"
        )

        def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
            renames = {
                column: f"{prefix}_{column}"
                for column in ("update_id", "close", "received_at")
            }
            return df.dropDuplicates(["update_id", "received_at"]).withColumnsRenamed(
                renames
            )

        future_symbols = self.pairs.select(
            col("volume_symbol").alias("symbol")
        ).distinct()
        indices = prepare_join_side(
            lookup_join(messages, self.pairs, "symbol"), "index"
        )
        futures = prepare_join_side(
            filter_by_symbols(messages, future_symbols), "future"
        )
        joined = self._pair(
            indices,
            futures.withColumnsRenamed({"symbol": "future_symbol", "ts": "future_ts"}),
        )
        basis = (col("future_close") - col("index_close")).alias("basis")
        return joined.select(
            "index_update_id", "future_update_id", "symbol", "ts", basis
        )

    def _pair(self, indices: DataFrame, futures: DataFrame) -> DataFrame:
        """Join the two sides, adding an arrival-time bucket to the key to avoid skew from a bar resent all day."""

        def arrival_bucket(arrival: Column | str) -> Column:
            return floor(
                unix_seconds(arrival)
                / (_TOLERANCES_PER_SLOT * max(self.tolerance_seconds, 1))
            )

        def salt(id_column: str) -> Column:
            return pmod(F.hash(id_column), lit(self.salts))

        tolerance = expr(f"interval {self.tolerance_seconds:d} seconds")
        earliest = col("index_received_at") - tolerance
        latest = col("index_received_at") + tolerance
        join_condition = (
            (col("volume_symbol") == col("future_symbol"))
            & (col("ts") == col("future_ts"))
            & (col("slot") == col("future_slot"))
            & (salt("index_update_id") == col("grid_row"))
            & (col("grid_column") == salt("future_update_id"))
            & col("future_received_at").between(earliest, latest)
        )
        bucketed_indices = indices.withColumn(
            "slot", explode(sequence(arrival_bucket(earliest), arrival_bucket(latest)))
        )
        bucketed_futures = futures.withColumn(
            "future_slot", arrival_bucket("future_received_at")
        )
        all_salts = explode_part_indices(lit(self.salts))
        return bucketed_indices.withColumn("grid_column", all_salts).join(
            bucketed_futures.withColumn("grid_row", all_salts), join_condition
        )


def drop_local_duplicates(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``update_id`` within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a burst of duplicates of one
    message would otherwise all go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["update_id"]), batch["update_id"])
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema)
