"""Materialized views of the live feed that handle arbitrarily late corrections.

A correction can lower a high or empty a session, which a running aggregate cannot retract, and with unbounded
lateness a watermark could never evict state. Each micro-batch is therefore upserted into a message log
partitioned by day and symbol shard. The affected groups (a half hour, a session, a day) are then recomputed
from the log with the batch operators and upserted into the published table.

A batch reads only the affected days and shards, each of which is kept compacted to a few files, so its cost does
not grow with the number of earlier batches. Retrying a batch after a failure is idempotent.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.clock import TradingHours, time_bucket, utc_date
from barwright.operators.joins import LookupTable
from barwright.operators.updates import get_latest_messages
from barwright.schemas import BAR_UPDATES
from barwright.sources.keyed_table import KeyedTable, TableLayout, UpsertResult
from barwright.streaming.job import StreamJob

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, eq=False)
class Period:
    """The per-symbol time window that a view recomputes as a unit.

    Attributes:
        name: The output column that identifies the period.
        data_type: That column's type, ``date`` or ``timestamp``.
        of_bar: An expression that maps a message's bar to its period.
        spill_days: The maximum difference, in days, between the UTC dates of two bars in one period.
    """

    name: str
    data_type: str
    of_bar: Column
    spill_days: int = 0

    @property
    def published_day(self) -> Column:
        """The partition value of a published row, in days since the Unix epoch."""
        return unix_date(
            col(self.name) if self.data_type == "date" else utc_date(self.name)
        )

    @classmethod
    def bucket(cls, name: str, width: timedelta) -> Self:
        """Create a tumbling UTC window. ``width`` must divide a day evenly."""
        if width <= timedelta(0) or _ONE_DAY % width:
            raise ValueError("The width of a live bucket must divide a day")
        return cls(name, "timestamp", time_bucket("ts", width))

    @classmethod
    def day(cls) -> Self:
        """Create a period covering one UTC date."""
        return cls("day", "date", utc_date("ts"))

    @classmethod
    def session(cls, hours: TradingHours) -> Self:
        """Create a period covering one local date, which a DST transition can lengthen."""
        return cls("session_date", "date", hours.date(), spill_days=1)


class LiveView(StreamJob):
    """A materialized view with one row per symbol and ``period``, holding the columns in ``measures``."""

    # Schema and key of the log. By default it retains the latest message per bar.
    logged: ClassVar[str] = BAR_UPDATES
    log_key: ClassVar[tuple[str, ...]] = ("symbol", "ts")

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, measures: str
    ) -> None:
        super().__init__(spark, folder)
        self.period = period
        log_partitions = {"log_day": unix_date(utc_date("ts"))}
        log_layout = TableLayout(
            self.logged, self.log_key, log_partitions, version=("update_id",)
        )
        self.log = KeyedTable(spark, (self.folder / "log").path, log_layout)
        layout = TableLayout(
            f"symbol string, {period.name} {period.data_type}, {measures}",
            key=("symbol", period.name),
            partitions={"period": period.published_day},
        )
        self.table = KeyedTable(spark, (self.folder / "published").path, layout)

    @abstractmethod
    def recompute(self, messages: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Compute one row per key in ``affected_keys`` from all logged ``messages`` for that key."""

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Reduce a micro-batch to the rows to upsert into the log."""
        return get_latest_messages(batch)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Create the published table if needed and route each micro-batch to :meth:`process`."""
        self.table.create()
        return stream.writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the log and publish the affected periods."""
        log_result = self.log.upsert(self.condense(batch, batch_id))
        if log_result.count:
            self.publish(log_result)

    def publish(self, log_result: UpsertResult) -> UpsertResult:
        """Recompute and upsert the periods affected by the newly logged messages."""
        period = self.period.of_bar.alias("_period")
        affected_keys = LookupTable(
            log_result.rows.select("symbol", period).distinct(), ["symbol", "_period"]
        )
        history = self.log.read_folders(
            _expand_log_partitions(log_result.folders, self.period.spill_days)
        ).select("*", period)
        recomputed = self.recompute(
            affected_keys.join(history, "left_semi"),
            affected_keys.rows.toDF(*self.table.layout.key),
        )
        return self.table.upsert(recomputed)

    def result(self) -> DataFrame:
        """Read the published table."""
        return self.table.read()


def _expand_log_partitions(
    partition_paths: Sequence[str], margin_days: int
) -> set[str]:
    """Return the given log partitions plus those of the same shards up to ``margin_days`` before and after."""
    parts = (path.removeprefix("log_day=").partition("/") for path in partition_paths)
    offsets = range(-margin_days, margin_days + 1)
    return {
        f"log_day={int(day) + offset}{separator}{shard}"
        for day, separator, shard in parts
        for offset in offsets
    }
