"""Streaming ingestion of landing-zone pages into a bar table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barwright.operators.landing import rejected_rows, winning_bars
from barwright.schemas import BAR_COLUMNS
from barwright.sources.tables import BarTable, RejectedBarTable
from barwright.streaming.job import StreamJob

log = logging.getLogger(__name__)


class LandedIngest(StreamJob):
    """Upserts each micro-batch of landed rows into a bar table and quarantines invalid rows.

    The table versions each bar by its delivery and keeps the latest. The result is therefore independent of
    arrival order, replaying a batch is idempotent, and the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = BarTable(spark, (self.folder / "bars").path, versioned=True)
        self.rejected = RejectedBarTable(spark, (self.folder / "rejected").path)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Create the bar table if needed and route each micro-batch to :meth:`process`."""
        self.bars.create()
        return stream.writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the rejected-row and bar tables."""
        rejected_result = self.rejected.upsert(rejected_rows(batch))
        bars_result = self.bars.upsert(winning_bars(batch), one_per_key=True)
        log.info(
            "Batch %d offered %d bars; %d rows set aside",
            batch_id,
            bars_result.count,
            rejected_result.count,
        )

    def result(self) -> DataFrame:
        """Read the bar table."""
        return self.bars.read().select(*BAR_COLUMNS)
