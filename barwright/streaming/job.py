"""Base class for streaming jobs, and helpers for replaying a recorded feed through a job."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barwright.functions.columns import sum_of
from barwright.session import checkpoint, overridden
from barwright.sources.folders import Location

log = logging.getLogger(__name__)

_SPAN_ACCURACY = 100
_REPORT_SECONDS = 10


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and output in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(folder))

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def settings(self) -> dict[str, object]:
        """Return the Spark config overrides that apply only to this job."""
        return {}

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        with overridden(self.spark, self.settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, stream: DataFrame, **trigger: object) -> int:
        """Run the job until it terminates and return the number of late rows dropped by the watermark.

        While the job runs, each batch that drops rows is also logged and recorded in its ``late_rows`` directory.
        """
        query = self.start(stream, **trigger)
        dropped_by_batch = {}
        while True:
            terminated = query.awaitTermination(_REPORT_SECONDS)
            for progress in query.recentProgress:
                num_dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if num_dropped and progress.batchId not in dropped_by_batch:
                    dropped_by_batch[progress.batchId] = num_dropped
                    log.warning(
                        "Batch %d dropped %d rows that came too late",
                        progress.batchId,
                        num_dropped,
                    )
                    (self.folder / "late_rows" / f"{progress.batchId}.json").write_json(
                        {"rows": num_dropped}
                    )
            if terminated:
                return sum(dropped_by_batch.values())

    def catch_up(self, stream: DataFrame) -> int:
        """Process all new input since the last run, then stop. Return the number of late rows dropped."""
        return self.run(stream, availableNow=True)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def replay(
    job: StreamJob, recording: DataFrame, arrival: str, batches: int = 3
) -> DataFrame:
    """Replay a recorded feed through a job in ``arrival`` order and return the job's result.

    The recording is split into time ranges with roughly equal row counts, staged in one parallel write.
    The ranges are then moved into the job's input directory one at a time, with the job stopped and resumed
    in between. Replaying into the same job directory delivers only undelivered rows, whether the recording
    has grown or an earlier replay was interrupted. Raises ``ValueError`` if the recording lacks delivered rows.
    """
    input_dir = job.folder / "inbox"
    input_dir.make_folder()
    if input_dir.children():
        delivered = (
            job.spark.read.schema(recording.schema)
            .option("recursiveFileLookup", "true")
            .parquet(input_dir.path)
        )
        if not delivered.exceptAll(recording).isEmpty():
            raise ValueError(
                f"The job in {job.folder.path} has followed another feed; give this one a new folder"
            )
        recording = checkpoint(recording.exceptAll(delivered))

    stream = read_file_stream(job.spark, input_dir.path, recording.schema)
    with (job.folder / "recording").working_folder() as staging_dir:
        spans_dir = staging_dir / "spans"
        with_span = recording.withColumn(
            "span", _span_number(recording, arrival, batches)
        )
        with_span.write.partitionBy("span").parquet(spans_dir.path)
        for span_index in range(batches):
            if (partition_dir := spans_dir / f"span={span_index}").exists():
                partition_dir.move_to(input_dir / f"{staging_dir.name}-{span_index}")
            job.catch_up(stream)
    return job.result()


def _span_number(recording: DataFrame, arrival: str, num_spans: int) -> Column:
    arrival_micros = unix_micros(arrival)
    quantiles = [i / num_spans for i in range(1, num_spans + 1)]
    upper_bounds = (
        recording.agg(
            percentile_approx(arrival_micros, quantiles, _SPAN_ACCURACY)
        ).first()[0]
        or []
    )
    return sum_of(
        [lit(0), *((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1])]
    )
