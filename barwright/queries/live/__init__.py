"""Streaming queries that replay a recorded feed in several batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators.vwap import get_volume_sources
from barwright.queries import resolve_work_dir
from barwright.sources.dataset import Dataset
from barwright.streaming import events, views
from barwright.streaming.ingest import LandedIngest
from barwright.streaming.job import StreamJob, replay


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, Dataset(job.spark, data_dir).bar_updates, arrival="received_at")


def stream_ingest_landed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest all landed pages as a stream and return the resulting bar table."""
    job = LandedIngest(spark, resolve_work_dir(spark, work_dir))
    return replay(job, Dataset(spark, data_dir).landed_bars, arrival="landed_at")


def stream_resample(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resample the feed to 30-minute candles, updating them as corrections arrive."""
    return _replay_feed(
        views.LiveCandles(spark, resolve_work_dir(spark, work_dir)), data_dir
    )


def stream_session_vwap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each session's VWAP and bands, updating them as corrections arrive."""
    return _replay_feed(
        views.LiveSessionVwap(spark, resolve_work_dir(spark, work_dir)), data_dir
    )


def stream_feed_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the feed's hourly coverage, duplicates and latency."""
    return _replay_feed(
        views.FeedCoverage(spark, resolve_work_dir(spark, work_dir)), data_dir
    )


def stream_largest_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each symbol's top ten 1-minute bars by range, updating them as corrections arrive."""
    return _replay_feed(
        views.LiveLargestMoves(spark, resolve_work_dir(spark, work_dir)), data_dir
    )


def stream_activity_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each symbol's activity, starting a new run after a gap of more than 10 minutes."""
    return _replay_feed(
        views.ActivityRuns(spark, resolve_work_dir(spark, work_dir)), data_dir
    )


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each message with inconsistent or missing values."""
    return _replay_feed(
        events.QualityAlerts(spark, resolve_work_dir(spark, work_dir)), data_dir
    )


def stream_index_future_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join index messages to the corresponding futures messages by minute and compute the basis."""
    volume_sources = get_volume_sources(Dataset(spark, data_dir).instruments)
    return _replay_feed(
        events.IndexFuturePairs(
            spark, resolve_work_dir(spark, work_dir), volume_sources
        ),
        data_dir,
    )
