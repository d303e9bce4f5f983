"""Exploratory queries on stored bars: filtering, coverage, largest moves, resampling and chart data."""

from pyspark.sql import DataFrame, SparkSession

from barwright.functions import clock
from barwright.functions.clock import Instant, is_within_lookback
from barwright.operators import charts, coverage, moves, resample, selection
from barwright.operators.resample import Rollup
from barwright.plans import reports
from barwright.queries import SNAPSHOT_TIME
from barwright.schemas import BAR_KEY
from barwright.sources.dataset import Dataset

TWO_YEARS_DAYS = 730


def _read_last_two_years(
    spark: SparkSession, data_dir: str, as_of: Instant
) -> DataFrame:
    return Dataset(spark, data_dir).ohlc.filter(
        is_within_lookback(TWO_YEARS_DAYS, as_of)
    )


def recent_bars(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last 30 days of hourly bars for each symbol."""
    return selection.recent_bars(Dataset(spark, data_dir).ohlc, as_of=as_of)


def all_timeframes(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last week of bars for all stored timeframes."""
    return selection.all_timeframes(Dataset(spark, data_dir).ohlc, as_of=as_of)


def bars_between(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2024-11-01",
    end: Instant = "2024-11-30",
) -> DataFrame:
    """Return the hourly bars between two dates."""
    return selection.bars_between(Dataset(spark, data_dir).ohlc, start, end)


def first_and_last_bars(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Return the first five and last five bars of each series within the last two years."""
    return selection.first_and_last_bars(_read_last_two_years(spark, data_dir, as_of))


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span and bar count of each series."""
    return coverage.data_coverage(Dataset(spark, data_dir).ohlc)


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar timestamp for each series."""
    return coverage.latest_timestamps(Dataset(spark, data_dir).ohlc)


def window_summary(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize the bar count, time span and price range of each series over the last 60 days."""
    return coverage.window_summary(Dataset(spark, data_dir).ohlc, as_of=as_of)


def price_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time low and high of each series."""
    return charts.price_extent(Dataset(spark, data_dir).ohlc)


def bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's range in points and as a percentage of its low."""
    return moves.with_range(Dataset(spark, data_dir).ohlc).select(
        *BAR_KEY, "price_range", "range_pct"
    )


def largest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top 10 hourly bars by range over its full history."""
    return moves.largest_moves(Dataset(spark, data_dir).ohlc)


def largest_recent_moves(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Return each symbol's top 10 daily bars by range over the last two years."""
    return moves.largest_moves(
        _read_last_two_years(spark, data_dir, as_of), timeframe="1D"
    ).drop("price_range")


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five symbols by daily range for each trading day."""
    return moves.get_top_movers(Dataset(spark, data_dir).ohlc)


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for typical, large and extreme bar ranges in each series."""
    return moves.compute_range_quantiles(Dataset(spark, data_dir).ohlc)


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar to its 3-hour, weekly and monthly time buckets."""
    widths = {
        "three_hours_start": "3 hours",
        "week_start": "7 days",
        "month_start": "month",
    }
    bucket_starts = [
        clock.time_bucket("ts", width).alias(name) for name, width in widths.items()
    ]
    return Dataset(spark, data_dir).ohlc.select(*BAR_KEY, *bucket_starts)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample 1-minute bars to 30-minute, hourly bars to 5-hour and daily bars to weekly."""
    rollups = [
        Rollup("1m", "30m", "30 minutes"),
        Rollup("1H", "5H", "5 hours"),
        Rollup("1D", "1W", "7 days"),
    ]
    return resample.resample(Dataset(spark, data_dir).ohlc, *rollups)


def resample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly, quarterly and yearly bars."""
    return resample.resample_calendar(Dataset(spark, data_dir).ohlc)


def multi_timeframe_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hourly bar to the latest 3-hour and daily bars completed as of its end time."""
    return resample.align_timeframes(Dataset(spark, data_dir).ohlc)


def candle_series(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Return candlestick chart data: six months of daily bars and 30 days of 3-hour bars."""
    return charts.overview_candles(Dataset(spark, data_dir).ohlc, as_of=as_of)


def market_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = SNAPSHOT_TIME,
    symbols: selection.Names = None,
) -> DataFrame:
    """Build the standard per-symbol report: coverage, latest hourly bars and largest hourly moves."""
    return reports.market_overview(Dataset(spark, data_dir).ohlc, symbols, as_of)
