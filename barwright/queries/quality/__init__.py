"""Data quality checks on stored bars: inconsistent prices, nulls, gaps, stale feeds and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from barwright.functions.clock import Instant
from barwright.operators import coverage, outliers, quality
from barwright.plans import reports
from barwright.queries import SNAPSHOT_TIME, report, resolve_work_dir
from barwright.schemas import VALUE_COLUMNS
from barwright.session import checkpoint_and_measure
from barwright.sources.dataset import Dataset


def daily_quality_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: Instant = SNAPSHOT_TIME,
) -> DataFrame:
    """Return a quality summary for two years of daily bars, and save the invalid bars and largest moves."""
    quality_report = reports.build_daily_quality_report(
        Dataset(spark, data_dir).ohlc, as_of=as_of
    )
    quality_report.save_details(resolve_work_dir(spark, work_dir))
    return quality_report.summary


def ohlc_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's relative range and five price-consistency flags."""
    return quality.flag_bars(Dataset(spark, data_dir).ohlc).drop(*VALUE_COLUMNS)


def invalid_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return bars with inconsistent OHLC prices and report their count, computed in the same scan."""
    invalid_df, metrics = checkpoint_and_measure(
        quality.invalid_bars(Dataset(spark, data_dir).ohlc), bars=count("*")
    )
    report(spark, resolve_work_dir(spark, work_dir), "invalid_bars", **metrics)
    return invalid_df


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the bar table."""
    return quality.null_counts(Dataset(spark, data_dir).ohlc)


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale price runs: five or more consecutive bars with the same price."""
    return quality.find_stale_price_runs(Dataset(spark, data_dir).ohlc)


def timeframe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fetched 5-minute, 15-minute and hourly bars against the underlying 1-minute bars."""
    return quality.reconcile_timeframes(Dataset(spark, data_dir).ohlc)


def clipped_range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find range outliers in each series using iterative 5-sigma clipping."""
    return outliers.find_sigma_clipped_outliers(Dataset(spark, data_dir).ohlc)


def timeframe_availability(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Check whether each index has fresh bars in every fetched timeframe."""
    data = Dataset(spark, data_dir)
    return coverage.timeframe_availability(
        data.ohlc, data.instruments, data.load_plan, as_of
    )


def incremental_fetch_plan(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest bar of each expected series and the number of pages the next load must request."""
    data = Dataset(spark, data_dir)
    return coverage.incremental_fetch_plan(
        data.ohlc, data.instruments, data.load_plan, as_of
    )


def intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday data gaps that need a backfill."""
    return coverage.intraday_gaps(Dataset(spark, data_dir).ohlc)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily bars missing on days when other symbols on the same exchange traded."""
    data = Dataset(spark, data_dir)
    return coverage.missing_trading_days(data.ohlc, data.instruments)
