"""Queries for futures contracts, rolls and basis against the underlying index."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import futures
from barwright.operators.vwap import get_volume_sources
from barwright.queries import resolve_work_dir
from barwright.sources.dataset import Dataset
from barwright.sources.folders import new_run_path

log = logging.getLogger(__name__)


def resolve_contracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich bars with instrument details and the front month, and write a report of unsupported symbols."""
    data = Dataset(spark, data_dir)
    report_path = new_run_path(resolve_work_dir(spark, work_dir), "unsupported_symbols")
    futures.unsupported_symbols(data.ohlc, data.instruments).write.parquet(report_path)
    log.info(
        "Unsupported symbols and their numbers of bars are listed in %s", report_path
    )
    return futures.resolve_contracts(data.ohlc, data.instruments)


def front_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the front-month contract periods covered by each future's stored 1-minute bars."""
    data = Dataset(spark, data_dir)
    return futures.front_month_periods(data.ohlc, data.instruments)


def roll_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price shift a post-roll load causes in 1-minute bars where two contracts overlap."""
    return futures.roll_overwrite_audit(Dataset(spark, data_dir).landed_bars)


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous, back-adjusted 1-minute series from each future's contracts."""
    return futures.continuous_futures(Dataset(spark, data_dir).landed_bars)


def futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each future's daily basis (its premium over the underlying index)."""
    data = Dataset(spark, data_dir)
    return futures.futures_basis(data.ohlc, get_volume_sources(data.instruments))
