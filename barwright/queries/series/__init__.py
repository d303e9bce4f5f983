"""Time series metrics: returns, moving averages, drawdowns, swing points and correlations."""

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.clock import Instant
from barwright.operators import backtest, correlation, indicators, returns, swings
from barwright.queries import SNAPSHOT_TIME
from barwright.sources.dataset import Dataset


def daily_returns(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Compute daily and cumulative returns over the last 30 days."""
    return returns.daily_returns(Dataset(spark, data_dir).ohlc, as_of=as_of)


def series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar-to-bar and cumulative returns over the full history of each series."""
    return returns.compute_series_returns(Dataset(spark, data_dir).ohlc)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bar moving average and the rolling volatility of the last 20 returns."""
    return indicators.rolling_volatility(Dataset(spark, data_dir).ohlc)


def smoothed_close_and_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bar exponential moving average (EMA) and a 14-bar average true range (ATR)."""
    return indicators.smoothed_close_and_range(Dataset(spark, data_dir).ohlc)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each series and when it recovered."""
    return returns.compute_max_drawdown(Dataset(spark, data_dir).ohlc)


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alternating swing highs and lows in each series, confirmed by a 2% reversal."""
    return swings.find_swing_points(Dataset(spark, data_dir).ohlc)


def return_correlations(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Compute pairwise correlation and beta for indices on the same exchange from two years of daily returns."""
    data = Dataset(spark, data_dir)
    return correlation.return_correlations(data.ohlc, data.instruments, as_of=as_of)


def correlation_groups(
    spark: SparkSession, data_dir: str, as_of: Instant = SNAPSHOT_TIME
) -> DataFrame:
    """Group indices into connected components, linking pairs with a correlation of at least 0.8."""
    data = Dataset(spark, data_dir)
    return correlation.correlation_groups(data.ohlc, data.instruments, as_of=as_of)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' monthly profit from the best trend rule of the prior six months with buy-and-hold."""
    return backtest.walk_forward(Dataset(spark, data_dir).ohlc)
