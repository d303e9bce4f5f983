"""Returns and drawdowns per series. "Previous" means the previous row, regardless of any time gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, struct, when

from barwright.functions.clock import Instant, is_within_lookback
from barwright.functions.prices import percent_change, price_ratio
from barwright.operators.joins import lookup_join
from barwright.operators.selection import Names, select_series
from barwright.operators.timeline import BY_SERIES, in_time_blocks
from barwright.schemas import BAR_KEY, SERIES_KEY


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Return the key and close of each bar with a positive close, assigned to time blocks."""
    return in_time_blocks(bars.filter(col("close") > 0).select(*BAR_KEY, "close"))


def compute_series_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's return from the previous close (in percent) and the first close (as a fraction).

    Null closes are not skipped. A return is null if an operand is null or its divisor is zero.
    """
    closes = in_time_blocks(bars.select(*BAR_KEY, "close"))
    return _select_returns(
        BY_SERIES.with_previous(closes, "close", "previous", first="base")
    )


def _select_returns(closes: DataFrame) -> DataFrame:
    return closes.select(
        *BAR_KEY,
        "close",
        percent_change("previous", "close").alias("return_pct"),
        (price_ratio("close", "base") - 1).alias("cumulative_return"),
    )


def daily_returns(
    bars: DataFrame,
    symbols: Names = None,
    days: float = 30,
    as_of: Instant | None = None,
) -> DataFrame:
    """Compute daily and cumulative returns within a lookback period, ordered by symbol and time.

    The first bar in the period is the base for the cumulative return. It is dropped, as is any other bar without
    a daily return. One row per symbol per day is too few to need time blocks, so one scan and one window suffice.
    """
    recent = select_series(bars, symbols, "1D").filter(is_within_lookback(days, as_of))
    window = Window.partitionBy("symbol").orderBy("ts")
    closes = recent.withColumns(
        {"previous": lag("close").over(window), "base": first("close").over(window)}
    )
    return (
        _select_returns(closes)
        .filter(col("return_pct").isNotNull())
        .drop("timeframe")
        .orderBy("symbol", "ts")
    )


def compute_close_to_close_returns(bars: DataFrame) -> DataFrame:
    """Compute ``return_pct`` between consecutive positive closes, keeping time blocks. Other bars are skipped."""
    lagged = BY_SERIES.with_previous(filter_positive_closes(bars), "close", "previous")
    return (
        lagged.filter(col("previous").isNotNull())
        .withColumn("return_pct", percent_change("previous", "close"))
        .drop("previous", "close")
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown on closing prices, with peak, trough and recovery timestamps.

    Ties resolve to the earliest trough. A series with no drawdown gets 0 and null timestamps.
    """
    closes = filter_positive_closes(bars)
    close = col("close")
    peak = col("peak")
    trough_ts = col("trough_ts")
    drawdown = struct(
        percent_change(peak, close).alias("change"), col("ts").alias("trough_ts"), peak
    )
    max_drawdowns = (
        BY_SERIES.running(closes, peak=(F.max, close))
        .groupBy(*SERIES_KEY)
        .agg(F.min(drawdown).alias("deepest"))
        .select(*SERIES_KEY, "deepest.*")
    )
    drawdown_periods = (
        lookup_join(closes, max_drawdowns, SERIES_KEY)
        .filter(close >= peak)
        .groupBy(*SERIES_KEY, "change", "trough_ts")
        .agg(
            F.min("ts").alias("peak_ts"),
            F.min(when(col("ts") > trough_ts, col("ts"))).alias("recovery_ts"),
        )
    )
    has_drawdown = col("change") < 0
    ts_cols = [
        when(has_drawdown, col(name)).alias(name)
        for name in ("peak_ts", "trough_ts", "recovery_ts")
    ]
    return drawdown_periods.select(
        *SERIES_KEY, F.abs("change").alias("drawdown_pct"), *ts_cols
    )
