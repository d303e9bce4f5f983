"""Moving averages and volatility indicators per series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, row_number, stddev_samp, when

from barwright.functions.prices import (
    TICKS_PER_UNIT,
    percent_change,
    price_range,
    ticks,
)
from barwright.operators.returns import filter_positive_closes
from barwright.operators.smoothing import ExponentialAverage, with_exponential_averages
from barwright.operators.timeline import BY_SERIES, in_time_blocks
from barwright.schemas import BAR_KEY


def rolling_volatility(bars: DataFrame, length: int = 20) -> DataFrame:
    """Compute the mean of the last ``length`` closes and the sample standard deviation of the last ``length`` returns.

    Only positive closes are used. Each metric is null until its window is full.
    """

    def add_rolling_metrics(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("ts")
        rolling_window = window.rowsBetween(1 - length, 0)
        row_num = row_number().over(window)
        return df.withColumns(
            {
                "level": ticks("close"),
                "return_pct": percent_change(lag("close").over(window), "close"),
            }
        ).withColumns(
            {
                "mean_close": when(
                    row_num >= length,
                    F.sum("level").over(rolling_window) / (length * TICKS_PER_UNIT),
                ),
                "volatility": when(
                    row_num > length, stddev_samp("return_pct").over(rolling_window)
                ),
            }
        )

    rolling_metrics = BY_SERIES.slide(
        filter_positive_closes(bars), add_rolling_metrics, before=length
    )
    return rolling_metrics.select(*BAR_KEY, "mean_close", "volatility")


def smoothed_close_and_range(
    bars: DataFrame, ema_length: int = 20, atr_length: int = 14
) -> DataFrame:
    """Compute the exponential moving average (EMA) of the close and Wilder's average true range (ATR).

    Both start at the first bar of a series and never reset. Bars with a non-positive low or a close
    outside their low-high range are skipped.
    """
    valid_bars = bars.filter(
        (col("low") > 0) & col("close").between(col("low"), col("high"))
    )
    blocks = in_time_blocks(valid_bars.select(*BAR_KEY, "high", "low", "close"))
    prev_close_diffs = [F.abs(col(name) - col("previous")) for name in ("high", "low")]
    # The averages run in the same tasks, so each task must hold its rows in two sort buffers at once.
    timeline = BY_SERIES.sized_for(bars)
    bars_with_true_range = timeline.with_previous(
        blocks, "close", "previous"
    ).withColumn("true_range", greatest(price_range(), *prev_close_diffs))
    smoothed = with_exponential_averages(
        bars_with_true_range,
        ema=ExponentialAverage("close", weight=2 / (ema_length + 1)),
        atr=ExponentialAverage("true_range", weight=1 / atr_length),
    )
    return smoothed.select(*BAR_KEY, "ema", "true_range", "atr")
