"""Build chart-ready candlestick datasets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.clock import Instant, is_within_lookback, to_instant
from barwright.functions.prices import candle_color
from barwright.operators.joins import lookup_join
from barwright.operators.moves import with_range
from barwright.operators.resample import THREE_HOURS, resample
from barwright.operators.selection import Names, select_series
from barwright.schemas import BAR_KEY, SERIES_KEY, VALUE_COLUMNS


def price_extent(bars: DataFrame) -> DataFrame:
    """Return the minimum low and maximum high of each series, for use as price axis limits."""
    return bars.groupBy(*SERIES_KEY).agg(
        F.min("low").alias("price_min"), F.max("high").alias("price_max")
    )


def candles(bars: DataFrame) -> DataFrame:
    """Return the bars with each candle's range and colour and the price extent of its series."""
    return lookup_join(_select_chart_columns(bars), price_extent(bars), SERIES_KEY)


def overview_candles(
    bars: DataFrame,
    symbols: Names = None,
    daily_days: float = 180,
    three_hour_days: float = 30,
    as_of: Instant | None = None,
) -> DataFrame:
    """Build each symbol's two standard charts: daily candles and three-hour candles resampled from hourly bars.

    A three-hour candle that starts within the lookback period only contains bars from that period, so older
    hourly bars are not read. A chart has at most eight candles per day, so its price extent is computed with
    a window function in the same pass.
    """
    now = to_instant(as_of)
    selected_bars = select_series(bars, symbols).select(*BAR_KEY, *VALUE_COLUMNS)
    daily = select_series(selected_bars, timeframes="1D").filter(
        is_within_lookback(daily_days, now)
    )
    is_recent = is_within_lookback(three_hour_days, now)
    three_hourly = (
        resample(selected_bars.filter(is_recent), THREE_HOURS)
        .filter(is_recent)
        .drop("source_bars")
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    extent_columns = {
        "price_min": F.min("low").over(series_window),
        "price_max": F.max("high").over(series_window),
    }
    return _select_chart_columns(daily.unionByName(three_hourly)).withColumns(
        extent_columns
    )


def _select_chart_columns(bars: DataFrame) -> DataFrame:
    return with_range(bars.select(*BAR_KEY, *VALUE_COLUMNS)).withColumn(
        "color", candle_color()
    )
