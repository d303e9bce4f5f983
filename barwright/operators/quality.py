"""Data quality checks for stored bars: nulls, inconsistent prices, stale feeds and timeframe mismatches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from barwright.functions.columns import all_of, concat_matching_names
from barwright.functions.prices import is_invalid, range_pct, validity_flags
from barwright.operators.coverage import time_span
from barwright.operators.resample import Rollup, resample
from barwright.operators.selection import select_series
from barwright.operators.timeline import BY_SERIES, in_time_blocks
from barwright.schemas import BAR_KEY, PRICE_COLUMNS, SERIES_KEY, VALUE_COLUMNS
from barwright.timeframes import BAR_SECONDS


def _null_counts(columns: Sequence[str]) -> list[Column]:
    return [count_if(col(name).isNull()).alias(f"null_{name}") for name in columns]


def null_counts(bars: DataFrame) -> DataFrame:
    """Return a single row with the bar count and the null count of each column."""
    return bars.agg(count("*").alias("bar_count"), *_null_counts(bars.columns))


def flag_bars(bars: DataFrame) -> DataFrame:
    """Return each bar with its ``range_pct`` and the five validity flags."""
    return bars.select(*BAR_KEY, *VALUE_COLUMNS).withColumns(
        {"range_pct": range_pct(), **validity_flags()}
    )


def invalid_bars(bars: DataFrame) -> DataFrame:
    """Return bars with inconsistent prices, along with flags showing which checks failed."""
    return flag_bars(bars.filter(is_invalid()))


def summarize_quality(bars: DataFrame) -> DataFrame:
    """Summarize each series' bar count, time span, null counts, invalid bar count and widest bar."""
    widest_bar = F.min(
        when(col("range_pct").isNotNull(), struct(-col("range_pct"), "ts"))
    )
    return (
        bars.withColumn("range_pct", range_pct())
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("bar_count"),
            *time_span(),
            *_null_counts(VALUE_COLUMNS),
            count_if(is_invalid()).alias("invalid_count"),
            F.max("range_pct").alias("max_range_pct"),
            widest_bar["ts"].alias("max_range_ts"),
        )
    )


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars whose OHLC prices all equal the same value."""
    close = col("close")
    flat_price = when(all_of(col(name) == close for name in PRICE_COLUMNS), close)
    runs = BY_SERIES.runs(
        in_time_blocks(bars.select(*BAR_KEY, "volume", flat_price.alias("price"))),
        "price",
        start_ts=(F.min, "ts"),
        end_ts=(F.max, "ts"),
        bar_count=(F.sum, lit(1)),
        total_volume=(F.sum, "volume"),
    )
    long_runs = runs.filter(col("bar_count") >= min_bars)
    return long_runs.select(
        *SERIES_KEY, "start_ts", "end_ts", "price", "bar_count", "total_volume"
    )


def reconcile_timeframes(
    bars: DataFrame, timeframes: Sequence[str] = ("5m", "15m", "1H")
) -> DataFrame:
    """Compare fetched bars with the roll-up of the one-minute bars in the same bucket.

    ``differing`` lists the mismatched columns, compared using null-safe equality.
    """
    rollups = [
        Rollup("1m", timeframe, timedelta(seconds=BAR_SECONDS[timeframe]))
        for timeframe in timeframes
    ]
    resampled = resample(bars, *rollups).select(
        *BAR_KEY,
        struct(*VALUE_COLUMNS).alias("derived"),
        col("source_bars").alias("minute_bars"),
    )
    mismatches = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("derived")[name]) for name in VALUE_COLUMNS}
    )
    return (
        select_series(bars, timeframes=timeframes)
        .join(resampled, list(BAR_KEY))
        .select(*BAR_KEY, "minute_bars", mismatches.alias("differing"))
        .withColumn("agrees", col("differing") == "")
    )
