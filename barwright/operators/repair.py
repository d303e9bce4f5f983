"""Repair of invalid bars using broker deliveries or the underlying one-minute bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_dt_interval,
    max_by,
    min_by,
)

from barwright.functions.columns import explode_part_indices
from barwright.operators.joins import lookup_join
from barwright.operators.landing import filter_storable_rows, cast_to_storage_types
from barwright.operators.ranking import latest_per_key
from barwright.operators.selection import select_series
from barwright.schemas import BAR_COLUMNS, BAR_KEY, DELIVERY_ORDER, VALUE_COLUMNS
from barwright.timeframes import BAR_SECONDS, lookup_by_timeframe

# Minutes per bar for each timeframe that can be rebuilt from one-minute bars.
_MINUTES_PER_BAR = {
    label: BAR_SECONDS[label] // BAR_SECONDS["1m"] for label in ("5m", "15m", "1H")
}


def is_valid_bar() -> Column:
    """Check that a bar has all OHLCV values, a positive low, and open and close within its range. Never null."""
    low, high = col("low"), col("high")
    in_range = col("open").between(low, high) & col("close").between(low, high)
    return coalesce((low > 0) & in_range & col("volume").isNotNull(), lit(False))


def repair_from_deliveries(invalid_bars: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each invalid bar that has one."""
    deliveries = lookup_join(
        filter_storable_rows(landed),
        invalid_bars.select(*BAR_KEY),
        BAR_KEY,
        "left_semi",
    )
    valid_deliveries = deliveries.withColumns(cast_to_storage_types()).filter(
        is_valid_bar()
    )
    return latest_per_key(valid_deliveries, BAR_KEY, DELIVERY_ORDER).select(
        *BAR_COLUMNS
    )


def repair_from_minute_bars(invalid_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Rebuild each invalid bar of up to an hour whose one-minute bars are all present and valid in ``bars``."""
    expected_minutes = lookup_by_timeframe(_MINUTES_PER_BAR)
    offsets = select_series(invalid_bars, timeframes=list(_MINUTES_PER_BAR)).select(
        *BAR_KEY, explode_part_indices(expected_minutes).alias("step")
    )
    required_minutes = offsets.withColumn(
        "minute", col("ts") + make_dt_interval(mins="step")
    )
    valid_bars = select_series(bars, timeframes="1m").filter(is_valid_bar())
    minute_bars = valid_bars.select("symbol", col("ts").alias("minute"), *VALUE_COLUMNS)
    return (
        lookup_join(minute_bars, required_minutes, ["symbol", "minute"])
        .groupBy(*BAR_KEY)
        .agg(
            min_by("open", "step").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "step").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("minutes"),
        )
        .filter(col("minutes") == expected_minutes)
        .select(*BAR_COLUMNS)
    )
