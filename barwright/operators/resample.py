"""Resampling of bars to coarser timeframes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from barwright.functions.clock import (
    MONTHS_PER_UNIT,
    MICROS_PER_SECOND,
    BucketWidth,
    time_bucket,
)
from barwright.operators.selection import select_series
from barwright.operators.timeline import Timeline, AggregateSpec, in_time_blocks
from barwright.schemas import VALUE_COLUMNS
from barwright.timeframes import BAR_SECONDS


@dataclass(frozen=True)
class Rollup:
    """A rule for resampling the ``source`` timeframe to ``target``, using buckets of ``width``."""

    source: str
    target: str
    width: BucketWidth


THREE_HOURS = Rollup("1H", "3H", "3 hours")


def ohlcv_aggregates(ts_col: str = "ts") -> list[Column]:
    """Return the aggregate expressions that combine multiple bars into one.

    Open comes from the earliest bar and close from the latest, even if null. High, low and volume
    ignore nulls. None requires sorted input, so all support partial aggregation before the shuffle.
    """
    return [
        min_by("open", ts_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", ts_col).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def resample(bars: DataFrame, *rollups: Rollup) -> DataFrame:
    """Apply one or more roll-ups in a single scan and shuffle.

    Every non-empty bucket produces a row, even if it is incomplete. ``ts`` is the bucket's start
    and ``source_bars`` is the number of bars in it.
    """
    if not rollups or len({rollup.target for rollup in rollups}) < len(rollups):
        raise ValueError(
            "Give at least one roll-up, each with a target label of its own"
        )
    buckets = [
        when(
            col("timeframe") == rollup.source,
            struct(
                lit(rollup.target).alias("timeframe"),
                time_bucket("ts", rollup.width).alias("ts"),
            ),
        )
        for rollup in rollups
    ]
    return (
        select_series(bars, timeframes=sorted({rollup.source for rollup in rollups}))
        .select(
            "symbol",
            col("ts").alias("source_ts"),
            *VALUE_COLUMNS,
            inline(array(*buckets)),
        )
        .filter(col("timeframe").isNotNull())
        .groupBy("symbol", "timeframe", "ts")
        .agg(*ohlcv_aggregates("source_ts"), count("*").alias("source_bars"))
    )


def resample_calendar(
    bars: DataFrame, units: Sequence[str] = tuple(MONTHS_PER_UNIT), source: str = "1D"
) -> DataFrame:
    """Resample bars to UTC calendar months, quarters and years, identified by the ``unit`` column."""
    return resample(
        bars, *(Rollup(source, unit, unit) for unit in units)
    ).withColumnRenamed("timeframe", "unit")


def align_timeframes(bars: DataFrame) -> DataFrame:
    """Attach the latest completed three-hour and daily bars to each hourly bar.

    To avoid look-ahead bias, a coarser bar is used only if it ends at or before the end of the hourly
    bar. Three-hour bars are recomputed from the hourly bars.
    """

    def make_end_event(timeframe: str, start: Column) -> Column:
        ends_at = timestamp_micros(
            unix_micros(start) + BAR_SECONDS[timeframe] * MICROS_PER_SECOND
        )
        return struct(
            lit(timeframe).alias("role"), start.alias("start"), ends_at.alias("ends_at")
        )

    def latest_bar_agg(timeframe: str, *columns: str) -> AggregateSpec:
        return F.max, when(col("role") == timeframe, struct("start", "ts", *columns))

    # Each bar emits an event at its end time. Hourly bars emit another at the end of their three-hour
    # bucket, where the latest one supplies the bucket's close. One ordered pass then covers all three timeframes.
    ts = col("ts")
    hourly_events = array(
        make_end_event("1H", ts),
        make_end_event("3H", time_bucket(ts, THREE_HOURS.width)),
    )
    bar_events = when(col("timeframe") == "1H", hourly_events).otherwise(
        array(make_end_event("1D", ts))
    )
    events = (
        select_series(bars, timeframes=["1H", "1D"])
        .select("symbol", "ts", "high", "low", "close", inline(bar_events))
        .withColumn("is_hour", col("role") == "1H")
    )
    aligned = Timeline(("symbol",), order=("ends_at", "is_hour")).running(
        in_time_blocks(events, "ends_at", "1H"),
        h3=latest_bar_agg("3H", "close"),
        d1=latest_bar_agg("1D", "high", "low", "close"),
    )
    return aligned.filter("is_hour").select(
        "symbol",
        "ts",
        "close",
        col("h3.start").alias("h3_ts"),
        col("h3.close").alias("h3_close"),
        *(
            col("d1")[name].alias(f"d1_{name}")
            for name in ("ts", "high", "low", "close")
        ),
    )
