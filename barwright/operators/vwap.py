"""The volume-weighted average price (VWAP) of each trading session, with standard deviation bands.

A symbol's session holds at most a day of one-minute bars, so its windows need no further partitioning.
A cash index reports no usable volume, so it takes price and volume from a future, its ``volume_symbol``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, least, max_by, sqrt, when

from barwright.functions.clock import BERLIN_TRADING_HOURS, TradingHours
from barwright.functions.columns import cumulative_frame
from barwright.functions.prices import (
    from_typical_ticks,
    has_typical_price,
    typical_price,
    typical_ticks,
)
from barwright.operators.joins import lookup_join, filter_by_symbols
from barwright.operators.selection import select_series
from barwright.schemas import BAND_COLUMNS, SESSION_KEY, VALUE_COLUMNS


def session_window() -> WindowSpec:
    """Return a window partitioned by symbol and session and ordered by time."""
    return Window.partitionBy(*SESSION_KEY).orderBy("ts")


def is_session_bar(hours: TradingHours = BERLIN_TRADING_HOURS) -> Column:
    """Return whether a one-minute bar has positive volume and falls within trading hours."""
    return (col("volume") > 0) & hours.is_open()


def session_bars(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Return the one-minute bars that count towards a session. Bars before the open are excluded."""
    traded = select_series(bars, timeframes="1m").filter(is_session_bar(hours))
    return traded.select(
        "symbol", "ts", hours.date().alias("session_date"), *VALUE_COLUMNS
    )


def filter_priced_session_bars(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Return the session bars that have a typical price."""
    return session_bars(bars, hours).filter(has_typical_price())


def compute_session_counts(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Count the one-minute bars, session bars and sessions for each symbol."""
    return (
        select_series(bars, timeframes="1m")
        .groupBy(
            "symbol", when(is_session_bar(hours), hours.date()).alias("session_date")
        )
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("minute_bars"),
            F.sum(when(col("session_date").isNull(), 0).otherwise(col("count"))).alias(
                "session_bars"
            ),
            count("session_date").alias("sessions"),
        )
    )


def compute_weighted_prices(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Compute each session bar's typical price ``tp`` and the volume-weighted terms ``tp_vol`` and ``tp2_vol``."""
    tp, volume = col("tp"), col("volume")
    return (
        session_bars(bars, hours)
        .select("symbol", "ts", "session_date", "volume", typical_price().alias("tp"))
        .withColumns({"tp_vol": tp * volume, "tp2_vol": tp * tp * volume})
    )


def compute_session_running_sums(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Compute the running sums used for VWAP. Bars without a typical price contribute nothing and get null sums."""
    has_price = col("tp").isNotNull()
    inputs = {"cum_vol": "volume", "cum_tp_vol": "tp_vol", "cum_tp2_vol": "tp2_vol"}
    sums = [
        when(
            has_price,
            F.sum(when(has_price, col(column))).over(
                cumulative_frame(session_window())
            ),
        ).alias(name)
        for name, column in inputs.items()
    ]
    return compute_weighted_prices(bars, hours).select(
        "symbol", "ts", "session_date", hours.hour().alias("local_hour"), "tp", *sums
    )


def with_running_vwap(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the running ``vwap``, ``variance``, ``std`` and four bands, computed over the priced rows in ``window``.

    Prices are shifted by the window's first price. This keeps both moments of the variance small, which avoids
    catastrophic cancellation, and gives bands of exactly zero width until the price moves.
    """
    running_window = cumulative_frame(window)
    offset = col("_price") - col("_anchor")
    weight = col("_weight")
    mean = col("_mean")
    mean_square = col("_mean_square")
    vwap, std = col("vwap"), col("std")
    return (
        df.withColumns(
            {
                "_price": typical_ticks(),
                "_weight": when(has_typical_price(), col("volume").cast("double")),
            }
        )
        .withColumn("_anchor", first("_price", ignorenulls=True).over(running_window))
        .withColumns(
            {
                "_mean": F.sum(offset * weight).over(running_window)
                / F.sum(weight).over(running_window),
                "_mean_square": F.sum(offset * offset * weight).over(running_window)
                / F.sum(weight).over(running_window),
            }
        )
        .select(
            *df.columns,
            from_typical_ticks(col("_anchor") + mean).alias("vwap"),
            from_typical_ticks(
                sqrt(mean_square - least(mean * mean, mean_square))
            ).alias("std"),
        )
        .withColumns(
            {
                "variance": std * std,
                "upper_1": vwap + std,
                "lower_1": vwap - std,
                "upper_2": vwap + 2 * std,
                "lower_2": vwap - 2 * std,
            }
        )
    )


def compute_vwap_bands(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Compute the running VWAP, volume-weighted variance and bands for each session bar.

    Bars without a typical price have no weight and get null values.
    """
    running_vwap = with_running_vwap(session_bars(bars, hours), session_window())
    measures = [
        when(has_typical_price(), col(name)).alias(name)
        for name in ("vwap", "variance", "std", *BAND_COLUMNS)
    ]
    return running_vwap.select("symbol", "ts", "session_date", *measures)


def compute_session_vwap(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Compute each session bar's running VWAP and bands at one and two standard deviations, under its own symbol."""
    return compute_vwap_bands(bars, hours).drop("variance", "std")


def compute_closing_vwap(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Return one row per session with its bar count, volume, and the VWAP and bands as of its last priced bar."""
    return (
        with_running_vwap(filter_priced_session_bars(bars, hours), session_window())
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("bar_count"),
            F.max("ts").alias("last_ts"),
            F.sum("volume").alias("total_volume"),
            *(max_by(name, "ts").alias(name) for name in ("vwap", *BAND_COLUMNS)),
        )
    )


def get_volume_sources(instruments: DataFrame) -> DataFrame:
    """Map each index ``symbol`` to the ``volume_symbol`` whose bars are used for its VWAP."""
    return instruments.filter(col("kind") == "index").select("symbol", "volume_symbol")


def source_bars(bars: DataFrame, volume_sources: DataFrame) -> DataFrame:
    """Return the one-minute bars of each ``volume_symbol``, relabelled with the corresponding index ``symbol``.

    Relabelling happens before any window, so a future shared by many indices is spread over many tasks.
    """
    minute_bars = select_series(bars, timeframes="1m").withColumnRenamed(
        "symbol", "volume_symbol"
    )
    return lookup_join(minute_bars, volume_sources, "volume_symbol")


def join_index_bars_to_vwap(
    bars: DataFrame,
    volume_sources: DataFrame,
    hours: TradingHours = BERLIN_TRADING_HOURS,
) -> DataFrame:
    """As-of join each one-minute index bar to its future's latest VWAP on the same day.

    Index bars are unioned into their future's session as rows with no weight, so a single window handles both.
    """
    future_bars = filter_priced_session_bars(
        source_bars(bars, volume_sources), hours
    ).withColumn("vwap_ts", col("ts"))
    index_bars = filter_by_symbols(select_series(bars, timeframes="1m"), volume_sources)
    merged = future_bars.unionByName(
        index_bars.select("symbol", "ts", hours.date().alias("session_date"), "close"),
        allowMissingColumns=True,
    ).withColumn("is_target", col("vwap_ts").isNull())
    window = Window.partitionBy(*SESSION_KEY).orderBy("ts", "is_target")
    return (
        with_running_vwap(
            merged.withColumn(
                "vwap_ts", F.max("vwap_ts").over(cumulative_frame(window))
            ),
            window,
        )
        .filter("is_target")
        .select("symbol", "ts", "close", "vwap_ts", "vwap", "upper_2", "lower_2")
    )
