"""Trading session analytics: summaries, volume profiles and VWAP band excursions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    format_string,
    lag,
    max_by,
    row_number,
    struct,
    when,
)

from barwright.functions.clock import BERLIN_TRADING_HOURS, TradingHours
from barwright.functions.columns import (
    preceding_frame,
    unbounded_frame,
    cumulative_frame,
)
from barwright.functions.prices import (
    from_typical_ticks,
    percent_change,
    typical_price,
    typical_ticks,
)
from barwright.operators.resample import ohlcv_aggregates
from barwright.operators.vwap import (
    session_window,
    filter_priced_session_bars,
    session_bars,
    with_running_vwap,
)
from barwright.schemas import SESSION_KEY, VALUE_COLUMNS

# Quantiles for the bounds and median of the value area, the middle 70% of a session's volume.
VALUE_AREA = {"value_low": 0.15, "value_mid": 0.5, "value_high": 0.85}


def summarize_sessions(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Compute each session's OHLCV, closing VWAP, first high and low timestamps, and gap from the previous close."""
    volume = col("volume").cast("double")
    sessions = (
        filter_priced_session_bars(bars, hours)
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("bar_count"),
            *ohlcv_aggregates(),
            from_typical_ticks(F.sum(typical_ticks() * volume) / F.sum(volume)).alias(
                "vwap"
            ),
            F.min(struct(-col("high"), "ts"))["ts"].alias("high_ts"),
            F.min(struct("low", "ts"))["ts"].alias("low_ts"),
        )
    )
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("session_date")
    )
    gap = percent_change(previous_close, "open").alias("gap_pct")
    return sessions.select(
        *SESSION_KEY, "bar_count", *VALUE_COLUMNS, "vwap", "high_ts", "low_ts", gap
    )


def compute_volume_profile(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS, slot_minutes: int = 30
) -> DataFrame:
    """Compute each symbol's average intraday volume distribution by time slot.

    ``mean_share`` is a slot's share of session volume averaged over all of the symbol's sessions, so
    sessions are weighted equally regardless of volume.
    """
    slot_start = (floor(hours.minute_of_day() / slot_minutes) * slot_minutes).alias(
        "starts"
    )
    intraday_window = Window.partitionBy(*SESSION_KEY).orderBy("starts")
    slots = (
        session_bars(bars, hours)
        .groupBy(*SESSION_KEY, slot_start)
        .agg(F.sum("volume").alias("volume"))
        .withColumns(
            {
                "share": col("volume")
                / F.sum(col("volume").cast("double")).over(
                    unbounded_frame(intraday_window)
                ),
                "opens_session": row_number().over(intraday_window) == 1,
            }
        )
        .groupBy("symbol", "starts")
        .agg(
            F.sum("volume").alias("total_volume"),
            count("*").alias("active_sessions"),
            F.sum("share").alias("shares"),
            count_if("opens_session").alias("opened"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("starts")
    session_count = F.sum("opened").over(unbounded_frame(symbol_window))
    return slots.select(
        "symbol",
        format_string("%02d:%02d", floor(col("starts") / 60), col("starts") % 60).alias(
            "slot"
        ),
        "total_volume",
        "active_sessions",
        (col("shares") / session_count).alias("mean_share"),
        (F.sum("shares").over(cumulative_frame(symbol_window)) / session_count).alias(
            "cumulative_share"
        ),
    )


def compute_value_area(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Compute the price range in which the middle 70% of each session's volume traded.

    The levels are volume-weighted quantiles of the bars' typical prices.
    """
    window = Window.partitionBy(*SESSION_KEY).orderBy("tp")
    cumulative_share = F.sum("volume").over(cumulative_frame(window)) / F.sum(
        "volume"
    ).over(unbounded_frame(window))
    levels = [
        F.min(when(col("reached") >= quantile, col("tp"))).alias(name)
        for name, quantile in VALUE_AREA.items()
    ]
    return (
        filter_priced_session_bars(bars, hours)
        .select(*SESSION_KEY, "volume", typical_price().alias("tp"))
        .withColumn("reached", cumulative_share)
        .groupBy(*SESSION_KEY)
        .agg(F.sum("volume").alias("total_volume"), *levels)
    )


def find_band_excursions(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS, margin: float = 0.001
) -> DataFrame:
    """Find runs of closes outside the outer VWAP bands, and when the price next reverted to VWAP.

    A close must breach a band by more than ``margin``. It reverts once it is within ``margin`` of VWAP or crosses it.
    """
    close = col("close").cast("double")
    side = col("side")
    vwap = col("vwap")
    window = session_window()
    lookahead_window = preceding_frame(
        Window.partitionBy(*SESSION_KEY).orderBy(desc("ts"))
    )
    breach_side = (
        when(row_number().over(window) == 1, None)
        .when(close > col("upper_2") + margin, "above")
        .when(close < col("lower_2") - margin, "below")
    )
    reverted_down_ts = F.min(when(close <= vwap + margin, col("ts"))).over(
        lookahead_window
    )
    reverted_up_ts = F.min(when(close >= vwap - margin, col("ts"))).over(
        lookahead_window
    )
    return (
        with_running_vwap(filter_priced_session_bars(bars, hours), window)
        .withColumn("side", breach_side)
        .withColumn("turns", ~side.eqNullSafe(lag(side).over(window)))
        .withColumn("spell", count_if("turns").over(cumulative_frame(window)))
        .withColumn(
            "reverted_ts",
            when(side == "above", reverted_down_ts).otherwise(reverted_up_ts),
        )
        .filter(side.isNotNull())
        .groupBy(*SESSION_KEY, "spell", "side")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("bar_count"),
            when(side == "above", F.max("close"))
            .otherwise(F.min("close"))
            .alias("extreme_close"),
            max_by("reverted_ts", "ts").alias("reverted_ts"),
        )
        .select(
            "symbol",
            "start_ts",
            "side",
            "end_ts",
            "bar_count",
            "extreme_close",
            "reverted_ts",
        )
    )
