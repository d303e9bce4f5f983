"""Coverage reports, gap detection and incremental load planning for the bar table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    unix_micros,
    when,
)

from barwright.functions.clock import (
    BERLIN_TRADING_HOURS,
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    Instant,
    TradingHours,
    is_within_lookback,
    to_instant,
    utc_date,
)
from barwright.operators.joins import lookup_join
from barwright.operators.selection import Names, select_series
from barwright.schemas import SERIES_KEY
from barwright.timeframes import (
    BAR_SECONDS,
    DEFAULT_PLAN,
    LoadPlan,
    lookup_by_timeframe,
    explode_load_plan,
)

INTRADAY_TIMEFRAMES = ("1m", "5m", "15m", "1H")


def time_span(ts: str = "ts") -> list[Column]:
    """Return min and max aggregates of ``ts``, aliased as ``earliest`` and ``latest``."""
    return [F.min(ts).alias("earliest"), F.max(ts).alias("latest")]


def data_coverage(bars: DataFrame, symbols: Names = None) -> DataFrame:
    """Return the time span and bar count of each series, sorted lexicographically by symbol and timeframe."""
    coverage = (
        select_series(bars, symbols)
        .groupBy(*SERIES_KEY)
        .agg(*time_span(), count("*").alias("bar_count"))
    )
    return coverage.orderBy(*SERIES_KEY)


def latest_timestamps(
    bars: DataFrame, symbols: Names = None, timeframes: Names = None
) -> DataFrame:
    """Return the latest bar timestamp of each series."""
    return (
        select_series(bars, symbols, timeframes)
        .groupBy(*SERIES_KEY)
        .agg(F.max("ts").alias("latest"))
    )


def window_summary(
    bars: DataFrame,
    symbols: Names = None,
    days: float = 60,
    as_of: Instant | None = None,
) -> DataFrame:
    """Return the bar count, time span and price extent of each series within the lookback period."""
    return (
        select_series(bars, symbols)
        .filter(is_within_lookback(days, as_of))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("bar_count"),
            *time_span(),
            F.min("low").alias("price_min"),
            F.max("high").alias("price_max"),
        )
    )


def timeframe_availability(
    bars: DataFrame,
    instruments: DataFrame,
    plan: LoadPlan = DEFAULT_PLAN,
    as_of: Instant | None = None,
) -> DataFrame:
    """Check that each index has bars within each planned timeframe's ``probe_days``, reporting OK or FAILED."""
    now = to_instant(as_of)
    cutoffs = {
        fetch.timeframe: now - timedelta(days=fetch.probe_days) for fetch in plan
    }
    recent_counts = (
        bars.filter(col("ts") > min(cutoffs.values(), default=now))
        .filter(col("ts") > lookup_by_timeframe(cutoffs))
        .groupBy(*SERIES_KEY)
        .count()
    )
    expected_series = instruments.filter(col("kind") == "index").select(
        "symbol", explode_load_plan(plan)
    )
    return expected_series.join(recent_counts, list(SERIES_KEY), "left").select(
        *SERIES_KEY,
        "bar_size",
        coalesce("count", lit(0)).alias("bar_count"),
        when(col("count") > 0, "OK").otherwise("FAILED").alias("status"),
    )


def incremental_fetch_plan(
    bars: DataFrame,
    instruments: DataFrame,
    plan: LoadPlan = DEFAULT_PLAN,
    as_of: Instant | None = None,
) -> DataFrame:
    """Compute the number of pages needed to catch up each expected series from its latest stored bar to ``as_of``.

    Indices are expected in every planned timeframe and futures only in ``1m``. ``full_reload`` is set if a
    series has no bars or is too far behind to catch up within its page limit.
    """
    kind = col("kind")
    expected_series = instruments.select(
        "symbol", "kind", explode_load_plan(plan)
    ).filter((kind == "index") | ((kind == "future") & (col("timeframe") == "1m")))
    lag_us = unix_micros(lit(to_instant(as_of))) - unix_micros("latest")
    page_us = col("page_days").cast("long") * SECONDS_PER_DAY * MICROS_PER_SECOND
    pages_needed = when(lag_us <= 0, 0).when(
        page_us > 0, call_function("div", lag_us + page_us - 1, page_us)
    )
    is_within_limit = coalesce(pages_needed <= col("n_pages"), lit(False))
    return expected_series.join(
        latest_timestamps(bars), list(SERIES_KEY), "left"
    ).select(
        *SERIES_KEY,
        "latest",
        when(is_within_limit, pages_needed)
        .otherwise(col("n_pages"))
        .cast("int")
        .alias("pages_needed"),
        (~is_within_limit).alias("full_reload"),
    )


def intraday_gaps(
    bars: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Find gaps of at least one missing bar between consecutive bars on the same local date."""
    interval_us = lookup_by_timeframe(
        {label: BAR_SECONDS[label] * MICROS_PER_SECOND for label in INTRADAY_TIMEFRAMES}
    )
    gap_us = unix_micros("gap_before") - unix_micros("gap_after")
    day_window = Window.partitionBy(*SERIES_KEY, "session_date").orderBy("ts")
    return (
        select_series(bars, timeframes=INTRADAY_TIMEFRAMES)
        .withColumn("session_date", hours.date())
        .select(
            *SERIES_KEY,
            col("ts").alias("gap_after"),
            lead("ts").over(day_window).alias("gap_before"),
            "session_date",
        )
        .withColumn("missing_bars", call_function("div", gap_us, interval_us) - 1)
        .filter(col("missing_bars") > 0)
    )


def missing_trading_days(
    bars: DataFrame, instruments: DataFrame, min_symbols: int = 2
) -> DataFrame:
    """Find dates within each symbol's daily history where the exchange was open but the symbol has no bar.

    An exchange counts as open when at least ``min_symbols`` of its symbols have a bar, so no holiday calendar
    is needed. Only the dates in each symbol's gaps are looked up, not the whole calendar.
    """
    symbol_exchanges = instruments.filter(col("exchange").isNotNull()).select(
        "symbol", "exchange"
    )
    symbol_days = (
        select_series(bars, timeframes="1D")
        .select("symbol", utc_date("ts").alias("day"))
        .distinct()
    )
    trading_days = lookup_join(symbol_days, symbol_exchanges, "symbol")
    open_days = (
        trading_days.groupBy("exchange", col("day").alias("missing_date"))
        .agg(count("*").alias("peers_trading"))
        .filter(col("peers_trading") >= min_symbols)
    )
    gap_date = explode(sequence(date_add("day", 1), date_sub("next_day", 1)))
    gap_days = (
        trading_days.withColumn(
            "next_day", lead("day").over(Window.partitionBy("symbol").orderBy("day"))
        )
        .filter(datediff("next_day", "day") > 1)
        .select("symbol", "exchange", gap_date.alias("missing_date"))
    )
    missing_days = gap_days.join(open_days, ["exchange", "missing_date"])
    return missing_days.select("symbol", "missing_date", "exchange", "peers_trading")
