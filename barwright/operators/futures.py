"""Front-month resolution, roll adjustments and index basis for futures contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    struct,
    unix_micros,
    when,
)

from barwright.functions.clock import (
    BERLIN_TRADING_HOURS,
    TradingHours,
    front_month,
    utc_date,
)
from barwright.functions.columns import cumulative_frame
from barwright.functions.prices import TICKS_PER_UNIT, ticks
from barwright.operators.coverage import time_span
from barwright.operators.joins import lookup_join
from barwright.operators.landing import winning_bars
from barwright.operators.selection import select_series
from barwright.schemas import SERIES_KEY, SESSION_KEY

SUPPORTED_KINDS = ("index", "future")
CONTRACT_DETAILS = ("kind", "root", "exchange", "currency", "trading_class")


def _filter_supported_instruments(instruments: DataFrame) -> DataFrame:
    return instruments.filter(col("kind").isin(*SUPPORTED_KINDS))


def resolve_contracts(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the bars of known indices and futures with instrument details and, for futures, the front month."""
    details = _filter_supported_instruments(instruments).select(
        "symbol", *CONTRACT_DETAILS
    )
    contract_month = when(col("kind") == "future", front_month(utc_date("ts")))
    return lookup_join(bars, details, "symbol").select(
        "ts",
        *SERIES_KEY,
        "close",
        *CONTRACT_DETAILS,
        contract_month.alias("contract_month"),
    )


def unsupported_symbols(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the symbols that :func:`resolve_contracts` drops, with their bar counts."""
    bar_counts = bars.groupBy("symbol").agg(count("*").alias("bar_count"))
    return bar_counts.join(
        _filter_supported_instruments(instruments).select("symbol"),
        "symbol",
        "left_anti",
    )


def front_month_periods(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the time span and count of stored minute bars for each future and front-month contract."""
    futures = instruments.filter(col("kind") == "future").select("symbol")
    return (
        select_series(bars, timeframes="1m")
        .groupBy("symbol", front_month(utc_date("ts")).alias("contract_month"))
        .agg(*time_span(), count("*").alias("bar_count"))
        .join(futures, "symbol", "left_semi")
    )


def contract_closes(landed: DataFrame) -> DataFrame:
    """Return the latest landed close for each futures contract and minute."""
    minute_bars = select_series(landed, timeframes="1m").filter(
        col("contract_month").isNotNull()
    )
    dedup_key = ["symbol", "contract_month", "ts"]
    return winning_bars(minute_bars, dedup_key).select(*dedup_key, "close")


def roll_overwrite_audit(landed: DataFrame) -> DataFrame:
    """Summarize the close price differences between contracts of a future over their overlapping minutes.

    The bar table's key does not include the contract, so a load after a roll overwrites history and shifts
    prices by these amounts. The self-join only pairs the few contracts quoted in the same minute.
    """
    closes = contract_closes(landed)
    old_closes, new_closes = (
        closes.withColumnsRenamed(
            {"contract_month": f"{prefix}_month", "close": f"{prefix}_close"}
        )
        for prefix in ("old", "new")
    )
    close_diff = col("new_close") - col("old_close")
    return (
        old_closes.join(new_closes, ["symbol", "ts"])
        .filter(col("old_month") < col("new_month"))
        .groupBy("symbol", "old_month", "new_month")
        .agg(
            count("*").alias("shared_bars"),
            *time_span(),
            (avg(ticks(close_diff)) / TICKS_PER_UNIT).alias("mean_shift"),
            F.max(F.abs(close_diff)).alias("max_abs_shift"),
        )
    )


def roll_adjustments(closes: DataFrame) -> DataFrame:
    """Compute the additive back-adjustment that aligns each contract's prices with the symbol's latest contract.

    The roll gap between consecutive contracts is measured at their latest overlapping minute, and is zero if
    they do not overlap. Consecutive contracts sort next to each other in any minute that has both, so it is
    enough to compare each close with the next contract's close in the same minute.
    """
    minute_window = Window.partitionBy("symbol", "ts").orderBy("contract_month")
    newest_first = Window.partitionBy("symbol").orderBy(desc("contract_month"))
    overlap = struct("neighbour", -unix_micros("ts"), "gap")
    overlaps_next_contract = col("meeting.neighbour") == lag("contract_month").over(
        newest_first
    )
    return (
        closes.withColumns(
            {
                "neighbour": lead("contract_month").over(minute_window),
                "gap": lead("close").over(minute_window) - col("close"),
            }
        )
        .groupBy("symbol", "contract_month")
        .agg(F.min(when(col("neighbour").isNotNull(), overlap)).alias("meeting"))
        .withColumn(
            "gap", when(overlaps_next_contract, col("meeting.gap")).otherwise(0)
        )
        .select(
            "symbol",
            "contract_month",
            F.sum("gap").over(cumulative_frame(newest_first)).alias("adjustment"),
        )
    )


def continuous_futures(landed: DataFrame) -> DataFrame:
    """Build a continuous, back-adjusted minute series per future from each day's front-month contract."""
    closes = contract_closes(landed)
    front_month_closes = closes.filter(
        col("contract_month") == front_month(utc_date("ts"))
    )
    adjusted_close = (col("close") + col("adjustment")).cast("decimal(28,5)")
    return lookup_join(
        front_month_closes, roll_adjustments(closes), ["symbol", "contract_month"]
    ).select(
        "symbol",
        "ts",
        "contract_month",
        "close",
        adjusted_close.alias("adjusted_close"),
    )


def futures_basis(
    bars: DataFrame, pairs: DataFrame, hours: TradingHours = BERLIN_TRADING_HOURS
) -> DataFrame:
    """Summarize the basis (future close minus index close) per index and local date, over overlapping minutes."""
    closes = (
        select_series(bars, timeframes="1m")
        .filter(col("close").isNotNull())
        .select("symbol", "ts", "close")
    )
    future_closes = closes.withColumnsRenamed(
        {"symbol": "volume_symbol", "close": "future_close"}
    )
    basis = col("future_close") - col("close")
    metrics = {
        "pair_count": count("*"),
        "mean_basis": avg(ticks(basis)) / TICKS_PER_UNIT,
        "min_basis": F.min(basis),
        "max_basis": F.max(basis),
        "last_basis": max_by(basis, "ts"),
    }
    return (
        lookup_join(closes, pairs, "symbol")
        .join(future_closes, ["volume_symbol", "ts"])
        .withColumn("session_date", hours.date())
        .groupBy(*SESSION_KEY, "volume_symbol")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            *SESSION_KEY,
            "volume_symbol",
            front_month("session_date").alias("contract_month"),
            *metrics,
        )
    )
