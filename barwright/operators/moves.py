"""Rank and summarize price moves, measured as a bar's range as a percentage of its low."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, desc_nulls_last, percentile_approx

from barwright.functions.prices import has_valid_range, price_range, range_pct
from barwright.operators.ranking import top_n_per_group
from barwright.operators.selection import Names, select_series
from barwright.schemas import PRICE_COLUMNS, SERIES_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_range(bars: DataFrame) -> DataFrame:
    """Add ``price_range`` and ``range_pct``."""
    return bars.withColumns({"price_range": price_range(), "range_pct": range_pct()})


def largest_moves(
    bars: DataFrame, symbols: Names = None, timeframe: str = "1H", count: int = 10
) -> DataFrame:
    """Return each symbol's top ``count`` bars by ``range_pct``. Nulls rank last, and ties go to the earlier bar."""
    ranges = select_series(bars, symbols, timeframe).withColumn(
        "range_pct", range_pct()
    )
    top_bars = top_n_per_group(
        ranges, ["symbol"], [desc_nulls_last("range_pct"), "ts"], count, "move_rank"
    )
    return top_bars.select(
        "symbol",
        "move_rank",
        "ts",
        *PRICE_COLUMNS,
        price_range().alias("price_range"),
        "range_pct",
    )


def get_top_movers(bars: DataFrame, timeframe: str = "1D", count: int = 5) -> DataFrame:
    """Return the top ``count`` symbols by ``range_pct`` at each timestamp, with the mean across all symbols.

    Only bars with a valid range are included.
    """
    valid_bars = select_series(bars, timeframes=timeframe).filter(has_valid_range())
    ranges = valid_bars.select("ts", "symbol", range_pct().alias("range_pct"))
    top_movers = top_n_per_group(
        ranges, ["ts"], [desc("range_pct"), "symbol"], count, "move_rank"
    )
    market_stats = ranges.groupBy("ts").agg(
        F.count("*").alias("symbol_count"), avg("range_pct").alias("mean_range_pct")
    )
    return top_movers.join(market_stats, "ts").select(
        "ts", "move_rank", "symbol", "range_pct", "symbol_count", "mean_range_pct"
    )


def compute_range_quantiles(bars: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of ``range_pct`` for each series.

    The quantiles come from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx(range_pct(), list(QUANTILES.values()), accuracy)
    return (
        bars.filter(has_valid_range())
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("bar_count"), estimates.alias("estimates"))
        .select(
            *SERIES_KEY,
            "bar_count",
            *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
