"""Selection of bars by series, time range and position. All filters are pushed down to the file scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from barwright.functions.clock import Instant, is_within_lookback, to_instant
from barwright.operators.ranking import top_n_per_group
from barwright.schemas import SERIES_KEY, VALUE_COLUMNS

# A single name, a sequence of names, or ``None`` to select all.
Names = str | Sequence[str] | None


def as_list(names: str | Sequence[str]) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def select_series(
    df: DataFrame, symbols: Names = None, timeframes: Names = None
) -> DataFrame:
    """Filter to the given symbols and timeframes. Matching is exact, including case and whitespace."""
    for column, names in (("symbol", symbols), ("timeframe", timeframes)):
        if names is not None:
            df = df.filter(col(column).isin(as_list(names)))
    return df


def recent_bars(
    bars: DataFrame,
    symbols: Names = None,
    timeframe: str = "1H",
    days: float = 30,
    as_of: Instant | None = None,
) -> DataFrame:
    """Return bars of one timeframe within a lookback period, ordered by symbol and time."""
    recent = select_series(bars, symbols, timeframe).filter(
        is_within_lookback(days, as_of)
    )
    return recent.select("symbol", "ts", *VALUE_COLUMNS).orderBy("symbol", "ts")


def all_timeframes(
    bars: DataFrame,
    symbols: Names = None,
    days: float = 7,
    as_of: Instant | None = None,
) -> DataFrame:
    """Return bars of all stored timeframes within a lookback period, ordered by symbol and time."""
    recent = select_series(bars, symbols).filter(is_within_lookback(days, as_of))
    return recent.select("symbol", "ts", "timeframe", *VALUE_COLUMNS).orderBy(
        "symbol", "ts", "timeframe"
    )


def bars_between(
    bars: DataFrame,
    start: Instant,
    end: Instant,
    symbols: Names = None,
    timeframe: str = "1H",
) -> DataFrame:
    """Return bars from ``start`` to ``end``, inclusive. A date without a time is treated as midnight UTC."""
    in_range = col("ts").between(to_instant(start), to_instant(end))
    filtered = select_series(bars, symbols, timeframe).filter(in_range)
    return filtered.select("symbol", "ts", *VALUE_COLUMNS).orderBy("symbol", "ts")


def first_bars(bars: DataFrame, count: int = 5) -> DataFrame:
    """Return the earliest ``count`` bars of each series, numbered chronologically in ``row_no``."""
    return top_n_per_group(bars, SERIES_KEY, ["ts"], count, "row_no").select(
        *SERIES_KEY, "row_no", "ts", *VALUE_COLUMNS
    )


def last_bars(bars: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` bars of each series, numbered chronologically in ``row_no``."""
    latest = top_n_per_group(bars, SERIES_KEY, [desc("ts")], count, "_from_end")
    row_no = row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("ts"))
    return latest.select(*SERIES_KEY, row_no.alias("row_no"), "ts", *VALUE_COLUMNS)


def first_and_last_bars(bars: DataFrame, count: int = 5) -> DataFrame:
    """Return each series' first and last ``count`` bars, tagged by ``side``. They may overlap in a short series."""
    first = first_bars(bars, count).withColumn("side", lit("first"))
    last = last_bars(bars, count).withColumn("side", lit("last"))
    return first.unionByName(last).select(
        *SERIES_KEY, "side", "row_no", "ts", *VALUE_COLUMNS
    )
