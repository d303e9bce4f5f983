"""Per-bar price arithmetic and OHLC validation rules."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, try_divide, when

from barwright.functions.columns import all_of, any_of, as_column

TICKS_PER_UNIT = 100_000


def ticks(price: Column | str) -> Column:
    """Convert a stored price to an integer number of ticks, represented as a double.

    Integers add exactly and divide with a single rounding, so mathematically equal ratios
    produce the same double and compare as equal.
    """
    return rint(as_column(price).cast("double") * TICKS_PER_UNIT)


def price_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two prices, or null if either is null or the denominator is zero."""
    return try_divide(ticks(numerator), ticks(denominator))


def percent_change(old: Column | str, new: Column | str) -> Column:
    """Return the percentage change from ``old`` to ``new``."""
    return price_ratio(as_column(new) - as_column(old), old) * 100


def price_range() -> Column:
    """Return high minus low, without rounding."""
    return col("high") - col("low")


def range_pct() -> Column:
    """Return a bar's range as a percentage of its low."""
    return percent_change("low", "high")


def has_valid_range(allow_flat: bool = True) -> Column:
    """Check that ``low > 0`` and ``high >= low`` (``high > low`` if ``allow_flat`` is false)."""
    high, low = col("high"), col("low")
    return (low > 0) & (high >= low if allow_flat else high > low)


def typical_ticks() -> Column:
    """Return high + low + close in ticks: the typical price with the division deferred to avoid rounding."""
    return ticks("high") + ticks("low") + ticks("close")


def from_typical_ticks(value: Column) -> Column:
    """Convert a value from the :func:`typical_ticks` scale back to price units."""
    return value / (3 * TICKS_PER_UNIT)


def typical_price() -> Column:
    """Return the mean of high, low and close, or null if any of them is null."""
    return from_typical_ticks(typical_ticks())


def has_typical_price() -> Column:
    """Check that high, low and close are all non-null."""
    return all_of(col(name).isNotNull() for name in ("high", "low", "close"))


def validity_flags() -> dict[str, Column]:
    """Return the five OHLC consistency checks by name. A flag is null if either of its prices is null."""
    high, low = col("high"), col("low")
    return {
        "valid_hl": high >= low,
        "valid_ho": high >= col("open"),
        "valid_hc": high >= col("close"),
        "valid_lo": low <= col("open"),
        "valid_lc": low <= col("close"),
    }


def is_invalid() -> Column:
    """Check whether a bar fails any OHLC consistency check. A null price alone does not make it invalid."""
    return any_of(~flag for flag in validity_flags().values())


def candle_color() -> Column:
    """Return ``"red"`` if a bar closed below its open, otherwise ``"green"``."""
    return when(col("close") < col("open"), "red").otherwise("green")
