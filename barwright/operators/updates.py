"""Operators for live feed messages. Each is a version of a one-minute bar, and a higher ``update_id`` is newer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from barwright.functions.clock import is_within_time_range
from barwright.functions.columns import all_of, any_of, concat_matching_names
from barwright.functions.prices import validity_flags
from barwright.operators.ranking import latest_per_key
from barwright.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS

# Maps each validity flag to the problem reported when it is false.
PROBLEM_NAMES = {
    "valid_hl": "high_below_low",
    "valid_ho": "high_below_open",
    "valid_hc": "high_below_close",
    "valid_lo": "low_above_open",
    "valid_lc": "low_above_close",
}


def get_latest_messages(updates: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the latest one for each bar."""
    return latest_per_key(updates, ["ts", "symbol"], ["update_id"])


def messages_to_bars(messages: DataFrame) -> DataFrame:
    """Convert messages to the bar table schema."""
    return messages.withColumn("timeframe", lit("1m")).select(*BAR_COLUMNS)


def get_latest_bars(updates: DataFrame) -> DataFrame:
    """Return the latest version of each bar."""
    return messages_to_bars(get_latest_messages(updates))


def find_invalid_messages(updates: DataFrame) -> DataFrame:
    """Return messages with inconsistent or missing values, listing the failed checks in ``problems``."""
    problems = {PROBLEM_NAMES[name]: ~flag for name, flag in validity_flags().items()}
    problems["null_value"] = any_of(col(name).isNull() for name in VALUE_COLUMNS)
    invalid = updates.filter(any_of(problems.values()))
    return invalid.select(
        "update_id",
        "symbol",
        "ts",
        "received_at",
        concat_matching_names(problems).alias("problems"),
    )


def build_affected_range_filter(
    changes: DataFrame, margin: timedelta = timedelta(0)
) -> Column:
    """Build a predicate that matches every one-minute bar in the time range of ``changes``, padded by ``margin``.

    The bounds are computed eagerly and form a simple range filter, so scans can skip the rest of the history.
    """
    micros = unix_micros("ts")
    min_micros, max_micros = changes.agg(F.min(micros), F.max(micros)).first()
    return (col("timeframe") == "1m") & is_within_time_range(
        min_micros, max_micros, margin
    )


def preview_upsert(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the result of upserting ``changes`` into ``bars``, without writing anything."""
    return (
        bars.join(changes, list(BAR_KEY), "left_anti")
        .unionByName(changes)
        .select(*BAR_COLUMNS)
    )


def compare_bars(after: DataFrame, before: DataFrame, may_differ: Column) -> DataFrame:
    """Label each bar in ``after`` with an ``action``: inserted, updated or unchanged relative to ``before``.

    Only bars matching ``may_differ`` are joined; all others are assumed to be unchanged.
    """
    previous = before.filter(may_differ).select(
        *BAR_KEY, struct(*VALUE_COLUMNS).alias("before")
    )
    is_unchanged = all_of(
        col(name).eqNullSafe(col("before")[name]) for name in VALUE_COLUMNS
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    compared = after.filter(may_differ).join(previous, list(BAR_KEY), "left")
    unaffected = after.filter(~may_differ).withColumn("action", lit("unchanged"))
    return compared.select(*BAR_COLUMNS, action.alias("action")).unionByName(unaffected)
