"""Table maintenance jobs: corrections, derived timeframes, VWAP and compaction."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, row_number, struct, when

from barwright.functions.clock import (
    BERLIN_TRADING_HOURS,
    MAX_SESSION_DURATION,
    Instant,
    TradingHours,
    to_instant,
)
from barwright.operators.joins import lookup_join, filter_by_symbols
from barwright.operators.resample import THREE_HOURS, Rollup, resample
from barwright.operators.updates import get_latest_bars, build_affected_range_filter
from barwright.operators.vwap import compute_session_vwap, source_bars
from barwright.schemas import BAND_COLUMNS, SESSION_KEY
from barwright.sources.keyed_table import UpsertResult
from barwright.sources.tables import BarTable, VwapTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backfill:
    """Counts of VWAP rows written, sessions covered, and rows with a band that overflowed its column type."""

    bars: int
    sessions: int
    overflows: int = 0


def upsert_updates(table: BarTable, updates: DataFrame) -> UpsertResult:
    """Upsert the latest version of each one-minute bar in a batch of feed messages."""
    return table.upsert(get_latest_bars(updates), one_per_key=True)


def store_resampled(
    table: BarTable, rollup: Rollup = THREE_HOURS, symbols: DataFrame | None = None
) -> UpsertResult:
    """Resample the table's bars to the target timeframe and upsert them, optionally only for ``symbols``."""
    source = table.series(timeframes=rollup.source)
    resampled = resample(
        source if symbols is None else filter_by_symbols(source, symbols), rollup
    )
    upsert_result = table.upsert(resampled, one_per_key=True)
    log.info(
        "Derived %d %s bars from %s", upsert_result.count, rollup.target, rollup.source
    )
    return upsert_result


def backfill_vwap(
    table: VwapTable,
    bars: DataFrame,
    volume_sources: DataFrame,
    hours: TradingHours = BERLIN_TRADING_HOURS,
) -> Backfill:
    """Upsert the session VWAP of each ``volume_symbol`` under the corresponding index ``symbol``.

    The table is created even if there are no bars. Rows are only inserted or replaced, never deleted, so
    the row of a bar that no longer counts towards a session is left unchanged.
    """
    session_start_flag = when(
        row_number().over(Window.partitionBy(*SESSION_KEY).orderBy("ts")) == 1, True
    )
    upsert_result = table.upsert(
        compute_session_vwap(source_bars(bars, volume_sources), hours),
        opens_session=session_start_flag,
    )
    backfill_result = Backfill(
        upsert_result.count,
        upsert_result.noted["opens_session"],
        upsert_result.noted["overflow"],
    )
    log.info(
        "Stored VWAP for %d bars in %d sessions",
        backfill_result.bars,
        backfill_result.sessions,
    )
    return backfill_result


def backfill_and_get_closing_vwap(
    table: VwapTable,
    bars: DataFrame,
    volume_sources: DataFrame,
    hours: TradingHours = BERLIN_TRADING_HOURS,
) -> DataFrame:
    """Upsert the same rows as :func:`backfill_vwap`, and return each session's unrounded levels at its last priced bar."""
    level_columns = ("vwap", *BAND_COLUMNS)
    running_vwap = compute_session_vwap(
        source_bars(bars, volume_sources), hours
    ).withColumn("unrounded", struct(*level_columns))
    upsert_result = table.upsert(running_vwap, unrounded=col("unrounded"))
    log.info("Stored VWAP for %d bars", upsert_result.count)
    priced_rows = upsert_result.rows.select(*SESSION_KEY, "ts", "unrounded.*").filter(
        col("vwap").isNotNull()
    )
    closing_levels = (max_by(name, "ts").alias(name) for name in level_columns)
    return priced_rows.groupBy(*SESSION_KEY).agg(
        count("*").alias("bar_count"), F.max("ts").alias("last_ts"), *closing_levels
    )


def refresh_vwap(
    table: VwapTable,
    bars: DataFrame,
    changes: DataFrame,
    volume_sources: DataFrame,
    hours: TradingHours = BERLIN_TRADING_HOURS,
) -> UpsertResult:
    """Recompute VWAP only for sessions affected by ``changes``, each in full from the current ``bars``."""
    session_date = hours.date().alias("session_date")
    candidate_bars = bars.filter(
        build_affected_range_filter(changes, MAX_SESSION_DURATION)
    ).select("*", session_date)
    affected_bars = lookup_join(
        candidate_bars,
        changes.select("symbol", session_date).distinct(),
        SESSION_KEY,
        "left_semi",
    )
    return table.upsert(
        compute_session_vwap(source_bars(affected_bars, volume_sources), hours)
    )


def compact_aged_partitions(
    table: BarTable, age_days: float = 7, as_of: Instant | None = None
) -> list[str]:
    """Compact the partitions that hold only bars older than ``age_days``, and return their names."""
    compacted = table.compact(col("ts") < to_instant(as_of) - timedelta(days=age_days))
    log.info("Compacted %d partitions", len(compacted))
    return compacted
