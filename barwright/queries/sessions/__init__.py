"""Queries for trading sessions and their VWAP, computed on demand or materialized in a table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barwright.functions.clock import BERLIN_TRADING_HOURS, Instant
from barwright.operators import sessions, vwap
from barwright.operators.selection import select_series
from barwright.operators.updates import get_latest_bars, preview_upsert
from barwright.plans import upkeep
from barwright.queries import SNAPSHOT_TIME, report, resolve_work_dir
from barwright.schemas import BAND_COLUMNS, SESSION_KEY
from barwright.session import checkpoint
from barwright.sources.dataset import Dataset
from barwright.sources.tables import VwapTable


def _vwap_table(spark: SparkSession, work_dir: str | None) -> VwapTable:
    return VwapTable(spark, f"{resolve_work_dir(spark, work_dir)}/vwap")


def _cast_to_double(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast("double") for name in ("vwap", *BAND_COLUMNS)}
    )


def session_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 1-minute bar's local date and hour, and whether the session had opened."""
    return select_series(Dataset(spark, data_dir).ohlc, timeframes="1m").select(
        "symbol",
        "ts",
        BERLIN_TRADING_HOURS.date().alias("session_date"),
        BERLIN_TRADING_HOURS.hour().alias("local_hour"),
        BERLIN_TRADING_HOURS.is_open().alias("is_open"),
    )


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VWAP-eligible 1-minute bars with their session."""
    return vwap.session_bars(Dataset(spark, data_dir).ohlc)


def typical_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session bar's typical price and its contribution to the session's weighted sums."""
    return vwap.compute_weighted_prices(Dataset(spark, data_dir).ohlc)


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the VWAP-eligible bars and sessions for each symbol."""
    return vwap.compute_session_counts(Dataset(spark, data_dir).ohlc)


def session_running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session bar with the session's cumulative volume and weighted sums."""
    return vwap.compute_session_running_sums(Dataset(spark, data_dir).ohlc)


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running VWAP and its bands for each symbol with volume."""
    return vwap.compute_session_vwap(Dataset(spark, data_dir).ohlc)


def vwap_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running VWAP with the variance and standard deviation used for its bands."""
    return vwap.compute_vwap_bands(Dataset(spark, data_dir).ohlc)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's OHLC candle, closing VWAP and overnight gap."""
    return sessions.summarize_sessions(Dataset(spark, data_dir).ohlc)


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical intraday volume distribution in 30-minute buckets."""
    return sessions.compute_volume_profile(Dataset(spark, data_dir).ohlc)


def approx_volume_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each session's value area: the price range containing the middle 70% of traded volume."""
    return sessions.compute_value_area(Dataset(spark, data_dir).ohlc)


def vwap_band_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of closes outside the outer VWAP bands and when the price reverted."""
    return sessions.find_band_excursions(Dataset(spark, data_dir).ohlc)


def index_bars_with_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each 1-minute index bar to the latest VWAP of the corresponding future."""
    data = Dataset(spark, data_dir)
    return vwap.join_index_bars_to_vwap(
        data.ohlc, vwap.get_volume_sources(data.instruments)
    )


def write_vwap_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a table of each symbol's own VWAP and return its rows in the storage types."""
    table = _vwap_table(spark, work_dir)
    table.create(vwap.compute_session_vwap(Dataset(spark, data_dir).ohlc))
    return table.read()


def backfill_vwap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill each future's VWAP under its index symbols and return the VWAP table."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    table = _vwap_table(spark, output_dir)
    backfill_result = upkeep.backfill_vwap(
        table, data.ohlc, vwap.get_volume_sources(data.instruments)
    )
    report(spark, output_dir, "backfill_vwap", **asdict(backfill_result))
    return _cast_to_double(table.read())


def upsert_vwap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the VWAP table after feed corrections. ``outdated`` flags rows whose bar is no longer eligible."""
    data = Dataset(spark, data_dir)
    table = _vwap_table(spark, work_dir)
    volume_sources = vwap.get_volume_sources(data.instruments)
    upkeep.backfill_vwap(table, data.ohlc, volume_sources)
    updates_df = checkpoint(get_latest_bars(data.bar_updates))
    upkeep.refresh_vwap(
        table, preview_upsert(data.ohlc, updates_df), updates_df, volume_sources
    )

    ineligible_df = vwap.source_bars(
        updates_df.filter(~vwap.is_session_bar().eqNullSafe(True)), volume_sources
    )
    outdated_keys = ineligible_df.select("ts", "symbol", lit(True).alias("outdated"))
    return (
        _cast_to_double(table.read())
        .join(outdated_keys, ["ts", "symbol"], "left")
        .fillna({"outdated": False})
    )
