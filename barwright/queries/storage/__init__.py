"""Queries that create, update, compact and read the stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, trunc, when

from barwright.functions.clock import Instant, to_instant, utc_date
from barwright.operators.coverage import time_span
from barwright.operators.resample import THREE_HOURS
from barwright.operators.selection import select_series
from barwright.operators.updates import compare_bars, build_affected_range_filter
from barwright.plans import upkeep
from barwright.plans.repairs import BarRepairer
from barwright.queries import SNAPSHOT_TIME, resolve_work_dir
from barwright.schemas import BAR_COLUMNS, BAR_KEY
from barwright.session import checkpoint
from barwright.sources.dataset import Dataset
from barwright.sources.sql import run_sql
from barwright.sources.tables import BarTable

SYMBOL_TOTALS_SQL = """
    SELECT symbol, count(*) AS bar_count, min(low) AS min_low, max(high) AS max_high, sum(volume) AS total_volume
    FROM ohlc
    WHERE timeframe = :timeframe AND ts > :start AND symbol <> :excluded
    GROUP BY symbol
"""


def _copy_to_bar_table(data: Dataset, work_dir: str | None) -> BarTable:
    table = BarTable(data.spark, f"{resolve_work_dir(data.spark, work_dir)}/ohlc")
    table.create(data.ohlc)
    return table


def write_bars_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a bar table and return totals per timeframe and month. The second ``create`` call is a no-op."""
    table = _copy_to_bar_table(Dataset(spark, data_dir), work_dir)
    table.create()
    return (
        table.read()
        .groupBy("timeframe", trunc(utc_date("ts"), "month").alias("month_start"))
        .agg(
            count("*").alias("bar_count"),
            count_distinct("symbol").alias("symbol_count"),
            *time_span(),
            F.sum("close").alias("sum_close"),
            F.sum("volume").alias("sum_volume"),
        )
    )


def upsert_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected 1-minute bars and return the table with each row's change type."""
    data = Dataset(spark, data_dir)
    table = _copy_to_bar_table(data, work_dir)
    upsert_result = upkeep.upsert_updates(table, data.bar_updates)
    return compare_bars(
        table.read(),
        data.ohlc,
        may_differ=build_affected_range_filter(upsert_result.rows),
    )


def upsert_resampled(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert resampled hourly bars and return all 3-hour bars, marked as inserted, replaced or kept."""
    data = Dataset(spark, data_dir)
    table = _copy_to_bar_table(data, work_dir)
    resampled_keys = upkeep.store_resampled(table).rows.select(
        *BAR_KEY, lit(True).alias("derived")
    )
    prior_keys = select_series(data.ohlc, timeframes=THREE_HOURS.target).select(
        *BAR_KEY, lit(True).alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("derived"), "replaced")
        .otherwise("kept")
    )
    return (
        table.series(timeframes=THREE_HOURS.target)
        .join(resampled_keys, list(BAR_KEY), "left")
        .join(prior_keys, list(BAR_KEY), "left")
        .select(*BAR_COLUMNS, action.alias("action"))
    )


def repair_stored_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair invalid rows from landed or 1-minute bars and return the table with each row's repair outcome."""
    data = Dataset(spark, data_dir)
    repairer = BarRepairer(_copy_to_bar_table(data, work_dir))
    repairer.run(data.landed_bars, data.instruments)
    return repairer.outcomes()


def compact_aged_bars(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: Instant = SNAPSHOT_TIME,
    age_days: int = 7,
) -> DataFrame:
    """Compact partitions entirely older than ``age_days`` and return the table with an ``aged`` flag per bar."""
    table = _copy_to_bar_table(Dataset(spark, data_dir), work_dir)
    upkeep.compact_aged_partitions(table, age_days, as_of)
    return table.read().withColumn(
        "aged", col("ts") < to_instant(as_of) - timedelta(days=age_days)
    )


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly bars per symbol with parameterized SQL. Values are bound to prevent SQL injection."""
    parameters = {
        "timeframe": "1H",
        "start": to_instant("2025-01-01"),
        "excluded": "x' OR '1'='1",
    }
    return run_sql(
        spark, SYMBOL_TOTALS_SQL, parameters, ohlc=Dataset(spark, data_dir).ohlc
    )
