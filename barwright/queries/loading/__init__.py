"""Queries for ingesting landed data and auditing the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.clock import Instant
from barwright.functions.columns import alias_columns
from barwright.operators import audit, landing, revisions
from barwright.plans.journal import LoadJournal
from barwright.queries import SNAPSHOT_TIME, report, resolve_work_dir
from barwright.schemas import BAR_COLUMNS, SERIES_KEY
from barwright.sources.dataset import Dataset
from barwright.sources.tables import RejectedBarTable


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bars from the usable pages of paginated timeframes, with their source load and page."""
    data = Dataset(spark, data_dir)
    page_limits = {
        fetch.timeframe: fetch.n_pages for fetch in data.load_plan if fetch.n_pages > 1
    }
    pages = landing.UsablePages(data.landed_bars, data.fetch_requests, page_limits)
    return pages.winning_bars().select(*BAR_COLUMNS, "load_id", "page")


def normalize_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each landed row cast to the storage types, or its rejection reason. Rejected rows are quarantined."""
    data = Dataset(spark, data_dir)
    validated_df = landing.validate_deliveries(
        data.landed_bars, data.instruments, data.load_plan
    )
    quarantine = RejectedBarTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/rejected"
    )
    quarantine.upsert(landing.get_distinct_rejected_rows(validated_df))
    return landing.normalize(validated_df)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the outcome of each series load from the request log and the landed rows."""
    data = Dataset(spark, data_dir)
    return audit.load_audit(data.landed_bars, data.fetch_requests)


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landed row counts with approximate distinct bar counts per timeframe and day to reveal refetching."""
    return audit.landing_redundancy(Dataset(spark, data_dir).landed_bars)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each landed bar, with the loads that introduced and superseded it."""
    return revisions.build_revision_history(Dataset(spark, data_dir).landed_bars)


def bars_as_known_at(
    spark: SparkSession, data_dir: str, as_of: Instant = "2025-04-01 12:00"
) -> DataFrame:
    """Return a point-in-time snapshot of the landed bars, flagging those revised after ``as_of``."""
    return revisions.get_bars_as_of(Dataset(spark, data_dir).landed_bars, as_of)
