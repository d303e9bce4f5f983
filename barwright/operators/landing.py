"""Convert landed broker pages into storable bars: select usable pages, validate rows and deduplicate.

Loads and pages overlap, so a bar is usually delivered many times. The delivery with the highest
``(load_id, page, seq)`` is the one that gets stored.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    floor,
    isnan,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from barwright.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND
from barwright.functions.columns import all_of, any_of
from barwright.operators.joins import LookupTable, lookup_join
from barwright.operators.ranking import latest_per_key
from barwright.operators.selection import select_series
from barwright.operators.skew import HotKeys
from barwright.operators.timeline import BLOCK, Timeline, time_block
from barwright.schemas import (
    DELIVERY_KEY,
    DELIVERY_ORDER,
    LOAD_KEY,
    PRICE_TYPE,
    PRICE_COLUMNS,
    SERIES_KEY,
    VALUE_COLUMNS,
)
from barwright.session import checkpoint, get_sort_task_count
from barwright.timeframes import LoadPlan, lookup_by_timeframe

# The smallest magnitude that overflows the stored price type.
VALUE_LIMIT = 1e13
# Shuffle each series in time buckets of this size, because adjacent bars compress far better than unrelated ones.
_RUN_SECONDS = 7 * SECONDS_PER_DAY


def is_storable() -> Column:
    """Check that a landed row has a timestamp and five finite OHLCV values that fit the storage types."""
    return all_of(
        [
            col("bar_time").isNotNull(),
            *(F.abs(name) < VALUE_LIMIT for name in VALUE_COLUMNS),
        ]
    )


def value_reject_reason() -> Column:
    """Return the reason a landed row cannot be stored, or null if it is valid."""
    values = [col(name) for name in VALUE_COLUMNS]
    return (
        when(col("bar_time").isNull(), "no_time")
        .when(any_of(value.isNull() for value in values), "null_value")
        .when(
            any_of(isnan(value) | (F.abs(value) == float("inf")) for value in values),
            "not_finite",
        )
        .when(any_of(F.abs(value) >= VALUE_LIMIT for value in values), "too_large")
    )


def cast_to_storage_types() -> dict[str, Column]:
    """Return casts to the storage types. Prices are rounded half up and volume is truncated toward zero."""
    return {name: col(name).cast(PRICE_TYPE) for name in PRICE_COLUMNS} | {
        "volume": col("volume").cast("long")
    }


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Return the distinct landed rows that cannot be stored, with raw values and ``reject_reason``."""
    return get_distinct_rejected_rows(
        landed.withColumn("reject_reason", value_reject_reason())
    )


def get_distinct_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the distinct rows that have a ``reject_reason``."""
    return validated.filter(col("reject_reason").isNotNull()).distinct()


def filter_storable_rows(landed: DataFrame) -> DataFrame:
    """Return the storable landed rows with raw values, renaming ``bar_time`` to ``ts``."""
    return landed.filter(is_storable()).withColumnRenamed("bar_time", "ts")


def winning_bars(
    landed: DataFrame, key: Sequence[str] = ("ts", *SERIES_KEY)
) -> DataFrame:
    """Return the latest storable delivery of each bar, cast to the storage types."""
    return latest_per_key(
        filter_storable_rows(landed), key, DELIVERY_ORDER
    ).withColumns(cast_to_storage_types())


def validate_deliveries(
    landed: DataFrame, instruments: DataFrame, plan: LoadPlan
) -> DataFrame:
    """Add ``reject_reason`` to each raw landed row: the first check it fails, or null if it is valid."""
    known_symbols = instruments.select("symbol", lit(True).alias("known"))
    reason = (
        when(col("known").isNull(), "unknown_symbol")
        .when(
            ~col("timeframe").isin([fetch.timeframe for fetch in plan]),
            "unknown_timeframe",
        )
        .otherwise(value_reject_reason())
    )
    return lookup_join(landed, known_symbols, "symbol", "left").select(
        *landed.columns, reason.alias("reject_reason")
    )


def normalize(validated: DataFrame) -> DataFrame:
    """Deduplicate validated deliveries and cast them to the storage types.

    Rejected rows keep their key and reason, but their values are set to null.
    """
    is_valid = col("reject_reason").isNull()
    values = {
        name: when(is_valid, value) for name, value in cast_to_storage_types().items()
    }
    deliveries = validated.select(
        *DELIVERY_KEY, col("bar_time").alias("ts"), *VALUE_COLUMNS, "reject_reason"
    )
    return deliveries.distinct().withColumns(values)


class UsablePages:
    """The pages of ``landed`` that are eligible for loading.

    For each series, a load uses consecutive pages from 0 up to the timeframe's limit, stopping at the first
    empty page. The load is skipped if any of its requests failed. ``symbols`` optionally restricts the loads
    to the given symbols. These rules are evaluated on page-level aggregates rather than individual rows.
    """

    def __init__(
        self,
        landed: DataFrame,
        requests: DataFrame,
        page_limits: Mapping[str, int],
        symbols: DataFrame | None = None,
    ) -> None:
        page = col("page")
        planned_rows = select_series(landed, timeframes=list(page_limits))
        self._landed = planned_rows.filter(
            (page >= 0) & (page < lookup_by_timeframe(page_limits))
        )

        # Represent errors as page -1, so a failed load does not pass the check that its first page is 0.
        failed_requests = requests.filter(col("status") == "error").select(
            *LOAD_KEY, lit(-1).alias("page")
        )
        window = Window.partitionBy(*LOAD_KEY).orderBy("page")
        loads = (
            self._landed.select(*LOAD_KEY, "page")
            .unionByName(failed_requests)
            .groupBy(*LOAD_KEY, "page")
            .count()
            .withColumn(
                "unbroken",
                (first("page").over(window) == 0)
                & (row_number().over(window) == page + 1),
            )
            .groupBy(*LOAD_KEY)
            .agg(
                F.max(when(col("unbroken"), page)).alias("last_page"),
                F.sum("count").alias("load_rows"),
            )
        )
        if symbols is not None:
            flagged = loads.join(
                symbols.select("symbol", lit(True).alias("listed")).distinct(),
                "symbol",
                "left",
            )
            loads = flagged.withColumn(
                "last_page", when(col("listed"), col("last_page"))
            ).drop("listed")
        # Keep loads with no usable pages, because their rows can still skew the join.
        self._loads = loads

    def winning_bars(self) -> DataFrame:
        """Return the latest storable delivery of each bar in the usable pages."""
        return winning_bars(self._keep(self._landed.filter(is_storable())))

    def winners_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated bars and the rejected rows from a single pass over the usable pages.

        Deliveries are repartitioned before sorting to bound the size of each task. Hot series are salted, which
        spreads a bar's deliveries over several tasks, so a second stage deduplicates their partial results.
        """
        loads = self._lookup.rows
        row_count = F.sum("load_rows")
        num_tasks = get_sort_task_count(
            loads.sparkSession,
            loads.filter("last_page >= 0").agg(row_count).first()[0] or 0,
        )
        hot_keys = HotKeys.of(loads, SERIES_KEY, row_count)
        # Include the input partition ID to spread duplicates of the same delivery across tasks.
        salt = pmod(xxhash64(*DELIVERY_ORDER, spark_partition_id()), hot_keys.parts())
        time_bucket = floor(unix_seconds("bar_time") / _RUN_SECONDS)
        deduped = checkpoint(
            _deduplicate_by_bucket(
                self._keep(self._landed), F.hash(time_bucket, salt), num_tasks
            )
        )
        if hot_keys.total_parts:
            is_hot = hot_keys.parts() > 1
            hot_deduped = checkpoint(
                _deduplicate_by_bucket(
                    deduped.filter(is_hot),
                    F.hash("bar_time", _rejected_row_key()),
                    num_tasks,
                )
            )
            deduped = deduped.filter(~is_hot).unionByName(hot_deduped)
        validated = deduped.withColumn("reject_reason", value_reject_reason())
        return filter_storable_rows(deduped).withColumns(
            cast_to_storage_types()
        ), validated.filter(col("reject_reason").isNotNull())

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self._loads, LOAD_KEY)

    def _keep(self, rows: DataFrame) -> DataFrame:
        joined = self._lookup.join(rows, counted_in="load_rows")
        return joined.filter(col("page") <= col("last_page")).drop(
            "last_page", "load_rows"
        )


def _rejected_row_key() -> Column:
    """Return a key that deduplicates a rejected row only against its own copies. It is null for storable rows."""
    return when(value_reject_reason().isNotNull(), struct(*DELIVERY_ORDER))


def _deduplicate_by_bucket(
    landed: DataFrame, bucket: Column, num_tasks: int
) -> DataFrame:
    """Keep each bar's latest storable delivery and one copy of each rejected row, per series and ``bucket``."""
    bucketed = (
        landed.withColumn("lot", bucket)
        .repartition(num_tasks, *SERIES_KEY, "lot")
        .withColumn("rejected", _rejected_row_key())
    )
    return latest_per_key(
        bucketed, ["lot", *SERIES_KEY, "bar_time", "rejected"], DELIVERY_ORDER
    ).drop("lot", "rejected")


def batch_requests(requests: DataFrame, plan: LoadPlan) -> DataFrame:
    """Return the requests for single-page timeframes, with the start of the requested period as ``cutoff``.

    Failed requests have a null cutoff and therefore match no bars.
    """
    days = {fetch.timeframe: fetch.page_days for fetch in plan if fetch.n_pages == 1}
    cutoff = (
        unix_micros("requested_at")
        - lookup_by_timeframe(days).cast("long") * SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    has_no_error = ~col("status").eqNullSafe("error")
    return (
        select_series(requests, timeframes=list(days))
        .filter(col("page") == 0)
        .select(
            "request_id",
            *LOAD_KEY,
            when(has_no_error, timestamp_micros(cutoff)).alias("cutoff")
        )
    )


def batch_rows(landed: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the storable landed rows that are after the cutoff of at least one of their batch requests."""
    min_cutoffs = batches.groupBy(*LOAD_KEY).agg(F.min("cutoff").alias("cutoff"))
    first_pages = landed.filter((col("page") == 0) & is_storable())
    return (
        lookup_join(first_pages, min_cutoffs, LOAD_KEY)
        .filter(col("bar_time") > col("cutoff"))
        .drop("cutoff")
    )


def summarize_batch_requests(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the count and time span of the distinct bar timestamps in ``rows`` after each batch request's cutoff.

    Cutoffs are unioned with their load's bar timestamps and sorted newest first, and running aggregates are
    read at each cutoff. This avoids a many-to-many join when a load was requested many times.
    """
    bar_times = rows.select(
        *LOAD_KEY, col("bar_time").alias("at"), lit(True).alias("is_bar")
    )
    cutoffs = batches.select(
        *LOAD_KEY, col("cutoff").alias("at"), lit(False).alias("is_bar")
    ).dropna()
    newest_first = {
        BLOCK: -time_block(rows.sparkSession, "at"),
        "age": -unix_micros("at"),
    }
    events = checkpoint(bar_times.unionByName(cutoffs).distinct()).withColumns(
        newest_first
    )
    bar_time = when(col("is_bar"), col("at"))
    running_totals = Timeline(LOAD_KEY, order=("age", "is_bar")).running(
        events,
        bar_count=(F.sum, col("is_bar").cast("long")),
        earliest=(F.min, bar_time),
        latest=(F.max, bar_time),
    )
    cutoff_totals = running_totals.filter(~col("is_bar")).select(
        *LOAD_KEY, col("at").alias("cutoff"), "bar_count", "earliest", "latest"
    )
    return (
        lookup_join(batches, cutoff_totals, [*LOAD_KEY, "cutoff"], "left")
        .fillna({"bar_count": 0})
        .select(
            "request_id",
            *SERIES_KEY,
            (col("bar_count") > 0).alias("stored"),
            "bar_count",
            "earliest",
            "latest"
        )
    )
