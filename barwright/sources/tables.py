"""Table definitions for bars, VWAP and quarantined records."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct, trunc, when

from barwright import schemas
from barwright.functions.clock import Instant, to_instant, utc_date
from barwright.functions.columns import all_of, any_of
from barwright.operators.landing import VALUE_LIMIT
from barwright.operators.selection import Names, as_list, select_series
from barwright.session import checkpoint_and_measure
from barwright.sources.keyed_table import KeyedTable, TableLayout, UpsertResult
from barwright.timeframes import BAR_SECONDS, lookup_by_timeframe

log = logging.getLogger(__name__)

# Partition granularity per timeframe. Coarser bars get longer periods, so that partitions hold
# a similar number of bars per symbol. Unlisted timeframes are partitioned by year.
PARTITION_PERIODS = {"1m": "week", "5m": "month", "15m": "quarter", "30m": "quarter"}
_FILES_PER_PARTITION = 1_000_000


class BarTable(KeyedTable):
    """Bars for all symbols and timeframes, partitioned as ``bar_seconds=<length>/period=<first day>``.

    Partitioning uses the bar duration rather than the label, because labels are free text that may
    differ only in case. Unknown labels map to duration 0. A ``versioned`` table also records each bar's
    delivery, so that a late, older delivery cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str, versioned: bool = False) -> None:
        bar_seconds = lookup_by_timeframe(BAR_SECONDS, otherwise=0)
        layout = TableLayout(
            schemas.VERSIONED_BARS if versioned else schemas.BARS,
            key=schemas.BAR_KEY,
            partitions={
                "bar_seconds": bar_seconds,
                "period": _bar_period(bar_seconds, utc_date("ts")),
            },
            version=schemas.DELIVERY_ORDER if versioned else (),
        )
        super().__init__(spark, path, layout)

    def series(
        self,
        symbols: Names = None,
        timeframes: Names = None,
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Read the selected series from ``start`` to ``end`` inclusive, with partition pruning."""
        predicate = _build_time_range_filter(
            self, symbols, start, end, lambda day: _bar_period(col("bar_seconds"), day)
        )
        return select_series(self.read(predicate), symbols, timeframes)

    def _as_read(self, rows: DataFrame) -> DataFrame:
        """Derive known timeframes from ``bar_seconds``, so that timeframe filters prune partitions, even in SQL."""
        bar_seconds = col("bar_seconds")
        known_label = coalesce(
            *(
                when(bar_seconds == seconds, label)
                for label, seconds in BAR_SECONDS.items()
            )
        )
        # Explicit per-label comparisons let the optimizer eliminate this branch when filtering on a known label.
        is_unknown = all_of(
            [
                bar_seconds == 0,
                *(~col("timeframe").eqNullSafe(label) for label in BAR_SECONDS),
            ]
        )
        return (
            rows.filter(bar_seconds != 0)
            .withColumn("timeframe", known_label)
            .unionByName(rows.filter(is_unknown))
        )


class VwapTable(KeyedTable):
    """Running VWAP and bands per symbol and minute, partitioned as ``period=<Monday>``.

    An outlier price can make a band overflow the stored type. This neither fails the job nor loses data: the row is
    stored with that band null and counted, and its raw values go to :attr:`overflows`, at ``<path>_quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        key = ("symbol", "ts")
        partitions = {"period": _minute_period(utc_date("ts"))}
        super().__init__(spark, path, TableLayout(schemas.VWAP, key, partitions))
        quarantine_layout = TableLayout(
            schemas.UNROUNDED_VWAP, key, partitions, sharded=False
        )
        self.overflows = KeyedTable(
            spark, f"{str(path).rstrip('/')}_quarantine", quarantine_layout
        )

    def series(
        self,
        symbols: Names = None,
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Read the selected symbols from ``start`` to ``end`` inclusive, with partition pruning."""
        return select_series(
            self.read(
                _build_time_range_filter(self, symbols, start, end, _minute_period)
            ),
            symbols,
        )

    def create(self, rows: DataFrame | None = None) -> bool:
        """Create the table, quarantining the raw values of rows that overflow the stored type."""
        if rows is None or self.exists():
            return super().create()
        cast_rows, metrics = checkpoint_and_measure(
            _cast_to_stored_type(rows), overflows=F.count("overflow")
        )
        self._set_aside(cast_rows, metrics["overflows"])
        return super().create(cast_rows)

    def upsert(
        self, changes: DataFrame, /, one_per_key: bool = False, **extra_cols: Column
    ) -> UpsertResult:
        """Upsert the changes, quarantining overflows and reporting their count in ``noted["overflow"]``."""
        result = super().upsert(
            _cast_to_stored_type(changes),
            one_per_key,
            overflow=col("overflow"),
            **extra_cols,
        )
        self._set_aside(result.rows, result.noted["overflow"])
        return result

    def _set_aside(self, cast_rows: DataFrame, count: int) -> None:
        if count:
            raw_rows = cast_rows.filter(col("overflow").isNotNull()).select(
                "ts", *schemas.SESSION_KEY, "overflow.*"
            )
            self.overflows.upsert(raw_rows)
            log.warning(
                "%d VWAP rows have a value too large to store; see %s",
                count,
                self.overflows.location.path,
            )


class RejectedBarTable(KeyedTable):
    """Quarantine table for rejected landed bars, with their raw values and rejection reason."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partitions = {"landed_month": trunc(utc_date("landed_at"), "month")}
        super().__init__(
            spark,
            path,
            TableLayout(
                schemas.REJECTED_BARS, schemas.DELIVERY_KEY, partitions, sharded=False
            ),
        )


class RejectedLineTable(KeyedTable):
    """Quarantine table for unparseable bar file lines, with their file ID, line number and raw text."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partitions = {"files": floor(col("file_id") / _FILES_PER_PARTITION)}
        super().__init__(
            spark,
            path,
            TableLayout(
                schemas.LANDED_LINES, ("file_id", "line_no"), partitions, sharded=False
            ),
        )


def _cast_to_stored_type(rows: DataFrame) -> DataFrame:
    """Cast VWAP and band columns to the stored type, keeping the raw values in ``overflow`` if any overflows."""
    cast_cols = {
        name: col(name).try_cast(schemas.PRICE_TYPE)
        for name in ("vwap", *schemas.BAND_COLUMNS)
    }
    has_overflow = any_of(F.abs(name) >= VALUE_LIMIT for name in cast_cols)
    return rows.withColumns(
        {**cast_cols, "overflow": when(has_overflow, struct(*cast_cols))}
    )


def _minute_period(day: Column) -> Column:
    return trunc(day, PARTITION_PERIODS["1m"])


def _bar_period(bar_seconds: Column, day: Column) -> Column:
    start = trunc(day, "year")
    for label, unit in reversed(PARTITION_PERIODS.items()):
        start = when(bar_seconds == BAR_SECONDS[label], trunc(day, unit)).otherwise(
            start
        )
    return start


def _build_time_range_filter(
    table: KeyedTable,
    symbols: Names,
    start: Instant | None,
    end: Instant | None,
    get_period_start: Callable[[Column], Column],
) -> Column:
    """Build a time range predicate, including the partition filters implied by the range and the symbols."""
    period, ts = col("period"), col("ts")
    conditions = [
        lit(True) if symbols is None else table.in_shards_of(as_list(symbols))
    ]
    if start is not None:
        start_ts = to_instant(start)
        conditions += [period >= get_period_start(lit(start_ts.date())), ts >= start_ts]
    if end is not None:
        end_ts = to_instant(end)
        conditions += [period <= end_ts.date(), ts <= end_ts]
    return all_of(conditions)
