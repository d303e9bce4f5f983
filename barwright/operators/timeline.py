"""Ordered computations over series that are too long for one task.

``Window.partitionBy("symbol", "timeframe")`` sends a whole series to a single task. This module partitions
each series into time blocks instead. Windows run within each block, and only a few rows per block (a summary,
or its boundary rows) are sorted per series. The results equal those of a single window over the
whole series, regardless of gaps in the data or the block length.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from barwright.functions.columns import preceding_frame, alias_columns, cumulative_frame
from barwright.schemas import SERIES_KEY
from barwright.session import BLOCK_BARS, get_sort_task_count
from barwright.timeframes import BAR_SECONDS, lookup_by_timeframe

BLOCK = "_block"

# ``F.sum``, ``F.min`` or ``F.max`` with its input column. These aggregates can merge their own partial results.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
# A function that adds columns to a DataFrame, using windows partitioned by the given keys.
SlidingTransform = Callable[[DataFrame, tuple[str, ...]], DataFrame]

_COMBINE = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def bar_seconds() -> Column:
    """Return each row's bar duration in seconds. Unknown timeframes default to the shortest duration."""
    return lookup_by_timeframe(BAR_SECONDS, otherwise=min(BAR_SECONDS.values())).cast(
        "long"
    )


def time_block(
    spark: SparkSession, ts: Column | str = "ts", timeframe: str | None = None
) -> Column:
    """Return a timestamp's block number, using ``timeframe`` if given and the row's timeframe otherwise."""
    seconds = (
        bar_seconds() if timeframe is None else lit(BAR_SECONDS[timeframe]).cast("long")
    )
    return floor(unix_seconds(ts) / (seconds * BLOCK_BARS.of(spark)))


def in_time_blocks(
    rows: DataFrame, ts: str = "ts", timeframe: str | None = None
) -> DataFrame:
    """Add the :data:`BLOCK` column required by :class:`Timeline`."""
    return rows.withColumn(BLOCK, time_block(rows.sparkSession, ts, timeframe))


@dataclass(frozen=True)
class Timeline:
    """Block-wise window operations on rows grouped by non-null ``keys`` and sorted by ``order``.

    Every method expects a :data:`BLOCK` column that is non-decreasing in that order.
    If ``tasks`` is set, :meth:`carry` and the methods built on it use that many partitions instead of Spark's default.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ("ts",)
    tasks: int | None = None

    def sized_for(self, rows: DataFrame) -> Self:
        """Return a copy with enough tasks to bound task size for inputs up to the size of ``rows``. Triggers a count."""
        return replace(self, tasks=get_sort_task_count(rows.sparkSession, rows.count()))

    @property
    def block_key(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK]

    @property
    def in_block(self) -> WindowSpec:
        """An ordered window over the rows of one block."""
        return Window.partitionBy(*self.block_key).orderBy(*self.order)

    @property
    def over_blocks(self) -> WindowSpec:
        """An ordered window over the block summaries of one group."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def attach(self, rows: DataFrame, per_block: DataFrame) -> DataFrame:
        """Join ``rows`` on the block key to ``per_block``, which has one row per block.

        The join partitions ``rows`` as :attr:`in_block` requires and does not sort them, so a subsequent
        window incurs neither a second shuffle nor a second sort.
        """
        return rows.join(per_block.hint("shuffle_hash"), self.block_key)

    def carry(
        self,
        rows: DataFrame,
        summary: Mapping[str, Column],
        carried: Mapping[str, Column],
    ) -> DataFrame:
        """Compute values across block summaries and join them back to each block's rows.

        ``summary`` aggregates each block to one row. ``carried`` holds expressions over those rows,
        usually windowed by :attr:`over_blocks`, which become new columns.
        """
        summaries = rows.groupBy(self.block_key).agg(*alias_columns(summary))
        partitioned = (
            rows.repartition(self.tasks, *self.block_key) if self.tasks else rows
        )
        return self.attach(
            partitioned, summaries.select(*self.block_key, *alias_columns(carried))
        )

    def rows_before(self, count_column: str) -> Column:
        """Return a :meth:`carry` expression for the number of rows in earlier blocks, given per-block row counts."""
        return coalesce(
            F.sum(count_column).over(preceding_frame(self.over_blocks)), lit(0)
        )

    def with_previous(
        self, rows: DataFrame, column: str, name: str, first: str | None = None
    ) -> DataFrame:
        """Add the previous row's ``column`` as ``name``, and optionally the first row's as ``first``.

        Nulls are treated as ordinary values and are not skipped.
        """
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        carried = {name: lag("_last").over(self.over_blocks)}
        if first:
            carried[first] = F.first("_first").over(cumulative_frame(self.over_blocks))
        boundary_values = {
            "_first": min_by(column, sort_key),
            "_last": max_by(column, sort_key),
        }
        is_block_start = row_number().over(self.in_block) == 1
        return self.carry(rows, boundary_values, carried).withColumn(
            name,
            when(is_block_start, col(name)).otherwise(lag(column).over(self.in_block)),
        )

    def running(self, rows: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add running sums, minima or maxima over each group, up to and including the current row."""
        summary = {
            name: agg_func(column) for name, (agg_func, column) in aggregates.items()
        }
        preceding_aggregates = {
            name: agg_func(name).over(preceding_frame(self.over_blocks))
            for name, (agg_func, _) in aggregates.items()
        }
        return self.carry(rows, summary, preceding_aggregates).withColumns(
            {
                name: _COMBINE[agg_func](
                    col(name), summary[name].over(cumulative_frame(self.in_block))
                )
                for name, (agg_func, _) in aggregates.items()
            }
        )

    def slide(
        self,
        rows: DataFrame,
        transform: SlidingTransform,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply window functions that look at most ``before`` rows back and ``after`` rows ahead.

        ``transform`` is applied twice: per block to compute the interior rows, and per group, over only
        the rows near block boundaries, to compute the rest.
        """

        def is_near_boundary(head: int, tail: int) -> Column:
            in_head = row_number().over(self.in_block) <= head
            return (
                in_head | lead(BLOCK, tail).over(self.in_block).isNull()
                if tail
                else in_head
            )

        window_span = before + after
        flagged = rows.withColumns(
            {
                "_at_edge": is_near_boundary(before, after),
                "_in_seam": is_near_boundary(window_span, window_span),
            }
        )
        interior_rows = transform(flagged, (*self.keys, BLOCK)).filter(~col("_at_edge"))
        boundary_rows = transform(flagged.filter("_in_seam"), self.keys).filter(
            "_at_edge"
        )
        return interior_rows.unionByName(boundary_rows).drop("_at_edge", "_in_seam")

    def runs(
        self, rows: DataFrame, value_column: str, **aggregates: AggregateSpec
    ) -> DataFrame:
        """Collapse each run of consecutive rows with the same non-null ``value_column`` to one row (gaps and islands).

        The result has the keys, the run's first :data:`BLOCK`, the value and the ``aggregates``. Runs are found
        within each block, and only those that touch a block boundary are then merged across blocks.
        """
        value = col(value_column)
        is_at_boundary = col("_opens") | col("_closes")
        block_runs = self._runs_in_blocks(rows, value_column, aggregates)
        group_window = Window.partitionBy(*self.keys).orderBy(BLOCK, "_piece")
        merged_runs = (
            block_runs.filter(is_at_boundary)
            .withColumn(
                "_continues",
                col("_opens") & value.eqNullSafe(lag(value_column).over(group_window)),
            )
            .withColumn(
                "_run",
                count_if(~col("_continues")).over(cumulative_frame(group_window)),
            )
            .groupBy(*self.keys, "_run", value_column)
            .agg(
                F.min(BLOCK).alias(BLOCK),
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                ),
            )
        )
        columns = [*self.block_key, value_column, *aggregates]
        interior_runs = block_runs.filter(~is_at_boundary).select(columns)
        return interior_runs.unionByName(
            merged_runs.filter(value.isNotNull()).select(columns)
        )

    def _runs_in_blocks(
        self,
        rows: DataFrame,
        value_column: str,
        aggregates: Mapping[str, AggregateSpec],
    ) -> DataFrame:
        """Return each block's runs, flagging those that start or end it. Boundary nulls are kept to separate runs."""
        value = col(value_column)
        flags = {
            "_opens": row_number().over(self.in_block) == 1,
            "_closes": lead(BLOCK).over(self.in_block).isNull(),
            "_changes": ~value.eqNullSafe(lag(value_column).over(self.in_block)),
        }
        return (
            rows.withColumns(flags)
            .filter(value.isNotNull() | col("_opens") | col("_closes"))
            .withColumn(
                "_piece",
                count_if(col("_changes") | value.isNull()).over(
                    cumulative_frame(self.in_block)
                ),
            )
            .groupBy(*self.block_key, "_piece", value_column)
            .agg(
                bool_or("_opens").alias("_opens"),
                bool_or("_closes").alias("_closes"),
                *(
                    agg_func(column).alias(name)
                    for name, (agg_func, column) in aggregates.items()
                ),
            )
        )


BY_SERIES = Timeline(SERIES_KEY)
