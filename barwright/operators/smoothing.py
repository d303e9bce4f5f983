"""Exponential moving averages (EMAs) over entire series, computed with window sums instead of a loop.

The recurrence ``y[t] = weight * x[t] + d * y[t-1]``, with ``d = 1 - weight``, is linear. At step ``i`` of a
segment of rows it equals ``d**i * (initial + sum(weight * x[j] / d**j for j <= i))``, which is a running
sum. A segment's ``initial`` value is in turn the sum of the decayed contributions of earlier segments.
Segments are time blocks, split further where ``1 / d**j`` could otherwise overflow.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    first,
    floor,
    map_from_entries,
    min_by,
    row_number,
    struct,
)

from barwright.functions.columns import alias_columns, cumulative_frame
from barwright.operators.timeline import BLOCK, BY_SERIES
from barwright.schemas import SERIES_KEY

# Natural logs of the largest factor prices can safely be scaled by, and of one that underflows to zero as a double.
_MAX_LOG_FACTOR = 500
_UNDERFLOW_LOG_FACTOR = -746

_SEGMENT_KEY = (*SERIES_KEY, BLOCK, "_stretch")


@dataclass(frozen=True)
class ExponentialAverage:
    """An EMA of ``column`` with smoothing factor ``weight``, seeded with the column's first value."""

    column: str
    weight: float

    def __post_init__(self) -> None:
        if not 0 < self.weight < 1:
            raise ValueError(
                "The weight of an exponential average must lie strictly between 0 and 1"
            )

    @property
    def log_decay(self) -> float:
        """The natural logarithm of the per-step decay factor."""
        return math.log1p(-self.weight)

    def decay(self, steps: Column) -> Column:
        """Return the decay factor after the given number of steps."""
        return exp(steps * self.log_decay)

    def scaled_sum(self) -> Column:
        """Return the aggregate ``sum(weight * x[j] / d**j)`` over the steps of a segment."""
        return F.sum(
            col(self.column).cast("double") * self.weight * self.decay(-col("_step"))
        )


def with_exponential_averages(
    df: DataFrame, **averages: ExponentialAverage
) -> DataFrame:
    """Add one column per EMA. The input must already be assigned to time blocks."""
    segment_length = min(
        int(_MAX_LOG_FACTOR / -ema.log_decay) for ema in averages.values()
    )
    row_index = row_number().over(BY_SERIES.in_block) - 1
    segmented = df.withColumns(
        {
            "_stretch": floor(row_index / segment_length),
            "_step": row_index % segment_length + 1,
        }
    )
    initial_values_by_segment = map_from_entries(
        collect_list(struct("_stretch", "_start"))
    ).alias("_starts")
    initial_values = (
        _compute_segment_initial_values(segmented, averages, segment_length)
        .groupBy(BY_SERIES.block_key)
        .agg(initial_values_by_segment)
    )

    initial_value = col("_starts")[col("_stretch")]
    segment_window = cumulative_frame(
        Window.partitionBy(*_SEGMENT_KEY).orderBy("_step")
    )
    ema_columns = {
        name: ema.decay(col("_step"))
        * (col("_start")[name] + ema.scaled_sum().over(segment_window))
        for name, ema in averages.items()
    }
    return (
        BY_SERIES.attach(segmented, initial_values)
        .withColumn("_start", initial_value)
        .select(*df.columns, *alias_columns(ema_columns))
    )


def _compute_segment_initial_values(
    segmented: DataFrame,
    averages: Mapping[str, ExponentialAverage],
    segment_length: int,
) -> DataFrame:
    """Return one row per segment, with each EMA's initial value in the ``_start`` struct."""
    row_count = count("*")
    segments = segmented.groupBy(*_SEGMENT_KEY).agg(
        row_count.alias("_length"),
        *(
            (ema.scaled_sum() * ema.decay(row_count)).alias(f"{name}_left")
            for name, ema in averages.items()
        ),
        *(
            min_by(ema.column, "_step").cast("double").alias(f"{name}_first")
            for name, ema in averages.items()
        ),
    )
    end_offset = F.sum("_length").over(
        cumulative_frame(Window.partitionBy(*SERIES_KEY).orderBy(BLOCK, "_stretch"))
    )
    start_offset = col("_end") - col("_length")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("_end")

    def compute_initial_value(name: str, ema: ExponentialAverage) -> Column:
        # Segments that ended before this lookback have decayed to exactly zero, so the collected list stays short.
        lookback_rows = segment_length + math.ceil(
            _UNDERFLOW_LOG_FACTOR / ema.log_decay
        )
        contributions = collect_list(struct("_end", col(f"{name}_left").alias("left")))
        return aggregate(
            contributions.over(series_window.rangeBetween(-lookback_rows, -1)),
            first(f"{name}_first").over(cumulative_frame(series_window))
            * ema.decay(start_offset),
            lambda acc, segment: acc
            + segment["left"] * ema.decay(start_offset - segment["_end"]),
        )

    initial_values = struct(
        *(
            compute_initial_value(name, ema).alias(name)
            for name, ema in averages.items()
        )
    )
    return segments.withColumn("_end", end_offset).select(
        *_SEGMENT_KEY, initial_values.alias("_start")
    )
