"""Price shapes: z-normalised sliding windows of consecutive closes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    size,
    sqrt,
)

from barwright.functions.columns import sum_of
from barwright.functions.prices import ticks
from barwright.operators.joins import lookup_join
from barwright.operators.returns import filter_positive_closes
from barwright.operators.selection import Names, select_series
from barwright.operators.setups import PATTERN_TIMEFRAMES, normalize_label
from barwright.operators.timeline import BY_SERIES
from barwright.schemas import BAR_KEY, SERIES_KEY
from barwright.session import SHUFFLE_PARTITIONS

SHAPE_BARS = 24


def price_shapes(bars: DataFrame, timeframes: Names = PATTERN_TIMEFRAMES) -> DataFrame:
    """Return each window of :data:`SHAPE_BARS` consecutive positive closes as a z-normalised ``shape``.

    Each window is keyed by the timestamp of its last bar. Windows whose closes are all equal are dropped.
    """

    def with_closes(frame: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("ts").rowsBetween(1 - SHAPE_BARS, 0)
        return frame.withColumn("level", ticks("close")).withColumn(
            "closes", collect_list("level").over(window)
        )

    # Each close expands into a full shape array, so use more partitions than the input size alone would need.
    blocks = filter_positive_closes(
        select_series(bars, timeframes=timeframes)
    ).repartition(SHUFFLE_PARTITIONS.of(bars.sparkSession), *BY_SERIES.block_key)
    closes = [col("closes")[i] for i in range(SHAPE_BARS)]
    offsets = [close - col("mean") for close in closes]
    return (
        BY_SERIES.slide(blocks, with_closes, before=SHAPE_BARS - 1)
        .filter(
            (size("closes") == SHAPE_BARS) & (array_min("closes") < array_max("closes"))
        )
        .withColumn("mean", sum_of(closes) / SHAPE_BARS)
        .withColumn(
            "spread", sqrt(sum_of(offset * offset for offset in offsets) / SHAPE_BARS)
        )
        .select(
            *BAR_KEY,
            array(*(offset / col("spread") for offset in offsets)).alias("shape")
        )
    )


def labelled_ends(labels: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    """Return the labels of the given classes, keyed by their end bar so they can be joined to shapes."""
    normalized = labels.select(
        "label_id",
        *SERIES_KEY,
        col("end_ts").alias("ts"),
        normalize_label().alias("label")
    )
    return normalized.filter(col("label").isin(*classes)).dropna()


def shapes_at(shapes: DataFrame, end_bars: DataFrame) -> DataFrame:
    """Join ``end_bars`` to their shapes on the bar key, dropping rows without an exact match."""
    return lookup_join(shapes, end_bars, BAR_KEY)
