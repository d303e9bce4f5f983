"""Detect bad prints: bars that pass validation but are extreme outliers for their series.

Three signals indicate a bad print: an unusually wide range, a close that spikes away from the previous
close and immediately reverts, and abnormally high volume. Each series' baseline is estimated from the
median and the 90th percentile, which are robust to the bad prints themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    rint,
    struct,
    when,
)

from barwright.functions.columns import all_of
from barwright.functions.prices import price_ratio, validity_flags
from barwright.operators.joins import lookup_join
from barwright.operators.timeline import BY_SERIES, in_time_blocks
from barwright.schemas import BAR_KEY, SERIES_KEY
from barwright.session import checkpoint

# Maps each signal to the column its baseline is estimated from and the minimum scale used for scoring.
# The floor (a basis point, or one contract) keeps a nearly constant series from flagging every tick.
SIGNALS = {"range": ("range", 1e-4), "spike": ("move", 1e-4), "volume": ("volume", 1.0)}
_LEVELS_PER_LOG_UNIT = 32


def anomaly_scores(
    bars: DataFrame, threshold: float = 20, min_bars: int = 20
) -> DataFrame:
    """Score every valid bar with positive prices.

    A signal's score is its excess over the series median, divided by the distance from the median to the
    90th percentile. ``score`` is the largest of the three and ``reason`` names that signal. A bar is ``suspect``
    if its score reaches ``threshold`` in a series of at least ``min_bars`` bars.
    """
    signals = checkpoint(_compute_signals(bars))
    baselines = signals.groupBy(*SERIES_KEY).agg(
        count("*").alias("bar_count"),
        *(
            _median_and_p90(metric).alias(f"usual_{name}")
            for name, (metric, _) in SIGNALS.items()
        ),
    )

    def score_signal(name: str, min_scale: float) -> Column:
        median, p90 = (col(f"usual_{name}")[i] for i in range(2))
        scale = greatest(p90 - median, median / 2, lit(min_scale))
        return greatest((col(name) - median) / scale, lit(0.0)).alias(f"{name}_score")

    signal_scores = [
        struct(col(f"{name}_score").alias("score"), lit(name).alias("reason"))
        for name in SIGNALS
    ]
    top_signal = greatest(*signal_scores)
    return (
        lookup_join(signals, baselines, SERIES_KEY)
        .select(
            *BAR_KEY,
            "bar_count",
            *(
                score_signal(name, min_scale)
                for name, (_, min_scale) in SIGNALS.items()
            ),
        )
        .withColumns(
            {
                "score": top_signal["score"],
                "reason": when(top_signal["score"] > 0, top_signal["reason"]),
            }
        )
        .withColumn(
            "suspect", (col("score") >= threshold) & (col("bar_count") >= min_bars)
        )
        .drop("bar_count")
    )


def _compute_signals(bars: DataFrame) -> DataFrame:
    """Compute each valid bar's log range, volume, absolute log return, and how much of it the next bar reverses."""

    def add_adjacent_closes(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("ts")
        return df.withColumns(
            {"before": lag("level").over(window), "after": lead("level").over(window)}
        )

    valid_bars = bars.filter(
        (col("low") > 0) & all_of(validity_flags().values())
    ).select(
        *BAR_KEY,
        log(col("close").cast("double")).alias("level"),
        log(price_ratio("high", "low")).alias("range"),
        when(col("volume") > 0, col("volume").cast("double")).alias("volume"),
    )
    diff_prev = col("level") - col("before")
    diff_next = col("level") - col("after")
    spike = when(
        diff_prev * diff_next > 0, least(F.abs(diff_prev), F.abs(diff_next))
    ).otherwise(0.0)
    return BY_SERIES.slide(
        in_time_blocks(valid_bars), add_adjacent_closes, before=1, after=1
    ).select(
        *BAR_KEY,
        "range",
        "volume",
        F.abs(diff_prev).alias("move"),
        spike.alias("spike"),
    )


def _median_and_p90(metric: str) -> Column:
    """Compute order-independent p50 and p90 of a metric, rounding values to about 3% to keep cardinality low."""
    rounded = exp(rint(log(metric) * _LEVELS_PER_LOG_UNIT) / _LEVELS_PER_LOG_UNIT)
    return percentile(when(col(metric) == 0, 0.0).otherwise(rounded), [0.5, 0.9])
