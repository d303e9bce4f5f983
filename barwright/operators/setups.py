"""Chart setups: bars and outcomes for manually labelled setups, and a scan for new candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trim,
    unix_seconds,
    upper,
    when,
)

from barwright.functions.columns import preceding_frame, unbounded_frame
from barwright.functions.prices import has_valid_range, percent_change, price_ratio
from barwright.operators.coverage import time_span
from barwright.operators.joins import asof_join, lookup_join
from barwright.operators.returns import filter_positive_closes
from barwright.operators.selection import Names, select_series
from barwright.operators.timeline import (
    BY_SERIES,
    Timeline,
    bar_seconds,
    in_time_blocks,
)
from barwright.schemas import BAR_KEY, SERIES_KEY, VALUE_COLUMNS
from barwright.session import SHUFFLE_PARTITIONS, checkpoint

# The double bottom (W) and double top (M) patterns, and the default timeframes to scan for them.
PATTERNS = ("W", "M")
PATTERN_TIMEFRAMES = ("1H", "1D")

# Time bucket width, in bars, for joining labels to bars. Slightly wider than a typical label.
_BUCKET_BARS = 128
# Maps each pattern to (turning point price column, neckline price column, neckline aggregate).
_PATTERN_PRICES = {"W": ("low", "high", F.max), "M": ("high", "low", F.min)}


def normalize_label() -> Column:
    """Trim and uppercase a manually entered label."""
    return upper(trim("label"))


def get_setup_chart_bars(labels: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the numbered bars in each label's time range, with the min and max price of its chart."""
    timeline = Timeline(("label_id",))
    chart_bars = timeline.carry(
        in_time_blocks(_join_labels_to_bars(labels, bars)),
        summary={"bars": count("*"), "lowest": F.min("low"), "highest": F.max("high")},
        carried={
            "bars_before": timeline.rows_before("bars"),
            "price_min": F.min("lowest").over(unbounded_frame(timeline.over_blocks)),
            "price_max": F.max("highest").over(unbounded_frame(timeline.over_blocks)),
        },
    )
    bar_no = (col("bars_before") + row_number().over(timeline.in_block)).cast("int")
    return chart_bars.select(
        "label_id",
        bar_no.alias("bar_no"),
        *BAR_KEY,
        *VALUE_COLUMNS,
        "price_min",
        "price_max",
    )


def _join_labels_to_bars(labels: DataFrame, bars: DataFrame) -> DataFrame:
    """Range-join labels to bars using an equi-join on time buckets.

    Each label is compared only with bars in its buckets, and bars in no label's bucket are never shuffled.
    Labels are first clamped to their series' time span, so a mistyped year cannot explode the bucket count.
    """

    def bucket_id(ts_col: str) -> Column:
        return floor(unix_seconds(ts_col) / (bar_seconds() * _BUCKET_BARS))

    join_keys = [*SERIES_KEY, "bucket"]
    spans = bars.groupBy(*SERIES_KEY).agg(*time_span())
    label_buckets = (
        lookup_join(
            labels.select("label_id", *SERIES_KEY, "start_ts", "end_ts").dropna(),
            spans,
            SERIES_KEY,
        )
        .withColumns(
            {
                "start_ts": greatest("start_ts", "earliest"),
                "end_ts": least("end_ts", "latest"),
            }
        )
        .filter(col("start_ts") <= col("end_ts"))
        .withColumn(
            "bucket", explode(sequence(bucket_id("start_ts"), bucket_id("end_ts")))
        )
    )
    candidate_bars = lookup_join(
        bars.withColumn("bucket", bucket_id("ts")),
        label_buckets.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    # The join fans each label out to many rows, so use more partitions than the labels' size alone would need.
    partitioned_labels = label_buckets.repartition(
        SHUFFLE_PARTITIONS.of(bars.sparkSession), "label_id", "bucket"
    )
    return (
        lookup_join(partitioned_labels, candidate_bars, join_keys)
        .filter(col("ts").between(col("start_ts"), col("end_ts")))
        .select("label_id", *BAR_KEY, *VALUE_COLUMNS)
    )


def compute_setup_outcomes(
    labels: DataFrame, bars: DataFrame, horizon: int = 10
) -> DataFrame:
    """Compute forward returns over the ``horizon`` bars after each labelled W or M.

    The entry is the latest positive close at or before the label's end. Percent changes are measured from it
    to the last, highest and lowest subsequent close, using fewer than ``horizon`` bars if the series ends early.
    """
    setups = labels.select(
        "label_id",
        normalize_label().alias("pattern"),
        *SERIES_KEY,
        col("end_ts").alias("ts"),
    ).filter(col("pattern").isin(*PATTERNS))
    setup_ends = setups.select(*BAR_KEY).dropna().distinct()

    def with_forward_stats(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        lookahead_window = (
            Window.partitionBy(*keys).orderBy("ts").rowsBetween(1, horizon)
        )
        return df.withColumns(
            {
                "bars_after": count("close").over(lookahead_window),
                "last": last("close").over(lookahead_window),
                "highest": F.max("close").over(lookahead_window),
                "lowest": F.min("close").over(lookahead_window),
            }
        )

    labelled_series = lookup_join(
        bars, setups.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    entries = checkpoint(
        BY_SERIES.slide(
            filter_positive_closes(labelled_series), with_forward_stats, after=horizon
        ).select(
            *BAR_KEY,
            col("ts").alias("entry_ts"),
            "close",
            "bars_after",
            "last",
            "highest",
            "lowest",
        )
    )
    return lookup_join(setups, asof_join(setup_ends, entries), BAR_KEY, "left").select(
        "label_id",
        "pattern",
        "entry_ts",
        col("close").alias("entry_close"),
        coalesce("bars_after", lit(0)).cast("int").alias("bars_after"),
        percent_change("close", "last").alias("return_pct"),
        percent_change("close", "highest").alias("max_up_pct"),
        percent_change("close", "lowest").alias("max_down_pct"),
    )


def scan_double_extremes(
    bars: DataFrame,
    timeframes: Names = PATTERN_TIMEFRAMES,
    shoulder: int = 3,
    min_apart: int = 5,
    max_apart: int = 30,
    tolerance: float = 0.005,
) -> DataFrame:
    """Find candidate double bottoms (W) and double tops (M).

    A trough's low is strictly below those of the ``shoulder`` bars on each side; a peak's high is strictly above
    their highs. Two consecutive troughs or peaks form a pattern if they are ``min_apart`` to ``max_apart`` bars
    apart and their prices differ by at most ``tolerance``, as a fraction of the first. The ``neckline`` is the
    highest high (W) or lowest low (M) between them.
    """

    def find_pairs(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        pairs = array(
            *(_pair_with_previous_turning_point(pattern, keys) for pattern in PATTERNS)
        )
        return _with_turning_points(df, keys, shoulder).withColumn("pairs", pairs)

    valid_bars = (
        select_series(bars, timeframes=timeframes)
        .filter(has_valid_range())
        .select(*BAR_KEY, "high", "low")
    )
    return (
        BY_SERIES.slide(
            in_time_blocks(valid_bars),
            find_pairs,
            before=max_apart + shoulder,
            after=shoulder,
        )
        .filter(col("W_turn") | col("M_turn"))
        .select(*SERIES_KEY, inline("pairs"))
        .select(
            *SERIES_KEY,
            "pattern",
            col("first.ts").alias("first_ts"),
            col("second.ts").alias("second_ts"),
            col("first.price").alias("first_price"),
            col("second.price").alias("second_price"),
            (col("second.position") - col("first.position")).alias("bars_apart"),
            "neckline",
        )
        .filter(col("bars_apart").between(min_apart, max_apart))
        .filter(
            price_ratio(F.abs(col("second_price") - col("first_price")), "first_price")
            <= tolerance
        )
    )


def _with_turning_points(
    df: DataFrame, keys: tuple[str, ...], shoulder: int
) -> DataFrame:
    """Flag troughs (``W_turn``) and peaks (``M_turn``), and number the legs leading up to each."""
    window = Window.partitionBy(*keys).orderBy("ts")
    preceding = window.rowsBetween(-shoulder, -1)
    following = window.rowsBetween(1, shoulder)
    position = row_number().over(window)
    has_full_window = (position > shoulder) & lead("ts", shoulder).over(
        window
    ).isNotNull()
    turning_point_cols = {
        "position": position,
        "W_turn": has_full_window
        & (
            col("low")
            < least(F.min("low").over(preceding), F.min("low").over(following))
        ),
        "M_turn": has_full_window
        & (
            col("high")
            > greatest(F.max("high").over(preceding), F.max("high").over(following))
        ),
    }
    leg_cols = {
        f"{pattern}_leg": count_if(f"{pattern}_turn").over(preceding_frame(window))
        for pattern in PATTERNS
    }
    return df.withColumns(turning_point_cols).withColumns(leg_cols)


def _pair_with_previous_turning_point(pattern: str, keys: tuple[str, ...]) -> Column:
    """Build a struct of the bar's turning point (if any), the previous one of that type, and their neckline."""
    price_col, neckline_col, neckline_agg = _PATTERN_PRICES[pattern]
    turning_point = when(
        col(f"{pattern}_turn"), struct("position", "ts", col(price_col).alias("price"))
    )
    return struct(
        lit(pattern).alias("pattern"),
        last(turning_point, ignorenulls=True)
        .over(preceding_frame(Window.partitionBy(*keys).orderBy("ts")))
        .alias("first"),
        turning_point.alias("second"),
        neckline_agg(neckline_col)
        .over(
            preceding_frame(Window.partitionBy(*keys, f"{pattern}_leg").orderBy("ts"))
        )
        .alias("neckline"),
    )
