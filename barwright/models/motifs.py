"""Motif discovery: find price patterns that recur across symbols and timeframes, as candidate setups to label.

Each sliding window of closes is encoded as a short word, one letter per segment from ``a`` (low) to ``d`` (high),
using the symbolic aggregate approximation (SAX) of Lin et al. (2003). Windows with the same SAX word are
similar, so discovery is a single aggregation with no pairwise comparisons.

Even in pure noise, some words are far more frequent than others. Each series is therefore also encoded several times
with the signs of its price changes randomised, which preserves their magnitudes but destroys any pattern. A word is
scored by how much more often it occurs in the observed series than in these surrogates.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise, product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    floor,
    format_string,
    greatest,
    lead,
    lit,
    log,
    regexp_count,
    signum,
    sqrt,
    struct,
    substring,
    unix_seconds,
    when,
    xxhash64,
)

from barwright.functions.columns import alias_columns, sum_of
from barwright.functions.prices import ticks
from barwright.models.shapes import SHAPE_BARS
from barwright.operators.returns import filter_positive_closes
from barwright.operators.timeline import BLOCK, BY_SERIES, bar_seconds
from barwright.schemas import BAR_KEY, SERIES_KEY
from barwright.session import get_sort_task_count

SEGMENTS = 6
LETTERS = "abcd"
# The SAX breakpoints (quartiles of the standard normal distribution) and the distribution's mean within each bin.
QUARTILES = (-0.6745, 0.0, 0.6745)
LETTER_LEVELS = (-1.2711, -0.3247, 0.3247, 1.2711)
# Bonferroni correction: in pure noise, the probability that any word reaches this z-score is about 5%.
SIGNIFICANCE_THRESHOLD = NormalDist().inv_cdf(1 - 0.05 / len(LETTERS) ** SEGMENTS)

_LEVEL_COLUMNS = tuple(f"level_{segment}" for segment in range(SEGMENTS))


def recurring_patterns(
    bars: DataFrame,
    min_symbols: int = 2,
    min_occurrences: int = 3,
    min_turns: int = 1,
    surrogates: int = 4,
) -> DataFrame:
    """Return one row per recurring SAX word, ordered by descending z-score.

    ``expected`` is the word's mean occurrence count in the surrogates, ``lift`` is the ratio of observed to
    expected, and ``z_score`` is the excess in standard deviations. A word is ``significant`` if its z-score is
    at least :data:`SIGNIFICANCE_THRESHOLD`.

    Consecutive windows overlap almost entirely, so an occurrence is counted only when the word differs from the
    previous bar's. Plain trends are not setups; ``min_turns`` filters out words with fewer direction changes.
    ``mean_shape`` lists the occurrences' mean standardised level per segment, ``spread`` is their RMS deviation
    from it, and the example is the occurrence that best fits the word.
    """
    closes = filter_positive_closes(bars).repartition(
        get_sort_task_count(bars.sparkSession, bars.count()), *BY_SERIES.block_key
    )
    squared_error = sum_of(
        (col(name) - _value_for_quartile(name, LETTER_LEVELS)) ** 2
        for name in _LEVEL_COLUMNS
    )
    per_series = (
        _find_occurrences(closes, versions=1)
        .groupBy("pattern", *SERIES_KEY)
        .agg(
            F.count("*").alias("count"),
            F.min(struct(squared_error, *BAR_KEY)).alias("example"),
            F.sum(sum_of(col(name) ** 2 for name in _LEVEL_COLUMNS)).alias("squares"),
            *(F.sum(name).alias(name) for name in _LEVEL_COLUMNS),
        )
    )
    means = [F.sum(name) / F.sum("count") for name in _LEVEL_COLUMNS]
    variance = F.sum("squares") / F.sum("count") - sum_of(mean**2 for mean in means)
    return (
        per_series.groupBy("pattern")
        .agg(
            F.sum("count").alias("occurrences"),
            *(count_distinct(name).alias(f"{name}_count") for name in SERIES_KEY),
            format_string(" ".join(["%+.2f"] * SEGMENTS), *means).alias("mean_shape"),
            sqrt(greatest(variance, lit(0)) / SEGMENTS).alias("spread"),
            *(F.min("example")[name].alias(f"example_{name}") for name in BAR_KEY),
        )
        .withColumn("turns", _count_turning_points(col("pattern")))
        .filter(col("symbol_count") >= min_symbols)
        .filter(col("occurrences") >= min_occurrences)
        .filter(col("turns") >= min_turns)
        .join(_compute_significance(closes, surrogates), "pattern")
        .withColumn("significant", col("z_score") >= SIGNIFICANCE_THRESHOLD)
        .orderBy(desc("z_score"), "pattern")
    )


def _find_occurrences(closes: DataFrame, versions: int) -> DataFrame:
    """Find each new occurrence of a word. ``version`` 0 is the observed series; the others are its surrogates."""
    return BY_SERIES.slide(
        closes, partial(_find_word_changes, versions), before=SHAPE_BARS
    )


def _compute_significance(closes: DataFrame, surrogates: int) -> DataFrame:
    """Test whether each word is over-represented in the observed series relative to the surrogates.

    Correlated symbols produce the same word at the same time, so occurrences are not independent. The binomial
    deviance is therefore divided by an overdispersion factor, estimated across versions within each time bucket.
    """
    expected_share = 1 / (surrogates + 1)
    time_bucket = floor(unix_seconds("ts") / (bar_seconds() * SHAPE_BARS)).alias("span")
    observed, total = col("true"), col("total")
    counts_by_version = {
        f"count_{version}": count_if(col("version") == version)
        for version in range(surrogates + 1)
    }
    counts = [col(name) for name in counts_by_version]
    bucket_stats = (
        _find_occurrences(closes, surrogates + 1)
        .groupBy("pattern", "timeframe", time_bucket)
        .agg(*alias_columns(counts_by_version))
        .withColumns({"true": counts[0], "total": sum_of(counts)})
        .withColumn(
            "variance",
            expected_share * sum_of(count * count for count in counts)
            - (expected_share * total) ** 2,
        )
    )
    word_stats = bucket_stats.groupBy("pattern").agg(
        *(F.sum(col(name)).alias(name) for name in ("true", "total", "variance"))
    )
    outcomes = ((observed, expected_share), (total - observed, 1 - expected_share))
    deviance = 2 * sum_of(
        when(count > 0, count * log(count / (total * prob))).otherwise(0)
        for count, prob in outcomes
    )
    dispersion = greatest(
        col("variance") / (total * expected_share * (1 - expected_share)), lit(1)
    )
    return word_stats.select(
        "pattern",
        ((total - observed) / surrogates).alias("expected"),
        (observed * surrogates / greatest(total - observed, lit(0.5))).alias("lift"),
        F.round(
            signum(observed - expected_share * total)
            * sqrt(F.abs(deviance) / dispersion),
            6,
        ).alias("z_score"),
    )


def _value_for_quartile(level_column: str, values: Sequence) -> Column:
    """Map a standardised level to the entry of ``values`` for its quartile."""
    case_expr = when(col(level_column) > QUARTILES[-1], values[-1])
    for upper_bound, value in zip(QUARTILES, values[:-1], strict=True):
        case_expr = case_expr.when(col(level_column) <= upper_bound, value)
    return case_expr


def _find_word_changes(
    versions: int, frame: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Return a row, with segment levels, for each bar and version whose word differs from the previous bar's.

    The bars are sorted once for all versions, which are materialised only as arrays, one group at a time.
    """
    segment_length = SHAPE_BARS // SEGMENTS
    passthrough_schema = frame.drop("close", BLOCK).schema
    patterns = pa.array(map("".join, product(LETTERS, repeat=SEGMENTS)))

    def encode_group(bars: pa.Table) -> list[pa.RecordBatch]:
        """SAX-encode each window, pooling its mean and variance from its segments. Flat windows are skipped."""
        if len(bars) < SHAPE_BARS:
            return []
        closes = bars["ticks"].to_numpy()
        signs = np.stack(
            [bars[f"sign_{version}"].to_numpy() for version in range(versions)]
        )
        prices = np.cumsum(signs * np.diff(closes, prepend=closes[0]), axis=1)
        shifted_prices = [
            prices[:, step : len(bars) - segment_length + 1 + step]
            for step in range(segment_length)
        ]
        running_mean, sum_squares = 0, 0
        for count, price in enumerate(shifted_prices, 1):
            delta = price - running_mean
            running_mean = running_mean + delta / count
            sum_squares = sum_squares + delta * (delta - delta / count)
        means = sum(shifted_prices) / segment_length
        variances = sum_squares / segment_length

        segments = [
            np.s_[:, start : len(bars) - SHAPE_BARS + 1 + start]
            for start in range(0, SHAPE_BARS, segment_length)
        ]
        mean = sum(means[segment] for segment in segments) / SEGMENTS
        offsets = np.stack([means[segment] for segment in segments]) - mean
        stddev = np.sqrt(
            sum([*(variances[segment] for segment in segments), *(offsets * offsets)])
            / SEGMENTS
        )
        levels = offsets / np.where(stddev > 0, stddev, 1)
        letter_ids = sum(levels > threshold for threshold in QUARTILES)
        word_ids = np.where(
            stddev > 0, np.ravel_multi_index(letter_ids, [len(LETTERS)] * SEGMENTS), -1
        )

        version, start = np.nonzero(
            (word_ids >= 0) & (np.diff(word_ids, prepend=-1) != 0)
        )
        end_bars = bars.select(passthrough_schema.names).take(start + SHAPE_BARS - 1)
        new_columns = [
            version.astype(np.int32),
            patterns.take(word_ids[version, start]),
            *levels[:, version, start],
        ]
        return pa.table(
            [*end_bars.columns, *new_columns],
            [*passthrough_schema.names, "version", "pattern", *_LEVEL_COLUMNS],
        ).to_batches()

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_batches = []
        for batch in batches:
            encoded, start = [], 0
            for end in (
                np.flatnonzero(batch["is_last"].to_numpy(zero_copy_only=False)) + 1
            ):
                encoded += encode_group(
                    pa.Table.from_batches([*group_batches, batch[start:end]])
                )
                group_batches, start = [], end
            group_batches.append(batch[start:])
            if encoded:
                yield from pa.Table.from_batches(encoded).combine_chunks().to_batches()

    # Use the same random signs for all symbols so that surrogates preserve cross-symbol correlation.
    keep_sign_flags = [
        lit(True),
        *(
            xxhash64(lit(version), "timeframe", "ts") < 0
            for version in range(1, versions)
        ),
    ]
    sign_columns = {
        f"sign_{version}": when(keep_sign, 1).otherwise(-1).cast("byte")
        for version, keep_sign in enumerate(keep_sign_flags)
    }
    is_last = lead("ts").over(Window.partitionBy(*keys).orderBy("ts")).isNull()
    schema = ", ".join(
        [
            passthrough_schema.toDDL(),
            "version int",
            "pattern string",
            *(f"{name} double" for name in _LEVEL_COLUMNS),
        ]
    )
    return (
        frame.withColumn("is_last", is_last)
        .sortWithinPartitions(*keys, "ts")
        .select(
            *passthrough_schema.names,
            "is_last",
            ticks("close").alias("ticks"),
            *alias_columns(sign_columns),
        )
        .mapInArrow(encode_partition, schema)
    )


def _count_turning_points(word: Column) -> Column:
    """Count how many times a word switches between rising and falling."""
    letters = [substring(word, position, 1) for position in range(1, SEGMENTS + 1)]
    directions = concat(
        *(when(b > a, "u").when(b < a, "d").otherwise("") for a, b in pairwise(letters))
    )
    return regexp_count(directions, lit("u(?=d)|d(?=u)"))
