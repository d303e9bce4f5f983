"""Iterative sigma clipping of bar ranges, so that extreme outliers cannot mask smaller ones.

Clipping only removes the upper tail of a series' distribution, so it can run on a fine-grained histogram
that stores each bin's count, mean, sum of squared deviations, min and max. This is exact as long as each
cutoff falls between bins, in which case one Spark pass covers any number of iterations. When a cutoff
falls inside a bin, the series needs another pass over only the few remaining outlier candidates.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    log2,
    size,
    sort_array,
    var_pop,
)

from barwright.functions.kernels import make_block_udf
from barwright.functions.prices import has_valid_range, range_pct
from barwright.operators.joins import lookup_join
from barwright.schemas import BAR_KEY, SERIES_KEY
from barwright.session import checkpoint, checkpoint_and_measure

# Array layout of a histogram bin. ``squares`` is the sum of squared deviations from ``mean``.
_BIN_FIELDS = ("bars", "mean", "squares", "lowest", "highest")
# One cutoff per iteration. The last entry of an unconverged series also summarizes its known inliers as one bin.
_STEPS = "array<struct<cutoff double, staying array<double>>>"


def find_sigma_clipped_outliers(
    bars: DataFrame, deviations: float = 5, bins_per_octave: int = 1024
) -> DataFrame:
    """Return the bars removed by sigma clipping each series' ``range_pct`` until convergence.

    Each iteration removes the remaining bars above their mean plus ``deviations`` population standard
    deviations. ``round_no`` and ``cutoff`` identify the iteration that removed a bar. ``bins_per_octave``
    bounds each series' histogram, trading its size against the number of passes; it does not affect the result.
    """
    if deviations <= 0:
        raise ValueError("deviations must be positive")
    bar_ranges = bars.filter(has_valid_range(allow_flat=False)).select(
        *BAR_KEY, range_pct().alias("range_pct")
    )
    cutoffs = (
        _compute_clipping_cutoffs(bar_ranges.drop("ts"), deviations, bins_per_octave)
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list("cutoff"), asc=False).alias("cutoffs"),
            F.min("cutoff").alias("last_cutoff"),
        )
    )
    # Cutoffs decrease with each iteration, so a bar is removed by the first cutoff it exceeds.
    rounds_survived = size(
        F.filter("cutoffs", lambda cutoff: cutoff >= col("range_pct"))
    )
    return (
        lookup_join(bar_ranges, cutoffs, SERIES_KEY)
        .filter(col("range_pct") > col("last_cutoff"))
        .select(
            *BAR_KEY,
            "range_pct",
            (rounds_survived + 1).alias("round_no"),
            col("cutoffs")[rounds_survived].alias("cutoff"),
        )
    )


def _compute_clipping_cutoffs(
    candidates: DataFrame, deviations: float, bins_per_octave: int
) -> DataFrame:
    """Compute the cutoff of each iteration that removes a bar, running passes until every series converges."""
    clip_udf = make_block_udf(partial(_clip_histogram, deviations=deviations), _STEPS)
    value = col("range_pct")
    inlier_max = col("staying")[_BIN_FIELDS.index("highest")]
    histogram = _build_histogram(candidates, bins_per_octave)
    pass_cutoffs = []
    while True:
        series_bins = histogram.groupBy(*SERIES_KEY).agg(
            flatten(collect_list("bin")).alias("bins")
        )
        steps, metrics = checkpoint_and_measure(
            series_bins.select(*SERIES_KEY, inline(clip_udf("bins"))),
            unfinished=F.count("staying"),
        )
        pass_cutoffs.append(steps.drop("staying"))
        if not metrics["unfinished"]:
            return reduce(lambda acc, df: acc.unionByName(df), pass_cutoffs)
        unconverged = steps.filter(col("staying").isNotNull())
        candidates = checkpoint(
            lookup_join(candidates, unconverged, SERIES_KEY)
            .filter((value > inlier_max) & (value <= col("cutoff")))
            .select(*SERIES_KEY, "range_pct")
        )
        inlier_bins = unconverged.select(*SERIES_KEY, col("staying").alias("bin"))
        histogram = _build_histogram(candidates, bins_per_octave).unionByName(
            inlier_bins
        )


def _build_histogram(df: DataFrame, bins_per_octave: int) -> DataFrame:
    value = col("range_pct")
    count = F.count("*").cast("double")
    return (
        df.groupBy(*SERIES_KEY, floor(log2(value) * bins_per_octave))
        .agg(
            array(
                count, avg(value), var_pop(value) * count, F.min(value), F.max(value)
            ).alias("bin")
        )
        .select(*SERIES_KEY, "bin")
    )


def _clip_histogram(
    flat_bins: np.ndarray, deviations: float
) -> list[tuple[float, list[float] | None]]:
    """Return the clipping iterations that can be computed exactly from one series' histogram."""
    bins = flat_bins.reshape(-1, len(_BIN_FIELDS))
    bins = bins[bins[:, 0] > 0]
    count, mean, sq_dev, bin_min, bin_max = bins[np.argsort(bins[:, -1])].T

    # Cumulative moments, built in ascending order to avoid losing precision by subtracting large outliers.
    cum_count = np.cumsum(count)
    cum_mean = np.cumsum(count * mean) / cum_count
    cum_sq_dev = np.cumsum(
        sq_dev
        + (mean - np.roll(cum_mean, 1)) ** 2 * count * (cum_count - count) / cum_count
    )
    cutoffs = np.maximum(
        cum_mean + deviations * np.sqrt(cum_sq_dev / cum_count), bin_min[0]
    )

    steps, last_idx = [], len(cum_count) - 1
    while (cutoff := cutoffs[last_idx]) < bin_max[last_idx]:
        last_idx = np.searchsorted(bin_min, cutoff, side="right") - 1
        if bin_max[last_idx] > cutoff:
            # If a prefix has no outliers on its own, its bars remain inliers when wider bars are added.
            prefixes = np.column_stack(
                [
                    cum_count,
                    cum_mean,
                    cum_sq_dev,
                    np.minimum.accumulate(bin_min),
                    bin_max,
                ]
            )
            stable_prefixes = prefixes[:last_idx][
                cutoffs[:last_idx] >= bin_max[:last_idx]
            ]
            return [
                *steps,
                (
                    cutoff,
                    (
                        stable_prefixes[-1].tolist()
                        if len(stable_prefixes)
                        else [0.0] * len(_BIN_FIELDS)
                    ),
                ),
            ]
        steps.append((cutoff, None))
    return steps
