"""Trading day regimes, found by clustering daily candles by shape and size."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    var_pop,
)

from barwright.functions.columns import all_of, alias_columns, sum_of
from barwright.functions.prices import (
    has_valid_range,
    price_range,
    price_ratio,
    range_pct,
    validity_flags,
)
from barwright.models.parameters import JsonPersistenceMixin
from barwright.operators.selection import select_series
from barwright.session import checkpoint_and_measure

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("open_level", "close_level", "log_range")

# Grid cell sizes for binning the points, from coarse to fine. The first is almost always sufficient.
_RESOLUTIONS = tuple(0.05 / 4**level for level in range(16))
# A grid is fine enough once its within-cell sum of squares is at most this fraction of the k-means cost.
_HIDDEN_SHARE = 0.05
_STEPS = 50


def build_daily_features(bars: DataFrame) -> DataFrame:
    """Build features for each valid daily bar: the open and close relative to its range, and its log range."""
    is_valid = has_valid_range(allow_flat=False) & all_of(validity_flags().values())
    levels = {
        f"{name}_level": price_ratio(col(name) - col("low"), price_range())
        for name in ("open", "close")
    }
    return (
        select_series(bars, timeframes="1D")
        .filter(is_valid)
        .select(
            "symbol",
            "ts",
            *alias_columns(levels),
            F.log(range_pct()).alias("log_range"),
        )
    )


@dataclass(frozen=True)
class RegimeModel(JsonPersistenceMixin):
    """K-means model with one cluster centre per regime, ordered by ascending log range."""

    centres: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, regimes: int = 6, attempts: int = 2) -> Self:
        """Run k-means ``attempts`` times with different seeds and keep the model with the lowest cost.

        The points are first binned on a grid, with each cell represented by the mean of its points and weighted
        by their count. This makes the cost of an iteration independent of the number of days.
        """
        for resolution in _RESOLUTIONS:
            cells, quantization_error = _aggregate_grid_cells(features, resolution)
            if quantization_error is None:
                return cls([])
            # Unlike the default solver, the row solver handles having fewer cells than regimes.
            kmeans = KMeans(
                k=regimes,
                maxIter=_STEPS,
                tol=resolution / 10,
                weightCol="days",
                solver="row",
            )
            models = [kmeans.setSeed(seed).fit(cells) for seed in range(attempts)]
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            if quantization_error <= _HIDDEN_SHARE * best_model.summary.trainingCost:
                break
        if best_model.summary.numIter >= _STEPS:
            log.warning("The regimes had not converged after %d iterations", _STEPS)
        return cls(
            sorted(
                (centre.tolist() for centre in best_model.clusterCenters()),
                key=lambda centre: centre[-1],
            )
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``regime``, the index of the nearest cluster centre."""

        def squared_distance(centre: list[float]) -> Column:
            offsets = [
                col(name) - value
                for name, value in zip(FEATURE_COLUMNS, centre, strict=True)
            ]
            return sum_of(offset * offset for offset in offsets)

        distances = array(*map(squared_distance, self.centres)).cast("array<double>")
        return features.withColumn(
            "regime", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def _aggregate_grid_cells(
    features: DataFrame, resolution: float
) -> tuple[DataFrame, float | None]:
    """Bin the points on a grid and return the non-empty cells and the total within-cell sum of squares."""
    cell_keys = {
        f"{name}_cell": floor(col(name) / resolution) for name in FEATURE_COLUMNS
    }
    cells, metrics = checkpoint_and_measure(
        features.groupBy(*alias_columns(cell_keys)).agg(
            array(*map(avg, FEATURE_COLUMNS)).alias("mean"),
            count("*").alias("days"),
            (sum_of(map(var_pop, FEATURE_COLUMNS)) * count("*")).alias("spread"),
        )
        # Sort so that the seeded initialisation is reproducible.
        .orderBy(*cell_keys).select(
            array_to_vector("mean").alias("features"), "days", "spread"
        ),
        spread=F.sum("spread"),
    )
    return cells, metrics["spread"]
