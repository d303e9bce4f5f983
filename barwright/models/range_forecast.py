"""A pooled model across all symbols that forecasts the daily range from the previous day, week and month.

This is the heterogeneous autoregressive (HAR) model of Corsi (2009), fitted to the logarithm of ``range_pct``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, col, covar_pop, exp, log, row_number, sqrt

from barwright.functions.columns import sum_of
from barwright.functions.prices import has_valid_range, range_pct
from barwright.models.parameters import JsonPersistenceMixin
from barwright.operators.selection import select_series
from barwright.operators.timeline import BY_SERIES, in_time_blocks
from barwright.schemas import BAR_KEY

# Each feature is the mean log range over this many preceding bars.
HORIZONS = {"last_day": 1, "last_week": 5, "last_month": 20}
# Singular values of the feature covariance matrix below this are rounding error: the features are collinear.
_RANK_TOLERANCE = 1e-12


def build_forecast_examples(bars: DataFrame) -> DataFrame:
    """Build the target and features for daily bars with a positive range and a full lookback window."""
    lookback = max(HORIZONS.values())

    def with_features(frame: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("ts")
        means = {
            name: avg("log_range").over(window.rowsBetween(-days, -1))
            for name, days in HORIZONS.items()
        }
        return frame.withColumns(
            means | {"has_history": row_number().over(window) > lookback}
        )

    daily_bars = select_series(bars, timeframes="1D").filter(
        has_valid_range(allow_flat=False)
    )
    ranges = daily_bars.select(*BAR_KEY, range_pct().alias("range_pct")).withColumn(
        "log_range", log("range_pct")
    )
    examples = BY_SERIES.slide(
        in_time_blocks(ranges), with_features, before=lookback
    ).filter("has_history")
    return examples.select("symbol", "ts", "range_pct", "log_range", *HORIZONS)


@dataclass(frozen=True)
class RangeModel(JsonPersistenceMixin):
    """Linear model of the log range, with an intercept and one slope per feature."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> Self | None:
        """Fit ordinary least squares in a single aggregation. Return ``None`` if there is no unique solution."""
        columns = [*HORIZONS, "log_range"]
        means, covariances = examples.agg(
            array(*map(avg, columns)),
            array(*(covar_pop(row, column) for row in HORIZONS for column in columns)),
        ).first()
        if means[0] is None:
            return None
        cov_matrix = np.reshape(covariances, (len(HORIZONS), len(columns)))
        if np.linalg.matrix_rank(cov_matrix[:, :-1], tol=_RANK_TOLERANCE) < len(
            HORIZONS
        ):
            return None
        slopes = np.linalg.solve(cov_matrix[:, :-1], cov_matrix[:, -1])
        return cls(
            float(means[-1] - slopes @ means[:-1]),
            dict(zip(HORIZONS, slopes.tolist(), strict=True)),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_range_pct``."""
        predicted_log_range = self.intercept + sum_of(
            col(name) * slope for name, slope in self.slopes.items()
        )
        return examples.withColumn("predicted_range_pct", exp(predicted_log_range))

    def error(self, examples: DataFrame) -> float | None:
        """Return the root mean square error (RMSE) of the log range, or ``None`` if there are no examples."""
        residual = log("predicted_range_pct") - col("log_range")
        return self.predict(examples).agg(sqrt(avg(residual * residual))).first()[0]
