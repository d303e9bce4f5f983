"""GARCH(1,1) with variance targeting, fitted to each symbol's daily returns.

With ``s`` the mean squared return, the variance starts at ``s`` and follows
``v' = s * (1 - alpha - beta) + alpha * r**2 + beta * v``. Substituting ``v = s + alpha * excess`` gives
``excess' = beta * excess + (r**2 - s)``, a linear recurrence independent of ``alpha``. Each time block's
initial excess can therefore be derived from aggregates of the preceding blocks, so blocks evaluate the
full parameter grid independently and their losses are summed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from barwright.functions.kernels import make_block_udf
from barwright.operators.returns import compute_close_to_close_returns
from barwright.operators.selection import select_series
from barwright.operators.timeline import BLOCK, BY_SERIES
from barwright.schemas import SERIES_KEY
from barwright.session import SHUFFLE_PARTITIONS, checkpoint

# Upper bound on alpha + beta, which ensures that shocks decay.
MAX_PERSISTENCE = 0.999

_STATES_SCHEMA = (
    f"array<struct<{BLOCK} bigint, start array<double>, end array<double>>>"
)


def fit_volatility(
    bars: DataFrame, min_returns: int = 100, step: float = 0.02
) -> DataFrame:
    """Grid search ``alpha`` and ``beta`` over multiples of ``step`` per symbol, and forecast the next volatility.

    ``loss`` is the mean of ``ln(v) + r**2 / v``, the Gaussian negative log likelihood up to constants.
    Symbols with fewer than ``min_returns`` returns, or with only zero returns, are excluded.
    """
    grid = ParameterGrid(
        np.round(np.arange(int(MAX_PERSISTENCE / step) + 1) * step, 12)
    )
    squared_returns = sort_array(
        collect_list(struct("ts", (col("return_pct") ** 2).alias("square")))
    )["square"]
    returns = compute_close_to_close_returns(select_series(bars, timeframes="1D"))
    blocks = checkpoint(
        returns.groupBy(BY_SERIES.block_key).agg(squared_returns.alias("squares"))
    )
    block_losses = (
        BY_SERIES.attach(blocks, _compute_block_states(blocks, grid, min_returns))
        # Computing the losses is expensive relative to the input size, so these partitions must not be coalesced.
        .repartition(
            SHUFFLE_PARTITIONS.of(bars.sparkSession), xxhash64(*BY_SERIES.block_key)
        ).withColumn(
            "losses",
            make_block_udf(grid.losses, "array<double>")("squares", "target", "start"),
        )
    )
    return _select_best_fits(block_losses, grid)


@dataclass(frozen=True, eq=False)
class ParameterGrid:
    """Candidate values for alpha and beta. Each method evaluates the whole grid for one block or symbol."""

    levels: np.ndarray

    def discounted_sums(self, squared_returns: np.ndarray) -> np.ndarray:
        """Return the contribution of a block's squared returns to its final excess, for each beta."""
        return np.vander(self.levels, len(squared_returns)) @ squared_returns

    def states(
        self, blocks: Sequence[Mapping], target_variance: float
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return the initial and final excess per beta for each of a symbol's time-ordered blocks."""
        start, states = np.zeros(len(self.levels)), []
        for block in blocks:
            decay = self.levels ** block["days"]
            end = (
                start * decay
                + block["sums"]
                - target_variance * (1 - decay) / (1 - self.levels)
            )
            states.append((block[BLOCK], start, end))
            start = end
        return states

    def losses(
        self, squared_returns: np.ndarray, target_variance: float, start: np.ndarray
    ) -> np.ndarray:
        """Return a block's total loss per alpha (rows) and beta (columns), flattened; infinite for invalid pairs."""
        size = len(self.levels)
        excess = np.empty((size, len(squared_returns)))
        for day, squared_return in enumerate(squared_returns):
            excess[:, day] = start
            start = self.levels * start + (squared_return - target_variance)
        losses = np.full((size, size), np.inf)
        for row, alpha in enumerate(self.levels):
            variance = target_variance + alpha * excess[: size - row]
            losses[row, : size - row] = (
                np.log(variance) + squared_returns / variance
            ).sum(axis=1)
        return losses.ravel()


def _compute_block_states(
    blocks: DataFrame, grid: ParameterGrid, min_returns: int
) -> DataFrame:
    """Return each block's initial and final excess, with ``return_count`` and ``target``, for eligible symbols."""
    total = aggregate("squares", lit(0.0), lambda acc, x: acc + x)
    discounted_sums = make_block_udf(grid.discounted_sums, "array<double>")("squares")
    return (
        blocks.withColumns(
            {"days": F.size("squares"), "total": total, "sums": discounted_sums}
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("days").alias("return_count"),
            (F.sum("total") / F.sum("days")).alias("target"),
            sort_array(collect_list(struct(BLOCK, "days", "sums"))).alias("blocks"),
        )
        .filter((col("return_count") >= min_returns) & (col("target") > 0))
        .select(
            *SERIES_KEY,
            "return_count",
            "target",
            inline(make_block_udf(grid.states, _STATES_SCHEMA)("blocks", "target")),
        )
    )


def _select_best_fits(block_losses: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Sum the block losses per symbol and select the parameters with the lowest total loss."""
    levels = lit(grid.levels)
    size = len(grid.levels)
    total_losses = aggregate(
        sort_array(collect_list(struct(BLOCK, "losses")))["losses"],
        array_repeat(lit(0.0), size * size),
        lambda acc, losses: zip_with(acc, losses, lambda total, loss: total + loss),
    )
    alpha = levels[(col("best") / size).cast("int")]
    beta_index = col("best") % size
    return (
        block_losses.groupBy("symbol")
        .agg(
            total_losses.alias("losses"),
            *(
                max_by(name, BLOCK).alias(name)
                for name in ("return_count", "target", "end")
            ),
        )
        .withColumn(
            "best", (array_position("losses", array_min("losses")) - 1).cast("int")
        )
        .select(
            "symbol",
            "return_count",
            alpha.alias("alpha"),
            levels[beta_index].alias("beta"),
            (array_min("losses") / col("return_count")).alias("loss"),
            sqrt(col("target") + alpha * col("end")[beta_index]).alias(
                "next_volatility"
            ),
        )
    )
