"""Walk-forward backtest of moving average crossover rules, using exact decimal arithmetic."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    row_number,
    signum,
    struct,
    trunc,
    when,
    year,
)

from barwright.functions.clock import utc_date
from barwright.functions.columns import alias_columns, cumulative_frame
from barwright.operators.returns import filter_positive_closes
from barwright.operators.timeline import BY_SERIES
from barwright.schemas import SERIES_KEY

_MONEY_TYPE = "decimal(28,5)"


class CrossoverRule(NamedTuple):
    """Go long when the ``fast``-bar moving average of closes is above the ``slow``-bar one, and short when below."""

    fast: int
    slow: int

    def column(self, metric: str) -> str:
        """Return the column name for the given metric of this rule."""
        return f"{metric}_{self.fast}_{self.slow}"


DEFAULT_RULES = tuple(
    CrossoverRule(*periods) for periods in product((5, 10, 20), (30, 50, 100))
)


def walk_forward(
    bars: DataFrame,
    rules: Sequence[CrossoverRule] = DEFAULT_RULES,
    training_months: int = 6,
) -> DataFrame:
    """Backtest each series month by month, using the most profitable rule over the preceding ``training_months``.

    Only positive closes are used. A bar's profit is its change in close times the position taken after the previous
    bar, ignoring transaction costs. Positions carry over between months and are 0 during a rule's warm-up period. Ties
    go to the rule with the shorter periods. UTC months with no bars in their training window are omitted.
    ``hold_profit`` is the buy-and-hold benchmark.
    """
    change = col("change")
    aggregations = {"hold_profit": F.sum(change).cast(_MONEY_TYPE)}
    for rule in rules:
        previous_position = col(rule.column("held"))
        aggregations[rule.column("profit")] = F.sum(previous_position * change).cast(
            _MONEY_TYPE
        )
        aggregations[rule.column("trades")] = count_if(
            previous_position != col(rule.column("position"))
        )
    month = trunc(utc_date("ts"), "month").alias("month_start")
    monthly_stats = (
        _with_positions(bars, rules)
        .groupBy(*SERIES_KEY, month)
        .agg(*alias_columns(aggregations))
    )

    month_window = Window.partitionBy(*SERIES_KEY).orderBy(
        year("month_start") * 12 + F.month("month_start")
    )
    training_window = month_window.rangeBetween(-training_months, -1)
    candidates = [
        struct(
            (-F.sum(rule.column("profit")).over(training_window))
            .cast(_MONEY_TYPE)
            .alias("training_loss"),
            *alias_columns(
                {name: lit(period) for name, period in rule._asdict().items()}
            ),
            *(col(rule.column(name)).alias(name) for name in ("profit", "trades")),
        )
        for rule in rules
    ]
    best_rules = monthly_stats.select(
        *SERIES_KEY,
        "month_start",
        "hold_profit",
        array_min(array(*candidates)).alias("best"),
    )
    return best_rules.filter(col("best.training_loss").isNotNull()).select(
        *SERIES_KEY,
        "month_start",
        "best.fast",
        "best.slow",
        (-col("best.training_loss")).alias("training_profit"),
        "best.profit",
        "best.trades",
        "hold_profit",
    )


def _with_positions(bars: DataFrame, rules: Sequence[CrossoverRule]) -> DataFrame:
    """Add the close-to-close ``change`` and each rule's position before and after the bar."""
    periods = sorted({period for rule in rules for period in rule})

    def compute_positions(frame: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("ts")
        running_stats = {
            "closes": row_number().over(window),
            "total": F.sum("close").over(cumulative_frame(window)),
            "change": col("close") - coalesce(lag("close").over(window), "close"),
        }
        rolling_sums = {
            f"sum_{period}": col("total") - lag("total", period, 0).over(window)
            for period in periods
        }
        previous_positions = {
            rule.column("held"): lag(rule.column("position"), 1, 0).over(window)
            for rule in rules
        }
        positions = {rule.column("position"): _position(rule) for rule in rules}
        return (
            frame.withColumns(running_stats)
            .withColumns(rolling_sums)
            .withColumns(positions)
            .withColumns(previous_positions)
        )

    return BY_SERIES.slide(
        filter_positive_closes(bars), compute_positions, before=periods[-1]
    )


def _position(rule: CrossoverRule) -> Column:
    signal = col(f"sum_{rule.fast}") * rule.slow - col(f"sum_{rule.slow}") * rule.fast
    return when(col("closes") >= max(rule), signum(signal).cast("int")).otherwise(0)
