"""Tests for per-series returns, drawdowns and moving averages."""

import pytest

from barwright import schemas
from barwright.operators import indicators, returns
from barwright.operators.smoothing import ExponentialAverage
from barwright.queries import series
from barwright.session import BLOCK_BARS, overridden
from tests.support import (
    assert_has_rows,
    make_bars_df,
    group_by_series,
    make_flat_bars,
    make_df,
    random_walk,
    read_records,
    records,
)


def test_returns_start_from_first_bar_in_lookback_window(spark):
    closes = [
        ("2024-01-01", 50),
        ("2024-01-02", 100),
        ("2024-01-03", 110),
        ("2024-01-04", 99),
        ("2024-01-08", 108.9),
    ]
    bars = make_bars_df(
        spark, [(ts, 1, 1, 1, close, 1) for ts, close in closes], timeframe="1D"
    )
    daily_returns = records(returns.daily_returns(bars, days=8, as_of="2024-01-09"))
    assert [row["return_pct"] for row in daily_returns] == pytest.approx([10, -10, 10])
    assert [row["cumulative_return"] for row in daily_returns] == pytest.approx(
        [0.1, -0.01, 0.089]
    )


def test_return_is_null_after_null_or_zero_close(spark):
    returns_df = returns.compute_series_returns(
        make_df(spark, schemas.BARS, make_flat_bars([4, None, 2, 0, 8]))
    )
    assert_has_rows(
        returns_df.select("close", "return_pct", "cumulative_return"),
        [
            (4, None, 0),
            (None, None, None),
            (2, None, -0.5),
            (0, -100, -1),
            (8, None, 1),
        ],
    )


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    closes_by_symbol = {
        "RECOVERS": [10, 10, 5, 0, 10, 20, 10],
        "SINKS": [4, 3, 1, 2],
        "RISES": [1, 1, 2],
    }
    bars = make_df(
        spark,
        schemas.BARS,
        [
            row
            for symbol, closes in closes_by_symbol.items()
            for row in make_flat_bars(closes, symbol)
        ],
    )
    assert_has_rows(
        returns.compute_max_drawdown(bars).drop("timeframe"),
        [
            ("RECOVERS", 50, "2024-01-01", "2024-01-03", "2024-01-05"),
            ("SINKS", 75, "2024-01-01", "2024-01-03", None),
            ("RISES", 0, None, None, None),
        ],
    )


def compute_expected_ema_and_atr(bars, ema_length=20, atr_length=14):
    def is_valid_bar(bar):
        return (
            None not in (bar["low"], bar["close"], bar["high"])
            and 0 < bar["low"] <= bar["close"] <= bar["high"]
        )

    expected = []
    for key, history in group_by_series(bars, is_valid_bar).items():
        prev_close = history[0]["close"]
        ema = float(prev_close)
        atr = float(history[0]["high"] - history[0]["low"])
        for bar in history:
            true_range = max(bar["high"], prev_close) - min(bar["low"], prev_close)
            ema += 2 / (ema_length + 1) * (float(bar["close"]) - ema)
            atr = ((atr_length - 1) * atr + float(true_range)) / atr_length
            prev_close = bar["close"]
            expected.append((*key, bar["ts"], ema, true_range, atr))
    return expected


def test_smoothing_matches_reference_implementation(spark, data_dir):
    expected = compute_expected_ema_and_atr(read_records(data_dir, "ohlc"))
    assert_has_rows(series.smoothed_close_and_range(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("block_bars", "ema_length", "atr_length"),
    [(1, 20, 14), (10**6, 2, 300), (700, 500, 2)],
)
def test_smoothing_carries_state_across_blocks_without_overflow(
    spark, block_bars, ema_length, atr_length
):
    closes = random_walk(seed=1, length=3_000)
    closes[1_000], closes[1_500] = 9e12, 0.00001
    bars = make_df(spark, schemas.BARS, make_flat_bars(closes))
    with overridden(spark, {BLOCK_BARS.name: block_bars}):
        smoothed_df = indicators.smoothed_close_and_range(bars, ema_length, atr_length)
    assert_has_rows(
        smoothed_df, compute_expected_ema_and_atr(records(bars), ema_length, atr_length)
    )


def test_exponential_average_rejects_weight_of_one():
    with pytest.raises(ValueError, match="weight"):
        ExponentialAverage("close", weight=1)
