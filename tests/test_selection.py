"""Tests for bar filtering, ranking by price range and chart data."""

import re

import pytest
from pyspark.sql.functions import col, desc

from barwright import schemas
from barwright.operators import charts, moves, selection
from barwright.operators.ranking import top_n_per_group
from barwright.sources.dataset import Dataset
from tests.support import (
    assert_has_rows,
    make_flat_bars,
    make_df,
    get_physical_plan,
    make_consecutive_bars,
    collect_tuples,
)


@pytest.fixture
def bars(spark):
    rows = [
        row
        for symbol in ("BBB", "AAA", "aaa ")
        for row in make_flat_bars(range(1, 13), symbol)
    ]
    return make_df(
        spark,
        schemas.BARS,
        rows + make_flat_bars([50, 51], timeframe="1H", start="2024-01-08 23:00"),
    )


def test_recent_bars_are_sorted_with_exclusive_start_and_no_upper_bound(bars):
    recent_df = selection.recent_bars(
        bars, ["BBB", "AAA"], "1D", days=2, as_of="2024-01-11"
    )
    assert collect_tuples(recent_df, "symbol", "close") == [
        (symbol, close) for symbol in ("AAA", "BBB") for close in (10, 11, 12)
    ]


def test_all_timeframes_are_interleaved_by_time(bars):
    recent_df = selection.all_timeframes(bars, "AAA", days=5, as_of="2024-01-13")
    assert collect_tuples(recent_df, "timeframe", "close")[:4] == [
        ("1H", 50),
        ("1D", 9),
        ("1H", 51),
        ("1D", 10),
    ]


def test_bars_between_bounds_are_inclusive(bars):
    filtered_df = selection.bars_between(bars, "2024-01-03", "2024-01-05", "aaa ", "1D")
    assert collect_tuples(filtered_df, "close") == [(3,), (4,), (5,)]


def test_first_and_last_bars_overlap_for_short_series(bars):
    first_last_df = selection.first_and_last_bars(
        selection.select_series(bars, "AAA"), count=2
    )
    assert_has_rows(
        first_last_df.select("timeframe", "side", "row_no", "close"),
        [
            *[
                ("1D", "first", 1, 1),
                ("1D", "first", 2, 2),
                ("1D", "last", 1, 11),
                ("1D", "last", 2, 12),
            ],
            *[
                ("1H", "first", 1, 50),
                ("1H", "first", 2, 51),
                ("1H", "last", 1, 50),
                ("1H", "last", 2, 51),
            ],
        ],
    )


def test_largest_moves_breaks_ties_by_earliest_bar_and_sorts_nulls_last(spark):
    highs_and_lows = [
        (None, 1),
        (0.33, 0.3),
        (1, 0),
        (110, 100),
        (7.7, 7),
        (9, 10),
        (12, 10),
    ]
    rows = make_consecutive_bars(
        [(1, high, low, 1, 1) for high, low in highs_and_lows], timeframe="1H"
    )
    moves_df = moves.largest_moves(make_df(spark, schemas.BARS, rows), count=6)
    assert_has_rows(
        moves_df.select("move_rank", "low", "range_pct"),
        [
            (1, 10, 20),
            (2, 0.3, 10),
            (3, 100, 10),
            (4, 7, 10),
            (5, 10, -10),
            (6, 1, None),
        ],
    )


def test_top_n_is_exact_above_window_group_limit_threshold(spark):
    df = spark.range(9_000, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 1_200, "place")
    assert_has_rows(
        top_df, [(8_999 - n, (8_999 - n) % 2, n // 2 + 1) for n in range(2_400)]
    )


def test_candle_is_red_only_when_close_is_below_open(spark):
    rows = make_consecutive_bars(
        [(10, 12, 9, 9, 1), (10, 11, 8, 10, 1), (None, None, None, 5, 1)]
    )
    candles_df = charts.candles(make_df(spark, schemas.BARS, rows))
    assert_has_rows(
        candles_df.select("close", "color", "price_range", "price_min", "price_max"),
        [(9, "red", 3, 8, 12), (10, "green", 3, 8, 12), (5, "green", None, 8, 12)],
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    ohlc = Dataset(spark, sample_dir).ohlc
    pushed_filters = re.search(
        "PushedFilters: .*",
        get_physical_plan(selection.recent_bars(ohlc, "AAA", as_of="2025-04-02")),
    )[0]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(symbol,AAA)",
            "EqualTo(timeframe,1H)",
            "GreaterThan(ts,",
        )
    )
    plan = get_physical_plan(moves.largest_moves(ohlc))
    assert "volume" not in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)
