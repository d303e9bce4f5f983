"""Test that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from barwright import schemas
from barwright.operators.moves import QUANTILES, compute_range_quantiles
from barwright.queries import browsing, loading
from tests.support import (
    group_by_series,
    make_df,
    range_in_percent,
    read_records,
    records,
    make_consecutive_bars,
)


def assert_quantiles_are_close(estimates, bars):
    series = group_by_series(
        bars,
        lambda bar: range_in_percent(bar) is not None and range_in_percent(bar) >= 0,
    )
    assert sorted((row["symbol"], row["timeframe"]) for row in estimates) == sorted(
        series
    )
    for row in estimates:
        values = sorted(map(range_in_percent, series[row["symbol"], row["timeframe"]]))
        assert row["bar_count"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name] - 1e-9) + 1
            max_rank = bisect_right(values, row[name] + 1e-9)
            rank_tolerance = 0.002 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def assert_counts_are_close(estimates, landed_rows):
    bar_keys_by_day = defaultdict(list)
    for row in landed_rows:
        if row["bar_time"] is not None:
            bar_keys_by_day[row["timeframe"], row["landed_at"].date()].append(
                (row["symbol"], row["bar_time"])
            )
    actual = {(row["timeframe"], row["landed_date"]): row for row in estimates}
    assert sorted(actual) == sorted(bar_keys_by_day)
    seen = defaultdict(set)
    for (timeframe, day), bar_keys in sorted(bar_keys_by_day.items()):
        seen[timeframe].update(bar_keys)
        assert actual[timeframe, day]["landed_rows"] == len(bar_keys)
        assert actual[timeframe, day]["day_bars"] == pytest.approx(
            len(set(bar_keys)), rel=0.05, abs=2
        )
        assert actual[timeframe, day]["bars_to_date"] == pytest.approx(
            len(seen[timeframe]), rel=0.05, abs=2
        )


def test_range_quantiles(spark, data_dir):
    estimates = records(browsing.approx_range_quantiles(spark, data_dir))
    assert_quantiles_are_close(estimates, read_records(data_dir, "ohlc"))


def test_range_quantiles_when_series_exceeds_sketch_capacity(spark):
    ranges = np.random.default_rng(0).lognormal(0, 1, 40_000)
    bars = make_df(
        spark,
        schemas.BARS,
        make_consecutive_bars([(1, 50 + r, 50, 1, 1) for r in ranges], timeframe="1m"),
    )
    assert_quantiles_are_close(
        records(compute_range_quantiles(bars.repartition(5))), records(bars)
    )


def test_approx_distinct_bars(spark, data_dir):
    estimates = records(loading.approx_distinct_bars(spark, data_dir))
    assert_counts_are_close(estimates, read_records(data_dir, "landed_bars"))
