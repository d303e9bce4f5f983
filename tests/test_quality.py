"""Tests for bar validation, stale prices, gaps and outliers."""

import json
import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest

from barwright import schemas
from barwright.operators import coverage, quality
from barwright.operators.outliers import find_sigma_clipped_outliers
from barwright.queries import quality as quality_queries
from tests.support import (
    assert_has_rows,
    make_bars_df,
    group_by_series,
    make_flat_bars,
    make_df,
    range_in_percent,
    read_records,
    records,
    make_consecutive_bars,
)


def test_null_price_alone_does_not_invalidate_bar(spark):
    cases = [
        ((10, 12, 9, 11), False),
        ((13, 12, 9, 11), True),
        ((10, 12, 9, 13), True),
        ((8, 12, 9, 11), True),
        ((10, 12, 9, 8), True),
        ((10, 9, 11, 10), True),
        ((10, None, 9, 10), False),
        ((10, None, 11, 12), True),
        ((0, 1, 0, 1), False),
    ]
    rows = make_consecutive_bars(
        [(*prices, case_id) for case_id, (prices, _) in enumerate(cases)]
    )
    expected = [
        (case_id,) for case_id, (_, is_invalid) in enumerate(cases) if is_invalid
    ]
    assert_has_rows(
        quality.invalid_bars(make_df(spark, schemas.BARS, rows)).select("volume"),
        expected,
    )


def test_null_or_changed_price_ends_stale_price_run(spark):
    bars = make_df(
        spark, schemas.BARS, make_flat_bars([7] * 5 + [None] + [7] * 4 + [8] * 6)
    )
    assert_has_rows(
        quality.find_stale_price_runs(bars).select("start_ts", "price", "bar_count"),
        [("2024-01-01", 7, 5), ("2024-01-11", 8, 6)],
    )


def test_gaps_never_cross_local_midnight(spark):
    times = ["22:50", "22:51", "22:52:59", "22:56:30", "23:10", "23:12"]
    bars = make_bars_df(
        spark, [(f"2024-01-02 {time}",) for time in times], timeframe="1m"
    )
    assert_has_rows(
        coverage.intraday_gaps(bars).select(
            "gap_after", "session_date", "missing_bars"
        ),
        [
            ("2024-01-02 22:52:59", "2024-01-02", 2),
            ("2024-01-02 23:10", "2024-01-03", 1),
        ],
    )


def test_incremental_fetch_plan_covers_period_since_latest_bar(spark):
    latest_ts = {
        "NOW": "2024-04-01",
        "EDGE": "2024-03-02",
        "PAST": "2024-03-01 23:59",
        "OLD": "2023-01-01",
    }
    bars = make_df(
        spark, schemas.BARS, [(ts, symbol, "1m") for symbol, ts in latest_ts.items()]
    )
    futures = make_df(
        spark,
        schemas.INSTRUMENTS,
        [(symbol, "future") for symbol in [*latest_ts, "NEW"]],
    )
    plan = coverage.incremental_fetch_plan(bars, futures, as_of="2024-04-01")
    assert_has_rows(
        plan.select("symbol", "pages_needed", "full_reload"),
        [
            ("NOW", 0, False),
            ("EDGE", 1, False),
            ("PAST", 2, False),
            ("OLD", 3, True),
            ("NEW", 3, True),
        ],
    )


def test_quality_report_writes_detail_tables(spark, awkward_dir, tmp_path):
    summary = records(
        quality_queries.daily_quality_report(spark, awkward_dir, tmp_path)
    )
    [details_dir] = tmp_path.glob("quality-*")
    assert (
        pq.read_table(details_dir / "invalid_bars").num_rows
        == sum(row["invalid_count"] for row in summary)
        > 0
    )
    assert pq.read_table(details_dir / "largest_moves").num_rows == 10 * len(summary)


def test_invalid_bar_count_is_reported(spark, awkward_dir, tmp_path):
    invalid_df = quality_queries.invalid_bars(spark, awkward_dir, tmp_path)
    assert json.loads((tmp_path / "invalid_bars_report.json").read_text()) == {
        "bars": invalid_df.count()
    }


def expected_clipped_outliers(bars, deviations=5):
    expected = []
    for key, history in group_by_series(
        bars, lambda bar: (range_in_percent(bar) or 0) > 0
    ).items():
        remaining, iteration = {bar["ts"]: range_in_percent(bar) for bar in history}, 0
        while True:
            iteration += 1
            cutoff = statistics.mean(
                remaining.values()
            ) + deviations * statistics.pstdev(remaining.values())
            outlier_timestamps = [
                ts for ts, value in remaining.items() if value > cutoff
            ]
            if not outlier_timestamps:
                break
            expected += [
                (*key, ts, remaining.pop(ts), iteration, cutoff)
                for ts in outlier_timestamps
            ]
    return expected


def test_sigma_clipping_matches_reference_implementation(spark, data_dir):
    expected = expected_clipped_outliers(read_records(data_dir, "ohlc"))
    assert_has_rows(quality_queries.clipped_range_outliers(spark, data_dir), expected)


@pytest.mark.parametrize("bins_per_octave", [1, 1024])
def test_sigma_clipping_is_exact_at_any_histogram_resolution(spark, bins_per_octave):
    ranges_by_symbol = {
        "TAILED": np.random.default_rng(2).lognormal(0, 1.2, 1_500),
        "LADDER": [1] * 100 + [10**power for power in range(1, 12)],
        "EQUAL": [0.1] * 50,
    }
    rows = [
        row
        for symbol, ranges in ranges_by_symbol.items()
        for row in make_consecutive_bars(
            [(1, 30 + r, 30, 1, 1) for r in ranges], symbol
        )
    ]
    bars = make_df(spark, schemas.BARS, rows)
    assert_has_rows(
        find_sigma_clipped_outliers(bars, bins_per_octave=bins_per_octave),
        expected_clipped_outliers(records(bars)),
    )
