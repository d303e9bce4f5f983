"""Tests for resampling bars to coarser timeframes."""

import pytest
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators.resample import THREE_HOURS, Rollup, align_timeframes, resample
from barwright.sources.dataset import Dataset
from tests.support import assert_has_rows, assert_same_frames, make_bars_df

HOURLY_BARS = [
    ("2024-01-02 08:00", 100, 103, 99, 102, 10),
    ("2024-01-02 09:00", 102, 106, 101, 105, 20),
    ("2024-01-02 10:00", 105, 107, 100, 101, 30),
    ("2024-01-02 11:00", 101, 104, 98, 103, 40),
    ("2024-01-02 15:00", 110, 111, 109, 110, 0),
]


def test_resample_keeps_partial_buckets_and_skips_empty_buckets(spark):
    bars = make_bars_df(spark, HOURLY_BARS).unionByName(
        make_bars_df(spark, HOURLY_BARS, timeframe="1h")
    )
    assert_has_rows(
        resample(bars, THREE_HOURS).drop("symbol"),
        [
            ("3H", "2024-01-02 06:00", 100, 103, 99, 102, 10, 1),
            ("3H", "2024-01-02 09:00", 102, 107, 98, 103, 90, 3),
            ("3H", "2024-01-02 15:00", 110, 111, 109, 110, 0, 1),
        ],
    )


def test_resample_preserves_null_open_and_close(spark):
    bars = make_bars_df(
        spark,
        [
            ("2024-01-02 09:00", None, 5, None, 4, None),
            ("2024-01-02 10:00", 4, None, 3, None, None),
        ],
    )
    assert_has_rows(
        resample(bars, THREE_HOURS).select(*schemas.VALUE_COLUMNS),
        [(None, 5, 3, None, None)],
    )


def test_two_step_resample_matches_direct_resample_and_preserves_volume(
    spark, awkward_dir
):
    bars = Dataset(spark, awkward_dir).ohlc
    direct_df = resample(bars, Rollup("1m", "3H", "3 hours")).drop("source_bars")
    two_step_df = resample(
        resample(bars, Rollup("1m", "1H", "1 hour")), THREE_HOURS
    ).drop("source_bars")
    assert_same_frames(two_step_df, direct_df)
    assert (
        direct_df.agg(F.sum("volume")).first()
        == bars.filter("timeframe = '1m'").agg(F.sum("volume")).first()
    )


@pytest.mark.parametrize("rollups", [[], [THREE_HOURS, Rollup("1m", "3H", "3 hours")]])
def test_resample_rejects_missing_or_duplicate_targets(spark, rollups):
    with pytest.raises(ValueError, match="roll-up"):
        resample(make_bars_df(spark, HOURLY_BARS), *rollups)


def test_alignment_uses_only_completed_higher_timeframe_bars(spark):
    daily_bars = make_bars_df(
        spark,
        [("2024-01-01", 1, 3, 1, 2, 0), ("2024-01-02", 4, 6, 4, 5, 0)],
        timeframe="1D",
    )
    assert_has_rows(
        align_timeframes(
            make_bars_df(spark, HOURLY_BARS).unionByName(daily_bars)
        ).select("ts", "h3_ts", "h3_close", "d1_close"),
        [
            ("2024-01-02 08:00", "2024-01-02 06:00", 102, 2),
            ("2024-01-02 09:00", "2024-01-02 06:00", 102, 2),
            ("2024-01-02 10:00", "2024-01-02 06:00", 102, 2),
            ("2024-01-02 11:00", "2024-01-02 09:00", 103, 2),
            ("2024-01-02 15:00", "2024-01-02 09:00", 103, 2),
        ],
    )
