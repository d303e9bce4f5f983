"""Test session VWAP, its bands and the operators that depend on them."""

import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest

from barwright import schemas
from barwright.operators import sessions, vwap
from barwright.sources.dataset import Dataset
from tests.support import (
    assert_has_rows,
    make_bars_df,
    make_df,
    get_physical_plan,
    make_consecutive_bars,
    collect_tuples,
)

PAIRS_SCHEMA = "symbol string, volume_symbol string"

MINUTE_BARS = [
    ("2024-01-02 07:59", None, 501, 499, 500, 99),
    ("2024-01-02 08:00", None, 101, 99, 100, 10),
    ("2024-01-02 08:01", None, 107, 102, 103, 30),
    ("2024-01-02 08:02", None, 201, 199, 200, 0),
    ("2024-01-02 08:03", None, 99, 96, 99, 10),
    ("2024-01-02 08:04", None, None, 96, 99, 1000),
    ("2024-01-02 22:59", None, 103, 101, 102, 50),
    ("2024-01-02 23:00", None, 301, 299, 300, 5),
    ("2024-01-03 08:00", 112.2, 111, 109, 110, 7),
]


def levels(mean, variance):
    std = math.sqrt(variance)
    return mean, mean + std, mean - std, mean + 2 * std, mean - 2 * std


def test_session_vwap_uses_bars_with_volume_from_open_to_local_midnight(spark):
    assert_has_rows(
        vwap.compute_session_vwap(
            make_bars_df(spark, MINUTE_BARS, timeframe="1m")
        ).drop("symbol"),
        [
            ("2024-01-02 08:00", "2024-01-02", *levels(100, 0)),
            ("2024-01-02 08:01", "2024-01-02", *levels(103, 3)),
            ("2024-01-02 08:03", "2024-01-02", *levels(102, 6.4)),
            ("2024-01-02 08:04", "2024-01-02", *[None] * 5),
            ("2024-01-02 22:59", "2024-01-02", *levels(102, 3.2)),
            ("2024-01-03 08:00", "2024-01-03", *levels(110, 0)),
        ],
    )


def test_bands_have_zero_width_for_constant_price(spark):
    values = [(1, 24_000.7, 23_999.1, 24_000.3, volume) for volume in range(1, 900, 7)]
    bars = make_df(
        spark,
        schemas.BARS,
        make_consecutive_bars(values, timeframe="1m", start="2024-01-02 08:00"),
    )
    assert {
        upper - lower
        for upper, lower in collect_tuples(
            vwap.compute_session_vwap(bars), "upper_2", "lower_2"
        )
    } == {0}


def test_std_is_numerically_stable_for_small_moves_in_large_price(spark):
    rng = random.Random(3)
    closes = [
        Decimal(24_000) + Decimal(rng.randint(-3, 3)) / 100_000 for _ in range(200)
    ]
    volumes = [rng.choice([1, 50, 10**9]) for _ in closes]
    values = [
        (*[close] * 4, volume) for close, volume in zip(closes, volumes, strict=True)
    ]
    bars = make_df(
        spark,
        schemas.BARS,
        make_consecutive_bars(values, timeframe="1m", start="2024-01-02 08:00"),
    )

    cum_volume = price_sum = price_sq_sum = 0
    for (std,), close, volume in zip(
        collect_tuples(vwap.compute_vwap_bands(bars).orderBy("ts"), "std"),
        closes,
        volumes,
        strict=True,
    ):
        cum_volume += volume
        price_sum += Fraction(close) * volume
        price_sq_sum += Fraction(close) ** 2 * volume
        assert std == pytest.approx(
            math.sqrt(price_sq_sum / cum_volume - (price_sum / cum_volume) ** 2),
            abs=1e-10,
        )


def test_as_of_join_matches_index_to_same_day_futures_vwap(spark):
    times = [
        "2024-01-02 07:59",
        "2024-01-02 08:01",
        "2024-01-02 08:02",
        "2024-01-03 07:00",
    ]
    index_bars = make_bars_df(spark, [(ts, 1, 1, 1, 1, 5) for ts in times], "IDX", "1m")
    bars = make_bars_df(spark, MINUTE_BARS, "FUT", "1m").unionByName(index_bars)
    assert_has_rows(
        vwap.join_index_bars_to_vwap(
            bars, make_df(spark, PAIRS_SCHEMA, [("IDX", "FUT")])
        ).select("ts", "vwap_ts", "vwap"),
        [
            (times[0], None, None),
            (times[1], times[1], 103),
            (times[2], times[1], 103),
            (times[3], None, None),
        ],
    )


def test_overnight_gap_uses_last_eligible_bar_of_previous_session(spark):
    summary = sessions.summarize_sessions(
        make_bars_df(spark, MINUTE_BARS, timeframe="1m")
    )
    assert_has_rows(
        summary.select("session_date", "bar_count", "vwap", "high_ts", "gap_pct"),
        [
            ("2024-01-02", 4, 102, "2024-01-02 08:01", None),
            ("2024-01-03", 1, 110, "2024-01-03 08:00", 10),
        ],
    )


def test_all_running_sums_share_one_shuffle_and_one_sort(spark, sample_dir):
    plan = get_physical_plan(vwap.compute_session_vwap(Dataset(spark, sample_dir).ohlc))
    assert re.findall(r"^\(\d+\) (Exchange|Sort)", plan, re.MULTILINE) == [
        "Exchange",
        "Sort",
    ]
