"""Test the zigzag partitioned by time block against a sequential reference implementation."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright import schemas
from barwright.operators.swings import Zigzag, find_swing_points
from barwright.operators.timeline import BLOCK
from barwright.queries import series
from barwright.schemas import SERIES_KEY
from tests.support import (
    assert_has_rows,
    make_bars_df,
    group_by_series,
    closed_above_zero,
    make_flat_bars,
    make_df,
    read_records,
)


def compute_expected_swings(points, reversal=Fraction(2, 100)):
    """Return the swings in ``(time, price)`` points as ``(kind, time, price, confirmation time)`` tuples."""
    kind, (extreme_time, extreme_price), swings = "peak", points[0], []
    for time, price in points[1:]:
        ratio = Fraction(price) / Fraction(extreme_price)
        if ratio <= 1 - reversal if kind == "peak" else ratio >= 1 + reversal:
            swings.append((kind, extreme_time, extreme_price, time))
            kind = "trough" if kind == "peak" else "peak"
            extreme_time = time
            extreme_price = price
        elif ratio > 1 if kind == "peak" else ratio < 1:
            extreme_time, extreme_price = time, price
    return swings


def test_swings_match_sequential_reference(spark, data_dir):
    expected = [
        (*key, swing_no, *swing)
        for key, history in group_by_series(
            read_records(data_dir, "ohlc"), closed_above_zero
        ).items()
        for swing_no, swing in enumerate(
            compute_expected_swings([(bar["ts"], bar["close"]) for bar in history]), 1
        )
    ]
    assert_has_rows(series.swing_points(spark, data_dir), expected)


def test_reversal_at_exact_threshold_confirms_swing(spark):
    bars = make_df(
        spark, schemas.BARS, make_flat_bars([100, 100, 98.00001, 98, 99.95999, 99.96])
    )
    assert_has_rows(
        find_swing_points(bars).drop(*SERIES_KEY),
        [
            (1, "peak", "2024-01-01", 100, "2024-01-04"),
            (2, "trough", "2024-01-04", 98, "2024-01-06"),
        ],
    )


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(970, 1030), min_size=1, max_size=7), min_size=1, max_size=8
    )
)
def test_swings_are_independent_of_block_boundaries(price_chunks):
    zigzag = Zigzag(1, 50)
    prices = [price for chunk in price_chunks for price in chunk]
    boundaries = np.cumsum([len(chunk) for chunk in price_chunks])[:-1]
    blocks = list(
        zip(
            np.split(np.arange(len(prices)), boundaries),
            map(np.array, price_chunks),
            strict=True,
        )
    )
    fields = ("entry", "leaving", "swings")
    summaries = [
        {
            BLOCK: block_id,
            "passages": [
                dict(zip(fields, values, strict=True))
                for values in zigzag.passages(*block)
            ],
        }
        for block_id, block in enumerate(blocks)
    ]

    actual = []
    for block_id, candidate, prior_swing_count in zigzag.entering_states(summaries):
        assert prior_swing_count == len(actual)
        actual += zigzag.swings(np.array(candidate), *blocks[block_id])
    assert [swing[1:] for swing in actual] == [
        swing[1:] for swing in compute_expected_swings(list(enumerate(prices)))
    ]


def test_rejects_zero_reversal_pct(spark):
    with pytest.raises(ValueError, match="reversal_pct"):
        find_swing_points(make_bars_df(spark, []), reversal_pct=0)
