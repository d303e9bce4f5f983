"""Tests for tiled correlation computation and connected components."""

import random
from itertools import pairwise

import pytest

from barwright import schemas
from barwright.operators import correlation
from barwright.operators.components import component_roots
from barwright.queries import series
from tests.support import assert_has_rows, make_flat_bars, make_df


def test_correlation_is_null_for_constant_returns(spark):
    closes = {
        "A": [100, 110, 99, 118.8],
        "B": [100, 120, 96, 134.4],
        "STEADY": [1_000, 1_100, 1_210, 1_331],
    }
    bars_df = make_df(
        spark,
        schemas.BARS,
        [
            row
            for symbol, prices in closes.items()
            for row in make_flat_bars(prices, symbol)
        ],
    )
    instruments_df = make_df(
        spark, schemas.INSTRUMENTS, [(symbol, "index", None, "X") for symbol in closes]
    )
    assert_has_rows(
        correlation.return_correlations(
            bars_df, instruments_df, as_of="2024-02-01", min_shared=3
        ).drop("exchange"),
        [
            ("A", "B", 3, 1, 2),
            ("A", "STEADY", 3, None, None),
            ("B", "STEADY", 3, None, None),
        ],
    )


def test_component_roots_for_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), *((199, leaf) for leaf in range(100, 130)), (300, 300)]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 130), 199]
    ]
    assert_has_rows(component_roots(make_df(spark, "a int, b int", edges)), expected)
