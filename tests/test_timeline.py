"""Test that operations partitioned by time block match a full-series window for any block size."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, lag, lit

from barwright.functions.clock import to_instant
from barwright.operators.timeline import BLOCK, BY_SERIES, in_time_blocks
from barwright.schemas import SERIES_KEY
from barwright.session import BLOCK_BARS, overridden
from tests.support import (
    assert_has_rows,
    assert_same_frames,
    group_by_series,
    make_df,
    records,
)

SCHEMA = "symbol string, timeframe string, ts timestamp, value bigint"


@pytest.fixture(params=[1, 7, 40, 10**6])
def rows(request, spark):
    """Build series of 1 to 300 rows around the Unix epoch, with long gaps, nulls and repeated values."""
    rng = random.Random(5)
    start = to_instant("1969-12-31 20:00")
    synthetic_rows = [
        (
            symbol,
            "1m",
            start + timedelta(minutes=minute),
            rng.choice([None, 1, 1, 1, 1, 2, minute]),
        )
        for symbol, length, span in [
            ("ONE", 1, 10),
            ("SPARSE", 30, 5_000),
            ("DENSE", 300, 400),
        ]
        for minute in rng.sample(range(span), length)
    ]
    with overridden(spark, {BLOCK_BARS.name: request.param}):
        return in_time_blocks(make_df(spark, SCHEMA, synthetic_rows))


@pytest.fixture
def whole(spark):
    return Window.partitionBy(*SERIES_KEY).orderBy("ts")


def test_previous_and_first_values(rows, whole):
    expected = rows.withColumns(
        {"previous": lag("value").over(whole), "first": first("value").over(whole)}
    )
    actual = BY_SERIES.with_previous(rows, "value", "previous", first="first")
    assert_same_frames(actual.select(expected.columns), expected)


def test_running_aggregates(rows, whole):
    aggregates = {
        "total": (F.sum, "value"),
        "least": (F.min, "value"),
        "most": (F.max, "value"),
    }
    expected = rows.withColumns(
        {
            name: agg_fn(column).over(whole)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert_same_frames(
        BY_SERIES.running(rows, **aggregates).select(expected.columns), expected
    )


@pytest.mark.parametrize(("before", "after"), [(5, 0), (0, 4), (9, 3)])
def test_sliding_windows(rows, before, after):
    def add_aggregates(df, keys):
        window = Window.partitionBy(*keys).orderBy("ts").rowsBetween(-before, after)
        return df.withColumns(
            {"total": F.sum("value").over(window), "size": count("*").over(window)}
        )

    assert_same_frames(
        BY_SERIES.slide(rows, add_aggregates, before, after),
        add_aggregates(rows, SERIES_KEY),
    )


def test_runs_group_consecutive_equal_values(rows):
    expected = []
    for key, history in group_by_series(records(rows)).items():
        for value, group in groupby(history, key=lambda row: row["value"]):
            run = list(group)
            if value is not None:
                expected.append((*key, value, run[0]["ts"], len(run)))
    runs = BY_SERIES.runs(rows, "value", start=(F.min, "ts"), length=(F.sum, lit(1)))
    assert_has_rows(runs.drop(BLOCK), expected)
