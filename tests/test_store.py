"""Test that BarStore queries on partitioned tables match the operators run on the full dataset."""

import pytest

from barwright import schemas
from barwright.operators import charts, coverage, moves, returns, selection
from barwright.operators.vwap import compute_session_vwap
from barwright.plans import reports
from barwright.plans.upkeep import Backfill
from barwright.session import TABLE_SHARDS, overridden
from barwright.sources.dataset import Dataset
from barwright.sources.tables import VwapTable
from barwright.store import BarStore
from tests.support import (
    assert_has_rows,
    assert_same_frames,
    group_by_series,
    list_data_files,
    count_files_read,
    make_flat_bars,
    make_df,
    read_records,
    collect_tuples,
)

NOW = "2025-04-02"


@pytest.fixture(scope="module")
def bars(spark, awkward_dir):
    return Dataset(spark, awkward_dir).ohlc


@pytest.fixture(scope="module")
def store(spark, bars, tmp_path_factory):
    bar_store = BarStore(spark, tmp_path_factory.mktemp("store"))
    with overridden(spark, {TABLE_SHARDS.name: 3}):
        bar_store.bars.create(bars)
    return bar_store


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (
            selection.recent_bars,
            {"symbols": "AAA", "timeframe": "1D", "days": 200, "as_of": NOW},
        ),
        (selection.all_timeframes, {"symbols": ["AAA ", ""], "as_of": NOW}),
        (
            selection.bars_between,
            {"start": "2024-11-28", "end": "2025-03-03", "symbols": "Ünï"},
        ),
        (returns.daily_returns, {"symbols": "LONE", "as_of": NOW}),
        (coverage.data_coverage, {"symbols": "FAAA"}),
        (moves.largest_moves, {"timeframe": "1h", "count": 2}),
        (reports.market_overview, {"symbols": "AAA", "as_of": NOW}),
    ],
)
def test_store_queries_match_operators(store, bars, operator, arguments):
    actual = getattr(store, operator.__name__)(**arguments)
    assert not actual.isEmpty()
    assert_same_frames(actual, operator(bars, **arguments))


def test_candles_and_quality_report(store, bars):
    daily_bars = bars.filter("symbol = 'AAA' AND timeframe = '1D'")
    assert_same_frames(store.candles("AAA"), charts.candles(daily_bars))
    expected = reports.build_daily_quality_report(daily_bars, as_of=NOW)
    assert_same_frames(store.quality_report("AAA", as_of=NOW).summary, expected.summary)


def test_latest_timestamp(store, awkward_dir):
    expected = group_by_series(read_records(awkward_dir, "ohlc"))["AAA", "5m"][-1]["ts"]
    assert store.latest_timestamp("AAA", "5m") == expected
    assert store.latest_timestamp("AAA", "1W") is None


def test_series_and_timeframe_filters_prune_partitions(store):
    assert count_files_read(store.recent_bars("AAA", as_of=NOW)) == 1
    assert (
        count_files_read(
            store.sql("SELECT close FROM ohlc WHERE timeframe = ?", ["15m"])
        )
        == 3
    )


def test_correction_recomputes_only_affected_session(spark, tmp_path):
    minute_bars = [
        row
        for day in ("2024-01-02", "2024-02-02")
        for row in make_flat_bars([10, 20, 60], "FUT", "1m", f"{day} 10:00")
    ]
    store = BarStore(spark, tmp_path)
    pairs = {"IDX": "FUT", "IDLE": "NOTHING"}
    store.bars.create(make_df(spark, schemas.BARS, minute_bars))
    assert store.backfill_vwap(pairs) == Backfill(bars=6, sessions=2)
    january_files = {name for name in list_data_files(tmp_path) if "2024-01-01" in name}

    zero_volume_update = (1, "FUT", "2024-02-02 10:00", 10, 10, 10, 10, 0)
    assert (
        store.apply_updates(
            make_df(spark, schemas.BAR_UPDATES, [zero_volume_update]), pairs
        )
        == 1
    )
    assert collect_tuples(store.sql("SELECT vwap FROM vwap ORDER BY ts")) == [
        (10,),
        (15,),
        (30,),
        (10,),
        (20,),
        (40,),
    ]
    assert len(january_files) == 2
    assert january_files < list_data_files(tmp_path)
    assert store.vwap.series("IDX", start="2024-02-02 10:01").count() == 2


def test_band_overflow_is_counted_and_saved_to_overflow_table(spark, tmp_path):
    store = BarStore(spark, tmp_path)
    store.bars.create(
        make_df(
            spark,
            schemas.BARS,
            make_flat_bars([1e12, 9e12], "FUT", "1m", "2024-01-02 10:00"),
        )
    )
    assert store.backfill_vwap({"IDX": "FUT"}) == Backfill(
        bars=2, sessions=1, overflows=1
    )
    new_table = VwapTable(spark, tmp_path / "created")
    new_table.create(compute_session_vwap(store.bars.read()))
    for table in (store.vwap, new_table):
        assert_has_rows(
            table.read().select("vwap", "upper_2"), [(1e12, 1e12), (5e12, None)]
        )
        assert_has_rows(
            table.overflows.read().select("ts", "vwap", "upper_2"),
            [("2024-01-02 10:01", 5e12, 13e12)],
        )


def test_backfill_without_bars_creates_empty_table(spark, tmp_path):
    store = BarStore(spark, tmp_path)
    store.bars.create()
    assert store.backfill_vwap({"IDX": "FUT"}) == Backfill(bars=0, sessions=0)
    assert store.vwap.read().collect() == []
