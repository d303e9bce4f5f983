"""Test each query's edge cases against small, hand-calculated examples."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from barwright.functions.clock import to_instant
from barwright.queries import (
    browsing,
    futures,
    loading,
    quality,
    series,
    sessions,
    setups,
    storage,
)
from tests.awkward_tables import write_tables
from tests.support import assert_has_rows, make_flat_bars, make_consecutive_bars

INSTRUMENT_PAIR = [
    ("IDX", "index", "IDX", "X", "EUR", None, "FUT"),
    ("FUT", "future", "IDX", "X"),
]
# In winter, Berlin's session runs from 08:00 to 22:59 UTC.
SESSION_OPEN_TS = "2025-01-06 08:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables containing only the given rows."""
    return lambda query, *args, **tables: query(
        spark, write_tables(tmp_path / "in", **tables), *args
    )


def make_flat_bar(ts, price, volume=1, symbol="AAA", timeframe="1m"):
    return ts, symbol, timeframe, price, price, price, price, volume


def make_landed_row(
    load_id,
    ts,
    price,
    month=None,
    symbol="FUT",
    landed_at="2025-04-01",
    timeframe="1m",
    seq=0,
):
    return (
        load_id,
        symbol,
        timeframe,
        month,
        0,
        seq,
        ts,
        price,
        price,
        price,
        price,
        1.9,
        landed_at,
    )


def day(offset):
    return to_instant("2024-01-01") + timedelta(days=offset)


def test_window_summary_excludes_start_and_includes_future_bars(run):
    after_start = "2025-02-01 00:00:00.000001"
    bars = [
        make_flat_bar("2025-02-01", 99),
        make_flat_bar(after_start, -1),
        make_flat_bar("2025-05-01", 7),
        make_flat_bar("2025-03-01", None),
    ]
    assert_has_rows(
        run(browsing.window_summary, ohlc=bars),
        [("AAA", "1m", 3, after_start, "2025-05-01", -1, 7)],
    )


def test_sessions_open_at_nine_local_time(run):
    times = [
        "2025-03-28 07:59",
        "2025-03-28 08:00",
        "2025-03-28 22:59",
        "2025-03-28 23:00",
        "2025-03-31 07:00",
    ]
    bars = [
        *(make_flat_bar(ts, None) for ts in times),
        make_flat_bar(times[1], 1, 0, "IDLE"),
        make_flat_bar(times[2], 1, None, "IDLE"),
    ]
    assert_has_rows(
        run(sessions.session_counts, ohlc=bars), [("AAA", 5, 3, 2), ("IDLE", 2, 0, 0)]
    )


def test_running_sums_skip_null_prices_and_reset_each_session(run):
    bars = make_consecutive_bars(
        [(0, 12, 6, 9, 2), (0, 12, 6, None, 50), (0, 4, 1, 1, 10)],
        timeframe="1m",
        start=SESSION_OPEN_TS,
    )
    bars.append(make_flat_bar("2025-01-07 22:59", 3, 4))
    assert_has_rows(
        run(sessions.session_running_sums, ohlc=bars).drop(
            "symbol", "ts", "session_date"
        ),
        [
            (9, 9, 2, 18, 162),
            (9, None, None, None, None),
            (9, 2, 12, 38, 202),
            (23, 3, 4, 12, 36),
        ],
    )
    weighted = run(sessions.typical_price, ohlc=bars).select("tp", "tp_vol", "tp2_vol")
    assert_has_rows(
        weighted, [(9, 18, 162), (None, None, None), (2, 20, 40), (3, 12, 36)]
    )


def test_timeframe_availability_excludes_bar_at_lookback_boundary(run):
    plan = [("1m", "1 min", 60, 1, 1, 1), ("1D", "1 day", 86400, 1, 1, 5)]
    bars = [
        make_flat_bar("2025-04-01", 1, 1, "IDX"),
        make_flat_bar("2025-03-29", None, None, "IDX", "1D"),
    ]
    actual = run(
        quality.timeframe_availability,
        ohlc=bars,
        instruments=INSTRUMENT_PAIR,
        load_plan=plan,
    )
    assert_has_rows(
        actual, [("IDX", "1m", "1 min", 0, "FAILED"), ("IDX", "1D", "1 day", 1, "OK")]
    )


def test_top_movers_break_ties_by_code_point_and_average_all_eligible_bars(run):
    highs = {"a": 110, "Z": 110, "C": 130, "D": 105, "E": 105, "F": 100, "inverted": 99}
    bars = [
        ("2025-01-06", symbol, "1D", 100, high, 100, 100, 1)
        for symbol, high in highs.items()
    ]
    ranked = [(1, "C", 30), (2, "Z", 10), (3, "a", 10), (4, "D", 5), (5, "E", 5)]
    assert_has_rows(
        run(browsing.daily_top_movers, ohlc=bars),
        [("2025-01-06", *row, 6, 10) for row in ranked],
    )


def test_calendar_resampling_preserves_null_open_and_respects_period_boundaries(run):
    values = {
        "2024-02-29": (None, 5, 3, 4, 1),
        "2024-03-31": (4, 9, None, 8, None),
        "2024-04-01": (8, 8, 2, None, 5),
    }
    actual = run(
        browsing.resample_calendar,
        ohlc=[(ts, "AAA", "1D", *bar) for ts, bar in values.items()],
    )
    months = [("month", f"{ts[:8]}01", *bar, 1) for ts, bar in values.items()]
    quarters = [
        ("quarter", "2024-01-01", None, 9, 3, 8, 1, 2),
        ("quarter", "2024-04-01", 8, 8, 2, None, 5, 1),
    ]
    assert_has_rows(
        actual.drop("symbol"),
        [*months, *quarters, ("year", "2024-01-01", None, 9, 2, None, 6, 3)],
    )


def test_rolling_mean_requires_20_closes_and_volatility_requires_21(run):
    # Returns alternate between +100% and -50%, each 75 percentage points from the mean. The zero close is skipped.
    actual = run(
        series.rolling_volatility, ohlc=make_flat_bars([1, 2] * 10 + [0, 1])
    ).drop("symbol", "timeframe")
    warmup_rows = [(day(offset), None, None) for offset in range(19)]
    assert_has_rows(
        actual,
        [*warmup_rows, (day(19), 1.5, None), (day(21), 1.5, 75 * math.sqrt(20 / 19))],
    )


def test_volume_profile_counts_empty_slot_as_zero_session_share(run):
    volumes = {
        "2025-01-06 08:29": 10,
        "2025-01-06 08:30": 30,
        "2025-01-07 08:59": 5,
        "2025-01-07 07:59": 99,
    }
    profile = run(
        sessions.intraday_volume_profile,
        ohlc=[make_flat_bar(ts, None, volume) for ts, volume in volumes.items()],
    )
    assert_has_rows(
        profile,
        [("AAA", "09:00", 10, 1, 0.125, 0.125), ("AAA", "09:30", 35, 2, 0.875, 1)],
    )


def test_value_area_is_volume_weighted(run):
    volumes = {40: 10, 10: 13, 30: 60, 20: 17}
    bars = make_consecutive_bars(
        [(*[price] * 4, volume) for price, volume in volumes.items()],
        "AAA",
        "1m",
        SESSION_OPEN_TS,
    )
    assert_has_rows(
        run(sessions.approx_volume_price_levels, ohlc=bars),
        [("AAA", "2025-01-06", 100, 20, 30, 30)],
    )


def test_band_excursion_starts_beyond_margin_and_reverts_within_it(run):
    # Every typical price is 100, so both bands are too.
    offsets = [5, 0.001, 0.00101, 3, -0.00101, -0.001, 2]
    bars = make_consecutive_bars(
        [(100, 100, 100 - offset, 100 + offset, 1) for offset in offsets],
        timeframe="1m",
        start=SESSION_OPEN_TS,
    )
    times = [f"2025-01-06 08:0{minute}" for minute in range(7)]
    assert_has_rows(
        run(sessions.vwap_band_excursions, ohlc=bars).drop("symbol"),
        [
            (times[2], "above", times[3], 2, 103, times[4]),
            (times[4], "below", times[4], 1, 99.99899, times[5]),
            (times[6], "above", times[6], 1, 102, None),
        ],
    )


def test_reconciliation_lists_mismatched_columns_using_null_safe_equality(run):
    minute_bars = [
        (SESSION_OPEN_TS, "AAA", "1m", None, 5, 2, 3, 1),
        ("2025-01-06 08:05", "AAA", "1m", 3, 7, 3, 6, 2),
    ]
    stored = [
        (SESSION_OPEN_TS, "AAA", "5m", None, 5, 2, 3, 1),
        (SESSION_OPEN_TS, "AAA", "15m", 3, 7, 2, 6, None),
    ]
    unmatched = [
        make_flat_bar("2025-01-06 08:10", 1, 1, "AAA", "5m"),
        make_flat_bar("2025-01-06 08:05", 1, 1, "AAA", "1H"),
    ]
    actual = run(
        quality.timeframe_reconciliation, ohlc=minute_bars + stored + unmatched
    ).drop("symbol", "ts")
    assert_has_rows(actual, [("5m", 1, "", True), ("15m", 2, "open,volume", False)])


def test_missing_day_is_reported_only_within_history_when_two_peers_traded(run):
    days = {"A": [1, 4], "B": [0, 1, 2, 3, 4], "C": [0, 2, 4], "elsewhere": [3]}
    bars = [
        make_flat_bar(day(offset), None, None, symbol, "1D")
        for symbol, offsets in days.items()
        for offset in offsets
    ]
    instruments = [
        (symbol, "index", None, "Y" if symbol == "elsewhere" else "X")
        for symbol in days
    ]
    actual = run(quality.missing_trading_days, ohlc=bars, instruments=instruments)
    assert_has_rows(actual, [("A", day(2), "X", 2), ("C", day(1), "X", 2)])


def test_roll_audit_compares_latest_closes_of_overlapping_minutes(run):
    old_rows = [
        make_landed_row(1, day(offset), 100, "202503", seq=offset)
        for offset in range(3)
    ]
    new_rows = [
        make_landed_row(2, day(0), 999, "202506"),
        make_landed_row(3, day(0), 101, "202506"),
        make_landed_row(4, day(1), 96, "202506"),
    ]
    actual = run(
        futures.roll_overwrite_audit,
        landed_bars=[
            *old_rows,
            *new_rows,
            make_landed_row(5, day(2), math.nan, "202506"),
        ],
    )
    assert_has_rows(actual, [("FUT", "202503", "202506", 2, day(0), day(1), -1.5, 4)])


def test_basis_rolls_contract_at_local_midnight_after_the_20th(run):
    closes = {
        "2025-03-20 01:00": 107,
        "2025-03-20 22:59": 99,
        "2025-03-20 23:00": 120,
        "2025-03-21 09:00": None,
    }
    bars = [
        bar
        for ts, close in closes.items()
        for bar in (
            make_flat_bar(ts, 100, 0, "IDX"),
            make_flat_bar(ts, close, 0, "FUT"),
        )
    ]
    assert_has_rows(
        run(futures.futures_basis, ohlc=bars, instruments=INSTRUMENT_PAIR).drop(
            "symbol", "volume_symbol"
        ),
        [
            ("2025-03-20", "202503", 2, 3, -1, 7, -1),
            ("2025-03-21", "202506", 1, 20, 20, 20, 20),
        ],
    )


def test_setup_chart_bounds_are_inclusive(run):
    labels = [
        (1, "AAA", "1D", day(1), day(3)),
        (2, "AAA", "1D", day(2), day(2)),
        (3, "AAA", "1D", day(3), day(1)),
    ]
    actual = run(
        setups.setup_chart_bars,
        ohlc=make_flat_bars([1, 5, None, 3, 9]),
        setup_labels=labels,
    )
    assert_has_rows(
        actual.select("label_id", "bar_no", "close", "price_min", "price_max"),
        [
            (1, 1, 5, 3, 5),
            (1, 2, None, 3, 5),
            (1, 3, 3, 3, 5),
            (2, 1, None, None, None),
        ],
    )


def test_setup_outcome_horizon_is_ten_bars(run):
    bars = make_flat_bars([100, 0, 150, 80, *[100] * 7, 110, 500])
    label_ends = [
        (" w ", day(1)),
        ("M", day(11)),
        ("M", day(40)),
        ("W", None),
        ("none", day(1)),
    ]
    labels = [
        (label_id, "AAA", "1D", None, end, label)
        for label_id, (label, end) in enumerate(label_ends)
    ]
    assert_has_rows(
        run(setups.setup_outcomes, ohlc=bars, setup_labels=labels),
        [
            (0, "W", day(0), 100, 10, 10, 50, -20),
            (1, "M", day(11), 110, 1, *[39_000 / 110] * 3),
            (2, "M", day(12), 500, 0, None, None, None),
            (3, "W", None, None, 0, None, None, None),
        ],
    )


def test_double_bottom_lows_are_5_to_30_bars_apart_and_within_half_a_percent(run):
    def make_double_bottom(distance, second_low):
        lows = [110] * 3 + [100] + [110] * (distance - 1) + [second_low] + [110] * 3
        return make_consecutive_bars(
            [(low, 120, low, low, 1) for low in lows], f"{distance} {second_low}"
        )

    valid = [(5, 100), (30, 100), (9, 100.5), (9, 99.5)]
    invalid = [(4, 100), (31, 100), (9, 100.50001), (9, 99.49999)]
    actual = run(
        setups.double_top_bottom_scan,
        ohlc=[bar for case in valid + invalid for bar in make_double_bottom(*case)],
    )
    expected = [
        ("W", day(3), day(3 + distance), 100, second_low, distance, 120)
        for distance, second_low in valid
    ]
    assert_has_rows(actual.drop("symbol", "timeframe"), expected)


def test_as_of_query_includes_bar_landed_at_cutoff(run):
    on_time = {"landed_at": "2025-04-01 12:00"}
    late = {"landed_at": "2025-04-01 12:00:00.000001"}
    landed = [
        *[
            make_landed_row(1, day(0), 5, **on_time),
            make_landed_row(2, day(0), 6, **late),
        ],
        *[
            make_landed_row(3, day(1), 7, **on_time),
            make_landed_row(4, day(1), 7.000001, **late),
            make_landed_row(5, day(2), 8, **late),
        ],
    ]
    actual = run(loading.bars_as_known_at, landed_bars=landed).select(
        "close", "volume", "load_id", "revised_later"
    )
    assert_has_rows(actual, [(5, 1, 1, True), (7, 1, 3, False)])


def test_upsert_reports_action_for_each_bar(run):
    latest_prices = {0: None, 1: None, 3: 3}
    updates = [
        (10 + offset, "AAA", day(offset), *[price] * 4, 1, day(9))
        for offset, price in latest_prices.items()
    ]
    updates.append((1, "AAA", day(0), 9, 9, 9, 9, 9, day(9)))
    actual = run(
        storage.upsert_bars,
        ohlc=[
            make_flat_bar(day(0), None),
            make_flat_bar(day(1), 1),
            make_flat_bar(day(2), 2),
        ],
        bar_updates=updates,
    )
    expected = [
        (day(0), "unchanged"),
        (day(1), "updated"),
        (day(2), "unchanged"),
        (day(3), "inserted"),
    ]
    assert_has_rows(actual.select("ts", "action"), expected)


def test_upsert_resampled_replaces_identical_bars_and_keeps_unmatched_bars(run):
    bar_keys = [(0, "1H"), (0, "3H"), (1, "1H"), (2, "3H"), (2, "1h")]
    actual = run(
        storage.upsert_resampled,
        ohlc=[
            make_flat_bar(day(offset), 1, 1, "AAA", timeframe)
            for offset, timeframe in bar_keys
        ],
    )
    assert_has_rows(
        actual.select("ts", "action"),
        [(day(0), "replaced"), (day(1), "inserted"), (day(2), "kept")],
    )


def test_zero_volume_update_marks_vwap_row_outdated_and_recomputes_later_rows(run):
    tables = {
        "ohlc": make_flat_bars([10, 20, 60], "FUT", "1m", SESSION_OPEN_TS),
        "instruments": INSTRUMENT_PAIR,
    }
    actual = run(
        sessions.upsert_vwap,
        bar_updates=[(1, "FUT", "2025-01-06 08:01", *[20] * 4, 0, day(999))],
        **tables,
    )
    assert_has_rows(
        actual.select("vwap", "outdated"), [(10, False), (15, True), (35, False)]
    )


def test_repair_resamples_repaired_minute_bars_and_backs_up_originals(run, tmp_path):
    bars = [
        bar
        for symbol in ("IDX", "FUT")
        for bar in make_flat_bars([None, 2, 9, 1, 4], symbol, "1m", SESSION_OPEN_TS)
    ]
    bars += [
        make_flat_bar(SESSION_OPEN_TS, 0, 1, symbol, "5m") for symbol in ("IDX", "FUT")
    ]
    landed = [
        make_landed_row(n, SESSION_OPEN_TS, price, symbol=name)
        for name in ("IDX", "FUT")
        for n, price in enumerate([8, 3, -1])
    ]
    actual = run(
        storage.repair_stored_bars,
        tmp_path,
        ohlc=bars,
        landed_bars=landed,
        instruments=INSTRUMENT_PAIR,
    )
    assert_has_rows(
        actual.filter("outcome != 'sound'").drop("ts"),
        [
            *[
                ("IDX", "1m", 3, 3, 3, 3, 1, "landed"),
                ("IDX", "5m", 3, 9, 1, 4, 5, "minutes"),
            ],
            *[
                ("FUT", "1m", None, None, None, None, 1, "unrepaired"),
                ("FUT", "5m", 0, 0, 0, 0, 1, "unrepaired"),
            ],
        ],
    )
    for backup_path, symbol in zip(
        sorted((tmp_path / "ohlc_repairs").iterdir()), ("IDX", "FUT"), strict=True
    ):
        backup_rows = pq.read_table(
            backup_path, columns=["symbol", "close"]
        ).to_pylist()
        assert {tuple(row.values()) for row in backup_rows} == {
            (symbol, None),
            (symbol, 0),
        }


def test_walk_forward_trades_each_month_with_best_prior_rule(run):
    # AAA closes rise by 1 a day. Rules with a 30-bar window go long after 30 January and so earn 1 in January.
    # FALLS starts on 10 January, so no rule earns anything that month and the first rule goes short after 8 February.
    bars = make_flat_bars(range(1, 41)) + make_flat_bars(
        range(99, 66, -1), "FALLS", start="2024-01-10"
    )
    bars += [
        make_flat_bar(ts, 1, 1, "RARE", "1D")
        for ts in ("2023-01-31", "2023-07-01", "2024-02-01")
    ]
    assert_has_rows(
        run(series.walk_forward_backtest, ohlc=bars).drop("timeframe"),
        [
            ("AAA", "2024-02-01", 5, 30, 1, 9, 0, 9),
            ("FALLS", "2024-02-01", 5, 30, 0, 3, 1, -11),
            ("RARE", "2023-07-01", 5, 30, 0, 0, 0, 0),
        ],
    )
