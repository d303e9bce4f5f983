"""Tests for loading landed pages into the bar table. All loads and invalid rows are synthetic."""

import math

import pytest

from barwright import schemas
from barwright.operators import audit, futures, landing, revisions
from barwright.queries import loading, sessions
from barwright.queries import futures as futures_queries
from barwright.schemas import SERIES_KEY
from barwright.session import HOT_KEY_ROWS, overridden
from barwright.sources.dataset import Dataset
from barwright.sources.tables import RejectedBarTable
from barwright.timeframes import DEFAULT_PLAN
from tests.awkward_tables import write_tables
from tests.support import assert_has_rows, make_flat_bars, make_df, collect_tuples

INSTRUMENTS = [
    ("IDX", "index", "IDX", "X", "EUR", None, "FUT"),
    ("OTHER", "index"),
    ("FUT", "future"),
]
PLAN = [
    ("1m", "1 min", 60, 30, 3, 1),
    ("5m", "5 mins", 300, 56, 7, 1),
    ("1H", "1 hour", 3600, 1461, 1, 1),
]
SEED_BARS = [
    ("2025-04-01 09:00", "IDX", "1H", 1, 1, 1, 1, 1),
    ("2025-04-01 09:00", "UNLISTED", "1H", 1, 1, 1, 1, 1),
]


def landed(load_id, page, seq, time_of_day, close, **overrides):
    """Build a landed bar record dated 1 April 2025."""
    keys = {
        "load_id": load_id,
        "symbol": "IDX",
        "timeframe": "1m",
        "page": page,
        "seq": seq,
    }
    values = dict.fromkeys(schemas.PRICE_COLUMNS, close) | {"volume": 1}
    return (
        keys
        | values
        | {"bar_time": f"2025-04-01 {time_of_day}", "landed_at": "2025-04-01 18:00"}
        | overrides
    )


DELIVERIES = [
    landed(1, 0, 0, "09:00", 10),
    landed(1, 0, 1, "09:01", math.nan),
    landed(1, 0, 0, "09:00", 20, timeframe="5m"),
    landed(1, 0, 0, "10:00", 30, timeframe="1H"),
    landed(2, 0, 0, "09:00", 40, symbol="OTHER"),
    landed(3, 0, 0, "09:00", 50, symbol="FUT", contract_month="202506"),
    landed(4, 0, 0, "09:00", 60, symbol="FUT", contract_month="202503"),
]


def test_load_ignores_pages_after_first_empty_page_or_error(spark):
    pages_by_load = {1: [0, 1, 2, 3], 2: [0, 2], 3: [1, 2], 4: [0, 1], 5: [-1, 0]}
    rows = [
        landed(load, page, 0, f"0{load}:{page + 30}", 1)
        for load, pages in pages_by_load.items()
        for page in pages
    ]
    requests = [
        (1, 4, "IDX", "1m", 2, None, "error"),
        (2, 1, "IDX", "1m", 0, None, "timeout"),
    ]
    usable_pages = landing.UsablePages(
        make_df(spark, schemas.LANDED_BARS, rows),
        make_df(spark, schemas.FETCH_REQUESTS, requests),
        {"1m": 3},
    )
    assert_has_rows(
        usable_pages.winning_bars().select("load_id", "page"),
        [(1, 0), (1, 1), (1, 2), (2, 0), (5, 0)],
    )


def test_deduplication_keeps_latest_valid_row_and_rounds_half_up(spark):
    rows = [
        landed(1, 0, 5, "09:00", 1),
        landed(1, 1, 0, "09:00", 1.000005, volume=2.9),
        landed(2, 0, 0, "09:00", math.inf),
        landed(1, 2, 0, "09:01", 1),
        landed(2, 0, 1, "09:01", -2.999995, volume=-2.9),
    ]
    deduplicated_df = landing.winning_bars(make_df(spark, schemas.LANDED_BARS, rows))
    assert_has_rows(deduplicated_df.select("close", "volume"), [(1.00001, 2), (-3, -2)])


def test_rejected_rows_are_quarantined_once_with_raw_values_and_first_reason(
    spark, tmp_path
):
    rows = [
        landed(1, 0, 0, "09:00", 1.1234567, symbol="idx ", timeframe="1h"),
        landed(1, 0, 1, "09:00", 2, timeframe="1h", bar_time=None),
        landed(1, 0, 2, "09:00", 3, bar_time=None, low=None),
        landed(1, 0, 3, "09:00", 4, low=None, high=math.nan),
        landed(1, 0, 4, "09:00", 5, high=math.nan, volume=1e13),
        landed(1, 0, 5, "09:00", -1e13),
        landed(1, 0, 6, "09:00", 9_999_999_999_999.998, high=-1),
    ]
    input_dir = write_tables(
        tmp_path / "in", landed_bars=rows * 2, instruments=INSTRUMENTS, load_plan=PLAN
    )
    assert loading.normalize_bars(spark, input_dir, tmp_path).count() == len(rows)
    reasons = [
        "unknown_symbol",
        "unknown_timeframe",
        "no_time",
        "null_value",
        "not_finite",
        "too_large",
    ]
    assert_has_rows(
        RejectedBarTable(spark, tmp_path / "rejected")
        .read()
        .select("close", "reject_reason"),
        [
            (row["close"], reason)
            for row, reason in zip(rows[:-1], reasons, strict=True)
        ],
    )


def test_unsupported_symbols_are_rejected_and_reported(spark, tmp_path):
    bars = [*SEED_BARS, *make_flat_bars([1, 2], "OPT")]
    input_dir = write_tables(
        tmp_path / "in", ohlc=bars, instruments=[*INSTRUMENTS, ("OPT", "option")]
    )
    assert collect_tuples(
        futures_queries.resolve_contracts(spark, input_dir, tmp_path), "symbol"
    ) == [("IDX",)]
    assert_has_rows(
        spark.read.parquet(str(tmp_path / "unsupported_symbols-*")),
        [("UNLISTED", 1), ("OPT", 2)],
    )


def test_missing_load_plan_falls_back_to_default(spark, tmp_path):
    assert Dataset(spark, tmp_path).load_plan == DEFAULT_PLAN


def test_load_audit_classifies_every_outcome(spark):
    pages_by_load = {1: [0, 0, 1], 2: [0, 2], 4: [0], 5: [1], 6: [2**31 - 1]}
    rows = [
        landed(load_id, page, 0, "09:00", 1)
        for load_id, pages in pages_by_load.items()
        for page in pages
    ]
    statuses = [(3, "ok"), (4, None), (5, None), (5, "error")]
    requests = [
        (n, load_id, "IDX", "1m", 0, None, status)
        for n, (load_id, status) in enumerate(statuses)
    ]
    audit_df = audit.load_audit(
        make_df(spark, schemas.LANDED_BARS, rows),
        make_df(spark, schemas.FETCH_REQUESTS, requests),
    )
    assert_has_rows(
        audit_df.select("load_id", "repeated_rows", "first_empty_page", "outcome"),
        [
            *[(1, 1, 2, "ok"), (2, 0, 1, "gap"), (3, 0, 0, "empty")],
            *[(4, 0, 1, "interrupted"), (5, 0, 0, "failed"), (6, 0, 0, "gap")],
        ],
    )


@pytest.mark.parametrize("hot_key_rows", [2, 1_000])
def test_reverting_to_earlier_values_creates_new_version(spark, hot_key_rows):
    closes = [1, 1.000001, 2, math.nan, 2, 2, 1]
    rows = [
        landed(load_id, 0, 0, "09:00", close) for load_id, close in enumerate(closes)
    ]
    with overridden(spark, {HOT_KEY_ROWS.name: hot_key_rows}):
        history = revisions.build_revision_history(
            make_df(spark, schemas.LANDED_BARS, rows * 2)
        )
    assert_has_rows(
        history.select(
            "version_no", "close", "deliveries", "from_load_id", "to_load_id"
        ),
        [(1, 1, 2, 0, 2), (2, 2, 3, 2, 6), (3, 1, 1, 6, None)],
    )


def test_continuous_futures_are_back_adjusted_at_last_common_timestamp(spark):
    quotes = [
        ("202412", "2024-12-20 10:00", 90),
        ("202503", "2025-03-20 09:00", 100),
        ("202503", "2025-03-20 10:00", 101),
        ("202506", "2024-12-20 10:00", 99),
        ("202506", "2025-03-20 09:00", 107),
        ("202506", "2025-03-20 10:00", 106),
        ("202506", "2025-03-21 00:00", 108),
    ]
    rows = [
        landed(1, 0, seq, None, close, contract_month=month, bar_time=ts)
        for seq, (month, ts, close) in enumerate(quotes)
    ]
    continuous_df = futures.continuous_futures(
        make_df(spark, schemas.LANDED_BARS, rows)
    )
    assert_has_rows(
        continuous_df.select("close", "adjusted_close"),
        [(90, 95), (100, 105), (101, 106), (108, 108)],
    )
