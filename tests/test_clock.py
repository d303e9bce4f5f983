"""Tests for timestamps, time buckets, trading hours and contract months in a non-UTC session time zone."""

from datetime import UTC, date, datetime, timedelta

import pytest

from barwright.functions.clock import (
    BERLIN_TRADING_HOURS,
    TradingHours,
    front_month,
    time_bucket,
    to_instant,
)
from tests.support import assert_has_rows, make_df

pytestmark = pytest.mark.usefixtures("finely_split")


@pytest.mark.parametrize(
    "value",
    [
        "2024-03-01",
        "2024-03-01 01:00+01:00",
        date(2024, 3, 1),
        datetime(2024, 3, 1, tzinfo=UTC),
    ],
)
def test_to_instant_converts_to_utc(value):
    assert to_instant(value).isoformat() == "2024-03-01T00:00:00+00:00"


def test_to_instant_returns_current_time_for_none():
    assert abs(to_instant(None) - datetime.now(UTC)) < timedelta(minutes=1)


@pytest.mark.parametrize(
    ("width", "ts", "start"),
    [
        ("3 hours", "2024-01-02 08:59:59.999999", "2024-01-02 06:00"),
        ("3 hours", "2024-01-02 09:00", "2024-01-02 09:00"),
        ("5 hours", "2000-01-02 23:00", "2000-01-02 19:00"),
        ("7 days", "2024-01-07 23:00", "2024-01-01"),
        (timedelta(minutes=30), "1969-12-31 23:59:59.5", "1969-12-31 23:30"),
        ("month", "2024-03-01 00:30", "2024-03-01"),
        ("Quarter", "1999-12-31 23:30", "1999-10-01"),
        ("2 years", "2025-06-01", "2024-01-01"),
    ],
)
def test_time_bucket_returns_bucket_start(spark, width, ts, start):
    assert_has_rows(
        make_df(spark, "ts timestamp", [(ts,)]).select(
            time_bucket("ts", width).alias("start")
        ),
        [(start,)],
    )


@pytest.mark.parametrize(
    "width", ["soon", "0 hours", "0 months", "1.5 hours", timedelta(seconds=-1)]
)
def test_time_bucket_rejects_invalid_width(width):
    with pytest.raises(ValueError, match="bucket width"):
        time_bucket("ts", width)


def test_trading_hours_follow_daylight_saving(spark):
    expected = [
        ("2024-03-29 07:59", "2024-03-29", 8, False),
        ("2024-03-29 08:00", "2024-03-29", 9, True),
        ("2024-03-31 06:59", "2024-03-31", 8, False),
        ("2024-03-31 07:00", "2024-03-31", 9, True),
        ("2024-10-27 07:00", "2024-10-27", 8, False),
        ("2024-10-27 08:00", "2024-10-27", 9, True),
        ("2024-01-02 22:59:59.999999", "2024-01-02", 23, True),
        ("2024-01-02 23:00", "2024-01-03", 0, False),
    ]
    columns = {
        "day": BERLIN_TRADING_HOURS.date(),
        "hour": BERLIN_TRADING_HOURS.hour(),
        "is_open": BERLIN_TRADING_HOURS.is_open(),
    }
    assert_has_rows(
        make_df(spark, "ts timestamp", expected).withColumns(columns), expected
    )


def test_trading_hours_support_custom_time_zone_and_opening_hour(spark):
    tokyo_hours = TradingHours("Asia/Tokyo", opening_hour=8)
    expected = [
        ("2024-01-02 22:59", "2024-01-03", False),
        ("2024-01-02 23:00", "2024-01-03", True),
    ]
    columns = {"day": tokyo_hours.date(), "is_open": tokyo_hours.is_open()}
    assert_has_rows(
        make_df(spark, "ts timestamp", expected).withColumns(columns), expected
    )


def test_front_month_rolls_over_after_20th_of_contract_month(spark):
    cutoff_dates = [
        date(year, month, 20) for year in range(2020, 2029) for month in (3, 6, 9, 12)
    ]
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(8 * 366)]
    expected = [
        (day, f"{min(cutoff for cutoff in cutoff_dates if cutoff >= day):%Y%m}")
        for day in days
    ]
    assert_has_rows(
        make_df(spark, "day date", expected).withColumn("month", front_month("day")),
        expected,
    )
