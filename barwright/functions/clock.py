"""Instants, buckets, trading hours and contract months.

Nothing here depends on the session's time zone: calendar arithmetic starts from epoch seconds.
"""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    quarter,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

Instant = datetime | date | str
BucketWidth = timedelta | str

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROSECOND = timedelta(microseconds=1)

# No local date lasts longer, even when the clocks go back.
MAX_SESSION_DURATION = timedelta(hours=26)

# Fixed-width buckets are aligned to this Monday, so that weekly bars start on Mondays.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_BUCKET_WIDTH_PATTERN = re.compile(
    r"\s*(\d+)?\s*(second|minute|hour|day|week|month|quarter|year)s?\s*", re.IGNORECASE
)


def to_instant(value: Instant | None) -> datetime:
    """Read a point in time. ``None`` is now, a bare date is midnight and a missing zone is UTC."""
    if value is None:
        return datetime.now(UTC)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """The instant that lies a number of microseconds after the start of 1970."""
    return datetime(1970, 1, 1, tzinfo=UTC) + micros * MICROSECOND


def is_within_lookback(days: float, as_of: Instant | None = None) -> Column:
    """Whether ``ts`` is strictly later than ``days`` before ``as_of``. There is no upper bound."""
    return col("ts") > lit(to_instant(as_of) - timedelta(days=days))


def is_within_time_range(
    first: int | None, last: int | None, margin: timedelta = timedelta(0)
) -> Column:
    """Whether ``ts`` is within ``margin`` of a span given in microseconds since 1970. No span holds nothing."""
    if first is None or last is None:
        return lit(False)
    reach = margin // MICROSECOND
    return col("ts").between(
        timestamp_micros(lit(first - reach)), timestamp_micros(lit(last + reach))
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a date begins in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def time_bucket(ts: Column | str, width: BucketWidth) -> Column:
    """The start of the UTC bucket that holds ``ts``.

    ``width`` is a ``timedelta`` or text such as ``"3 hours"``, ``"7 days"`` or ``"quarter"``.
    """
    if isinstance(width, timedelta):
        return _fixed_bucket(ts, width)
    match = _BUCKET_WIDTH_PATTERN.fullmatch(width)
    if match is None:
        raise ValueError(
            f"Cannot read the bucket width {width!r}; write it like '3 hours' or '1 month'"
        )
    count, unit = int(match[1] or 1), match[2].lower()
    if unit in MONTHS_PER_UNIT:
        return _calendar_bucket(ts, count * MONTHS_PER_UNIT[unit])
    return _fixed_bucket(ts, timedelta(**{f"{unit}s": count}))


def _fixed_bucket(ts: Column | str, width: timedelta) -> Column:
    if width <= timedelta(0):
        raise ValueError("A bucket width must be positive")
    micros = unix_micros(ts)
    since_origin = micros - unix_micros(lit(BUCKET_ORIGIN))
    return timestamp_micros(micros - pmod(since_origin, lit(width // MICROSECOND)))


def _calendar_bucket(ts: Column | str, months: int) -> Column:
    if months <= 0:
        raise ValueError("A bucket width must be positive")
    day = utc_date(ts)
    since_origin = (year(day) - BUCKET_ORIGIN.year) * 12 + month(day) - 1
    return utc_midnight(
        add_months(trunc(day, "month"), -pmod(since_origin, lit(months)))
    )


def front_month(day: Column | str, roll_day: int = 20) -> Column:
    """The quarterly futures contract in front on a date, as ``yyyyMM``.

    A March, June, September or December contract stays in front up to and including ``roll_day``.
    """
    in_contract_quarter = add_months(date_sub(day, roll_day), 1)
    code = year(in_contract_quarter) * 100 + quarter(in_contract_quarter) * 3
    return lpad(code.cast("string"), 6, "0")


@dataclass(frozen=True)
class TradingHours:
    """A session is a local calendar date from ``opening_hour`` until midnight, daylight saving included."""

    zone: str = "Europe/Berlin"
    opening_hour: int = 9

    def date(self, ts: Column | str = "ts") -> Column:
        """The local calendar date."""
        return utc_date(from_utc_timestamp(ts, self.zone))

    def minute_of_day(self, ts: Column | str = "ts") -> Column:
        """Minutes past midnight on the local clock."""
        seconds = pmod(
            unix_seconds(from_utc_timestamp(ts, self.zone)), lit(SECONDS_PER_DAY)
        )
        return (seconds / 60).cast("int")

    def hour(self, ts: Column | str = "ts") -> Column:
        """The hour on the local clock."""
        return (self.minute_of_day(ts) / 60).cast("int")

    def is_open(self, ts: Column | str = "ts") -> Column:
        """Whether the day's session has begun."""
        return self.hour(ts) >= self.opening_hour


BERLIN_TRADING_HOURS = TradingHours()
