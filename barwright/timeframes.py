"""Timeframe labels, bar durations and load plans."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, when

from barwright.schemas import LOAD_PLAN

# Bar duration in seconds for each known timeframe label. Unknown labels are passed through unchanged.
BAR_SECONDS = {
    "1m": 60,
    "5m": 300,
    "15m": 900,
    "30m": 1_800,
    "1H": 3_600,
    "3H": 10_800,
    "5H": 18_000,
    "1D": 86_400,
    "1W": 604_800,
}


@dataclass(frozen=True)
class FetchSpec:
    """Fetch settings for one timeframe: at most ``n_pages`` pages of ``page_days`` days each."""

    timeframe: str
    bar_size: str
    bar_seconds: int
    page_days: int
    n_pages: int
    probe_days: int


LoadPlan = Sequence[FetchSpec]

# Used unless the landing folder provides its own plan: three months of 1-minute bars, one year of
# 5-minute bars, two years of 15-minute bars, four years of hourly bars and five years of daily bars.
DEFAULT_PLAN: LoadPlan = (
    FetchSpec("1m", "1 min", 60, page_days=30, n_pages=3, probe_days=1),
    FetchSpec("5m", "5 mins", 300, page_days=56, n_pages=7, probe_days=1),
    FetchSpec("15m", "15 mins", 900, page_days=112, n_pages=7, probe_days=1),
    FetchSpec("1H", "1 hour", 3_600, page_days=1461, n_pages=1, probe_days=1),
    FetchSpec("1D", "1 day", 86_400, page_days=1826, n_pages=1, probe_days=5),
)


def lookup_by_timeframe(
    values: Mapping[str, object], otherwise: object = None
) -> Column:
    """Build a CASE expression that maps a row's timeframe to its value, defaulting to ``otherwise``."""
    timeframe = col("timeframe")
    case_expr = when(lit(False), otherwise)
    for label, value in values.items():
        case_expr = case_expr.when(timeframe == label, value)
    return case_expr.otherwise(otherwise)


def explode_load_plan(plan: LoadPlan) -> Column:
    """Build a generator expression that emits one row per plan entry, with the entry's fields as columns."""
    entries = [
        struct(*(lit(value).alias(name) for name, value in asdict(spec).items()))
        for spec in plan
    ]
    return inline(array(*entries).cast(f"array<struct<{LOAD_PLAN}>>"))
