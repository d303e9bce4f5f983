"""Query and maintenance API for the bar and VWAP tables stored under one directory."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from barwright.functions.clock import (
    BERLIN_TRADING_HOURS,
    Instant,
    TradingHours,
    from_micros,
    to_instant,
)
from barwright.operators import charts, coverage, moves, returns, selection
from barwright.operators.resample import THREE_HOURS, Rollup, resample
from barwright.operators.selection import Names
from barwright.plans import reports, upkeep
from barwright.plans.loads import Loader
from barwright.sources.folders import Location
from barwright.sources.sql import run_sql
from barwright.sources.tables import BarTable, VwapTable

# Maps each symbol to the volume symbol its VWAP is computed from, as a two-column DataFrame or a mapping.
SymbolPairs = DataFrame | Mapping[str, str]


class BarStore:
    """Entry point for the ``ohlc`` and ``vwap`` tables in ``folder``.

    Queries prune partitions by symbol, timeframe and time range. ``symbols`` accepts one symbol, several,
    or ``None`` for all, and ``as_of`` overrides the current time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = Location(spark, str(folder))
        self.spark = spark
        self.bars = BarTable(spark, (root / "ohlc").path)
        self.vwap = VwapTable(spark, (root / "vwap").path)

    def loader(self, landing_folder: str, after_load_id: int | None = None) -> Loader:
        """Create a loader that ingests all loads in a landing folder, or only those after ``after_load_id``."""
        return Loader(
            self.spark,
            landing_folder,
            self.bars.location.path,
            after_load_id=after_load_id,
        )

    def recent_bars(
        self,
        symbols: Names = None,
        timeframe: str = "1H",
        days: float = 30,
        as_of: Instant | None = None,
    ) -> DataFrame:
        """Return the last ``days`` days of bars for one timeframe, ordered by time."""
        now = to_instant(as_of)
        return selection.recent_bars(
            self._since(symbols, timeframe, days, now), None, timeframe, days, now
        )

    def all_timeframes(
        self, symbols: Names = None, days: float = 7, as_of: Instant | None = None
    ) -> DataFrame:
        """Return the last ``days`` days of bars for all timeframes, ordered by time."""
        now = to_instant(as_of)
        return selection.all_timeframes(
            self._since(symbols, None, days, now), days=days, as_of=now
        )

    def bars_between(
        self, start: Instant, end: Instant, symbols: Names = None, timeframe: str = "1H"
    ) -> DataFrame:
        """Return the bars from ``start`` to ``end`` inclusive, ordered by time."""
        return selection.bars_between(
            self.bars.series(symbols, timeframe, start, end),
            start,
            end,
            None,
            timeframe,
        )

    def candles(
        self,
        symbols: Names = None,
        timeframe: str = "1D",
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Return chart-ready candles from ``start`` to ``end`` inclusive."""
        return charts.candles(self.bars.series(symbols, timeframe, start, end))

    def daily_returns(
        self, symbols: Names = None, days: float = 30, as_of: Instant | None = None
    ) -> DataFrame:
        """Compute daily returns (in percent) and cumulative returns (as fractions) over the last ``days`` days."""
        now = to_instant(as_of)
        return returns.daily_returns(
            self._since(symbols, "1D", days, now), days=days, as_of=now
        )

    def data_coverage(self, symbols: Names = None) -> DataFrame:
        """Return the time range and bar count of each series."""
        return coverage.data_coverage(self.bars.series(symbols))

    def largest_moves(
        self, symbols: Names = None, timeframe: str = "1H", count: int = 10
    ) -> DataFrame:
        """Return each symbol's top ``count`` bars by high-low range over its full history."""
        return moves.largest_moves(
            self.bars.series(symbols, timeframe), timeframe=timeframe, count=count
        )

    def latest_timestamp(self, symbol: str, timeframe: str) -> datetime | None:
        """Return the UTC timestamp of the latest bar in a series, or ``None`` if it has no bars."""
        micros = (
            self.bars.series(symbol, timeframe).agg(F.max(unix_micros("ts"))).first()[0]
        )
        return None if micros is None else from_micros(micros)

    def market_overview(
        self, symbols: Names = None, as_of: Instant | None = None
    ) -> DataFrame:
        """Summarize coverage, latest hourly bars and largest hourly moves per symbol."""
        return reports.market_overview(self.bars.series(symbols), as_of=as_of)

    def quality_report(
        self, symbols: Names = None, days: float = 730, as_of: Instant | None = None
    ) -> reports.QualityReport:
        """Report missing values, invalid prices and extreme moves in the last ``days`` days of daily bars."""
        now = to_instant(as_of)
        return reports.build_daily_quality_report(
            self._since(symbols, "1D", days, now), days=days, as_of=now
        )

    def sql(self, statement: str, parameters: Sequence | Mapping = ()) -> DataFrame:
        """Run SQL against ``ohlc`` and ``vwap``, binding ``parameters`` to ``?`` or ``:name`` placeholders."""
        tables = {"ohlc": self.bars, "vwap": self.vwap}
        existing_tables = {
            name: table.read() for name, table in tables.items() if table.exists()
        }
        return run_sql(self.spark, statement, parameters, **existing_tables)

    def resample(self, rollup: Rollup = THREE_HOURS, symbols: Names = None) -> int:
        """Resample the stored bars to another timeframe, upsert the result and return its row count."""
        return self.bars.upsert(
            resample(self.bars.series(symbols, rollup.source), rollup)
        ).count

    def backfill_vwap(
        self, pairs: SymbolPairs, hours: TradingHours = BERLIN_TRADING_HOURS
    ) -> upkeep.Backfill:
        """Backfill each symbol's VWAP from all stored minute bars of its paired volume symbol."""
        volume_symbols = (
            None if isinstance(pairs, DataFrame) else sorted(set(pairs.values()))
        )
        return upkeep.backfill_vwap(
            self.vwap,
            self.bars.series(volume_symbols, "1m"),
            self._as_table(pairs),
            hours,
        )

    def apply_updates(
        self,
        updates: DataFrame,
        pairs: SymbolPairs | None = None,
        hours: TradingHours = BERLIN_TRADING_HOURS,
    ) -> int:
        """Upsert the latest version of each minute bar in a batch of feed messages and return the bar count.

        If ``pairs`` is given, also refresh the VWAP of the affected sessions.
        """
        upsert_result = upkeep.upsert_updates(self.bars, updates)
        if pairs is not None:
            upkeep.refresh_vwap(
                self.vwap,
                self.bars.series(timeframes="1m"),
                upsert_result.rows,
                self._as_table(pairs),
                hours,
            )
        return upsert_result.count

    def compact(self, age_days: float = 7, as_of: Instant | None = None) -> list[str]:
        """Compact the partitions that hold only bars older than ``age_days``, and return their names."""
        return upkeep.compact_aged_partitions(self.bars, age_days, as_of)

    def _since(
        self, symbols: Names, timeframe: str | None, days: float, now: datetime
    ) -> DataFrame:
        return self.bars.series(symbols, timeframe, start=now - timedelta(days=days))

    def _as_table(self, pairs: SymbolPairs) -> DataFrame:
        if isinstance(pairs, DataFrame):
            return pairs
        return self.spark.createDataFrame(
            list(pairs.items()), "symbol string, volume_symbol string"
        )
