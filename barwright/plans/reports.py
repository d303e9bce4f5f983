"""Data quality and market overview reports on the bar table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number

from barwright.functions.clock import Instant, is_within_lookback
from barwright.functions.prices import range_pct
from barwright.operators.coverage import data_coverage
from barwright.operators.moves import largest_moves
from barwright.operators.quality import invalid_bars, summarize_quality
from barwright.operators.selection import Names, last_bars, select_series
from barwright.sources.folders import new_run_path


@dataclass(frozen=True)
class QualityReport:
    """A data quality summary per symbol, with detail rows for invalid bars and the largest moves."""

    summary: DataFrame
    invalid_bars: DataFrame
    largest_moves: DataFrame

    def save_details(self, output_dir: str) -> str:
        """Write the invalid bars and largest moves to a new run directory under ``output_dir``, and return its path."""
        run_path = new_run_path(output_dir, "quality")
        self.invalid_bars.write.parquet(f"{run_path}/invalid_bars")
        self.largest_moves.write.parquet(f"{run_path}/largest_moves")
        return run_path


def build_daily_quality_report(
    bars: DataFrame,
    symbols: Names = None,
    days: float = 730,
    as_of: Instant | None = None,
) -> QualityReport:
    """Check daily bars in the lookback period for missing values, invalid prices and extreme moves."""
    daily = select_series(bars, symbols, "1D").filter(is_within_lookback(days, as_of))
    return QualityReport(
        summarize_quality(daily).drop("timeframe"),
        invalid_bars(daily),
        largest_moves(daily, timeframe="1D"),
    )


def market_overview(
    bars: DataFrame, symbols: Names = None, as_of: Instant | None = None, rows: int = 5
) -> DataFrame:
    """Build an overview with three sections per symbol, with each section's rows numbered by ``row_no``.

    ``coverage`` has one row per timeframe, ``recent`` has the latest hourly bars of the last day, and ``move``
    has the hourly bars with the largest range on record. Columns that do not apply to a section are null.
    """
    selected = select_series(bars, symbols)
    hourly = select_series(selected, timeframes="1H")
    timeframe_row_no = row_number().over(
        Window.partitionBy("symbol").orderBy("timeframe")
    )
    coverage = (
        data_coverage(selected)
        .withColumnRenamed("latest", "ts")
        .withColumn("row_no", timeframe_row_no)
    )
    recent = last_bars(hourly.filter(is_within_lookback(1, as_of)), rows).withColumn(
        "range_pct", range_pct()
    )
    moves = largest_moves(hourly, count=rows).withColumnRenamed("move_rank", "row_no")
    return (
        coverage.withColumn("section", lit("coverage"))
        .unionByName(
            recent.withColumn("section", lit("recent")), allowMissingColumns=True
        )
        .unionByName(
            moves.withColumns({"section": lit("move"), "timeframe": lit("1H")}),
            allowMissingColumns=True,
        )
        .select(
            "symbol",
            "section",
            "row_no",
            "timeframe",
            "ts",
            "earliest",
            "bar_count",
            "close",
            "range_pct",
        )
    )
