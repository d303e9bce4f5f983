"""Queries for manually labelled chart setups and automatic setup detection."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import setups
from barwright.queries import report, resolve_work_dir
from barwright.sources.dataset import Dataset
from barwright.sources.labels_csv import export_labels, read_labels


def export_labels_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all labels to CSV and read them back."""
    labels = Dataset(spark, data_dir).setup_labels
    output_dir = resolve_work_dir(spark, work_dir)
    exported_count = export_labels(labels, f"{output_dir}/labels")
    report(spark, output_dir, "export_labels", labels=exported_count)
    return read_labels(spark, f"{output_dir}/labels") if exported_count else labels


def setup_chart_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars needed to chart each labelled setup."""
    data = Dataset(spark, data_dir)
    return setups.get_setup_chart_bars(data.setup_labels, data.ohlc)


def setup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price movement over the 10 bars after each labelled W or M setup."""
    data = Dataset(spark, data_dir)
    return setups.compute_setup_outcomes(data.setup_labels, data.ohlc)


def double_top_bottom_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all hourly and daily bars for double bottom (W) and double top (M) patterns."""
    return setups.scan_double_extremes(Dataset(spark, data_dir).ohlc)
