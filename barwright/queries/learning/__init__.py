"""Model training and inference on bar data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.functions.clock import Instant, to_instant
from barwright.models import anomalies, motifs, similarity, volatility
from barwright.models.classifier import SetupClassifier, labelled_examples
from barwright.models.range_forecast import RangeModel, build_forecast_examples
from barwright.models.regimes import RegimeModel, build_daily_features
from barwright.models.shapes import price_shapes
from barwright.operators.joins import lookup_join
from barwright.queries import report, resolve_work_dir
from barwright.schemas import SERIES_KEY
from barwright.session import checkpoint
from barwright.sources.dataset import Dataset, create_empty_df

log = logging.getLogger(__name__)


def similar_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar price windows in other symbols for each labelled W or M setup."""
    data = Dataset(spark, data_dir)
    return similarity.similar_setups(data.setup_labels, data.ohlc)


def setup_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_before: Instant = "2025-02-01",
) -> DataFrame:
    """Classify each hourly and daily window as W, M or NONE, and save the model and its holdout accuracy."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    labelled_series = lookup_join(
        data.ohlc,
        data.setup_labels.select(*SERIES_KEY).distinct(),
        SERIES_KEY,
        "left_semi",
    )
    examples = checkpoint(
        labelled_examples(data.setup_labels, price_shapes(labelled_series))
    )
    is_train = col("ts") < to_instant(train_before)
    model = SetupClassifier.fit(examples.filter(is_train))
    model.save(spark, f"{output_dir}/setup_classifier.json")
    report(
        spark,
        output_dir,
        "setup_classifier",
        later_accuracy=model.accuracy(examples.filter(~is_train)),
    )
    return model.predict(price_shapes(data.ohlc)).drop("shape")


def range_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_before: Instant = "2025-01-01",
) -> DataFrame:
    """Return predicted and actual daily ranges for the holdout period, and save the model and its RMSE."""
    examples = checkpoint(build_forecast_examples(Dataset(spark, data_dir).ohlc))
    is_train = col("ts") < to_instant(train_before)
    model = RangeModel.fit(examples.filter(is_train))
    if model is None:
        log.warning("The days before %s do not determine a range model", train_before)
        return create_empty_df(
            spark,
            "symbol string, ts timestamp, range_pct double, predicted_range_pct double",
        )
    holdout_df = examples.filter(~is_train)
    output_dir = resolve_work_dir(spark, work_dir)
    model.save(spark, f"{output_dir}/range_model.json")
    report(
        spark,
        output_dir,
        "range_forecast",
        later_log_range_rmse=model.error(holdout_df),
    )
    return model.predict(holdout_df).select(
        "symbol", "ts", "range_pct", "predicted_range_pct"
    )


def trading_day_regimes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster trading days into six regimes by candle shape and size, and save the centroids."""
    features = build_daily_features(Dataset(spark, data_dir).ohlc)
    model = RegimeModel.fit(features)
    model.save(spark, f"{resolve_work_dir(spark, work_dir)}/regime_centres.json")
    return model.assign(features)


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility clustering model per symbol and forecast next-day volatility."""
    return volatility.fit_volatility(Dataset(spark, data_dir).ohlc)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid bar's anomaly score relative to its series to identify likely bad prints."""
    return anomalies.anomaly_scores(Dataset(spark, data_dir).ohlc)


def recurring_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring price patterns in stored and archived bars, ranked by frequency relative to chance."""
    data = Dataset(spark, data_dir)
    return motifs.recurring_patterns(data.ohlc.unionByName(data.archive_bars))
