"""Lossless CSV export of labelled setups."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from barwright.schemas import SETUP_LABELS
from barwright.sources.folders import Location

log = logging.getLogger(__name__)

# Use RFC 4180 quoting, preserve whitespace, and write UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_labels(labels: DataFrame, path: str) -> int:
    """Write labels of any schema to a CSV directory, overwriting any previous export, and return the row count.

    Nulls are written as empty fields and empty strings as ``""``. Nothing is written if there are no labels.
    Raises ``FileExistsError`` if the directory contains anything other than an export.
    """
    if labels.isEmpty():
        log.info("No labels to save")
        return 0
    for entry in Location(labels.sparkSession, str(path)).children():
        if entry.name != "_SUCCESS" and not (
            entry.name.startswith("part-") and entry.name.endswith(".csv")
        ):
            raise FileExistsError(
                f"{path} holds {entry.name}, which is not part of a label export"
            )
    observation = Observation()
    observed_labels = labels.observe(observation, count("*").alias("labels"))
    observed_labels.write.mode("overwrite").options(**_CSV_OPTIONS).csv(str(path))
    log.info("Saved %d labels to %s", observation.get["labels"], path)
    return observation.get["labels"]


def read_labels(
    spark: SparkSession, path: str, schema: str = SETUP_LABELS
) -> DataFrame:
    """Read an export back exactly as it was written."""
    # Spark also reads strings equal to nullValue as null, so use a random value that matches no real data.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.csv(str(path))
