"""JSON persistence for fitted model parameters."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from barwright.sources.folders import Location


class JsonPersistenceMixin:
    """Mixin that saves and loads a dataclass with JSON-serialisable fields as a single JSON file."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path`` as JSON."""
        Location(spark, str(path)).write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model written by :meth:`save`."""
        return cls(**Location(spark, str(path)).read_json())
