"""A directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barwright import schemas
from barwright.sources.bar_lines import read_bar_files
from barwright.sources.folders import Location
from barwright.timeframes import DEFAULT_PLAN, FetchSpec, LoadPlan


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class Dataset:
    """The input tables, each read lazily on first access with its declared schema.

    If ``after_load_id`` is set, landed bars and fetch requests are filtered to loads with a greater ID.
    """

    spark: SparkSession
    folder: str
    after_load_id: int | None = None

    @property
    def location(self) -> Location:
        """The dataset's root directory."""
        return Location(self.spark, str(self.folder))

    @cached_property
    def ohlc(self) -> DataFrame:
        """Stored bars, unique by symbol, timeframe and timestamp."""
        return self._read("ohlc", schemas.BARS)

    @cached_property
    def archive_bars(self) -> DataFrame:
        """Historical bars for additional symbols that are no longer fetched; empty if the table is missing."""
        if not self.has("archive_bars"):
            return create_empty_df(self.spark, schemas.BARS)
        return self._read("archive_bars", schemas.BARS)

    @cached_property
    def landed_bars(self) -> DataFrame:
        """Broker responses, one row per delivered bar."""
        return self._of_later_loads(self._read("landed_bars", schemas.LANDED_BARS))

    @cached_property
    def fetch_requests(self) -> DataFrame:
        """The loader's request log, one row per requested page."""
        return self._of_later_loads(
            self._read("fetch_requests", schemas.FETCH_REQUESTS)
        )

    @cached_property
    def landed_lines(self) -> DataFrame:
        """Raw bar file text, one row per line, from the ``landed_lines`` table or, as a fallback, ``bar_files``."""
        bar_files_dir = self.location / "bar_files"
        if bar_files_dir.exists() and not self.has("landed_lines"):
            return read_bar_files(self.spark, bar_files_dir.path)
        return self._read("landed_lines", schemas.LANDED_LINES)

    @cached_property
    def bar_updates(self) -> DataFrame:
        """A recording of the live feed of one-minute bars and their corrections."""
        return self._read("bar_updates", schemas.BAR_UPDATES)

    @cached_property
    def setup_labels(self) -> DataFrame:
        """Manually labelled chart patterns."""
        return self._read("setup_labels", schemas.SETUP_LABELS)

    @cached_property
    def instruments(self) -> DataFrame:
        """Instrument reference data, one row per known symbol."""
        return self._read("instruments", schemas.INSTRUMENTS)

    @cached_property
    def load_plan(self) -> LoadPlan:
        """Fetch settings per timeframe, shortest first; the default plan if the table is missing."""
        if not self.has("load_plan"):
            return DEFAULT_PLAN
        specs = [
            FetchSpec(**row.asDict())
            for row in self._read("load_plan", schemas.LOAD_PLAN).collect()
        ]
        return sorted(specs, key=lambda spec: (spec.bar_seconds, spec.timeframe))

    def has(self, table: str) -> bool:
        """Return whether the table exists in the dataset."""
        return (self.location / f"{table}.parquet").exists()

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            (self.location / f"{table}.parquet").path
        )

    def _of_later_loads(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.after_load_id is None
            else df.filter(col("load_id") > self.after_load_id)
        )
