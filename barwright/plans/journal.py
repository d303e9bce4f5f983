"""A commit journal that lets a history load resume where an earlier run stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from barwright.schemas import SERIES_KEY
from barwright.sources.dataset import create_empty_df
from barwright.sources.folders import Location

_SERIES_SCHEMA = "run_no int, timeframe string, symbol string, bars bigint"


class LoadJournal:
    """Tracks the timeframes committed by each run of a history load, and the series each commit wrote to.

    Every run has a directory with one subdirectory per commit. A commit's series list is written after its
    bars are in the table, and its commit marker is written last. A run that fails in between leaves the
    timeframe pending, and reloading it is idempotent.

    A journal covers one load of one set of symbols. Each new load needs a new directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = Location(spark, str(path))

    def start_run(self) -> int:
        """Register a new run and return its 1-based run number."""
        run_no = len(self.location.children()) + 1
        self._run(run_no).make_folder()
        return run_no

    def record(self, run_no: int, timeframe: str, bars: DataFrame) -> None:
        """Record that a timeframe's ``bars`` have been committed."""
        commit_dir = (
            self._run(run_no) / f"commit-{len(self._run(run_no).children()) + 1}"
        )
        series_counts = (
            bars.groupBy(*SERIES_KEY)
            .agg(count("*").alias("bars"))
            .withColumn("run_no", lit(run_no))
        )
        series_counts.write.parquet((commit_dir / "series").path)
        (commit_dir / "pending.json").write_json({"timeframe": timeframe})
        (commit_dir / "pending.json").move_to(commit_dir / "committed.json")

    def committed(self) -> set[str]:
        """Return the committed timeframes."""
        return {
            (commit_dir / "committed.json").read_json()["timeframe"]
            for commit_dir in self._commits()
        }

    def series(self) -> DataFrame:
        """Return every committed series with its run number and its count of input ``bars``."""
        paths = [(commit_dir / "series").path for commit_dir in self._commits()]
        return (
            self.spark.read.schema(_SERIES_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, _SERIES_SCHEMA)
        )

    def _run(self, run_no: int) -> Location:
        return self.location / f"run-{run_no}"

    def _commits(self) -> list[Location]:
        attempts = [
            commit_dir
            for run_dir in self.location.children()
            for commit_dir in run_dir.children()
        ]
        return [
            commit_dir
            for commit_dir in attempts
            if (commit_dir / "committed.json").exists()
        ]
