"""Materialized views of the live feed: candles, VWAP, coverage, largest moves and activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.clock import (
    BERLIN_TRADING_HOURS,
    MICROS_PER_SECOND,
    MICROSECOND,
    TradingHours,
)
from barwright.functions.columns import cumulative_frame
from barwright.functions.prices import has_valid_range, range_pct
from barwright.operators.joins import LookupTable
from barwright.operators.ranking import top_n_per_group
from barwright.operators.resample import Rollup, resample
from barwright.operators.updates import messages_to_bars
from barwright.operators.vwap import compute_closing_vwap
from barwright.schemas import (
    BAND_COLUMNS,
    BAR_UPDATES,
    PRICE_TYPE,
    SESSION_KEY,
    VALUE_FIELDS,
    VALUE_COLUMNS,
)
from barwright.session import checkpoint
from barwright.sources.keyed_table import KeyedTable, TableLayout, UpsertResult
from barwright.streaming.recompute import LiveView, Period

_MOVES_SCHEMA = f"moves array<struct<move_rank int, ts timestamp, high {PRICE_TYPE}, low {PRICE_TYPE}, range_pct double>>"
_RUNS_SCHEMA = (
    "runs array<struct<start_ts timestamp, end_ts timestamp, bar_count bigint>>"
)


class LiveCandles(LiveView):
    """Candles built from the latest version of each minute bar, including incomplete candles."""

    def __init__(
        self, spark: SparkSession, folder: str, width: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(
            spark,
            folder,
            Period.bucket("ts", width),
            f"{VALUE_FIELDS}, source_bars bigint",
        )
        self.width = width

    def recompute(self, messages: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Recompute the candles of the affected buckets."""
        return resample(
            messages_to_bars(messages), Rollup("1m", "live", self.width)
        ).drop("timeframe")


class LiveSessionVwap(LiveView):
    """The current VWAP and bands of every session."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: TradingHours = BERLIN_TRADING_HOURS,
    ) -> None:
        vwap_fields = ", ".join(f"{name} double" for name in ("vwap", *BAND_COLUMNS))
        measures = (
            f"bar_count bigint, last_ts timestamp, total_volume bigint, {vwap_fields}"
        )
        super().__init__(spark, folder, Period.session(hours), measures)
        self.hours = hours

    def recompute(self, messages: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Recompute the affected sessions. Sessions emptied by corrections get null measures."""
        return affected_keys.join(
            compute_closing_vwap(messages_to_bars(messages), self.hours),
            list(SESSION_KEY),
            "left",
        )

    def result(self) -> DataFrame:
        """Return the sessions with at least one bar that contributes to the VWAP."""
        return self.table.read(col("bar_count").isNotNull())


class FeedCoverage(LiveView):
    """Delivery, message and bar counts per symbol and hour, with arrival delay relative to the bar timestamp."""

    logged = f"{BAR_UPDATES}, batch_id bigint, copies bigint"
    log_key = ("symbol", "ts", "update_id", "batch_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(minutes=5),
    ) -> None:
        measures = (
            "deliveries bigint, messages bigint, bar_count bigint, latest timestamp, late_messages bigint, "
            "max_delay_seconds double"
        )
        super().__init__(
            spark, folder, Period.bucket("hour_start", timedelta(hours=1)), measures
        )
        self.late_after = late_after

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return every distinct message, including superseded ones, with its delivery count in this batch."""
        grouped = batch.groupBy(
            "update_id", "symbol", "ts", *VALUE_COLUMNS, "received_at"
        )
        return grouped.agg(
            F.count("*").alias("copies"), lit(batch_id).alias("batch_id")
        )

    def recompute(self, messages: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Recompute the metrics of the affected hours. Duplicates of a message may span several batches."""
        delay = (unix_micros("received_at") - unix_micros("ts")).alias("delay")
        per_message = messages.groupBy("symbol", "ts", "update_id", delay).agg(
            F.sum("copies").alias("copies")
        )
        return per_message.groupBy(
            "symbol", self.period.of_bar.alias("hour_start")
        ).agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("messages"),
            count_distinct("ts").alias("bar_count"),
            F.max("ts").alias("latest"),
            count_if(col("delay") > self.late_after // MICROSECOND).alias(
                "late_messages"
            ),
            (F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )


class LiveLargestMoves(LiveView):
    """Each symbol's top ``count`` minute bars by percentage range.

    Both daily and overall rankings are stored. Each batch re-ranks the affected days and merges them into the
    overall ranking, which is rebuilt from all the symbol's daily rankings only when one of its bars is corrected.
    """

    def __init__(self, spark: SparkSession, folder: str, count: int = 10) -> None:
        super().__init__(spark, folder, Period.day(), _MOVES_SCHEMA)
        self.count = count
        layout = TableLayout(
            f"symbol string, {_MOVES_SCHEMA}", key=("symbol",), partitions={}
        )
        self.lists = KeyedTable(spark, (self.folder / "lists").path, layout)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Create the overall rankings table if needed, then build the writer."""
        self.lists.create()
        return super().writer(stream)

    def recompute(self, messages: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Recompute the rankings of the affected days."""
        bars = messages_to_bars(messages).filter(has_valid_range())
        return self._widest(
            bars.withColumns({"day": self.period.of_bar, "range_pct": range_pct()}),
            affected_keys,
        )

    def publish(self, log_result: UpsertResult) -> UpsertResult:
        """Publish the daily rankings, then update the overall rankings of the affected symbols."""
        daily_result = super().publish(log_result)
        symbols = checkpoint(daily_result.rows.select("symbol").distinct())
        current_top = _explode_moves(
            self.lists.read_shards_of(symbols).join(symbols, "symbol", "left_semi")
        )
        corrected_symbols = LookupTable(
            current_top.join(log_result.rows, ["symbol", "ts"], "left_semi").select(
                "symbol"
            ),
            "symbol",
        )

        merged = corrected_symbols.join(
            current_top.unionByName(_explode_moves(daily_result.rows)), "left_anti"
        ).dropDuplicates(["symbol", "ts"])
        rebuilt = _explode_moves(
            corrected_symbols.join(
                self.table.read_shards_of(corrected_symbols.rows), "left_semi"
            )
        )
        return self.lists.upsert(self._widest(merged.unionByName(rebuilt), symbols))

    def result(self) -> DataFrame:
        """Return the overall rankings with one row per bar."""
        return _explode_moves(self.lists.read())

    def _widest(self, bars: DataFrame, keys: DataFrame) -> DataFrame:
        """Collect the top bars by range into an array for each row of ``keys``, or null if no bars remain."""
        top_bars = top_n_per_group(
            bars, keys.columns, [desc("range_pct"), "ts"], self.count, "move_rank"
        )
        moves = sort_array(
            collect_list(struct("move_rank", "ts", "high", "low", "range_pct"))
        )
        return keys.join(
            top_bars.groupBy(*keys.columns).agg(moves.alias("moves")),
            keys.columns,
            "left",
        )


class ActivityRuns(LiveView):
    """Sessionizes each symbol's bars into runs with no gap longer than ``max_gap``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder, Period.day(), _RUNS_SCHEMA)
        self.max_gap = max_gap

    def recompute(self, messages: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Compute runs per affected day, so that a late bar invalidates only its own day."""
        bars = messages.select("symbol", "ts").distinct()
        single_bar_run = {
            "day": self.period.of_bar,
            "start_ts": col("ts"),
            "end_ts": col("ts"),
            "bar_count": lit(1),
        }
        runs = self._join_up(bars.withColumns(single_bar_run), "symbol", "day")
        sorted_runs = sort_array(
            collect_list(struct("start_ts", "end_ts", "bar_count"))
        )
        return runs.groupBy("symbol", "day").agg(sorted_runs.alias("runs"))

    def result(self) -> DataFrame:
        """Return all runs, merging those that continue across day boundaries."""
        is_boundary_run = (col("pos") == 0) | (col("pos") == col("last"))
        runs = (
            self.table.read()
            .select("symbol", (size("runs") - 1).alias("last"), posexplode("runs"))
            .select("symbol", "col.*", is_boundary_run.alias("at_edge"))
        )
        interior_runs = runs.filter(~col("at_edge")).drop("at_edge")
        return interior_runs.unionByName(
            self._join_up(runs.filter("at_edge"), "symbol")
        )

    def _join_up(self, runs: DataFrame, *keys: str) -> DataFrame:
        """Merge consecutive runs within each group that are at most ``max_gap`` apart."""
        window = Window.partitionBy(*keys).orderBy("start_ts")
        gap_micros = unix_micros("start_ts") - unix_micros(lag("end_ts").over(window))
        return (
            runs.withColumn("resumes", gap_micros > self.max_gap // MICROSECOND)
            .withColumn("run", count_if("resumes").over(cumulative_frame(window)))
            .groupBy(*keys, "run")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("bar_count").alias("bar_count"),
            )
            .drop("run")
        )


def _explode_moves(rankings: DataFrame) -> DataFrame:
    return rankings.select("symbol", inline("moves"))
