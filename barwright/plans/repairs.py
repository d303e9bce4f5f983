"""Repair invalid rows in a bar table, keeping an audit trail of their original values."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, year

from barwright.functions.clock import utc_date
from barwright.operators import repair
from barwright.operators.joins import lookup_join, filter_by_symbols
from barwright.schemas import BAR_COLUMNS, BAR_KEY, BARS
from barwright.session import checkpoint_compactly
from barwright.sources.folders import new_run_path
from barwright.sources.keyed_table import KeyedTable, TableLayout
from barwright.sources.tables import BarTable

log = logging.getLogger(__name__)


class BarRepairer:
    """Repairs one bar table and writes audit records to ``<table>_repairs``."""

    def __init__(self, table: BarTable) -> None:
        self.table = table
        self.folder = f"{table.location.path.rstrip('/')}_repairs"
        layout = TableLayout(
            f"{BARS}, outcome string",
            BAR_KEY,
            {"year": year(utc_date("ts"))},
            sharded=False,
        )
        self.originals = KeyedTable(table.spark, f"{self.folder}/originals", layout)

    def run(self, landed_bars: DataFrame, instruments: DataFrame) -> str:
        """Repair invalid bars where possible, and return a new directory listing the bars to refetch.

        Only indices are repaired from landed bars, because a future's may belong to a different contract. Repaired
        minute bars are included in rollups. Originals are saved before the table changes, so a failed run is safe to retry.
        """
        bars, join_keys = self.table.read(), list(BAR_KEY)
        invalid = checkpoint_compactly(bars.filter(~repair.is_valid_bar()))
        indices = instruments.filter(col("kind") == "index")
        landed_repairs = checkpoint_compactly(
            repair.repair_from_deliveries(
                filter_by_symbols(invalid, indices), landed_bars
            )
        )
        rollup_repairs = repair.repair_from_minute_bars(
            invalid.join(landed_repairs, join_keys, "left_anti"),
            bars.unionByName(landed_repairs),
        )
        repaired = checkpoint_compactly(
            landed_repairs.withColumn("outcome", lit("landed")).union(
                rollup_repairs.withColumn("outcome", lit("minutes"))
            )
        )

        unrepaired_path = new_run_path(self.folder, "unrepaired")
        invalid.join(repaired, join_keys, "left_anti").write.parquet(unrepaired_path)
        self.originals.upsert(
            invalid.join(repaired.select(*join_keys, "outcome"), join_keys)
        )
        log.info(
            "Mended %d bars; those to fetch again are listed in %s",
            self.table.upsert(repaired).count,
            unrepaired_path,
        )
        return unrepaired_path

    def outcomes(self) -> DataFrame:
        """Return all stored bars with an ``outcome``: already valid, repaired from landed or minute bars, or unrepaired."""
        joined = lookup_join(
            self.table.read(),
            self.originals.read().select(*BAR_KEY, "outcome"),
            BAR_KEY,
            "left",
        )
        outcome = when(
            repair.is_valid_bar(), coalesce("outcome", lit("sound"))
        ).otherwise("unrepaired")
        return joined.select(*BAR_COLUMNS, outcome.alias("outcome"))
